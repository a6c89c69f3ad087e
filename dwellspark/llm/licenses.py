"""Licences of files, from their notices and from the licence files above them.

Sentences, blocks of neighbouring paragraphs and whole licence files are compared
with licence templates by the cosine of sparse TF-IDF vectors, with word
frequencies counted over all files. SPDX tags are taken as they are. A file
without a notice of its own takes the licence of the nearest directory above it
that holds a licence file. Everything runs in DataFrame operations.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellspark.config import materialize
from dwellspark.llm.license_templates import NOTICES, license_texts

LICENSE_FILES = r"(?i)^(licen[sc]e|copying|notice)([.-].*)?$"
NOT_TERM = r"[^\p{L}\p{N}]+"
LINE_OR_SENTENCE_END = r"\n|(?<=[.!?;])\s+"
SENTENCE_END = r"(?<=[.!?])\s+"
PARAGRAPH_END = r"\n[^\p{L}\p{N}]*\n"
BLOCK_PARAGRAPHS = 6  # the short licences have no more
SPDX_TAG = r"(?i:SPDX-License-Identifier):[ \t]*(\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*(?: +(?:AND|OR|WITH) +\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*)*)"


def _terms(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", re.sub(r"v\.? ?([0-9])", r" version \1", text.lower().replace("*", "")))


def _plain(text: Column) -> Column:
    """Lower case, with one spelling of "license" and of "version 2"."""
    return F.regexp_replace(F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")), r"v\.? ?([0-9])", " version $1")


def _words(text: Column) -> Column:
    return F.filter(F.split(text, NOT_TERM), lambda w: w != "")


def scan_licenses(
    files: DataFrame,
    notices: list[tuple[str, str]] = NOTICES,
    min_cosine: float = 0.7,
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """The licence of every file: ``path``, ``license``, ``cosine``, ``found_in``.

    ``found_in`` is ``notice`` for a file's own notice, the licence file's
    directory for an inherited licence, or NULL with no licence at all. SPDX tags
    and licence files similar to a template as a whole go before other notices. Of
    several the most similar one counts, then the first licence by name; the same
    holds for several licence files in a directory. Files with a NULL or empty
    text can only inherit; a NULL path inherits nothing. One row is returned per
    path, so repeated paths must agree or their best notice counts. Other columns
    are not read; an empty table gives an empty result.
    """
    spark = files.sparkSession
    texts = F.coalesce(text_col, F.lit(""))
    files = files.select(F.col(path_col).alias("path"), _plain(texts).alias("text"), F.regexp_extract_all(texts, F.lit(SPDX_TAG), F.lit(1)).alias("tags"))
    templates = [(name, text, False) for name, text in notices] + [(name, text, True) for name, text in license_texts()]
    counted = [Counter(_terms(text)) for _, text, _ in templates]
    naming = [set() if full else {term for part in re.findall(r"\*(\w+)\*", text) for term in _terms(part)} for _, text, full in templates]
    vocabulary = sorted({term for terms in counted for term in terms})
    held = files.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("term"))
    holding = materialize(held.groupBy("term").agg(F.count(F.lit(1)).alias("n_holding")), "term_files")
    # At most one row per template term reaches the driver.
    found = {row["term"]: row["n_holding"] for row in holding.where(F.col("term").isin(vocabulary)).collect()}
    n_files = files.count()
    rarity = {term: math.log((1 + n_files) / (1 + found.get(term, 0))) + 1 for term in vocabulary}
    rows = []
    for number, ((license_, _, full), terms, names) in enumerate(zip(templates, counted, naming)):
        vector = {term: (1 + math.log(n)) * rarity[term] for term, n in terms.items()}
        size = math.sqrt(sum(w * w for w in vector.values()))
        rows += [(number, license_, full, len(names), term, int(term in names), weight / size) for term, weight in vector.items()]
    unit = spark.createDataFrame(rows, "template int, license string, full boolean, n_names int, term string, names int, weight double")

    # A notice holds all naming words of its template, so the rarest of them tells where to look.
    rarest = sorted({max(sorted(names), key=rarity.get) for names in naming if names})
    telling = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(map(re.escape, rarest))})(?![\p{{L}}\p{{N}}])"
    paragraphs = F.split("text", PARAGRAPH_END)
    sizes = F.sequence(F.lit(1), F.lit(BLOCK_PARAGRAPHS))
    block = lambda at: F.transform(sizes, lambda size: F.array_join(F.slice(paragraphs, at, size), "\n"))
    blocks = F.flatten(F.transform(F.sequence(F.lit(1), F.size(paragraphs)), block))
    sentences = F.flatten(F.transform(paragraphs, lambda text: F.split(text, SENTENCE_END)))
    parts = F.array_distinct(F.filter(F.concat(F.split("text", LINE_OR_SENTENCE_END), sentences, blocks), lambda part: part.rlike(telling)))
    is_license_file = F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENSE_FILES)
    passages = files.where(F.col("text").rlike(telling)).select("path", F.lit(False).alias("whole"), F.explode(parts).alias("passage"))
    passages = passages.unionByName(files.where(is_license_file).select("path", F.lit(True).alias("whole"), F.col("text").alias("passage")))
    passages = materialize(passages.withColumn("id", F.xxhash64("passage", "whole")), "passages")
    # Equal passages are compared once, however many files carry them.
    terms = passages.dropDuplicates(["id"]).select("id", "whole", F.explode(_words(F.col("passage"))).alias("term"))
    weighed = terms.groupBy("id", "whole", "term").agg(F.count(F.lit(1)).alias("n")).join(holding, "term")
    weighed = weighed.withColumn("w", (1 + F.log("n")) * (F.log((1 + n_files) / (1 + F.col("n_holding"))) + 1))
    weighed = materialize(weighed.select("id", "whole", "term", "w"), "weighed")
    lengths = weighed.groupBy("id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("size"))
    dots = weighed.join(F.broadcast(unit), "term").where("whole OR NOT full").groupBy("id", "whole", "template", "license", "n_names")
    dots = dots.agg(F.sum(F.col("w") * F.col("weight")).alias("dot"), F.sum("names").alias("names")).where("names = n_names")
    cosines = dots.join(lengths, "id").withColumn("cosine", F.round(F.col("dot") / F.col("size"), 9)).where(F.col("cosine") >= min_cosine)
    rank = F.min(F.struct((~F.col("whole")).alias("part"), (-F.col("cosine")).alias("down"), "license"))
    notices = passages.select("path", "id").join(cosines.groupBy("id").agg(rank.alias("own")), "id").select("path", "own")
    tags = files.select("path", F.explode("tags").alias("license"))
    tags = tags.select("path", F.struct(F.lit(False).alias("part"), F.lit(-1.0).alias("down"), "license").alias("own"))
    notices = notices.unionByName(tags).groupBy("path").agg(F.min("own").alias("own"))

    directory = lambda path: F.regexp_replace(path, r"/?[^/]*$", "")
    holders = notices.where(is_license_file).groupBy(directory(F.col("path")).alias("above")).agg(F.min("own").alias("given"))
    # Directories are far fewer than files, so each looks up its ancestors once.
    paths = files.groupBy("path").agg(F.count(F.lit(1)).alias("n")).select("path", directory(F.col("path")).alias("directory"))
    directories = paths.where("directory IS NOT NULL").select("directory").distinct()
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda depth: F.struct(depth.alias("depth"), F.array_join(F.slice(parts, 1, depth), "/").alias("above")))
    nearest = (
        directories.select("directory", F.inline(ancestors))
        .join(holders, "above")
        .groupBy("directory")
        .agg(F.max_by(F.struct("above", "given"), "depth").alias("inherited"))
    )
    own = F.col("own").isNotNull()
    chosen = lambda field: F.when(own, F.col(f"own.{field}")).otherwise(F.col(f"inherited.given.{field}"))
    return (
        paths.join(notices, "path", "left")
        .join(nearest, "directory", "left")
        .select(
            "path",
            chosen("license").alias("license"),
            (-chosen("down")).alias("cosine"),
            F.when(own, "notice").otherwise(F.col("inherited.above")).alias("found_in"),
        )
    )
