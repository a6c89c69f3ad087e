"""Turns a folder's ``documents`` into a training corpus, in five stages.

Each stage takes what the one before it kept and returns the columns of
``documents``; the last one adds how many copies of each document the corpus
takes. Documents are told apart by id and text, so repeated ids do no harm, and
of rows equal in both one stays. A document without text goes in the first stage. Tables may
have more columns than the stages know: they stay with their document untouched,
whatever their names. An empty table gives an empty corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellspark.config import materialize
from dwellspark.llm.decontaminate import benchmark_leaks
from dwellspark.llm.language_id import UNDETERMINED, identify_language, train_tagger
from dwellspark.llm.line_dedup import dedup_lines
from dwellspark.llm.mixing import mix_sources
from dwellspark.llm.simhash import near_duplicates
from dwellspark.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.35


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

KNOWN_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_other_columns(stage: Stage) -> Stage:
    """Let ``stage`` see the known columns only; others travel in one column beside them, so their names can't clash with its own."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        others = [c for c in docs.columns if c not in KNOWN_COLUMNS]
        if not others:
            return stage(spark, docs, folder)
        packed = docs.select(*(c for c in docs.columns if c in KNOWN_COLUMNS), F.struct(*(F.col(f"`{c}`") for c in others)).alias("other_columns"))
        found = stage(spark, packed, folder)
        added = [c for c in found.columns if c not in packed.columns]
        return found.select(*(F.col(f"`{c}`") if c in KNOWN_COLUMNS else F.col("other_columns")[c].alias(c) for c in docs.columns if c not in added), *added)

    return run


def with_row_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn("row_key", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))


@keep_other_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those that no language fits better than chance.

    Where no document has a ``lang`` to learn from, only those without a letter are dropped.
    """
    tagger = train_tagger(docs)
    if tagger is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, tagger)
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return found.where(known).select(docs.columns)


@keep_other_columns
def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that repeat an earlier one; the documents stay, with their new length."""
    found = dedup_lines(docs).select(docs.columns)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else found


@keep_other_columns
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group whose SimHash fingerprints are linked."""
    keyed = with_row_key(docs)
    groups = near_duplicates(keyed, shingle_words=3, max_bits=3, id_col="row_key")
    firsts = groups.select(F.col("component_id").alias("row_key")).distinct()
    return keyed.join(firsts, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


@keep_other_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = with_row_key(docs)
    leaks = benchmark_leaks(keyed, read_table(spark, folder, "benchmark"), id_col="row_key")
    return keyed.join(leaks.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select(docs.columns)


@keep_other_columns
def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the mix of sources takes, with their number of ``copies``, which replaces a column of that name."""
    return mix_sources(docs).where("copies > 0").select(*docs.columns, "copies")


STAGES = [
    ("language", keep_known_languages),
    ("lines", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_to_target_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written as Parquet to the checkpoint folder and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
