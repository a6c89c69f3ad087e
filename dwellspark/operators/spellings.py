"""One place for every spelling of a location, typing errors included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellspark.config import materialize
from dwellspark.functions.folding import fold_text

PLACE = ["city", "neighborhood"]


def shortened(text: Column) -> Column:
    """The text itself and every text it gives by dropping one character. Texts one edit apart share one of them."""
    drops = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.array_append(F.when(F.length(text) > 0, drops).otherwise(F.array().cast("array<string>")), text))


def misspelled_forms(forms: DataFrame, least_ratio: int = 10) -> DataFrame:
    """Each form that is one character off another with ``least_ratio`` times its rows, with the most frequent such.

    ``forms`` holds ``form`` (a struct of city and neighborhood) and ``n_rows``. A changed digit
    makes another place, not a misspelling. Forms meet on the half they share and
    a shortened text of the other half, so none is compared with all others.
    """
    keys = [F.struct(F.lit(half).alias("half"), F.col("form")[PLACE[half]].alias("same")) for half in (0, 1)]
    met = [forms.select("form", "n_rows", keys[half].alias("key"), F.explode(shortened(F.col("form")[PLACE[1 - half]])).alias("short")) for half in (0, 1)]
    met = met[0].unionByName(met[1])
    larger = met.select(F.col("form").alias("of"), F.col("n_rows").alias("of_rows"), "key", "short")
    whole = lambda form: F.concat(F.col(form)["city"], F.lit("\n"), F.col(form)["neighborhood"])
    digits = lambda form: F.regexp_replace(whole(form), r"\P{Nd}", "")
    pairs = met.join(larger, ["key", "short"]).where(F.col("n_rows") * least_ratio <= F.col("of_rows"))
    pairs = pairs.where((F.levenshtein(whole("form"), whole("of")) == 1) & (digits("form") == digits("of")))
    return pairs.groupBy("form").agg(F.min(F.struct((-F.col("of_rows")).alias("order"), "of"))["of"].alias("of"))


def merge_spellings(locations: DataFrame, least_ratio: int = 10) -> DataFrame:
    """``locations`` (distinct ``city`` and ``neighborhood`` with ``n_rows``) with the ``place_city`` and ``place_neighborhood`` each stands for.

    Case and white space don't matter, accents do. A misspelling stands for the last
    form its corrections lead to, and a form for its most frequent location. A NULL
    counts as an empty text. Each correction has ten times the rows of the one before, so
    they end after few steps.
    """
    text = lambda c: F.coalesce(fold_text(F.col(c)), F.lit(""))
    folded = materialize(locations.select(*PLACE, "n_rows", F.struct(*(text(c).alias(c) for c in PLACE)).alias("form")), "locations")
    forms = folded.groupBy("form").agg(F.sum("n_rows").alias("n_rows"))
    corrected = materialize(misspelled_forms(forms, least_ratio), "corrections")
    while True:
        further = corrected.select(F.col("form").alias("of"), F.col("of").alias("_further"))
        if corrected.join(further, "of", "left_semi").isEmpty():
            break
        corrected = materialize(corrected.join(further, "of", "left").select("form", F.coalesce("_further", "of").alias("of")), "corrections")
    usual = folded.groupBy("form").agg(F.min(F.struct((-F.col("n_rows")).alias("order"), *PLACE)).alias("place")).withColumnRenamed("form", "of")
    placed = folded.join(corrected, "form", "left").withColumn("of", F.coalesce("of", "form")).join(usual, "of")
    return placed.select(*PLACE, "n_rows", F.col("place.city").alias("place_city"), F.col("place.neighborhood").alias("place_neighborhood"))
