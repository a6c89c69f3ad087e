"""What the listings tell about the market: data to train price models on, and how long flats stay on the site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellspark.config import materialize
from dwellspark.functions.digests import row_digest
from dwellspark.functions.text import base_link
from dwellspark.operators.components import connected_components
from dwellspark.plans.listing_tracking import best_records
from dwellspark.plans.warehouse_jobs import clean_rows
from dwellspark.sources import tables

N_FOLDS = 5


def with_outside_mean(rows: DataFrame, value: str, fold: str, areas: list[list[str]], name: str) -> DataFrame:
    """Adds ``name``: the mean ``value`` of the rows in other folds that share the first of ``areas`` for which there are any.

    ``areas`` lists column sets from narrow to wide; the empty set takes all rows.
    A row's own fold never counts. Each area is summed per fold first, so the joined
    tables have a row per area and fold.
    """
    means = []
    for level, area in enumerate(areas):
        sums = rows.groupBy(*area, fold).agg(F.sum(value).alias("own"), F.count(value).alias("own_n"))
        whole = Window.partitionBy(*area)  # one row per fold, so small whatever the area
        others = F.sum("own").over(whole) - F.col("own")
        others_n = F.sum("own_n").over(whole) - F.col("own_n")
        means.append(f"_mean_{level}")
        sums = sums.select(*(F.col(c).alias(f"_{c}") for c in [*area, fold]), F.when(others_n > 0, others / others_n).alias(means[-1]))
        rows = rows.join(sums, [rows[c].eqNullSafe(sums[f"_{c}"]) for c in [*area, fold]], "left").drop(*(f"_{c}" for c in [*area, fold]))
    return rows.withColumn(name, F.coalesce(*means)).drop(*means)


def training_set(clean: DataFrame) -> DataFrame:
    """Clean rows as examples for price models, in folds that no listing and none of its reposts spans.

    Rows show one listing when their links agree up to a query string or fragment, or
    when title, place and surface do; this holds through other rows too.
    """
    columns = ["src_seq", "price", "surface", "rooms", "baths", "city", "neighborhood", "price_meter"]
    card = row_digest(*(F.col(c) for c in ("title", "city", "neighborhood", "surface")))
    rows = materialize(clean.select(*columns, base_link(F.col("link")).alias("base"), card.alias("card")), "examples")
    listings = connected_components(rows.select("base", "card").distinct(), "base", "card")
    first_rows = rows.groupBy("base").agg(F.min("src_seq").alias("first")).join(listings, "base")
    ids = first_rows.groupBy("component").agg(F.min("first").alias("listing_id"))
    of_link = first_rows.join(ids, "component").select("base", "listing_id")
    rows = rows.join(of_link, "base").withColumn("fold", F.pmod("listing_id", F.lit(N_FOLDS)).cast("int"))
    rows = with_outside_mean(materialize(rows, "folds"), "price_meter", "fold", [["city", "neighborhood"], ["city"], []], "area_price_meter")
    return rows.select("src_seq", "listing_id", "fold", "price", "surface", "rooms", "baths", "city", "neighborhood", "area_price_meter")


def price_training_set(spark: SparkSession, base: str) -> DataFrame:
    """Examples for price models from all clean listings; see ``training_set``."""
    return training_set(clean_rows(spark, base))


def staying_shares(listings: DataFrame, groups: list[str]) -> DataFrame:
    """Share of listings that stay longer than each number of ``days`` after which some left (Kaplan-Meier).

    ``listings`` holds ``groups``, ``days`` and ``has_left``; those still there count among the ones at
    risk up to their last day. The windows see one row per group and day.
    """
    by_day = listings.groupBy(*groups, "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("has_left").alias("n_left"))
    in_group = Window.partitionBy(*groups)
    by_day = by_day.withColumn("n_at_risk", F.sum("n").over(in_group.orderBy(F.desc("days"))))
    leaving = by_day.where(F.col("n_left") > 0)
    share = F.product(1 - F.col("n_left") / F.col("n_at_risk")).over(in_group.orderBy("days"))
    return leaving.select(*groups, "days", "n_at_risk", "n_left", share.alias("share_staying"))


def time_on_market(spark: SparkSession, base: str) -> DataFrame:
    """How long listings stay on the site, by city and price band.

    A listing has left if no saved search showed it in its latest crawl.
    """
    raw = tables.raw_listings(spark, base)
    runs = tables.crawl_runs(spark, base).select("crawl_id", "profile_id", "started_at")
    crawls = runs.join(raw.select("crawl_id").distinct(), "crawl_id", "left_semi")
    latest = crawls.groupBy("profile_id").agg(F.max(F.struct("started_at", "crawl_id"))["crawl_id"].alias("crawl_id"))
    crawls = crawls.join(latest.select("crawl_id", F.lit(True).alias("is_latest")), "crawl_id", "left").select("crawl_id", "is_latest")
    seen = raw.join(crawls, "crawl_id").groupBy(base_link(F.col("link")).alias("base_link")).agg(
        F.min("scraped_at").alias("first"), F.max("scraped_at").alias("last"), F.coalesce(F.max("is_latest"), F.lit(False)).alias("shown")
    )
    days = F.floor((F.unix_micros("last") - F.unix_micros("first")) / 86_400_000_000)
    known = best_records(raw).select("base_link", "city", "price_category").dropna()
    return staying_shares(seen.join(known, "base_link").select("city", "price_category", days.alias("days"), (~F.col("shown")).alias("has_left")), ["city", "price_category"])
