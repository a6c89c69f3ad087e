"""Jobs that clean staged listings and load the warehouse, and reports read from it.

Each job takes a session and the folder holding the crawl tables and returns
a DataFrame; loading jobs write to a fresh target under the session's
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellspark.config import materialize, scratch_path
from dwellspark.operators.checks import foreign_key_report, primary_key_report
from dwellspark.operators.clean import CleanResult, clean_columns, clean_listings, dedup
from dwellspark.operators.star import build_star
from dwellspark.schemas import RAW_FIELDS
from dwellspark.sources import tables
from dwellspark.sources.csv_io import write_clean_csv
from dwellspark.sources.star_versions import GrowingStar, VersionedStar
from dwellspark.sources.warehouse import ParquetWarehouse, append_obt, refresh_star


def clean_result(spark: SparkSession, base: str) -> CleanResult:
    """Clean the staged raw listings of ``base`` in quarantine mode."""
    return clean_listings(tables.raw_listings(spark, base), on_invalid="quarantine")


def clean_rows(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows with their lineage columns (crawl, page, card, scrape time)."""
    return clean_result(spark, base).clean


def write_cleaned(result: CleanResult, root: str) -> CleanResult:
    """Write a cleaning's output under ``root``: rejected rows with reason and raw fields as ``quarantine``, clean rows as ``clean_csv``.

    Returns the same result, worked out once and read back.
    """
    result = CleanResult(materialize(result.assessed, "assessed"), result.lineage)
    result.rejects.write.mode("overwrite").parquet(f"{root}/quarantine")
    write_clean_csv(clean_columns(result.clean), f"{root}/clean_csv")
    return result


def clean_listings_job(spark: SparkSession, base: str, root: str | None = None, on_invalid: str = "quarantine") -> DataFrame:
    """The clean listing rows, ``src_seq`` and the eleven clean columns, also written to ``root`` (see ``write_cleaned``).

    With ``on_invalid="fail"`` a rejected row ends the run before anything is written.
    """
    result = clean_listings(tables.raw_listings(spark, base), on_invalid=on_invalid)
    return clean_columns(write_cleaned(result, root or scratch_path(spark, "cleaned")).clean)


def dedup_listings_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows without exact copies, first sighting kept, with the group size."""
    raw = tables.raw_listings(spark, base).select("src_seq", "crawl_id", *RAW_FIELDS)
    return dedup(raw).select("src_seq", "crawl_id", *RAW_FIELDS, "n_copies")


def load_star(spark: SparkSession, base: str, target: ParquetWarehouse | None = None) -> ParquetWarehouse:
    """Refresh the star schema in ``target`` (a fresh one by default) from the clean rows."""
    target = target or ParquetWarehouse(spark, scratch_path(spark, "warehouse"))
    refresh_star(target, build_star(clean_rows(spark, base)))
    return target


def load_star_schema_job(spark: SparkSession, base: str) -> DataFrame:
    """The fact table as written by a full star refresh."""
    return load_star(spark, base).read("fact_annonce")


def refresh_star_rerun_job(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the same target twice; the fact after the second run equals one run."""
    target = load_star(spark, base)
    load_star(spark, base, target)
    return target.read("fact_annonce")


def listings_by_city_category_job(spark: SparkSession, base: str) -> DataFrame:
    """Listing count and mean price per m² by city and price band, read from the star."""
    target = load_star(spark, base)
    fact = target.read("fact_annonce")
    loc = target.read("dim_location")
    cat = target.read("dim_price_category")
    joined = fact.join(loc, "location_id").join(F.broadcast(cat), "price_category_id")
    return joined.groupBy("city", "price_category").agg(
        F.count(F.lit(1)).alias("n_listings"), F.avg("price_meter").alias("avg_price_meter")
    )


def dimension_sizes_job(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the three dimensions and the fact after a refresh."""
    target = ParquetWarehouse(spark, scratch_path(spark, "warehouse"))
    written = refresh_star(target, build_star(clean_rows(spark, base)))
    rows = [(name, int(n)) for name, n in written.items()]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def load_obt_job(spark: SparkSession, base: str) -> DataFrame:
    """Append the clean rows to an empty one big table and return the table."""
    target = ParquetWarehouse(spark, scratch_path(spark, "warehouse"))
    target.ensure_tables(("obt_annonce",))
    append_obt(target, clean_rows(spark, base))
    return target.read("obt_annonce")


def reload_obt_append_job(spark: SparkSession, base: str) -> DataFrame:
    """Load the one big table twice from the same rows; ids continue on the second load."""
    target = ParquetWarehouse(spark, scratch_path(spark, "warehouse"))
    target.ensure_tables(("obt_annonce",))
    clean = materialize(clean_rows(spark, base), "clean")
    first = append_obt(target, clean)
    append_obt(target, clean)
    obt = target.read("obt_annonce")
    load_no = F.when(F.col("annonce_id") <= first, F.lit(1)).otherwise(F.lit(2))
    return obt.select("annonce_id", load_no.alias("load_no"), *[c for c in obt.columns if c != "annonce_id"])


def incremental_star_load_job(spark: SparkSession, base: str) -> DataFrame:
    """The fact table after the older half of the crawls was loaded, then the rest on top of it."""
    raw = tables.raw_listings(spark, base)
    half = raw.select("crawl_id").distinct().agg(F.percentile_approx("crawl_id", 0.5).alias("half")).first()["half"]
    star = GrowingStar(spark, scratch_path(spark, "growing-star"))
    star.load(raw.where(F.col("crawl_id") <= F.lit(half)))
    star.load(raw)
    return star.read("fact_annonce")


def star_rows(star: ParquetWarehouse) -> DataFrame:
    """The fact rows with their members of each dimension in place of the keys."""
    rows = star.read("fact_annonce")
    # The largest dimension first, while rows are narrow.
    for dimension, key in (("dim_property", "property_id"), ("dim_location", "location_id"), ("dim_price_category", "price_category_id")):
        rows = rows.join(star.read(dimension), key, "left")
    return rows.select("annonce_id", "city", "neighborhood", "price_category", "title", "link", "price", "surface", "rooms", "baths", "price_meter")


def atomic_star_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    """The star as read after a refresh that stopped between its tables, and after the refresh that finished.

    The first star lacks the last crawl, so the two can be told apart.
    """
    raw = tables.raw_listings(spark, base)
    last = raw.agg(F.max("crawl_id").alias("last")).first()["last"]
    root = scratch_path(spark, "versioned-star")
    build = lambda rows: build_star(clean_listings(rows).clean)
    list(VersionedStar(spark, root).refresh(build(raw.where(F.col("crawl_id") != F.lit(last)))))
    star = build(raw)
    stopped = VersionedStar(spark, root).refresh(star)
    next(stopped), next(stopped)
    stopped.close()
    before = star_rows(VersionedStar(spark, root).current()).select(F.lit("stopped").alias("stage"), "*")
    list(VersionedStar(spark, root).refresh(star))
    after = star_rows(VersionedStar(spark, root).current()).select(F.lit("finished").alias("stage"), "*")
    return before.unionByName(after)


def check_primary_keys_job(spark: SparkSession, base: str) -> DataFrame:
    """NULL or repeated keys in the crawl tables that must have a unique key."""
    return primary_key_report(
        {
            "raw_listings": (tables.raw_listings(spark, base), "src_seq"),
            "crawl_runs": (tables.crawl_runs(spark, base), "crawl_id"),
            "listing_pages": (tables.listing_pages(spark, base), "page_id"),
            "staging_files": (tables.staging_files(spark, base), "file_id"),
        }
    )


def check_foreign_keys_job(spark: SparkSession, base: str) -> DataFrame:
    """Crawl and profile references that point to no crawl run or search profile."""
    runs = tables.crawl_runs(spark, base)
    profiles = tables.search_profiles(spark, base)
    return foreign_key_report(
        {
            "raw_listings": (tables.raw_listings(spark, base), "crawl_id", runs, "crawl_id"),
            "listing_pages": (tables.listing_pages(spark, base), "crawl_id", runs, "crawl_id"),
            "staging_files": (tables.staging_files(spark, base), "crawl_id", runs, "crawl_id"),
            "crawl_runs": (runs, "profile_id", profiles, "profile_id"),
        }
    )
