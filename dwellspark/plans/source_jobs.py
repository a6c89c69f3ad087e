"""Jobs over everything the crawls left: staged rows, saved result pages and staged CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellspark.config import materialize, scratch_path
from dwellspark.operators.clean import CleanResult, clean_listings
from dwellspark.operators.extract import explode_cards, split_cards
from dwellspark.schemas import CLEAN_FIELDS, RAW_FIELDS
from dwellspark.sources import tables
from dwellspark.sources.csv_io import csv_records, malformed_records, staged_raw_rows
from dwellspark.sources.saved_pages import read_pages, write_pages

# In this order; of rows that are equal the first source's stays.
SOURCES = ["staged", "snapshot", "csv"]


def source_rows(listings: DataFrame, pages: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw listing rows of all three sources, and the CSV records that are malformed.

    ``src_seq`` is the row's place in one order over all sources: the source's
    number, the row, page or file id, and the position in that page or file.
    """

    def placed(rows: DataFrame, source: str, row_id: str, pos: Column) -> DataFrame:
        place = F.struct(F.lit(SOURCES.index(source)).alias("source"), F.col(row_id).alias("row_id"), pos.cast("bigint").alias("pos"))
        return rows.select(place.alias("src_seq"), "crawl_id", *RAW_FIELDS)

    cards, _ = split_cards(materialize(explode_cards(pages), "cards"))
    records = materialize(csv_records(files), "records")
    crawl_of_file = files.select("file_id", "crawl_id")
    rows = (
        placed(listings, "staged", "src_seq", F.lit(0))
        .unionByName(placed(cards.join(pages.select("page_id", "crawl_id"), "page_id"), "snapshot", "page_id", F.col("card_pos")))
        .unionByName(placed(staged_raw_rows(records).join(crawl_of_file, "file_id"), "csv", "file_id", F.col("row_no")))
    )
    return rows, malformed_records(records).join(crawl_of_file, "file_id")


def _all_sources(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return source_rows(tables.raw_listings(spark, base), tables.listing_pages(spark, base), tables.staging_files(spark, base))


def _with_source(rows: DataFrame) -> DataFrame:
    """The parts of ``src_seq`` as columns, with the source's name."""
    name = F.get(F.array(*map(F.lit, SOURCES)), F.col("src_seq.source"))
    others = [c for c in rows.columns if c != "src_seq"]
    return rows.select(name.alias("source"), "src_seq.row_id", "src_seq.pos", *others)


def clean_all_sources_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """One clean listing table from all sources, without copies across them.

    ``root``, a new folder by default, gets the table as ``clean``, rejected rows with
    their source and reason as ``rejected`` and malformed CSV records as ``malformed``.
    """
    root = root or scratch_path(spark, "all-sources")
    rows, malformed = _all_sources(spark, base)
    result = clean_listings(rows)
    result = CleanResult(materialize(result.assessed, "assessed"), result.lineage)
    malformed.write.mode("overwrite").parquet(f"{root}/malformed")
    _with_source(result.rejects).write.mode("overwrite").parquet(f"{root}/rejected")
    _with_source(result.clean).select("source", "row_id", "pos", "crawl_id", *CLEAN_FIELDS).write.mode("overwrite").parquet(f"{root}/clean")
    return spark.read.parquet(f"{root}/clean")


def crawl_yield_job(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl run, what became of its raw rows, its clean rows per page visited and the share of rows lost."""
    rows, malformed = _all_sources(spark, base)
    count = lambda df, name: df.groupBy("crawl_id").agg(F.count(F.lit(1)).alias(name))
    kept = clean_listings(rows).assessed.groupBy("crawl_id").agg(
        F.count_if(~F.col("is_valid")).alias("invalid"),
        F.count_if(F.col("is_valid") & ~F.col("is_clean")).alias("n_incomplete"),
        F.count_if("is_clean").alias("n_clean"),
    )
    found = tables.crawl_runs(spark, base).select("crawl_id", "pages_visited")
    for part in (count(rows, "n_raw"), count(malformed, "n_malformed"), kept):
        found = found.join(part, "crawl_id", "left")
    found = found.fillna(0, ["n_raw", "n_malformed", "invalid", "n_incomplete", "n_clean"])
    n_rows = F.col("n_raw") + F.col("n_malformed")
    return found.select(
        "crawl_id",
        "pages_visited",
        n_rows.alias("n_rows"),
        (F.col("n_raw") - F.col("invalid") - F.col("n_incomplete") - F.col("n_clean")).alias("n_copies"),
        (F.col("n_malformed") + F.col("invalid")).alias("n_rejected"),
        "n_incomplete",
        "n_clean",
        (F.col("n_clean") / F.nullif("pages_visited", F.lit(0))).alias("clean_per_page"),
        ((n_rows - F.col("n_clean")) / F.nullif(n_rows, F.lit(0))).alias("lost_share"),
    )


def saved_pages_job(spark: SparkSession, base: str) -> DataFrame:
    """Save every result page as an HTML file and read the folder back as a table of pages."""
    folder = scratch_path(spark, "saved-pages")
    write_pages(tables.listing_pages(spark, base), folder)
    return read_pages(spark, folder)
