"""Readers for the crawl tables a job receives, each a Parquet dataset in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CRAWL_TABLES = ("search_profiles", "crawl_runs", "raw_listings", "listing_pages", "staging_files")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one crawl table stored as ``{base}/{name}.parquet``."""
    return spark.read.parquet(table_path(base, name))


def raw_listings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_listings")


def listing_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listing_pages")


def crawl_runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "crawl_runs")


def search_profiles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "search_profiles")


def staging_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "staging_files")
