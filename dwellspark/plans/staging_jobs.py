"""Jobs over staging CSV: raw and clean CSV round trips and staged files held as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellspark.config import materialize, scratch_path
from dwellspark.operators.clean import CleanResult, clean_listings
from dwellspark.plans.warehouse_jobs import clean_rows
from dwellspark.schemas import CLEAN_FIELDS
from dwellspark.sources import tables
from dwellspark.sources.csv_io import (
    csv_records,
    file_summaries,
    malformed_records,
    read_clean_csv,
    staged_raw_rows,
    write_clean_csv,
)


def scan_clean_csv_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean rows to a fresh CSV folder and read them back typed."""
    path = scratch_path(spark, "clean-csv")
    write_clean_csv(clean_rows(spark, base), path)
    return read_clean_csv(spark, path)


def clean_staging_files_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Clean rows of every staged CSV file, keyed by file and record number.

    ``root``, a new folder by default, gets malformed records with file and row as
    ``malformed`` and rejected rows with their reason as ``quarantine``.
    """
    root = root or scratch_path(spark, "cleaned-files")
    records = materialize(csv_records(tables.staging_files(spark, base)), "records")
    malformed_records(records).write.mode("overwrite").parquet(f"{root}/malformed")
    result = clean_listings(staged_raw_rows(records))
    result = CleanResult(materialize(result.assessed, "assessed"), result.lineage)
    result.rejects.write.mode("overwrite").parquet(f"{root}/quarantine")
    return result.clean.select("file_id", "row_no", *CLEAN_FIELDS)


def staging_file_errors_job(spark: SparkSession, base: str) -> DataFrame:
    """Per staged file: records, malformed records, truncation and header check."""
    summary = file_summaries(csv_records(tables.staging_files(spark, base)))
    return summary.select("file_id", "n_records", "n_malformed", "truncated", "header_ok")
