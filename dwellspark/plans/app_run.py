"""One application run, from saved result pages to the warehouse.

The stages run one after another, each reading what the previous one wrote,
as the scheduled application does: extract cards to the raw staging CSV,
clean it into the clean CSV, refresh the star schema and append the one big
table from that CSV, then check the keys of everything loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellspark.config import scratch_path
from dwellspark.operators.checks import assert_keys, assert_references
from dwellspark.operators.clean import clean_listings
from dwellspark.operators.star import build_star
from dwellspark.plans.page_jobs import stage_cards
from dwellspark.plans.warehouse_jobs import write_cleaned
from dwellspark.sources import tables
from dwellspark.sources.csv_io import read_clean_csv, read_raw_csv
from dwellspark.sources.warehouse import ParquetWarehouse, append_obt, refresh_star


def run_application(spark: SparkSession, pages: DataFrame, root: str) -> list[tuple[str, int]]:
    """Run every stage over ``pages`` with all output under ``root``; return (step, rows) in order.

    Raises when a loaded table has a NULL or repeated key or a fact row
    points to no dimension row.
    """
    staged, _, errors = stage_cards(pages, f"{root}/raw_csv")
    steps = [("extracted", staged), ("card_errors", errors.count())]
    write_cleaned(clean_listings(read_raw_csv(spark, f"{root}/raw_csv"), on_invalid="quarantine"), root)
    clean = read_clean_csv(spark, f"{root}/clean_csv")
    steps += [("rejected", spark.read.parquet(f"{root}/quarantine").count()), ("clean", clean.count())]
    target = ParquetWarehouse(spark, f"{root}/warehouse")
    for name, n in refresh_star(target, build_star(clean)).items():
        steps.append((f"loaded_{name}", n))
    steps.append(("appended_obt_annonce", append_obt(target, clean)))
    fact = target.read("fact_annonce")
    assert_keys(fact, "annonce_id", "fact_annonce")
    assert_keys(target.read("obt_annonce"), "annonce_id", "obt_annonce")
    for dim, key in (("dim_location", "location_id"), ("dim_price_category", "price_category_id"), ("dim_property", "property_id")):
        assert_keys(target.read(dim), key, dim)
        assert_references(fact, key, target.read(dim), key, "fact_annonce")
    return steps


def end_to_end_run(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole application over the saved pages of ``base``; one row per step with its row count."""
    steps = run_application(spark, tables.listing_pages(spark, base), scratch_path(spark, "app-run"))
    ordered = [(i, name, int(n)) for i, (name, n) in enumerate(steps, start=1)]
    return spark.createDataFrame(ordered, "step_no int, step string, n_rows bigint").withColumn(
        "n_rows", F.col("n_rows").cast("bigint")
    )
