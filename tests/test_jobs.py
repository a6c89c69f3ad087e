"""Jobs over the smallest crawl tables: brute-force checks, round trips and held-out scores."""

from __future__ import annotations

import os
import re
from collections import Counter

import pandas as pd
import pytest

from dwellspark.plans import app_run, listing_reports, staging_jobs, warehouse_jobs
from tests.frames import assert_same_rows
from tests.test_sketches_and_graphs import union_find


@pytest.fixture(scope="module")
def raw_pd(small):
    return pd.read_parquet(os.path.join(small, "raw_listings.parquet"))


def test_heavy_links_against_exact_counts(spark, small, raw_pd):
    n = len(raw_pd)
    exact = Counter(raw_pd["link"])
    got = {r["link"]: r["est_rows"] for r in listing_reports.approx_heavy_links(spark, small).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and abs(exact[k] - v) <= 0.005 * n for k, v in got.items())


def test_repost_clusters_against_union_find(spark, small, raw_pd):
    rows = raw_pd.dropna(subset=["title", "location", "surface"])
    edges = [(link, (t, loc, s)) for link, t, loc, s in zip(rows["link"], rows["title"], rows["location"], rows["surface"])]
    want = union_find(edges)
    got = {r["link"]: (r["cluster_id"], r["cluster_size"]) for r in listing_reports.repost_clusters(spark, small).collect()}
    assert got == want


def test_scan_clean_csv_round_trip(spark, odd):
    back = staging_jobs.scan_clean_csv_job(spark, odd).toPandas()
    clean = warehouse_jobs.clean_listings_job(spark, odd).toPandas()
    clean["neighborhood"] = clean["neighborhood"].replace("", None)
    assert_same_rows(back, clean)


def test_star_refresh_is_repeatable(spark, small):
    once = warehouse_jobs.load_star_schema_job(spark, small).toPandas()
    twice = warehouse_jobs.refresh_star_rerun_job(spark, small).toPandas()
    assert_same_rows(once, twice)
    assert once["annonce_id"].is_unique


def test_end_to_end_run_counts(spark, small):
    steps = {r["step"]: r["n_rows"] for r in app_run.end_to_end_run(spark, small).collect()}
    assert steps["loaded_fact_annonce"] == steps["clean"] == steps["appended_obt_annonce"]
    assert steps["extracted"] > 0
