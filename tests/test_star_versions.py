"""Stars that grow by crawls or are replaced as a whole, on written-out rows and on the tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from dwellspark.plans import warehouse_jobs
from dwellspark.sources import tables
from dwellspark.sources.star_versions import GrowingStar
from tests.frames import assert_same_rows

# Rows made up for the test: crawl, src_seq, then the raw fields. A later crawl may hold lower src_seq values.
PLACE = "Appartements dans Rabat, Agdal"
ROWS = [
    (1, 50, "A", 400000, PLACE, "80 m²", "2 chambres", "1 sdb", "l1"),
    (1, 51, "A", 400000, PLACE, "80 m²", "2 chambres", "1 sdb", "l1"),  # copy in the same load
    (1, 52, "B", 900000, "Appartements dans Rabat,", "90 m²", "2 chambres", "1 sdb", "l2"),
    (1, 53, "C", 900000, PLACE, "no size", "2 chambres", "1 sdb", "l3"),  # rejected
    (2, 10, "B", 2000000, "Appartements dans Fes, Centre", "100 m²", "4 chambres", "2 sdb", "l2"),
    (2, 11, "A", 400000, PLACE, "80 m²", "2 chambres", "1 sdb", "l1"),  # copy of crawl 1
    (3, 12, "D", 300000, PLACE, "50 m²", "1 chambre", "1 sdb", "l4"),
    (3, 13, "A", 390000, PLACE, "80 m²", "2 chambres", "1 sdb", "l1"),  # cheaper, so a new row of a known property
]
# annonce_id, src_seq, location, category and property keys, price, surface, rooms, baths, price per m².
FACT = [
    (1, 50, 1, 1, 1, 400000, 80, 2, 1, 5000),
    (2, 52, 2, 2, 2, 900000, 90, 2, 1, 10000),
    (3, 10, 3, 3, 2, 2000000, 100, 4, 2, 20000),
    (4, 12, 1, 1, 3, 300000, 50, 1, 1, 6000),
    (5, 13, 1, 1, 1, 390000, 80, 2, 1, 4875),
]
RAW = "crawl_id bigint, src_seq bigint, title string, price bigint, location string, surface string, rooms string, baths string, link string"


def files(folder):
    return {(str(p), p.stat().st_mtime_ns) for p in Path(folder).rglob("*")}


@pytest.mark.parametrize("loads", [[{1, 2, 3}], [{1}, {2}, {3}]])
def test_loads_add_up_to_the_same_star(spark, tmp_path, loads):
    raw = spark.createDataFrame(ROWS, RAW)
    star = GrowingStar(spark, str(tmp_path))
    added = [star.load(raw.where(raw.crawl_id.isin(*crawls))) for crawls in loads]
    assert sum(added) == 5 and sorted(map(tuple, star.read("fact_annonce").collect())) == FACT
    assert sorted(map(tuple, star.read("dim_location").collect())) == [(1, "Rabat", "Agdal"), (2, "Rabat", None), (3, "Fes", "Centre")]
    assert sorted(map(tuple, star.read("dim_price_category").collect())) == [(1, "Low"), (2, "Medium"), (3, "High")]
    assert sorted(map(tuple, star.read("dim_property").collect())) == [(1, "A", "l1"), (2, "B", "l2"), (3, "D", "l4")]
    before = files(tmp_path)
    assert star.load(raw) == 0 and files(tmp_path) == before


def test_a_load_that_stops_leaves_no_trace(spark, tmp_path, monkeypatch):
    raw = spark.createDataFrame(ROWS, RAW)
    star = GrowingStar(spark, str(tmp_path))
    star.load(raw.where("crawl_id = 1"))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr("dwellspark.sources.star_versions.assert_keys", stop)
        with pytest.raises(KeyboardInterrupt):
            star.load(raw)
    assert star.read("fact_annonce").count() == 2
    star.load(raw)
    assert sorted(map(tuple, star.read("fact_annonce").collect())) == FACT


def test_incremental_load_equals_a_full_refresh(spark, odd):
    grown = warehouse_jobs.incremental_star_load_job(spark, odd).drop("src_seq").toPandas()
    assert_same_rows(grown, warehouse_jobs.load_star_schema_job(spark, odd).toPandas())
