"""Cleaning rules on hand-made raw rows, including odd text."""

from __future__ import annotations

import datetime as dt

import pytest

from dwellspark.operators.clean import InvalidRowsError, clean_listings

RAW_SCHEMA = (
    "src_seq bigint, crawl_id bigint, scraped_at timestamp, title string, price bigint, location string, "
    "surface string, rooms string, baths string, link string"
)
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def raw(spark, rows):
    return spark.createDataFrame([(i, 1, T0, *r) for i, r in rows], RAW_SCHEMA)


# Listing rows made up for the test.
ROWS = [
    (1, ("Appart A", 750000, "Appartements dans Outaf, Centre", "75 m²", "2 chambres", "1 sdb", "l1")),
    (2, ("Appart A", 750000, "Appartements dans Outaf, Centre", "75 m²", "2 chambres", "1 sdb", "l1")),
    (3, ("Appart B", 500000, "Appartements dans  OUTAF ,", "85m²", "3 chambres", "2 sdbs", "l2")),
    (4, ("Appart C", 1000000, "Appartements dans Bab, Nord, Est", "1 085 m²", "1 chambre", "1 sdb", "l3")),
    (5, ("Appart D", 400000, "Appartements dans Bab, Nord", "85.5 m²", "1 chambre", "1 sdb", "l4")),
    (6, ("Appart E", 400000, "Appartements dans Bab, Nord", "60 m²", "7+ chambres", "1 sdb", "l5")),
    (7, ("Appart F", 400000, "Appartements dans Bab, Nord", "60 m²", "2 chambres", "pôle urbain", "l6")),
    (8, ("Appart G", None, "Appartements dans Bab, Nord", "60 m²", "2 chambres", "1 sdb", "l7")),
    (9, ("Appart H", 300000, "Appartements dans Bab, Nord", "0 m²", "2 chambres", "1 sdb", "l8")),
    (10, ("Appart I", 300000, "Appartements dans Bab", "70 m²", "2 chambres", "1 sdb", "l9")),
    (11, (None, 300000, "Appartements dans Bab, Sud", "70 m²", "2 chambres", "1 sdb", "l10")),
    (12, ("Appart K", 1234567, "Appartements dans Bab, Sud", "\t95 m² ", "2 chambres", "1 sdb", "l11")),
]


def test_clean_rows_and_reasons(spark):
    result = clean_listings(raw(spark, ROWS))
    clean = {r["src_seq"]: r.asDict() for r in result.clean.collect()}
    assert sorted(clean) == [1, 3, 12]
    assert clean[1]["city"] == "Outaf" and clean[1]["neighborhood"] == "Centre"
    assert clean[1]["price_meter"] == 10000 and clean[1]["price_category"] == "Medium"
    assert clean[3]["city"] == "OUTAF" and clean[3]["neighborhood"] == ""
    assert clean[3]["surface"] == 85 and clean[3]["price_category"] == "Low" and clean[3]["baths"] == 2
    assert clean[12]["surface"] == 95 and clean[12]["price_meter"] == 12995 and clean[12]["price_category"] == "High"
    reasons = {r["src_seq"]: r["reject_reason"] for r in result.rejects.collect()}
    assert reasons == {4: "bad_surface", 5: "bad_surface", 6: "bad_rooms", 7: "bad_baths", 8: "missing_price", 9: "zero_surface"}
    incomplete = sorted(r["src_seq"] for r in result.incomplete.collect())
    assert incomplete == [10, 11]


def test_fail_mode_raises(spark):
    with pytest.raises(InvalidRowsError):
        clean_listings(raw(spark, ROWS), on_invalid="fail")


def test_fail_mode_passes_clean_input(spark):
    result = clean_listings(raw(spark, ROWS[:3]), on_invalid="fail")
    assert result.clean.count() == 2
