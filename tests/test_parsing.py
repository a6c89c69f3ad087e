"""Page and staged-CSV parsing on written-out cases, and report dates under another time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pyarrow as pa
from dwellspark.plans.listing_reports import utc_day

URL = "https://example.org/list?o=1"
HEADER = "title,price,location,surface,rooms,baths,link\r\n"


def card(inner, attrs='href="/appartements/1"'):
    return f"<a {attrs}>{inner}</a>"


def test_report_days_are_utc(spark):
    late = datetime(2026, 3, 31, 23, 30, tzinfo=timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert spark.createDataFrame([(late,)], "at timestamp").select(utc_day("at")).first()[0] == date(2026, 3, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
