"""Training folds and time on the market against plain versions over the tables."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict

import pandas as pd
import pytest

from dwellspark.plans import market, warehouse_jobs
from tests.test_sketches_and_graphs import union_find


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_no_listing_spans_folds_and_no_price_leaks(spark, request, folder):
    base = request.getfixturevalue(folder)
    clean = warehouse_jobs.clean_listings_job(spark, base).toPandas()
    clean["base"] = clean["link"].str.split("[?#]", regex=True).str[0]
    found = union_find([(r.base, (r.title, r.city, r.neighborhood, r.surface)) for r in clean.itertuples()])
    clean["group"] = [found[b][0] for b in clean["base"]]
    clean["listing_id"] = clean.groupby("group")["src_seq"].transform("min")
    clean["fold"] = clean["listing_id"] % 5
    sums = defaultdict(lambda: [0, 0])
    for r in clean.itertuples():
        for area in ((r.city, r.neighborhood), (r.city,), ()):
            for fold in (r.fold, None):
                sums[area, fold][0] += r.price_meter
                sums[area, fold][1] += 1
    got = {r.src_seq: r for r in market.price_training_set(spark, base).collect()}
    assert len(got) == len(clean)
    for r in clean.itertuples():
        want = None
        for area in ((), (r.city,), (r.city, r.neighborhood)):
            total, own = sums[area, None], sums[area, r.fold]
            want = (total[0] - own[0]) / (total[1] - own[1]) if total[1] > own[1] else want
        row = got[r.src_seq]
        assert (row.listing_id, row.fold, row.price, row.surface, row.city) == (r.listing_id, r.fold, r.price, r.surface, r.city)
        assert (want is None) == (row.area_price_meter is None) and (want is None or math.isclose(row.area_price_meter, want, rel_tol=1e-12))


def test_staying_shares_by_hand(spark):
    rows = [("a", 1, True), ("a", 1, False), ("a", 2, True), ("a", 4, True), ("a", 4, False), ("b", 3, True), ("c", 9, False)]
    got = market.staying_shares(spark.createDataFrame(rows, "city string, days bigint, has_left boolean"), ["city"]).collect()
    found = {(r.city, r.days): (r.n_at_risk, r.n_left, round(r.share_staying, 9)) for r in got}
    assert found == {("a", 1): (5, 1, 0.8), ("a", 2): (3, 1, round(0.8 * 2 / 3, 9)), ("a", 4): (2, 1, round(0.8 / 3, 9)), ("b", 3): (1, 1, 0.0)}
