"""Dated versions of listings against a plain walk through each link's sightings."""

from __future__ import annotations

import datetime as dt
import os
import random

import pandas as pd
import pytest

from dwellspark.operators.history import dated_versions

T0 = dt.datetime(2026, 3, 1)
VALUES = ["title", "price"]


def walked(rows, n_values):
    """``rows``: (link, time, seq, *values). Versions by walking each link in order."""
    found = []
    for link in sorted({r[0] for r in rows}):
        versions = []
        for row in sorted((r for r in rows if r[0] == link), key=lambda r: (r[1], r[2])):
            values = row[3 : 3 + n_values]
            if not versions or versions[-1][0] != values:
                versions.append([values, row[1], 0])
            versions[-1][2] += 1
        ends = [v[1] for v in versions[1:]] + [None]
        found += [(link, i, *values, start, end, n) for i, ((values, start, n), end) in enumerate(zip(versions, ends), 1)]
    return found


def test_versions_of_a_link_on_every_page_and_of_rare_ones(spark):
    draw = random.Random(8)
    rows = []
    for seq in range(4000):
        link = "hot" if seq % 3 else f"link {draw.randrange(200)}"
        # Long runs, returns to earlier values, NULLs, ties in time and late rows.
        values = (draw.choice(["a", None]) if seq % 700 < 40 else "steady", draw.choice([1, None]) if seq % 900 < 30 else 5)
        rows.append((link, T0 + dt.timedelta(minutes=seq // 4 - (600 if seq % 61 == 0 else 0)), seq, *values))
    shuffled = draw.sample(rows, len(rows))
    table = spark.createDataFrame(shuffled, "link string, scraped_at timestamp, src_seq bigint, title string, price bigint").repartition(5)
    got = sorted(tuple(r) for r in dated_versions(table, "link", VALUES, "scraped_at", "src_seq").collect())
    assert got == sorted(walked(rows, 2))
    assert dated_versions(table.limit(0), "link", VALUES, "scraped_at", "src_seq").collect() == []
