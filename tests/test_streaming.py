"""Streams over arriving files, stopped and restarted, against the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from dwellspark.streaming.state import first_sightings

RAW_SCHEMA = (
    "src_seq bigint, crawl_id bigint, page_no int, card_pos int, scraped_at timestamp, title string, price bigint, "
    "location string, surface string, rooms string, baths string, link string"
)


def made_up_rows():
    """Listing rows made up for the test: repeats across files, late rows, bad and incomplete rows."""
    t0 = dt.datetime(2026, 5, 1, 8, 0, 0)
    rows = []
    for i in range(90):
        k = (i * 7) % 71
        rows.append(
            (
                i + 1,
                1 + i // 30,
                1,
                i % 30,
                t0 + dt.timedelta(minutes=7 * i - (600 if i % 17 == 0 else 0)),
                f"Appart {k}" if k != 5 else None,
                300000 + 25000 * k if k != 7 else None,
                f"Appartements dans Ville{k % 4}, Quartier{k % 3}" if k != 9 else "Appartements dans Ville1",
                f"{60 + k} m²" if k != 11 else "0 m²",
                f"{1 + k % 4} chambres",
                "1 sdb" if k != 13 else "pôle urbain",
                f"https://example.test/appartements/{k}.htm",
            )
        )
    return rows


def write_parts(spark, rows, folder, n_parts):
    size = -(-len(rows) // n_parts)
    for p in range(n_parts):
        part = spark.createDataFrame(rows[p * size : (p + 1) * size], RAW_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(folder)


def test_a_replayed_batch_replaces_itself(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="stream-test-"), "firsts")
    one = spark.createDataFrame([(3, "a"), (1, "a"), (2, None), (4, None)], "src_seq bigint, link string")
    two = spark.createDataFrame([(5, "a"), (7, "b"), (6, "b"), (8, None)], "src_seq bigint, link string")
    for batch_id, batch in ((0, one), (1, two), (0, one), (1, two)):
        found = first_sightings(batch, batch_id, ["link"], "src_seq", path).collect()
        assert {(r.src_seq, r.link) for r in found} == ({(1, "a"), (2, None)} if batch is one else {(6, "b")})
    assert spark.read.parquet(path).count() == 3
