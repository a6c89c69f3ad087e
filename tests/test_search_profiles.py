"""Saved-search matching against a comparison of every row with every profile."""

from __future__ import annotations

import random

from dwellspark.plans.listing_reports import search_matches


def test_matches_equal_a_full_comparison(spark):
    draw = random.Random(8)
    maybe = lambda low, high: draw.choice([None, draw.randint(low, high)])
    rows = [(i, draw.choice([1, 500_000, 1_000_000, draw.randint(1, 10**7)]), float(draw.randint(20, 200)), draw.randint(1, 5), draw.randint(1, 3)) for i in range(300)]
    names = ("price", "surface", "rooms", "baths")
    limits = {"price": (1, 10**7), "surface": (20, 200), "rooms": (1, 5), "baths": (1, 3)}
    profiles = [(i, *(maybe(*limits[n]) for n in names for _ in range(2)), bool(i % 2)) for i in range(40)] + [(40, 500_000, 500_000, *[None] * 6, True)]
    bounds = ", ".join(f"{n}_{end} {'bigint' if n == 'price' else 'int'}" for n in names for end in ("min", "max"))
    clean = spark.createDataFrame(rows, "src_seq bigint, price bigint, surface double, rooms int, baths int")
    found = search_matches(clean, spark.createDataFrame(profiles, f"profile_id bigint, {bounds}, has_price boolean"))
    inside = lambda value, low, high: (low is None or value >= low) and (high is None or value <= high)
    expected = {(p[0], r[0]) for p in profiles for r in rows if all(inside(r[1 + i], p[1 + 2 * i], p[2 + 2 * i]) for i in range(4))}
    pairs = [(r.profile_id, r.src_seq) for r in found.collect()]
    assert len(pairs) == len(set(pairs)) and set(pairs) == expected
