"""Adverts of one flat found again under another title, price and id, on invented adverts."""

from __future__ import annotations

import random
from collections import defaultdict

from dwellspark.operators.components import link_components, spanning_links

SCHEMA = "id string, title string, price bigint, surface int, rooms int, baths int, city string, neighborhood string"


def invented_adverts(draw, n):
    """Each flat once or up to three times, as agencies repeat it: new title, a slightly lower price, rooms counted otherwise."""
    kinds, traits = ["appartement", "studio", "duplex", "appart"], ["vue mer", "calme", "rénové", "lumineux", "proche tram", "avec terrasse", "neuf", "URGENT", "1er étage", "parking"]
    rows, flats = [], {}
    for flat in range(n):
        words = [draw.choice(kinds), *draw.sample(traits, draw.randint(2, 4))]
        row = [draw.randrange(200, 900) * 1000, draw.randint(40, 70), draw.randint(1, 4), 1, "Rabat", draw.choice(["Agdal", "Hay Riad", None])]
        for again in range(draw.choice([1, 1, 2, 3])):
            name = f"{draw.randrange(10**9)}-{flat}"
            flats[name] = flat
            title = " ".join(words).title() + " !!" if again else " ".join(words)
            rows.append((name, title.split(" ", 1)[1] if again else title, int(row[0] * 0.98**again), row[1], row[2] + (again == 2), *row[3:]))
    return rows, flats


def grouped(found):
    groups = defaultdict(set)
    for row in found:
        groups[row.flat_id].add(row.id)
    assert all(flat == min(ids) for flat, ids in groups.items())
    return {frozenset(ids) for ids in groups.values()}


def test_dense_links_are_thinned_without_parting_nodes(spark):
    links = [(a, b) for a in range(60) for b in range(a)] + [(100, 100), (201, 200)]
    thin = spanning_links(spark.createDataFrame(links, "u bigint, v bigint").coalesce(1))
    assert thin.count() == 59 + 2
    assert {(r.node, r.component) for r in link_components(thin, "u", "v").collect()} == {(n, 0) for n in range(60)} | {(100, 100), (200, 200), (201, 200)}
