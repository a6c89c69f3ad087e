"""Merged location spellings against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

from dwellspark.operators.spellings import merge_spellings


def one_edit(a, b):
    """Whether one character other than a digit was added, removed or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    same_end = a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]
    return same_end and not any(c.isdigit() for c in (b[i], a[i] if len(a) == len(b) else ""))


def merged(locations):
    fold = lambda text: " ".join((text or "").casefold().split())
    forms, members = defaultdict(int), defaultdict(list)
    for city, hood, n in locations:
        form = (fold(city), fold(hood))
        forms[form] += n
        members[form].append((-n, city, hood))
    target = {}
    for form, n in forms.items():
        near = [(-m, other) for other, m in forms.items() if n * 10 <= m and any(form[i] == other[i] and one_edit(form[1 - i], other[1 - i]) for i in (0, 1))]
        if near:
            target[form] = min(near)[1]
    found = []
    for city, hood, n in locations:
        form = (fold(city), fold(hood))
        while form in target:
            form = target[form]
        found.append((city, hood, n, *min(members[form])[1:]))
    return found


def test_spellings_go_to_the_place_of_a_full_comparison(spark):
    draw = random.Random(6)
    places = [(c, h) for c in ("Rabat", "Straße", "Rabat 1") for h in ("Agdal", "Hay Riad", "Lot 12", "Lot 13", "", "A")]
    found = {}
    for city, hood in places:
        found[city, hood] = draw.choice([1000, 1000, 300])
        for _ in range(25):  # invented misspellings, some of them of one another
            text = [city, hood]
            for _ in range(draw.choice([0, 1, 1, 2])):
                half = draw.randrange(2)
                at = draw.randrange(len(text[half]) + 1)
                text[half] = text[half][:at] + draw.choice(["", "x", "é", "7", " "]) + text[half][at + draw.randrange(2) :]
            if draw.random() < 0.3:
                text = [text[0].upper(), f"  {text[1]} "]
            found.setdefault(tuple(text), draw.choice([1, 1, 3, 10, 30, 100]))
    rows = [(city, hood, n) for (city, hood), n in found.items()]
    got = merge_spellings(spark.createDataFrame(rows, "city string, neighborhood string, n_rows bigint"))
    want = merged(rows)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert sum((c, h) != (pc, ph) for c, h, _, pc, ph in want) > 100
    assert merge_spellings(spark.createDataFrame([], "city string, neighborhood string, n_rows bigint")).collect() == []
