"""Document fingerprints by Order MinHash, in column expressions only.

A text's pairs of neighbouring words are numbered by occurrence, so a repeated
pair counts as often as it stands there, and hashed. The hash decides the bin of
a fingerprint and the place in it; each bin selects its two minimal pairs, puts
them back in text order and hashes them together. A component therefore changes
when words are replaced and also when passages change places, as edit distance
does, and the share of equal components measures how alike two texts are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BIN_BITS = 6
LONGEST_RUN_BITS = 30


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _bin(element: Column) -> Column:
    return F.shiftrightunsigned(element["hash"], 64 - BIN_BITS)


def _occurrence(pairs: Column, at: Column) -> Column:
    """How many equal hashes stand before ``at`` in sorted ``pairs``; halving steps find the start of the run."""
    same = lambda back: (at >= back) & (F.get(pairs, (at - back).cast("int"))["hash"] == F.get(pairs, at)["hash"])
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(LONGEST_RUN_BITS))))
    count = F.aggregate(steps, F.lit(0), lambda run, step: F.when(same(run + step), run + step).otherwise(run))
    return F.when(same(F.lit(1)), count).otherwise(0)


def order_minhash(text: Column) -> Column:
    """The fingerprint of a text: up to 64 hashes in bin order; none for a NULL, empty or blank text."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    pairs = _let(
        words,
        lambda w: F.sort_array(
            F.transform(w, lambda word, at: F.struct(F.xxhash64(word, F.get(w, at + 1)).alias("hash"), at.alias("place")))
        ),
    )
    numbered = _let(
        pairs,
        lambda p: F.sort_array(
            F.transform(p, lambda pair, at: F.struct(F.xxhash64(pair["hash"], _occurrence(p, at)).alias("hash"), pair["place"].alias("place")))
        ),
    )
    minimal = _let(numbered, lambda n: F.filter(n, lambda e, at: (at < 2) | (_bin(F.get(n, at - 2)) != _bin(e))))

    def component(chosen: Column, one: Column, at: Column) -> Column:
        other = F.get(chosen, at + 1)
        in_order = F.when(one["place"] < other["place"], F.xxhash64(one["hash"], other["hash"])).otherwise(F.xxhash64(other["hash"], one["hash"]))
        second = (at > 0) & (_bin(F.get(chosen, at - 1)) == _bin(one))
        return F.when(~second, F.when(_bin(other) == _bin(one), in_order).otherwise(F.xxhash64(one["hash"])))

    return _let(minimal, lambda m: F.filter(F.transform(m, lambda one, at: component(m, one, at)), lambda c: c.isNotNull()))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of two texts' word pairs that both have in the same order, 0 to 1.

    A component stays equal if both of its pairs do, so the root of the share of
    equal components estimates the overlap of the two sets of pairs, from which
    the common share of one text follows. Two empty fingerprints are alike.
    """
    most = F.greatest(F.size(one), F.size(other))
    overlap = F.sqrt(F.size(F.array_intersect(one, other)) / most)
    return F.when(most == 0, 1.0).otherwise(2 * overlap / (1 + overlap))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight per component."""
    return F.array_join(F.transform(fingerprint, lambda c: F.lower(F.lpad(F.hex(c.bitwiseAND(0xFFFFFFFF)), 8, "0"))), "")
