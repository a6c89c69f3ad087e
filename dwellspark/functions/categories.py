"""Price bands and search-bound predicates as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price band thresholds in whole dirhams: at most LOW is Low, at least HIGH is High.
LOW_PRICE = 500_000
HIGH_PRICE = 1_000_000


def price_category(price: Column, low: int = LOW_PRICE, high: int = HIGH_PRICE) -> Column:
    """``Low`` up to ``low``, ``High`` from ``high``, ``Medium`` between; NULL stays NULL."""
    return (
        F.when(price <= low, F.lit("Low"))
        .when(price >= high, F.lit("High"))
        .when(price.isNotNull(), F.lit("Medium"))
    )


def within(value: Column, low: Column, high: Column) -> Column:
    """Inclusive bound test where a NULL bound means no bound.

    A NULL value is outside any non-NULL bound and inside an unbounded range.
    """
    above = F.when(low.isNull(), F.lit(True)).otherwise(F.coalesce(value >= low, F.lit(False)))
    below = F.when(high.isNull(), F.lit(True)).otherwise(F.coalesce(value <= high, F.lit(False)))
    return above & below
