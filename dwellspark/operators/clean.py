"""Deduplication, validation and cleaning of raw listing rows.

The order of steps is part of the semantics: exact copies are dropped on the
raw text first, so ``75 m²`` and ``75m²`` stay two rows; numbers are then
parsed and validated; rows with any NULL are dropped last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellspark.functions.categories import HIGH_PRICE, LOW_PRICE, price_category
from dwellspark.functions.text import (
    LOCATION_PREFIX,
    parse_baths,
    parse_city,
    parse_neighborhood,
    parse_rooms,
    parse_surface,
    price_per_meter,
)
from dwellspark.schemas import CLEAN_FIELDS, RAW_FIELDS, REJECT_REASONS

# Column types a hash aggregate can keep in its buffer.
_FIXED_WIDTH = (T.DecimalType, T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.BooleanType, T.TimestampType, T.DateType)


class InvalidRowsError(ValueError):
    """Raised in ``fail`` mode when any deduplicated row fails validation."""


def dedup(raw: DataFrame, order_col: str = "src_seq", keys: list[str] | None = None) -> DataFrame:
    """Keep the first row (lowest ``order_col``) of each group equal on ``keys``.

    NULLs compare equal. The aggregate is map-side combined, so a key held by
    a large share of the rows is reduced in every task before the shuffle.
    When the order column and the carried columns are fixed-width, each is
    taken with ``min_by`` so the aggregate stays hash-based; otherwise the
    first row is taken as the minimum of a struct, which needs a sort-based
    aggregate. Adds ``n_copies``, the group's size.
    """
    keys = list(keys or RAW_FIELDS)
    carried = [c for c in raw.columns if c not in keys and c != order_col]
    count = F.count(F.lit(1)).alias("n_copies")
    if all(isinstance(raw.schema[c].dataType, _FIXED_WIDTH) for c in [order_col, *carried]):
        firsts = [F.min(order_col).alias(order_col), *[F.min_by(c, order_col).alias(c) for c in carried]]
        grouped = raw.groupBy(*keys).agg(*firsts, count)
        return grouped.select(order_col, *carried, *keys, "n_copies")
    first = F.min(F.struct(*[F.col(c) for c in [order_col, *carried]])).alias("_first")
    grouped = raw.groupBy(*keys).agg(first, count)
    return grouped.select(*[F.col(f"_first.{c}").alias(c) for c in [order_col, *carried]], *keys, "n_copies")


def copy_flags(raw: DataFrame, order_col: str = "src_seq") -> DataFrame:
    """Every raw row with ``is_copy``: an equal row with a lower ``order_col`` exists.

    Built from the deduplicated keys joined back on the first ``order_col``,
    so no group is gathered into one task.
    """
    firsts = dedup(raw.select(order_col, *RAW_FIELDS), order_col).select(
        F.col(order_col).alias("_first_seq")
    )
    joined = raw.join(firsts, raw[order_col] == firsts["_first_seq"], "left")
    return joined.withColumn("is_copy", F.col("_first_seq").isNull()).drop("_first_seq")


def reject_reason(surface: Column, rooms: Column, baths: Column, price: Column) -> Column:
    """First failing check among the validation reasons, or NULL when valid."""
    return (
        F.when(surface.isNull(), F.lit(REJECT_REASONS[0]))
        .when(rooms.isNull(), F.lit(REJECT_REASONS[1]))
        .when(baths.isNull(), F.lit(REJECT_REASONS[2]))
        .when(price.isNull(), F.lit(REJECT_REASONS[3]))
        .when(surface == 0, F.lit(REJECT_REASONS[4]))
    )


def assess(
    deduped: DataFrame,
    prefix: str = LOCATION_PREFIX,
    low: int = LOW_PRICE,
    high: int = HIGH_PRICE,
) -> DataFrame:
    """Parse and validate deduplicated rows and give each an ``outcome``.

    The outcome is a reject reason, ``incomplete`` (valid but holding a NULL)
    or ``clean``. Raw text stays under ``raw_surface``, ``raw_rooms`` and
    ``raw_baths``; parsed values take the field names.
    """
    surface = parse_surface(F.col("surface"))
    rooms = parse_rooms(F.col("rooms"))
    baths = parse_baths(F.col("baths"))
    parsed = deduped.select(
        *[c for c in deduped.columns if c not in ("surface", "rooms", "baths")],
        F.col("surface").alias("raw_surface"),
        F.col("rooms").alias("raw_rooms"),
        F.col("baths").alias("raw_baths"),
        surface.alias("surface"),
        rooms.alias("rooms"),
        baths.alias("baths"),
        parse_city(F.col("location"), prefix).alias("city"),
        parse_neighborhood(F.col("location"), prefix).alias("neighborhood"),
    )
    parsed = parsed.withColumns(
        {
            "price_meter": price_per_meter(F.col("price"), F.col("surface")),
            "price_category": price_category(F.col("price"), low, high),
            "reject_reason": reject_reason(F.col("surface"), F.col("rooms"), F.col("baths"), F.col("price")),
        }
    )
    # The filters of CleanResult use these flat conjunctions rather than the
    # outcome: a filter is pushed below the projection with the parse
    # expressions inlined, and a nested CASE over all of them is far slower.
    valid = (
        F.col("surface").isNotNull()
        & F.col("rooms").isNotNull()
        & F.col("baths").isNotNull()
        & F.col("price").isNotNull()
        & (F.col("surface") != 0)
    )
    complete = F.lit(True)
    for c in CLEAN_FIELDS:
        complete = complete & F.col(c).isNotNull()
    outcome = (
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(complete, F.lit("clean"))
        .otherwise(F.lit("incomplete"))
    )
    return parsed.withColumns({"is_valid": valid, "is_clean": valid & complete, "outcome": outcome})


@dataclass
class CleanResult:
    """Clean rows (with lineage columns), rejected rows and incomplete rows.

    ``lineage`` names the columns carried from each kept raw row, such as the
    crawl, page and scrape time.
    """

    assessed: DataFrame
    lineage: tuple[str, ...] = ()

    @property
    def clean(self) -> DataFrame:
        cols = ["src_seq", *CLEAN_FIELDS]
        return self.assessed.where(F.col("is_clean")).select(*cols, *self.lineage)

    @property
    def rejects(self) -> DataFrame:
        """Rejected rows with their reason and raw field text."""
        extra = list(self.lineage)
        return self.assessed.where(~F.col("is_valid")).select(
            "src_seq",
            *extra,
            "reject_reason",
            "title",
            "price",
            "location",
            F.col("raw_surface").alias("surface"),
            F.col("raw_rooms").alias("rooms"),
            F.col("raw_baths").alias("baths"),
            "link",
        )

    @property
    def incomplete(self) -> DataFrame:
        return self.assessed.where(F.col("is_valid") & ~F.col("is_clean"))


def clean_listings(
    raw: DataFrame,
    on_invalid: str = "quarantine",
    prefix: str = LOCATION_PREFIX,
    low: int = LOW_PRICE,
    high: int = HIGH_PRICE,
) -> CleanResult:
    """Deduplicate, parse, validate and complete raw listing rows.

    ``on_invalid="quarantine"`` returns rejected rows beside the clean ones;
    ``"fail"`` runs one action over the rejects and raises when there is any.
    """
    if on_invalid not in ("quarantine", "fail"):
        raise ValueError("on_invalid must be 'quarantine' or 'fail'")
    lineage = tuple(c for c in raw.columns if c not in (*RAW_FIELDS, "src_seq", "n_copies"))
    result = CleanResult(assess(dedup(raw), prefix, low, high), lineage)
    if on_invalid == "fail":
        first = result.rejects.select("src_seq", "reject_reason").limit(1).collect()
        if first:
            row = first[0]
            raise InvalidRowsError(f"row {row['src_seq']} rejected: {row['reject_reason']}")
    return result


def clean_columns(clean: DataFrame) -> DataFrame:
    """Project the ``src_seq`` plus eleven clean columns in their fixed order."""
    return clean.select("src_seq", *CLEAN_FIELDS)


def latest_per_link(clean: DataFrame, order_col: str = "src_seq") -> DataFrame:
    """Per link, only the clean row with the highest ``order_col``.

    A max over a struct is map-side combined, so a link sighted very often is
    reduced before the shuffle.
    """
    others = [c for c in clean.columns if c not in ("link", order_col)]
    last = F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_last")
    grouped = clean.groupBy("link").agg(last)
    return grouped.select(F.col(f"_last.{order_col}").alias(order_col), "link", *[F.col(f"_last.{c}").alias(c) for c in others])


def empty_as_null(df: DataFrame, column: str = "neighborhood") -> DataFrame:
    """Treat an empty ``column`` as NULL, as the warehouse and CSV reload do."""
    return df.withColumn(column, F.nullif(F.col(column), F.lit("")))
