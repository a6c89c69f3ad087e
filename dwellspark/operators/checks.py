"""Key constraints checked as Spark jobs: unique, non-NULL keys and orphan references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class IntegrityError(ValueError):
    """Raised when a table about to be written breaks a key constraint."""


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or occur more than once, with ``n_rows``.

    NULL keys form one group. The count is map-side combined.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col(key).isNull() | (F.col("n_rows") > 1)).select(
        F.col(key).alias("key_value"), "n_rows"
    )


def orphans(child: DataFrame, ref_col: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL ``ref_col`` values of ``child`` absent from ``parent``, with ``n_rows``.

    The child side is reduced to one row per distinct reference before the
    anti join, so the join handles at most that many rows.
    """
    refs = (
        child.where(F.col(ref_col).isNotNull())
        .groupBy(ref_col)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    keys = parent.select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    missing = refs.join(keys, refs[ref_col] == keys["_parent_key"], "left_anti")
    return missing.select(F.col(ref_col).alias("ref_value"), "n_rows")


def primary_key_report(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``key_violations`` of several tables as ``(table_name, key_value, n_rows)``."""
    parts = [
        key_violations(df.select(F.col(key).cast("bigint").alias(key)), key).select(
            F.lit(name).alias("table_name"), "key_value", "n_rows"
        )
        for name, (df, key) in tables.items()
    ]
    return _union(parts)


def foreign_key_report(links: dict[str, tuple[DataFrame, str, DataFrame, str]]) -> DataFrame:
    """``orphans`` of several references as ``(child_table, ref_value, n_rows)``."""
    parts = [
        orphans(child, ref, parent, pkey).select(F.lit(name).alias("child_table"), "ref_value", "n_rows")
        for name, (child, ref, parent, pkey) in links.items()
    ]
    return _union(parts)


def assert_keys(df: DataFrame, key: str, name: str) -> None:
    """Raise :class:`IntegrityError` if ``key`` is NULL or repeated in ``df``."""
    bad = key_violations(df, key).limit(1).collect()
    if bad:
        raise IntegrityError(f"{name}.{key}: value {bad[0]['key_value']} appears {bad[0]['n_rows']} times")


def assert_references(child: DataFrame, ref_col: str, parent: DataFrame, parent_key: str, name: str) -> None:
    """Raise :class:`IntegrityError` if a non-NULL ``ref_col`` has no parent row."""
    bad = orphans(child, ref_col, parent, parent_key).limit(1).collect()
    if bad:
        raise IntegrityError(f"{name}.{ref_col}: {bad[0]['ref_value']} has no parent row")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
