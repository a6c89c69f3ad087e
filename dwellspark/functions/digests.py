"""Digests that stand for whole rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(*fields: Column) -> Column:
    """SHA-256 in hex of a row's fields, each written as its length in bytes, ``:`` and its text, or as ``-`` if NULL.

    Rows differ in their digests whenever they differ in any field, NULL and empty text included.
    """
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def member_digest(*fields: Column) -> Column:
    """The first 16 bytes of ``row_digest``, a short stand-in for long texts in joins: among a billion members two alike are not to be expected."""
    return F.substring(F.unhex(row_digest(*fields)), 1, 16)
