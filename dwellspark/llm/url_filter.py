"""Captured pages checked against the block lists of their day.

List changes are dated: a domain enters a list, leaves it, comes back. They
become validity intervals, and every capture is judged by the entries that were
active when it was fetched, not by today's lists. A domain covers its subdomains;
the most specific active entry decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_SECONDS = 30 * 86_400


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user, port and final dot; NULL where there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^:/?#]*)", 1))
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def domain_chain(host: Column) -> Column:
    """A host and the domains above it, most specific first: ``a.b.org``, ``b.org``, ``org``."""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, at: F.array_join(F.slice(labels, at + 1, F.size(labels)), "."))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated list changes into ``(domain, list_name, valid_from, valid_to)``, the end excluded.

    ``changes`` holds ``domain``, ``list_name``, ``changed_at`` and ``listed``
    (true: entered, false: left). Of several changes at one moment a removal wins.
    An entry that never left has no ``valid_to``. Rows without a domain or a date
    are ignored, and so are repeated changes.
    """
    dated = changes.where("domain IS NOT NULL AND changed_at IS NOT NULL").groupBy(
        F.lower("domain").alias("domain"), "list_name", "changed_at"
    ).agg(F.min(F.coalesce("listed", F.lit(False))).alias("listed"))
    entry = Window.partitionBy("domain", "list_name").orderBy("changed_at")
    return (
        dated.withColumn("valid_to", F.lead("changed_at").over(entry))
        .where("listed")
        .select("domain", "list_name", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def filter_captures(
    captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at"
) -> DataFrame:
    """Judge every capture by the list entries active at its fetch time.

    Returns one row per row of ``captures``: ``capture_id``, ``host``, ``blocked``,
    and of the deciding entry ``domain``, ``list_name`` and ``valid_from``. Of
    entries for the same domain the first list by name decides. A capture without
    a usable URL or fetch time is not blocked; repeated rows are judged alike;
    empty lists block nothing. Other columns are not read.

    Entries meet captures by domain and 30-day period, so a domain with many
    captures or many changes is spread over its periods. Captures of one host in
    one second are looked up once.
    """
    rows = captures.select(F.col(id_col).alias("capture_id"), url_host(F.col(url_col)).alias("host"), F.col(time_col).cast("timestamp").alias("at"))
    period = lambda time: F.floor(F.unix_seconds(time) / PERIOD_SECONDS)
    asked = rows.where("host IS NOT NULL AND at IS NOT NULL").select("host", "at").distinct()
    chains = asked.select("host", "at", period(F.col("at")).alias("period"), F.posexplode(domain_chain(F.col("host"))).alias("above", "domain"))
    # No entry is needed beyond the last capture.
    last = F.lit(asked.agg(F.max("at")).first()[0]).cast("timestamp")
    intervals = validity_intervals(changes).where(F.col("valid_from") <= last)
    ends = F.least(F.coalesce("valid_to", last), last)
    active = intervals.withColumn("period", F.explode(F.sequence(period(F.col("valid_from")), period(ends))))
    inside = (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    hits = chains.join(active, ["domain", "period"]).where(inside)
    deciding = hits.groupBy("host", "at").agg(F.min(F.struct("above", "list_name", "valid_from", "domain")).alias("entry"))
    return rows.join(deciding, ["host", "at"], "left").select(
        "capture_id", "host", F.col("entry").isNotNull().alias("blocked"), "entry.domain", "entry.list_name", "entry.valid_from"
    )
