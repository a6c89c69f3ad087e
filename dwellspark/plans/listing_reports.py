"""Market and data-quality reports over raw and clean listing rows.

Every report is one Spark job over the crawl tables: aggregates are
pre-reduced map-side (per link, per value, per page) before any shuffle that
could meet a hot key, and per-group rankings use group limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellspark.config import checkpoint_root, shuffle_partitions
from dwellspark.functions.categories import within
from dwellspark.functions.folding import fold_text
from dwellspark.functions.text import base_link, parse_city
from dwellspark.operators.clean import copy_flags, empty_as_null, latest_per_link
from dwellspark.operators.components import component_sizes, connected_components
from dwellspark.operators.keys import range_buckets
from dwellspark.operators.ranking import top_k, value_stats
from dwellspark.operators.sketches import heavy_hitters
from dwellspark.plans.warehouse_jobs import clean_result, clean_rows
from dwellspark.schemas import RAW_FIELDS, REJECT_REASONS
from dwellspark.sources import tables


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def price_meter_by_neighborhood(spark: SparkSession, base: str) -> DataFrame:
    """Price per m² summary per (city, neighborhood) over each link's latest clean row."""
    current = empty_as_null(latest_per_link(clean_rows(spark, base)))
    stats = value_stats(current, ["city", "neighborhood"], "price_meter", {"median_price_meter": 50})
    return stats.select(
        "city",
        "neighborhood",
        F.col("n").alias("n_links"),
        F.col("min").alias("min_price_meter"),
        F.col("max").alias("max_price_meter"),
        (F.col("sum") / F.col("n")).alias("avg_price_meter"),
        "median_price_meter",
    )


def price_meter_percentiles_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Exact 10th, 50th and 90th percentile (value at rank ceil(p*n/100)) per city."""
    stats = value_stats(clean_rows(spark, base), ["city"], "price_meter", {"p10": 10, "p50": 50, "p90": 90})
    return stats.select("city", F.col("n").alias("n_rows"), "p10", "p50", "p90")


def top_neighborhoods_by_listings(spark: SparkSession, base: str) -> DataFrame:
    """The ten neighborhoods with most distinct links per city."""
    clean = empty_as_null(clean_rows(spark, base)).where(F.col("neighborhood").isNotNull())
    pairs = clean.select("city", "neighborhood", "link").distinct()
    counts = pairs.groupBy("city", "neighborhood").agg(F.count(F.lit(1)).alias("n_links"))
    ranked = top_k(counts, ["city"], [F.col("n_links").desc(), F.col("neighborhood").asc()], 10)
    return ranked.select("city", F.col("rank").cast("int"), "neighborhood", "n_links")


def listing_first_last_seen(spark: SparkSession, base: str) -> DataFrame:
    """Per link: first and last scrape time, sightings, crawls, first and last crawl."""
    raw = tables.raw_listings(spark, base)
    per_crawl = raw.groupBy("link", "crawl_id").agg(
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n"),
        F.min("src_seq").alias("lo"),
        F.max("src_seq").alias("hi"),
    )
    return per_crawl.groupBy("link").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n").alias("n_sightings"),
        F.count(F.lit(1)).alias("n_crawls"),
        F.min_by("crawl_id", "lo").alias("first_crawl"),
        F.max_by("crawl_id", "hi").alias("last_crawl"),
    )


def price_drops(spark: SparkSession, base: str) -> DataFrame:
    """Links whose last asking price (in source order) is below their first."""
    priced = tables.raw_listings(spark, base).where(F.col("price").isNotNull())
    per_price = priced.groupBy("link", "price").agg(F.min("src_seq").alias("lo"), F.max("src_seq").alias("hi"))
    per_link = per_price.groupBy("link").agg(
        F.min_by("price", "lo").alias("first_price"),
        F.max_by("price", "hi").alias("last_price"),
        F.count(F.lit(1)).alias("n_prices"),
    )
    dropped = per_link.where(F.col("last_price") < F.col("first_price"))
    drop = F.col("first_price") - F.col("last_price")
    return dropped.select(
        "link",
        "first_price",
        "last_price",
        drop.alias("price_drop"),
        (F.lit(100.0) * drop / F.col("first_price")).alias("drop_pct"),
        "n_prices",
    )


def price_history_by_link(spark: SparkSession, base: str) -> DataFrame:
    """Per link, each row whose price differs from the link's previous priced row.

    A link's rows are cut into ranges of the source order. Each range is
    compared on its own and takes over the last price and the number of changes
    of the ranges before it, so a link on every page is spread over many tasks.
    """
    priced = tables.raw_listings(spark, base).where(F.col("price").isNotNull())
    rows = range_buckets(priced.select("link", "price", "src_seq", "scraped_at"), "src_seq", shuffle_partitions(spark))
    in_range = Window.partitionBy("link", "_bucket").orderBy("src_seq")
    rows = rows.withColumn("_prev", F.lag("price").over(in_range))
    ranges = rows.groupBy("link", "_bucket").agg(
        F.min_by("price", "src_seq").alias("_first"),
        F.max_by("price", "src_seq").alias("_last"),
        F.count_if(F.col("_prev") != F.col("price")).alias("_inner"),
    )
    by_range = Window.partitionBy("link").orderBy("_bucket")
    goes_on = F.coalesce(F.lag("_last").over(by_range) == F.col("_first"), F.lit(False))
    ranges = ranges.withColumn("_goes_on", goes_on)
    changes = F.col("_inner") + F.when(F.col("_goes_on"), 0).otherwise(1)
    before = F.coalesce(F.sum(changes).over(by_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("link", "_bucket", "_goes_on", before.alias("_before"))
    changed = F.when(F.col("_prev").isNull(), ~F.col("_goes_on")).otherwise(F.col("_prev") != F.col("price"))
    kept = rows.join(ranges, ["link", "_bucket"]).where(changed)
    change_no = (F.col("_before") + F.row_number().over(in_range)).cast("int")
    return kept.select("link", change_no.alias("change_no"), "price", "src_seq", "scraped_at")


def first_crawl_per_link(raw: DataFrame) -> DataFrame:
    """``(link, first_crawl)``: the crawl holding each link's lowest ``src_seq``."""
    return raw.groupBy("link").agg(F.min_by("crawl_id", "src_seq").alias("first_crawl"))


def new_links_per_crawl(spark: SparkSession, base: str) -> DataFrame:
    """Per staged crawl: distinct links, links new in it and links seen before."""
    raw = tables.raw_listings(spark, base)
    firsts = first_crawl_per_link(raw)
    pairs = raw.select("crawl_id", "link").distinct()
    flagged = pairs.join(firsts, "link").withColumn("is_new", F.col("crawl_id") == F.col("first_crawl"))
    counts = flagged.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n_links"), F.sum(F.col("is_new").cast("bigint")).alias("n_new")
    )
    staged = tables.crawl_runs(spark, base).where(F.col("mode") == "staged").select("crawl_id")
    out = staged.join(counts, "crawl_id", "left")
    n_links = F.coalesce(F.col("n_links"), F.lit(0)).cast("bigint")
    n_new = F.coalesce(F.col("n_new"), F.lit(0)).cast("bigint")
    return out.select("crawl_id", n_links.alias("n_links"), n_new.alias("n_new"), (n_links - n_new).alias("n_seen_before"))


def vanished_links(spark: SparkSession, base: str) -> DataFrame:
    """Per profile, links seen in its crawls but absent from its latest staged crawl with rows."""
    raw = tables.raw_listings(spark, base)
    runs = tables.crawl_runs(spark, base)
    crawls_with_rows = raw.select("crawl_id").distinct()
    staged = runs.where(F.col("mode") == "staged").join(crawls_with_rows, "crawl_id")
    latest = staged.groupBy("profile_id").agg(
        F.max(F.struct("started_at", "crawl_id")).getField("crawl_id").alias("latest_crawl")
    )
    pairs = raw.select("crawl_id", "link").distinct().join(runs.select("crawl_id", "profile_id"), "crawl_id")
    per_link = pairs.join(latest, "profile_id").groupBy("profile_id", "link").agg(
        F.max("crawl_id").alias("last_crawl"),
        F.max((F.col("crawl_id") == F.col("latest_crawl")).cast("int")).alias("_in_latest"),
    )
    return per_link.where(F.col("_in_latest") == 0).select("profile_id", "link", "last_crawl")


def sponsored_links(spark: SparkSession, base: str) -> DataFrame:
    """Links on at least half of a crawl's pages, with their share of the crawl's rows."""
    raw = tables.raw_listings(spark, base)
    per_page = raw.groupBy("crawl_id", "link", "page_no").agg(F.count(F.lit(1)).alias("n"))
    per_link = per_page.groupBy("crawl_id", "link").agg(
        F.count(F.lit(1)).alias("pages_with_link"), F.sum("n").alias("n_rows")
    )
    per_crawl = raw.groupBy("crawl_id").agg(
        F.count_distinct("page_no").alias("n_pages"), F.count(F.lit(1)).alias("crawl_rows")
    )
    joined = per_link.join(per_crawl, "crawl_id").where(F.lit(2) * F.col("pages_with_link") >= F.col("n_pages"))
    return joined.select(
        "crawl_id", "link", "pages_with_link", "n_rows", (F.col("n_rows") / F.col("crawl_rows")).alias("share")
    )


def daily_city_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day and city: distinct links and the lower median price per m²."""
    clean = clean_rows(spark, base).withColumn("day", utc_day("scraped_at"))
    links = clean.select("day", "city", "link").distinct().groupBy("day", "city").agg(
        F.count(F.lit(1)).alias("n_links")
    )
    medians = value_stats(clean, ["day", "city"], "price_meter", {"median_price_meter": 50})
    return links.join(medians.select("day", "city", "median_price_meter"), ["day", "city"]).select(
        "day", "city", "n_links", "median_price_meter"
    )


def category_share_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC month, each price band's count and share of that month's clean rows."""
    clean = clean_rows(spark, base).withColumn("month", F.trunc(utc_day("scraped_at"), "month"))
    counts = clean.groupBy("month", "price_category").agg(F.count(F.lit(1)).alias("n_rows"))
    month_total = F.sum("n_rows").over(Window.partitionBy("month"))
    return counts.select("month", "price_category", "n_rows", (F.col("n_rows") / month_total).alias("share"))


def surface_rooms_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows per 25 m² surface band (300 and above together) and room count."""
    band = F.least(F.floor(F.col("surface") / 25) * 25, F.lit(300)).cast("int")
    clean = clean_rows(spark, base).withColumn("surface_band", band)
    return clean.groupBy("surface_band", "rooms").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("price").alias("avg_price")
    )


def rooms_baths_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Clean row count and mean price per m² per (rooms, baths)."""
    return clean_rows(spark, base).groupBy("rooms", "baths").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("price_meter").alias("avg_price_meter")
    )


def duplicate_rate_by_crawl(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl, the share of its rows that exactly repeat an earlier sighting."""
    flagged = copy_flags(tables.raw_listings(spark, base).select("src_seq", "crawl_id", *RAW_FIELDS))
    counts = flagged.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("is_copy").cast("bigint")).alias("n_copies")
    )
    return counts.withColumn("copy_rate", F.col("n_copies") / F.col("n_rows"))


def cheapest_per_city(spark: SparkSession, base: str) -> DataFrame:
    """The five lowest price-per-m² current listings per city (ties by link)."""
    current = latest_per_link(clean_rows(spark, base))
    ranked = top_k(current, ["city"], [F.col("price_meter").asc(), F.col("link").asc()], 5)
    return ranked.select("city", F.col("rank").cast("int"), "link", "price", "surface", "price_meter")


def price_vs_neighborhood(spark: SparkSession, base: str) -> DataFrame:
    """Each current listing's price per m² over its neighborhood's mean."""
    current = empty_as_null(latest_per_link(clean_rows(spark, base)))
    hoods = current.groupBy("city", "neighborhood").agg(F.avg("price_meter").alias("hood_avg"))
    joined = current.join(
        hoods.withColumnsRenamed({"city": "_c", "neighborhood": "_h"}),
        current["city"].eqNullSafe(F.col("_c")) & current["neighborhood"].eqNullSafe(F.col("_h")),
    )
    return joined.select(
        "link", "city", "neighborhood", "price_meter", "hood_avg", (F.col("price_meter") / F.col("hood_avg")).alias("ratio")
    )


def monthly_price_index(spark: SparkSession, base: str) -> DataFrame:
    """Monthly lower-median price per m² per city and its change from the previous month with data."""
    clean = clean_rows(spark, base).withColumn("month", F.trunc(utc_day("scraped_at"), "month"))
    medians = value_stats(clean, ["city", "month"], "price_meter", {"median_price_meter": 50})
    prev = F.lag("median_price_meter").over(Window.partitionBy("city").orderBy("month"))
    out = medians.select("city", "month", "median_price_meter").withColumn("prev_median", prev)
    change = F.lit(100.0) * (F.col("median_price_meter") - F.col("prev_median")) / F.col("prev_median")
    return out.withColumn("change_pct", change)


def _profile_bounds(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "profile_id",
        "price_min",
        "price_max",
        "surface_min",
        "surface_max",
        "rooms_min",
        "rooms_max",
        "baths_min",
        "baths_max",
        "has_price",
    )


def _matches() -> F.Column:
    return (
        within(F.col("price"), F.col("price_min"), F.col("price_max"))
        & within(F.col("surface"), F.col("surface_min"), F.col("surface_max"))
        & within(F.col("rooms"), F.col("rooms_min"), F.col("rooms_max"))
        & within(F.col("baths"), F.col("baths_min"), F.col("baths_max"))
        & (~F.col("has_price") | F.col("price").isNotNull())
    )


def _price_bucket(price: str) -> Column:
    """Number of a price's bucket; eight buckets span a doubling of the price."""
    return F.when(F.col(price) >= 1, F.floor(F.log2(price) * 8)).otherwise(-1)


def search_matches(clean: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every (profile, clean row) pair where the row lies within the profile's bounds.

    Rows and profiles meet on price buckets, then the exact bounds are tested. A
    profile stands in every bucket between its price bounds, an open bound
    reaching to the last one.
    """
    first, last = F.coalesce(_price_bucket("price_min"), F.lit(-1)), F.when(F.col("price_max").isNull(), 8 * 63).otherwise(_price_bucket("price_max"))
    bounds = _profile_bounds(profiles).where(first <= last).withColumn("_bucket", F.explode(F.sequence(first, last)))
    return clean.withColumn("_bucket", _price_bucket("price")).join(bounds, "_bucket").where(_matches()).drop("_bucket")


def search_filter(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows matching each saved search profile's inclusive bounds."""
    matched = search_matches(clean_rows(spark, base), tables.search_profiles(spark, base))
    return matched.select("profile_id", "src_seq", "price", "surface", "rooms", "baths")


def profile_match_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per saved search profile, matching clean rows and their distinct links (zeros kept)."""
    profiles = tables.search_profiles(spark, base)
    matched = search_matches(clean_rows(spark, base), profiles)
    per_link = matched.groupBy("profile_id", "link").agg(F.count(F.lit(1)).alias("n"))
    counts = per_link.groupBy("profile_id").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_links"))
    out = profiles.select("profile_id").join(counts, "profile_id", "left")
    return out.select(
        "profile_id",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
    )


def out_of_bounds_listings(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows outside the bounds of the profile whose crawl found them."""
    clean = clean_rows(spark, base)
    runs = tables.crawl_runs(spark, base).select("crawl_id", "profile_id")
    bounds = _profile_bounds(tables.search_profiles(spark, base))
    joined = clean.join(runs, "crawl_id").join(bounds, "profile_id")
    checks = [
        ("price", within(F.col("price"), F.col("price_min"), F.col("price_max"))),
        ("surface", within(F.col("surface"), F.col("surface_min"), F.col("surface_max"))),
        ("rooms", within(F.col("rooms"), F.col("rooms_min"), F.col("rooms_max"))),
        ("baths", within(F.col("baths"), F.col("baths_min"), F.col("baths_max"))),
    ]
    failed = F.filter(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks]), lambda x: x.isNotNull())
    out = joined.select("src_seq", "crawl_id", "profile_id", failed.alias("violations"))
    return out.where(F.size("violations") > 0)


def retitled_links(spark: SparkSession, base: str) -> DataFrame:
    """Links whose clean rows carry more than one distinct title."""
    clean = clean_rows(spark, base)
    per_title = clean.groupBy("link", "title").agg(F.min("src_seq").alias("lo"))
    per_link = per_title.groupBy("link").agg(
        F.count(F.lit(1)).alias("n_titles"), F.min_by("title", "lo").alias("first_title")
    )
    return per_link.where(F.col("n_titles") > 1)


def link_variants(spark: SparkSession, base: str) -> DataFrame:
    """Bases (text before '?' or '#') held by more than one distinct raw link."""
    per_link = tables.raw_listings(spark, base).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    per_base = per_link.groupBy(base_link(F.col("link")).alias("base_link")).agg(
        F.count(F.lit(1)).alias("n_variants"), F.sum("n").alias("n_rows")
    )
    return per_base.where(F.col("n_variants") > 1)


def city_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """City forms (case folded, spaces normalized) held by more than one distinct city text.

    Case folding runs once per distinct city text, not per row.
    """
    per_city = clean_rows(spark, base).groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    per_form = per_city.groupBy(fold_text(F.col("city")).alias("city_form")).agg(
        F.count(F.lit(1)).alias("n_spellings"), F.sum("n").alias("n_rows")
    )
    return per_form.where(F.col("n_spellings") > 1)


def late_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows scraped earlier than some earlier row of their crawl, and by how many seconds.

    A crawl's rows are cut into ranges of the source order; each range takes over
    the latest time of the ranges before it, so a long crawl is spread over many tasks.
    """
    raw = tables.raw_listings(spark, base).select("src_seq", "crawl_id", "scraped_at")
    rows = range_buckets(raw, "src_seq", shuffle_partitions(spark))
    ranges = rows.groupBy("crawl_id", "_bucket").agg(F.max("scraped_at").alias("_latest"))
    by_range = Window.partitionBy("crawl_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("crawl_id", "_bucket", F.max("_latest").over(by_range).alias("_before"))
    in_range = Window.partitionBy("crawl_id", "_bucket").orderBy("src_seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inner", F.max("scraped_at").over(in_range)).join(ranges, ["crawl_id", "_bucket"])
    late = rows.withColumn("_prev_max", F.greatest("_inner", "_before")).where(F.col("scraped_at") < F.col("_prev_max"))
    lag_us = F.unix_micros(F.col("_prev_max")) - F.unix_micros(F.col("scraped_at"))
    return late.select(
        "src_seq", "crawl_id", "scraped_at", F.call_function("div", lag_us, F.lit(1_000_000)).alias("lag_seconds")
    )


def reject_reasons_by_crawl(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl, deduplicated rows by outcome: each reject reason, incomplete or clean."""
    assessed = clean_result(spark, base).assessed
    return assessed.groupBy("crawl_id", "outcome").agg(F.count(F.lit(1)).alias("n_rows"))


def run_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per staged crawl: pages, raw rows, distinct rows kept in it, rejected and clean rows."""
    raw = tables.raw_listings(spark, base)
    per_crawl = raw.groupBy("crawl_id").agg(
        F.count_distinct("page_no").alias("n_pages"), F.count(F.lit(1)).alias("n_rows")
    )
    outcomes = clean_result(spark, base).assessed.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum(F.col("outcome").isin(*REJECT_REASONS).cast("bigint")).alias("n_rejected"),
        F.sum((F.col("outcome") == "clean").cast("bigint")).alias("n_clean"),
    )
    staged = tables.crawl_runs(spark, base).where(F.col("mode") == "staged").select("crawl_id")
    out = staged.join(per_crawl, "crawl_id", "left").join(outcomes, "crawl_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "crawl_id",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in ("n_pages", "n_rows", "n_distinct", "n_rejected", "n_clean")],
    )


def crawl_durations(spark: SparkSession, base: str) -> DataFrame:
    """Per (profile, status) of finished crawls: runs, mean minutes, pages per minute."""
    runs = tables.crawl_runs(spark, base).where(F.col("finished_at").isNotNull())
    minutes = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(60_000_000.0)
    per = runs.withColumn("_minutes", minutes).groupBy("profile_id", "status").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("_minutes").alias("avg_minutes"),
        (F.sum("pages_visited") / F.sum("_minutes")).alias("pages_per_minute"),
    )
    return per


def approx_distinct_links_by_city(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct links per city (1% relative standard deviation)."""
    return clean_rows(spark, base).groupBy("city").agg(
        F.approx_count_distinct("link", rsd=0.01).cast("bigint").alias("approx_links")
    )


def approx_price_meter_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles and 90th percentile of price per m² per city from bounded-memory sketches."""
    q = F.percentile_approx("price_meter", [0.25, 0.5, 0.75, 0.9], 10_000)
    per = clean_rows(spark, base).groupBy("city").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return per.select("city", "n_rows", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])])


def approx_city_counts_sample(spark: SparkSession, base: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Sightings per city estimated from a Bernoulli sample of raw rows at ``fraction``.

    The city is parsed from each sampled row's location as cleaning does.
    """
    raw = tables.raw_listings(spark, base).where(F.col("location").isNotNull())
    sampled = raw.select("location").sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = sampled.groupBy(parse_city(F.col("location")).alias("city")).agg(F.count(F.lit(1)).alias("n_sampled"))
    return counts.select(
        "city", "n_sampled", F.round(F.col("n_sampled") / F.lit(fraction)).cast("bigint").alias("est_rows"), F.lit(fraction).alias("fraction")
    )


def approx_heavy_links(spark: SparkSession, base: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Links holding at least ``support`` of all raw sightings, found in one bounded-memory pass."""
    raw = tables.raw_listings(spark, base)
    return heavy_hitters(raw, "link", support, error).select("link", "est_rows")


def price_meter_ols_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Per city, ordinary least squares of price on surface over all clean rows.

    Cities whose rows share one surface have no line and are left out; ``r2``
    is NULL when all prices are equal.
    """
    x, y = F.col("surface").cast("double"), F.col("price").cast("double")
    moments = clean_rows(spark, base).groupBy("city").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("surface").alias("_lo"),
        F.max("surface").alias("_hi"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.covar_pop(x, y).alias("_cxy"),
    )
    fitted = moments.where(F.col("_lo") < F.col("_hi")).withColumn("slope", F.col("_cxy") / F.col("_vx"))
    r2 = F.when(F.col("_vy") > 0, F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return fitted.select(
        "city",
        "n_rows",
        (F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept"),
        "slope",
        r2.alias("r2"),
    )


def repost_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Links that are reposts of one listing: connected through an identical title, location and surface.

    Each distinct (title, location, surface) is reduced to a SHA-256 digest,
    so the graph's edges stay narrow whatever the title length.
    """
    checkpoint_root(spark)
    raw = tables.raw_listings(spark, base).where(
        F.col("title").isNotNull() & F.col("location").isNotNull() & F.col("surface").isNotNull()
    )
    card = F.unhex(F.sha2(F.to_json(F.array("title", "location", "surface")), 256))
    edges = raw.select("link", card.alias("card")).distinct()
    clusters = component_sizes(connected_components(edges, "link", "card"), "link")
    return clusters.select("link", F.col("component").alias("cluster_id"), F.col("component_size").alias("cluster_size"))
