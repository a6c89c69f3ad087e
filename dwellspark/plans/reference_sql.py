"""Plain SQL statements of what some jobs return, for checking the Spark jobs.

Each constant is one query over the crawl tables registered as views under
their own names (``raw_listings``, ``crawl_runs``, ...), written for DuckDB.
The tests run them on small tables and compare with the Spark jobs; the jobs
themselves never use them.
"""

from __future__ import annotations

# Unicode white space as Python's str.strip() sees it, as an RE2 character class.
_WS = r"[\s\x0b\x{85}\x{1c}-\x{1f}\p{Z}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _int(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"


# Deduplicated raw rows (lowest src_seq kept) with location split and numbers
# parsed: the CTEs ``firsts``, ``texts`` and ``parsed``.
_PARSED_CTES = f"""
firsts AS (
    SELECT * FROM raw_listings
    QUALIFY row_number() OVER (
        PARTITION BY title, price, location, surface, rooms, baths, link ORDER BY src_seq) = 1
), texts AS (
    SELECT src_seq, crawl_id, scraped_at, title, price, location, link,
           string_split(replace(location, 'Appartements dans', ''), ',') AS parts,
           {_strip("replace(surface, 'm²', '')")} AS surface_text,
           {_strip("regexp_replace(rooms, 'chambres?', '', 'g')")} AS rooms_text,
           {_strip("regexp_replace(baths, 'sdbs?', '', 'g')")} AS baths_text
    FROM firsts
), parsed AS (
    SELECT src_seq, crawl_id, scraped_at, title, price, location, link,
           {_int("surface_text")} AS surface,
           {_int("rooms_text")} AS rooms,
           {_int("baths_text")} AS baths,
           {_strip("parts[1]")} AS city,
           CASE WHEN len(parts) >= 2 THEN {_strip("parts[2]")} END AS neighborhood
    FROM texts
)
"""

# Clean listing rows with their crawl and scrape time: rejected and incomplete
# rows dropped, price per m² and band added.
CLEAN_ROWS_SQL = f"""
WITH {_PARSED_CTES}, valid AS (
    SELECT *,
           CAST(sign(price) * sign(surface) * (abs(price) // abs(surface)) AS BIGINT) AS price_meter,
           CASE WHEN price <= 500000 THEN 'Low' WHEN price >= 1000000 THEN 'High' ELSE 'Medium' END
               AS price_category
    FROM parsed
    WHERE surface IS NOT NULL AND rooms IS NOT NULL AND baths IS NOT NULL
      AND price IS NOT NULL AND surface <> 0
)
SELECT src_seq, title, price, location, surface, rooms, baths, link, city, neighborhood,
       price_meter, price_category, crawl_id, scraped_at
FROM valid
WHERE title IS NOT NULL AND location IS NOT NULL AND link IS NOT NULL
  AND city IS NOT NULL AND neighborhood IS NOT NULL
"""

# The clean listing rows: src_seq and the eleven clean columns.
CLEAN_LISTINGS_SQL = f"""
SELECT src_seq, title, price, location, surface, rooms, baths, link, city, neighborhood,
       price_meter, price_category
FROM ({CLEAN_ROWS_SQL})
"""

# Exact 10th, 50th and 90th percentile of price per m² per city: the value at rank ceil(p*n/100).
PRICE_METER_PERCENTILES_BY_CITY_SQL = f"""
WITH clean AS ({CLEAN_LISTINGS_SQL}),
ranked AS (
    SELECT city, price_meter,
           row_number() OVER (PARTITION BY city ORDER BY price_meter) AS r,
           count(*) OVER (PARTITION BY city) AS n
    FROM clean
)
SELECT city, max(n) AS n_rows,
       max(price_meter) FILTER (WHERE r = ceil(10 * n / 100.0)) AS p10,
       max(price_meter) FILTER (WHERE r = ceil(50 * n / 100.0)) AS p50,
       max(price_meter) FILTER (WHERE r = ceil(90 * n / 100.0)) AS p90
FROM ranked GROUP BY city
"""

# Least-squares line of price on surface per city with at least two surfaces.
PRICE_METER_OLS_BY_CITY_SQL = f"""
WITH clean AS ({CLEAN_LISTINGS_SQL}),
m AS (
    SELECT city, count(*) AS n_rows, min(surface) AS lo, max(surface) AS hi,
           avg(surface::DOUBLE) AS mx, avg(price::DOUBLE) AS my,
           var_pop(surface::DOUBLE) AS vx, var_pop(price::DOUBLE) AS vy,
           covar_pop(surface::DOUBLE, price::DOUBLE) AS cxy
    FROM clean GROUP BY city
)
SELECT city, n_rows, my - (cxy / vx) * mx AS intercept, cxy / vx AS slope,
       CASE WHEN vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM m WHERE lo < hi
"""

# Per link: first and last scrape time, sightings, crawls, and the crawls of its first and last rows.
LISTING_FIRST_LAST_SEEN_SQL = """
SELECT link, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
       count(*) AS n_sightings, count(DISTINCT crawl_id) AS n_crawls,
       arg_min(crawl_id, src_seq) AS first_crawl, arg_max(crawl_id, src_seq) AS last_crawl
FROM raw_listings GROUP BY link
"""

# Share of each crawl's rows that repeat an earlier row on the seven raw fields.
DUPLICATE_RATE_BY_CRAWL_SQL = """
WITH flagged AS (
    SELECT crawl_id,
           row_number() OVER (
               PARTITION BY title, price, location, surface, rooms, baths, link ORDER BY src_seq) > 1
               AS is_copy
    FROM raw_listings
)
SELECT crawl_id, count(*) AS n_rows, count(*) FILTER (WHERE is_copy) AS n_copies,
       count(*) FILTER (WHERE is_copy) / count(*) AS copy_rate
FROM flagged GROUP BY crawl_id
"""

# Per staged crawl: distinct links, those first seen in it, and the rest.
NEW_LINKS_PER_CRAWL_SQL = """
WITH first_crawl AS (
    SELECT link, arg_min(crawl_id, src_seq) AS crawl_id FROM raw_listings GROUP BY link
), seen AS (
    SELECT DISTINCT r.crawl_id, r.link, (f.crawl_id = r.crawl_id) AS is_new
    FROM raw_listings r JOIN first_crawl f USING (link)
)
SELECT c.crawl_id,
       count(s.link) AS n_links,
       count(s.link) FILTER (WHERE s.is_new) AS n_new,
       count(s.link) FILTER (WHERE NOT s.is_new) AS n_seen_before
FROM crawl_runs c LEFT JOIN seen s USING (crawl_id)
WHERE c.mode = 'staged'
GROUP BY c.crawl_id
"""

# The ten neighborhoods with most distinct links per city; ties by neighborhood.
TOP_NEIGHBORHOODS_BY_LISTINGS_SQL = f"""
WITH clean AS ({CLEAN_LISTINGS_SQL}),
counted AS (
    SELECT city, neighborhood, count(DISTINCT link) AS n_links
    FROM clean WHERE neighborhood <> '' GROUP BY city, neighborhood
), ranked AS (
    SELECT city, CAST(row_number() OVER (
               PARTITION BY city ORDER BY n_links DESC, neighborhood COLLATE "binary") AS INTEGER) AS rank,
           neighborhood, n_links
    FROM counted
)
SELECT * FROM ranked WHERE rank <= 10
"""

# Each link once, from its row with the lowest src_seq.
NEW_LINK_ALERTS_SQL = """
SELECT link, src_seq, crawl_id, scraped_at, title, price
FROM raw_listings
QUALIFY row_number() OVER (PARTITION BY link ORDER BY src_seq) = 1
"""

# Rows and distinct links per city and UTC hour of scrape time, for rows with a location.
HOURLY_SIGHTINGS_SQL = f"""
SELECT date_trunc('hour', scraped_at AT TIME ZONE 'UTC') AS window_start,
       {_strip("string_split(replace(location, 'Appartements dans', ''), ',')[1]")} AS city,
       count(*) AS n_rows, count(DISTINCT link) AS n_links
FROM raw_listings WHERE location IS NOT NULL
GROUP BY ALL
"""

# Links whose price in their last row is below the price in their first, over rows with a price.
PRICE_DROPS_SQL = """
WITH priced AS (SELECT * FROM raw_listings WHERE price IS NOT NULL),
per_link AS (
    SELECT link, arg_min(price, src_seq) AS first_price, arg_max(price, src_seq) AS last_price,
           count(DISTINCT price) AS n_prices
    FROM priced GROUP BY link
)
SELECT link, first_price, last_price, first_price - last_price AS price_drop,
       100.0 * (first_price - last_price) / first_price AS drop_pct, n_prices
FROM per_link WHERE last_price < first_price
"""

# Clean row count and mean price per m² per (rooms, baths).
ROOMS_BATHS_MATRIX_SQL = f"""
SELECT rooms, baths, count(*) AS n_rows, avg(price_meter) AS avg_price_meter
FROM ({CLEAN_LISTINGS_SQL}) GROUP BY rooms, baths
"""

# Share of each price category among a UTC month's clean rows.
CATEGORY_SHARE_BY_MONTH_SQL = f"""
WITH monthly AS (
    SELECT CAST(date_trunc('month', scraped_at AT TIME ZONE 'UTC') AS DATE) AS month,
           price_category, count(*) AS n_rows
    FROM ({CLEAN_ROWS_SQL}) GROUP BY ALL
)
SELECT month, price_category, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY month) AS share
FROM monthly
"""

# Rows scraped before the latest scrape time of an earlier row of the same crawl, with the lag.
LATE_ROWS_REPORT_SQL = """
WITH ordered AS (
    SELECT src_seq, crawl_id, scraped_at,
           max(scraped_at) OVER (PARTITION BY crawl_id ORDER BY src_seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM raw_listings
)
SELECT src_seq, crawl_id, scraped_at,
       (epoch_us(latest_before) - epoch_us(scraped_at)) // 1000000 AS lag_seconds
FROM ordered WHERE scraped_at < latest_before
"""

# The five cheapest current listings per m² in each city, ties by link.
CHEAPEST_PER_CITY_SQL = f"""
WITH latest AS (
    SELECT * FROM ({CLEAN_LISTINGS_SQL})
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY src_seq DESC) = 1
), ranked AS (
    SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY price_meter, link) AS INTEGER) AS rank,
           link, price, surface, price_meter
    FROM latest
)
SELECT * FROM ranked WHERE rank <= 5
"""

# Links with more than one distinct title among their clean rows, with the first title.
RETITLED_LINKS_SQL = f"""
SELECT link, count(DISTINCT title) AS n_titles, arg_min(title, src_seq) AS first_title
FROM ({CLEAN_LISTINGS_SQL}) GROUP BY link HAVING count(DISTINCT title) > 1
"""

# Link texts before the first '?' or '#' held by more than one distinct link.
LINK_VARIANTS_SQL = """
SELECT regexp_extract(link, '^[^?#]*') AS base_link, count(DISTINCT link) AS n_variants, count(*) AS n_rows
FROM raw_listings GROUP BY 1 HAVING count(DISTINCT link) > 1
"""

# Links on at least half of a crawl's pages, with their rows and share of the crawl's rows.
SPONSORED_LINKS_SQL = """
WITH crawls AS (
    SELECT crawl_id, count(DISTINCT page_no) AS n_pages, count(*) AS crawl_rows
    FROM raw_listings GROUP BY crawl_id
), links AS (
    SELECT crawl_id, link, count(DISTINCT page_no) AS pages_with_link, count(*) AS n_rows
    FROM raw_listings GROUP BY crawl_id, link
)
SELECT l.crawl_id, l.link, l.pages_with_link, l.n_rows, l.n_rows / c.crawl_rows AS share
FROM links l JOIN crawls c USING (crawl_id)
WHERE 2 * l.pages_with_link >= c.n_pages
"""

# Links of a profile's crawls missing from its latest staged crawl with rows.
VANISHED_LINKS_SQL = """
WITH runs AS (
    SELECT crawl_id, profile_id, started_at FROM crawl_runs
    WHERE mode = 'staged' AND crawl_id IN (SELECT crawl_id FROM raw_listings)
), latest AS (
    SELECT profile_id, arg_max(crawl_id, (started_at, crawl_id)) AS latest_crawl FROM runs GROUP BY profile_id
)
SELECT runs.profile_id, r.link, max(r.crawl_id) AS last_crawl
FROM raw_listings r JOIN runs USING (crawl_id) JOIN latest USING (profile_id)
GROUP BY runs.profile_id, r.link, latest.latest_crawl
HAVING NOT bool_or(r.crawl_id = latest.latest_crawl)
"""

# Distinct links and the lower median price per m² per UTC day and city.
DAILY_CITY_ACTIVITY_SQL = f"""
WITH rows AS (
    SELECT CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS day, city, link, price_meter,
           row_number() OVER (PARTITION BY CAST(scraped_at AT TIME ZONE 'UTC' AS DATE), city
                              ORDER BY price_meter) AS r,
           count(*) OVER (PARTITION BY CAST(scraped_at AT TIME ZONE 'UTC' AS DATE), city) AS n
    FROM ({CLEAN_ROWS_SQL})
)
SELECT day, city, count(DISTINCT link) AS n_links,
       max(price_meter) FILTER (WHERE r = ceil(n / 2.0)) AS median_price_meter
FROM rows GROUP BY day, city
"""

# Lower median price per m² per city and UTC month, against the city's previous month with rows.
MONTHLY_PRICE_INDEX_SQL = f"""
WITH rows AS (
    SELECT city, CAST(date_trunc('month', scraped_at AT TIME ZONE 'UTC') AS DATE) AS month, price_meter
    FROM ({CLEAN_ROWS_SQL})
), ranked AS (
    SELECT city, month, price_meter,
           row_number() OVER (PARTITION BY city, month ORDER BY price_meter) AS r,
           count(*) OVER (PARTITION BY city, month) AS n
    FROM rows
), medians AS (
    SELECT city, month, max(price_meter) FILTER (WHERE r = ceil(n / 2.0)) AS median_price_meter
    FROM ranked GROUP BY city, month
), indexed AS (
    SELECT city, month, median_price_meter,
           lag(median_price_meter) OVER (PARTITION BY city ORDER BY month) AS prev_median
    FROM medians
)
SELECT city, month, median_price_meter, prev_median,
       100.0 * (median_price_meter - prev_median) / prev_median AS change_pct
FROM indexed
"""

# Clean rows and mean price per 25 m² surface band (300 and above together) and room count.
SURFACE_ROOMS_HISTOGRAM_SQL = f"""
SELECT CAST(least(floor(surface / 25) * 25, 300) AS INTEGER) AS surface_band, rooms,
       count(*) AS n_rows, avg(price) AS avg_price
FROM ({CLEAN_LISTINGS_SQL}) GROUP BY 1, 2
"""

# Each link's latest clean price per m² against the mean of its city and neighborhood.
PRICE_VS_NEIGHBORHOOD_SQL = f"""
WITH latest AS (
    SELECT link, city, nullif(neighborhood, '') AS neighborhood, price_meter FROM ({CLEAN_LISTINGS_SQL})
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY src_seq DESC) = 1
), averaged AS (
    SELECT *, avg(price_meter) OVER (PARTITION BY city, neighborhood) AS hood_avg FROM latest
)
SELECT link, city, neighborhood, price_meter, hood_avg, price_meter / hood_avg AS ratio FROM averaged
"""

# Inclusive bound test where a NULL bound is no bound and a NULL value fails any bound.
def _within(value: str, low: str, high: str) -> str:
    return f"(({low} IS NULL OR {value} >= {low}) AND ({high} IS NULL OR {value} <= {high}))"


_MATCHES = " AND ".join(
    [
        _within("c.price", "p.price_min", "p.price_max"),
        _within("c.surface", "p.surface_min", "p.surface_max"),
        _within("c.rooms", "p.rooms_min", "p.rooms_max"),
        _within("c.baths", "p.baths_min", "p.baths_max"),
        "(NOT p.has_price OR c.price IS NOT NULL)",
    ]
)

# Every (profile, clean row) pair where the row lies within the profile's bounds.
SEARCH_FILTER_SQL = f"""
SELECT p.profile_id, c.src_seq, c.price, c.surface, c.rooms, c.baths
FROM search_profiles p JOIN ({CLEAN_LISTINGS_SQL}) c ON {_MATCHES}
"""

# Matching clean rows and distinct links per search profile, zero when none match.
PROFILE_MATCH_COUNTS_SQL = f"""
SELECT p.profile_id, count(c.src_seq) AS n_rows, count(DISTINCT c.link) AS n_links
FROM search_profiles p LEFT JOIN ({CLEAN_LISTINGS_SQL}) c ON {_MATCHES}
GROUP BY p.profile_id
"""

# Clean rows outside the bounds of the profile whose crawl found them, with the failed fields.
OUT_OF_BOUNDS_LISTINGS_SQL = f"""
WITH checked AS (
    SELECT c.src_seq, c.crawl_id, p.profile_id,
           list_filter([
               CASE WHEN NOT {_within("c.price", "p.price_min", "p.price_max")} THEN 'price' END,
               CASE WHEN NOT {_within("c.surface", "p.surface_min", "p.surface_max")} THEN 'surface' END,
               CASE WHEN NOT {_within("c.rooms", "p.rooms_min", "p.rooms_max")} THEN 'rooms' END,
               CASE WHEN NOT {_within("c.baths", "p.baths_min", "p.baths_max")} THEN 'baths' END
           ], lambda x: x IS NOT NULL) AS violations
    FROM ({CLEAN_ROWS_SQL}) c JOIN crawl_runs r USING (crawl_id) JOIN search_profiles p USING (profile_id)
)
SELECT * FROM checked WHERE len(violations) > 0
"""

# Price per m² summary per city and neighborhood over each link's latest clean row.
PRICE_METER_BY_NEIGHBORHOOD_SQL = f"""
WITH latest AS (
    SELECT city, nullif(neighborhood, '') AS neighborhood, price_meter FROM ({CLEAN_LISTINGS_SQL})
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY src_seq DESC) = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city, neighborhood ORDER BY price_meter) AS r,
           count(*) OVER (PARTITION BY city, neighborhood) AS n
    FROM latest
)
SELECT city, neighborhood, count(*) AS n_links, min(price_meter) AS min_price_meter,
       max(price_meter) AS max_price_meter, avg(price_meter) AS avg_price_meter,
       max(price_meter) FILTER (WHERE r = ceil(n / 2.0)) AS median_price_meter
FROM ranked GROUP BY city, neighborhood
"""

# Raw rows without exact copies: the lowest src_seq of each group equal on the seven fields.
DEDUP_LISTINGS_SQL = """
SELECT src_seq, crawl_id, title, price, location, surface, rooms, baths, link,
       count(*) OVER (PARTITION BY title, price, location, surface, rooms, baths, link) AS n_copies
FROM raw_listings
QUALIFY row_number() OVER (PARTITION BY title, price, location, surface, rooms, baths, link ORDER BY src_seq) = 1
"""

# Run count, mean minutes and pages per minute of finished crawls by profile and status.
CRAWL_DURATIONS_SQL = """
WITH runs AS (
    SELECT profile_id, status, pages_visited,
           (epoch_us(finished_at) - epoch_us(started_at)) / 60e6 AS minutes
    FROM crawl_runs WHERE finished_at IS NOT NULL
)
SELECT profile_id, status, count(*) AS n_runs, avg(minutes) AS avg_minutes,
       sum(pages_visited) / sum(minutes) AS pages_per_minute
FROM runs GROUP BY profile_id, status
"""

# Rows of each star table after a refresh, counted from the clean rows.
DIMENSION_SIZES_SQL = f"""
WITH clean AS ({CLEAN_LISTINGS_SQL})
SELECT 'dim_location' AS table_name, count(*) AS n_rows
    FROM (SELECT DISTINCT city, nullif(neighborhood, '') FROM clean)
UNION ALL SELECT 'dim_price_category', count(DISTINCT price_category) FROM clean
UNION ALL SELECT 'dim_property', count(*) FROM (SELECT DISTINCT title, link FROM clean)
UNION ALL SELECT 'fact_annonce', count(*) FROM clean
"""

# The one big table after one load into an empty target: ids 1.. in src_seq order.
LOAD_OBT_SQL = f"""
SELECT row_number() OVER (ORDER BY src_seq) AS annonce_id, title, price, location, surface, rooms, baths,
       link, city, nullif(neighborhood, '') AS neighborhood, price_meter, price_category
FROM ({CLEAN_LISTINGS_SQL})
"""

# Deduplicated rows per crawl by outcome: the first failing check, else
# incomplete when a kept text field is NULL, else clean.
REJECT_REASONS_BY_CRAWL_SQL = f"""
WITH {_PARSED_CTES}, assessed AS (
    SELECT crawl_id,
           CASE WHEN surface IS NULL THEN 'bad_surface'
                WHEN rooms IS NULL THEN 'bad_rooms'
                WHEN baths IS NULL THEN 'bad_baths'
                WHEN price IS NULL THEN 'missing_price'
                WHEN surface = 0 THEN 'zero_surface'
                WHEN title IS NULL OR location IS NULL OR link IS NULL
                     OR city IS NULL OR neighborhood IS NULL THEN 'incomplete'
                ELSE 'clean' END AS outcome
    FROM parsed
)
SELECT crawl_id, outcome, count(*) AS n_rows FROM assessed GROUP BY crawl_id, outcome
"""

# Per staged crawl: pages, raw rows, kept rows, rejected and clean kept rows.
RUN_COUNTS_SQL = f"""
WITH {_PARSED_CTES}, kept AS (
    SELECT crawl_id, count(*) AS n_distinct,
           count(*) FILTER (WHERE surface IS NULL OR rooms IS NULL OR baths IS NULL
                            OR price IS NULL OR surface = 0) AS n_rejected
    FROM parsed GROUP BY crawl_id
), clean AS (
    SELECT crawl_id, count(*) AS n_clean FROM ({CLEAN_ROWS_SQL}) GROUP BY crawl_id
), raw AS (
    SELECT crawl_id, count(DISTINCT page_no) AS n_pages, count(*) AS n_rows
    FROM raw_listings GROUP BY crawl_id
)
SELECT r.crawl_id, coalesce(raw.n_pages, 0) AS n_pages, coalesce(raw.n_rows, 0) AS n_rows,
       coalesce(kept.n_distinct, 0) AS n_distinct, coalesce(kept.n_rejected, 0) AS n_rejected,
       coalesce(clean.n_clean, 0) AS n_clean
FROM crawl_runs r
LEFT JOIN raw ON raw.crawl_id = r.crawl_id
LEFT JOIN kept ON kept.crawl_id = r.crawl_id
LEFT JOIN clean ON clean.crawl_id = r.crawl_id
WHERE r.mode = 'staged'
"""

# Per link, the priced rows whose price differs from the link's previous priced row.
PRICE_HISTORY_BY_LINK_SQL = """
WITH priced AS (
    SELECT link, price, src_seq, scraped_at,
           lag(price) OVER (PARTITION BY link ORDER BY src_seq) AS prev_price
    FROM raw_listings WHERE price IS NOT NULL
)
SELECT link, CAST(row_number() OVER (PARTITION BY link ORDER BY src_seq) AS INTEGER) AS change_no,
       price, src_seq, scraped_at
FROM priced WHERE prev_price IS NULL OR prev_price <> price
"""

# (crawl, page number) pairs saved more than once and whether all their html is equal.
DUPLICATE_PAGE_FETCHES_SQL = """
SELECT crawl_id, page_no, count(*) AS n_fetches, min(page_id) AS first_page_id,
       count(DISTINCT html) <= 1 AND (count(html) = 0 OR count(html) = count(*)) AS same_html
FROM listing_pages GROUP BY crawl_id, page_no HAVING count(*) > 1
"""

# Per snapshot crawl: saved page numbers, those missing from 1..pages_visited,
# those above it, and failed fetches.
CRAWL_PAGE_GAPS_SQL = """
WITH runs AS (
    SELECT crawl_id, pages_visited FROM crawl_runs WHERE mode = 'snapshot'
), saved AS (
    SELECT DISTINCT crawl_id, page_no FROM listing_pages WHERE page_no IS NOT NULL
), expected AS (
    SELECT crawl_id, CAST(unnest(range(1, pages_visited + 1)) AS INTEGER) AS page_no
    FROM runs WHERE pages_visited >= 1
), missing AS (
    SELECT e.crawl_id, list(e.page_no ORDER BY e.page_no) AS missing
    FROM expected e ANTI JOIN saved s ON e.crawl_id = s.crawl_id AND e.page_no = s.page_no
    GROUP BY e.crawl_id
), per_saved AS (
    SELECT s.crawl_id, count(*) AS n_saved,
           count(*) FILTER (WHERE s.page_no > r.pages_visited) AS extra
    FROM saved s JOIN runs r ON r.crawl_id = s.crawl_id GROUP BY s.crawl_id
), failed AS (
    SELECT crawl_id, count(*) FILTER (WHERE html IS NULL) AS n_failed FROM listing_pages GROUP BY crawl_id
)
SELECT r.crawl_id, r.pages_visited, coalesce(p.n_saved, 0) AS n_saved,
       coalesce(m.missing, []::INTEGER[]) AS missing, coalesce(p.extra, 0) AS extra,
       coalesce(f.n_failed, 0) AS n_failed
FROM runs r
LEFT JOIN per_saved p ON p.crawl_id = r.crawl_id
LEFT JOIN missing m ON m.crawl_id = r.crawl_id
LEFT JOIN failed f ON f.crawl_id = r.crawl_id
"""

# Listing count and mean price per m² by cleaned city text and price band: every
# clean row is one fact row and always has a band, so the star join keeps them all.
LISTINGS_BY_CITY_CATEGORY_SQL = f"""
SELECT city, price_category, count(*) AS n_listings, avg(price_meter) AS avg_price_meter
FROM ({CLEAN_LISTINGS_SQL})
GROUP BY city, price_category
"""

# Key values that are NULL or repeated in each table with a unique key.
CHECK_PRIMARY_KEYS_SQL = """
SELECT 'raw_listings' AS table_name, CAST(src_seq AS BIGINT) AS key_value, count(*) AS n_rows
    FROM raw_listings GROUP BY src_seq HAVING src_seq IS NULL OR count(*) > 1
UNION ALL SELECT 'crawl_runs', CAST(crawl_id AS BIGINT), count(*)
    FROM crawl_runs GROUP BY crawl_id HAVING crawl_id IS NULL OR count(*) > 1
UNION ALL SELECT 'listing_pages', CAST(page_id AS BIGINT), count(*)
    FROM listing_pages GROUP BY page_id HAVING page_id IS NULL OR count(*) > 1
UNION ALL SELECT 'staging_files', CAST(file_id AS BIGINT), count(*)
    FROM staging_files GROUP BY file_id HAVING file_id IS NULL OR count(*) > 1
"""

# Non-NULL crawl and profile references with no parent row, counted per value.
CHECK_FOREIGN_KEYS_SQL = """
SELECT 'raw_listings' AS child_table, CAST(c.crawl_id AS BIGINT) AS ref_value, count(*) AS n_rows
    FROM raw_listings c ANTI JOIN crawl_runs p ON c.crawl_id = p.crawl_id
    WHERE c.crawl_id IS NOT NULL GROUP BY c.crawl_id
UNION ALL SELECT 'listing_pages', CAST(c.crawl_id AS BIGINT), count(*)
    FROM listing_pages c ANTI JOIN crawl_runs p ON c.crawl_id = p.crawl_id
    WHERE c.crawl_id IS NOT NULL GROUP BY c.crawl_id
UNION ALL SELECT 'staging_files', CAST(c.crawl_id AS BIGINT), count(*)
    FROM staging_files c ANTI JOIN crawl_runs p ON c.crawl_id = p.crawl_id
    WHERE c.crawl_id IS NOT NULL GROUP BY c.crawl_id
UNION ALL SELECT 'crawl_runs', CAST(c.profile_id AS BIGINT), count(*)
    FROM crawl_runs c ANTI JOIN search_profiles p ON c.profile_id = p.profile_id
    WHERE c.profile_id IS NOT NULL GROUP BY c.profile_id
"""
