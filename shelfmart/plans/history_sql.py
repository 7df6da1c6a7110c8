"""DuckDB SQL definitions of the book history queries."""

from shelfmart.plans.shared_sql import WITH_LISTINGS

_TRACKED_COLUMNS = (
    "title, publish_year, language, page_count, weight, dimensions, url_img"
)


def _history_sql(predicate: str = "true") -> str:
    return f"""
    WITH daily AS (
        SELECT slug, {_TRACKED_COLUMNS}, url, time_collect::DATE AS effective_date
        FROM listings WHERE slug IS NOT NULL AND time_collect IS NOT NULL AND {predicate}
        QUALIFY row_number() OVER (
            PARTITION BY slug, time_collect::DATE ORDER BY time_collect DESC, ingest_seq DESC
        ) = 1
    ), changes AS (
        SELECT * FROM daily
        QUALIFY ({_TRACKED_COLUMNS}) IS DISTINCT FROM
            lag(({_TRACKED_COLUMNS})) OVER (PARTITION BY slug ORDER BY effective_date)
    )
    SELECT slug, (row_number() OVER book)::INT AS version_number, {_TRACKED_COLUMNS}, url, effective_date,
        coalesce(lead(effective_date) OVER book - 1, DATE '9999-12-31') AS expiration_date,
        lead(effective_date) OVER book IS NULL AS is_current
    FROM changes WINDOW book AS (PARTITION BY slug ORDER BY effective_date)
    """


PRODUCT_SCD2 = f"{WITH_LISTINGS} SELECT * FROM ({_history_sql()})"

PRODUCT_SCD2_MERGE = f"""{WITH_LISTINGS},
earlier AS ({_history_sql("batch_id < (SELECT max(batch_id) FROM staging_books)")}),
merged AS ({_history_sql()})
SELECT slug, effective_date,
    CASE WHEN o.version_number IS NULL THEN 'inserted' WHEN n.version_number IS NULL THEN 'deleted'
        ELSE 'updated' END AS change_type,
    o.version_number AS old_version_number, o.expiration_date AS old_expiration_date,
    n.version_number AS new_version_number, n.expiration_date AS new_expiration_date
FROM (SELECT * FROM earlier EXCEPT SELECT * FROM merged) o
FULL JOIN (SELECT * FROM merged EXCEPT SELECT * FROM earlier) n USING (slug, effective_date)
"""

FACT_ENRICHED = f"""{WITH_LISTINGS}
SELECT ingest_seq, batch_id, strftime(time_collect, '%Y%m%d')::INT AS date_key, l.slug,
    version_number, units AS quantity_sold, coalesce(rating_count, 0) AS review_count,
    revenue::DECIMAL(38,2) AS revenue,
    coalesce(discount_price > 0 AND discount_price < original_price, false) AS is_on_sale,
    units >= 1000 AS is_bestseller, l.url, time_collect AS crawl_timestamp,
    'hieusach.example' AS data_src
FROM listings l
LEFT JOIN ({_history_sql()}) v
    ON v.slug = l.slug AND time_collect::DATE BETWEEN effective_date AND expiration_date
"""

SALES_FROM_COUNTERS = f"""{WITH_LISTINGS}, gains AS (
    SELECT *, max(units) OVER book AS high,
        greatest(units - max(units) OVER (book ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW), 0)
            AS gain
    FROM listings WHERE slug IS NOT NULL AND time_collect IS NOT NULL AND units > 0
    WINDOW book AS (PARTITION BY slug ORDER BY time_collect, ingest_seq)
)
SELECT slug, collect_year, collect_month, count(*) AS readings, sum(gain)::BIGINT AS units_gained,
    coalesce(sum(gain * discount_price), 0) AS revenue_gained, max(high) AS counter_high
FROM gains GROUP BY ALL
"""

PRICE_HISTORY = f"""{WITH_LISTINGS}, islands AS (
    SELECT *, row_number() OVER (PARTITION BY slug ORDER BY time_collect, ingest_seq) AS place,
        row_number() OVER (PARTITION BY slug, discount_price ORDER BY time_collect, ingest_seq)
            AS place_at_price
    FROM listings WHERE slug IS NOT NULL AND time_collect IS NOT NULL AND discount_price > 0
), spells AS (
    SELECT slug, discount_price, min(place) AS first_place, min(time_collect) AS first_seen,
        max(time_collect) AS last_seen, count(*) AS observations
    FROM islands GROUP BY slug, discount_price, place - place_at_price
)
SELECT slug, (row_number() OVER book)::INT AS spell_no, discount_price, first_seen, last_seen,
    observations, lag(discount_price) OVER book AS previous_price,
    (discount_price - previous_price)::DOUBLE / previous_price::DOUBLE AS change_ratio,
    coalesce(
        discount_price
            < min(discount_price) OVER (book ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW),
        true
    ) AS is_lowest_yet
FROM spells WINDOW book AS (PARTITION BY slug ORDER BY first_place)
"""

ASSORTMENT_CHURN = f"""{WITH_LISTINGS}, seen AS (
    SELECT DISTINCT slug, collect_year, collect_month,
        dense_rank() OVER (ORDER BY collect_year, collect_month) AS crawl_no
    FROM listings WHERE slug IS NOT NULL AND time_collect IS NOT NULL
), flagged AS (
    SELECT *, lag(crawl_no) OVER book AS seen_before, lead(crawl_no) OVER book AS seen_next
    FROM seen WINDOW book AS (PARTITION BY slug ORDER BY crawl_no)
)
SELECT collect_year, collect_month, count(*) AS seen_books,
    count(*) FILTER (seen_before IS NULL) AS new_books,
    count(*) FILTER (seen_before = crawl_no - 1) AS kept_books,
    count(*) FILTER (seen_before < crawl_no - 1) AS returned_books,
    lag(count(*) FILTER (seen_next IS DISTINCT FROM crawl_no + 1), 1, 0) OVER (ORDER BY crawl_no)
        AS vanished_books
FROM flagged GROUP BY collect_year, collect_month, crawl_no
"""

PRODUCT_IDENTITY_GROUPS = f"""{WITH_LISTINGS}, spokes AS (
    SELECT DISTINCT slug, min(slug) OVER (PARTITION BY product_first_seq) AS hub
    FROM listings WHERE slug IS NOT NULL AND title <> '' AND page_count > 0
), edges AS (
    SELECT slug AS here, hub AS there FROM spokes UNION SELECT hub, slug FROM spokes
), reached AS (
    SELECT DISTINCT slug, slug AS origin FROM listings WHERE slug IS NOT NULL
    UNION
    SELECT there, origin FROM reached JOIN edges ON here = slug WHERE origin < there
)
SELECT slug, group_slug, count(*) OVER (PARTITION BY group_slug) AS group_slugs,
    (sum(count(*)) OVER (PARTITION BY group_slug))::BIGINT AS group_listings
FROM listings JOIN (SELECT slug, min(origin) AS group_slug FROM reached GROUP BY slug) USING (slug)
GROUP BY slug, group_slug
"""
