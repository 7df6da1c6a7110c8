"""DuckDB SQL definitions of the streaming jobs' final output."""

from shelfmart.plans.catalog_sql import FIRST_UNKNOWN_LISTINGS
from shelfmart.plans.shared_sql import WITH_LISTINGS

STREAM_NEW_LISTINGS = FIRST_UNKNOWN_LISTINGS

STREAM_CATEGORY_SALES = f"""{WITH_LISTINGS}
SELECT collect_year, collect_month, coalesce(category_2, '') AS category,
    sum(units)::BIGINT AS total_sold, sum(revenue) AS total_revenue,
    avg(rating)::DOUBLE AS avg_rating, count(*) AS record_count
FROM sales GROUP BY ALL
"""

STREAM_CRAWL_HEALTH = """
SELECT date_trunc('hour', attempted_at) AS hour_start, count(*) AS attempts,
    count(*) FILTER (outcome = 'failed') AS failed, failed / attempts AS failure_rate,
    avg(elapsed_ms) AS avg_elapsed_ms, attempts >= 5 AND 2 * failed >= attempts AS is_alert
FROM (SELECT DISTINCT * FROM crawl_attempts) GROUP BY 1
"""

STREAM_PRICE_DROPS = f"""{WITH_LISTINGS}, fresh AS (
    SELECT * FROM listings
    WHERE slug IS NOT NULL AND time_collect IS NOT NULL AND discount_price > 0
    QUALIFY coalesce(time_collect > max(time_collect) OVER (
        PARTITION BY slug ORDER BY ingest_seq ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
    ), true)
)
SELECT ingest_seq, slug, time_collect, discount_price, lag(time_collect) OVER book AS previous_time,
    lag(discount_price) OVER book AS previous_price,
    1 - discount_price::DOUBLE / previous_price::DOUBLE AS drop_ratio
FROM fresh WINDOW book AS (PARTITION BY slug ORDER BY ingest_seq)
QUALIFY discount_price * 5 <= previous_price * 4
"""
