"""DuckDB SQL definitions of the crawl log queries. Page queries are omitted: SQL can't parse HTML."""

CRAWL_RUN_METRICS = """
SELECT run_id, launched_at::DATE AS crawl_date, launched_at AS start_time,
    coalesce(max(attempted_at), launched_at) AS end_time,
    date_diff('second', launched_at, end_time) AS duration_seconds, category_crawled,
    min(page_no) || '-' || max(page_no) AS page_range, count(attempt_id) AS total_found,
    count(*) FILTER (outcome = 'inserted') AS total_inserted,
    count(*) FILTER (outcome = 'updated') AS total_updated,
    count(*) FILTER (outcome = 'failed') AS total_failed,
    total_found / nullif(duration_seconds, 0) AS records_per_second,
    duration_seconds / nullif(total_found, 0) AS avg_processing_time,
    CASE WHEN total_failed = total_found THEN 'FAILED' WHEN total_failed = 0 THEN 'SUCCESS'
        ELSE 'PARTIAL' END AS status,
    first(error_message ORDER BY attempted_at, attempt_id)
        FILTER (outcome = 'failed' AND error_message IS NOT NULL) AS error_message
FROM crawl_runs LEFT JOIN (SELECT DISTINCT * FROM crawl_attempts) USING (run_id)
GROUP BY run_id, launched_at, category_crawled
"""

RECRAWL_QUEUE = """
WITH tries AS (
    SELECT url, outcome, bool_or(coalesce(outcome IN ('inserted', 'updated'), false)) OVER (
        PARTITION BY url ORDER BY attempted_at DESC, attempt_id DESC
    ) AS succeeded_since
    FROM (SELECT DISTINCT * FROM crawl_attempts)
), sightings AS (
    SELECT url, time_collect FROM catalog_books
    UNION ALL SELECT url, time_collect FROM staging_books
), urls AS (
    SELECT url,
        (SELECT max(time_collect) FROM sightings s WHERE s.url = c.url) AS last_seen,
        (
            SELECT count(*) FROM tries t
            WHERE t.url = c.url AND outcome = 'failed' AND NOT succeeded_since
        ) AS open_failures
    FROM (SELECT DISTINCT url FROM catalog_books WHERE url <> '') c
)
SELECT url, if(open_failures > 0, 'failing', 'stale') AS reason, last_seen, open_failures
FROM urls WHERE open_failures > 0 OR last_seen IS NULL OR last_seen < TIMESTAMP '2025-10-01'
"""
