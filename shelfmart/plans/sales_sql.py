"""DuckDB SQL definitions of the sales queries."""

from shelfmart.plans.shared_sql import WITH_LISTINGS, WITH_MART

_SUMS = "sum(total_sold)::BIGINT AS total_sold, sum(total_revenue) AS total_revenue"
_TOTALS = f"count(*) AS book_count, {_SUMS}"

_RANKED_PRODUCTS = """ranked AS (
    SELECT collect_year, collect_month, product_first_seq, title, sum(units)::BIGINT AS total_sold,
        collect_year * 12 + collect_month AS month_no,
        row_number() OVER (
            PARTITION BY collect_year, collect_month ORDER BY sum(units) DESC, product_first_seq
        ) AS place
    FROM listings WHERE title IS NOT NULL AND time_collect IS NOT NULL
    GROUP BY collect_year, collect_month, product_first_seq, title
)"""

SALES_MART = f"""{WITH_MART}
SELECT collect_year, collect_month, category_2, product_first_seq AS product_id, product_first_seq,
    title, author_id, author_name, total_sold, total_revenue, avg_rating, record_count
FROM mart
JOIN (SELECT author_name, min(ingest_seq) AS author_id FROM listings GROUP BY 1) USING (author_name)
"""

TOP_PRODUCTS_MONTHLY = f"""{WITH_LISTINGS}, {_RANKED_PRODUCTS}
SELECT collect_year, collect_month, product_first_seq, title, total_sold
FROM ranked WHERE place <= 10
"""

MONTHLY_RANK_MOVEMENT = f"""{WITH_LISTINGS}, {_RANKED_PRODUCTS}, streaks AS (
    SELECT product_first_seq, month_no, 1 AS months FROM ranked WHERE place <= 10
    UNION ALL
    SELECT r.product_first_seq, r.month_no, s.months + 1
    FROM streaks s
    JOIN ranked r ON r.product_first_seq = s.product_first_seq AND r.month_no = s.month_no + 1
    WHERE r.place <= 10
)
SELECT r.collect_year, r.collect_month, r.place::INT AS rank_no, r.product_first_seq, r.title,
    r.total_sold, p.place AS previous_rank, max(s.months) AS months_on_chart
FROM ranked r
JOIN streaks s ON s.product_first_seq = r.product_first_seq AND s.month_no = r.month_no
LEFT JOIN ranked p ON p.product_first_seq = r.product_first_seq AND p.month_no = r.month_no - 1
GROUP BY ALL
"""

REFRESH_MARTS = f"""{WITH_MART}, {_RANKED_PRODUCTS}
SELECT 'sales_mart' AS mart, collect_year, collect_month, count(*) AS row_count,
    sum(total_sold)::BIGINT AS total_sold
FROM mart GROUP BY ALL
UNION ALL
SELECT 'top_10_monthly', collect_year, collect_month, count(*), sum(total_sold)::BIGINT
FROM ranked WHERE place <= 10 GROUP BY ALL
"""

_EARLIER_BATCHES = (
    "(FROM staging_books WHERE batch_id < (SELECT max(batch_id) FROM staging_books))"
)

MART_INCREMENTAL_REFRESH = f"""{WITH_MART}, earlier AS (
    {WITH_MART.replace("staging_books", _EARLIER_BATCHES)} FROM mart
), changed AS (
    SELECT DISTINCT collect_year, collect_month, true AS was_rebuilt
    FROM (FROM mart EXCEPT FROM earlier)
), sold AS (
    SELECT collect_year, collect_month, sum(total_sold)::BIGINT AS sold_before
    FROM earlier GROUP BY ALL
)
SELECT collect_year, collect_month, coalesce(was_rebuilt, false) AS was_rebuilt,
    coalesce(sold_before, 0) AS sold_before, count(*) AS mart_rows, {_SUMS},
    sum(record_count)::BIGINT AS record_count
FROM mart
LEFT JOIN changed USING (collect_year, collect_month)
LEFT JOIN sold USING (collect_year, collect_month)
GROUP BY ALL
"""

MART_RECONCILIATION = f"""{WITH_LISTINGS}
SELECT batch_id,
    CASE WHEN time_collect IS NULL THEN 'no_time' WHEN title IS NULL THEN 'no_product'
        WHEN author_name IS NULL THEN 'no_author' WHEN category_1 IS NULL THEN 'no_category'
        WHEN units <= 0 THEN 'no_sales' ELSE 'in_mart' END AS fate,
    count(*) AS listings, sum(units)::BIGINT AS total_sold, sum(revenue) AS total_revenue
FROM listings GROUP BY ALL
"""

EXPORT_BI_BUNDLE = f"""{WITH_MART}, sizes AS (
    SELECT 'sales_data' AS dataset, count(*) AS row_count, {_SUMS} FROM mart
    UNION ALL SELECT 'authors', count(DISTINCT author_name), {_SUMS} FROM mart
    UNION ALL SELECT 'categories', count(DISTINCT category_2), {_SUMS}
        FROM mart WHERE category_2 IS NOT NULL
    UNION ALL SELECT 'timeseries', count(DISTINCT (collect_year, collect_month)), {_SUMS} FROM mart
    UNION ALL SELECT 'top_books', count(*), {_SUMS}
        FROM (SELECT * FROM mart ORDER BY total_sold DESC, total_revenue DESC LIMIT 50)
)
SELECT dataset, '20260101_000000' AS run_stamp, row_count,
    coalesce(total_sold, 0) AS total_sold, coalesce(total_revenue, 0) AS total_revenue
FROM sizes
"""

DASHBOARD_KPIS = f"""{WITH_MART}
SELECT count(*) AS total_books, coalesce(sum(total_sold), 0)::BIGINT AS total_sold,
    coalesce(sum(total_revenue), 0) AS total_revenue,
    count(DISTINCT author_name) AS total_authors, count(DISTINCT category_2) AS total_categories
FROM mart
"""

DASHBOARD_BUILD = DASHBOARD_KPIS

SALES_EXTRACT = f"""{WITH_MART}
SELECT collect_year, collect_month, category, title, author_name, total_sold, total_revenue,
    avg_rating, record_count, total_revenue::DOUBLE / 1e9 AS revenue_billions,
    total_revenue::DOUBLE / total_sold AS price_per_book
FROM mart
"""

SALES_SCATTER = f"{WITH_MART} SELECT total_sold, total_revenue, avg_rating FROM mart"

AUTHOR_SUMMARY = f"""{WITH_MART}
SELECT author_name, count(*) AS book_count, sum(total_sold)::BIGINT AS total_books_sold,
    sum(total_revenue) AS total_revenue_author, avg(avg_rating) AS avg_author_rating
FROM mart GROUP BY ALL
"""

CATEGORY_SUMMARY = f"""{WITH_MART}
SELECT category_2 AS category, {_TOTALS}, avg(avg_rating) AS avg_rating,
    avg(total_sold) AS avg_sold_per_book
FROM mart WHERE category_2 IS NOT NULL GROUP BY ALL
"""

MONTHLY_TIMESERIES = f"""{WITH_MART}
SELECT collect_year, collect_month, sum(total_sold)::BIGINT AS monthly_sold,
    sum(total_revenue) AS monthly_revenue, count(*) AS book_count,
    avg(avg_rating) AS monthly_avg_rating
FROM mart GROUP BY ALL
"""

YEARLY_TOTALS = f"{WITH_MART} SELECT collect_year, {_TOTALS} FROM mart GROUP BY ALL"

MONTH_OF_YEAR_TOTALS = (
    f"{WITH_MART} SELECT collect_month, {_TOTALS} FROM mart GROUP BY ALL"
)

PERIOD_TOTALS = f"""{WITH_MART}
SELECT 'year' AS grain, collect_year AS period_no, {_SUMS}, count(*) AS book_count
FROM mart GROUP BY ALL
UNION ALL
SELECT 'month_of_year', collect_month, {_SUMS}, count(*) FROM mart GROUP BY ALL
"""


def _top_rows_sql(sort_col: str, tiebreak_col: str, n: int) -> str:
    return f"""{WITH_MART}
    SELECT row_number() OVER (
            ORDER BY {sort_col} DESC, {tiebreak_col} DESC, collect_year, collect_month, product_first_seq,
                author_name, category_2 NULLS FIRST
        )::INT AS rank_no,
        collect_year, collect_month, title, author_name, category_2 AS category,
        total_sold, total_revenue, avg_rating, record_count
    FROM mart QUALIFY rank_no <= {n}
    """


TOP_REVENUE_BOOKS = _top_rows_sql("total_revenue", "total_sold", 10)

TOP_BOOKS = f"""
SELECT 'units' AS ranking, * FROM ({_top_rows_sql("total_sold", "total_revenue", 50)})
UNION ALL SELECT 'revenue', * FROM ({TOP_REVENUE_BOOKS})
"""

TOP_BESTSELLERS = f"""
SELECT rank_no, title, total_sold, author_name, collect_year
FROM ({_top_rows_sql("total_sold", "total_revenue", 10)})
"""

TOP_AUTHORS = f"""{WITH_MART}
SELECT row_number() OVER (ORDER BY total_sold DESC, author_name)::INT AS rank_no, *
FROM (SELECT author_name, {_TOTALS} FROM mart GROUP BY ALL) QUALIFY rank_no <= 10
"""

CATEGORY_DISTRIBUTION = f"""{WITH_MART}
SELECT row_number() OVER (ORDER BY book_count DESC, category_2)::INT AS rank_no, *
FROM (SELECT category_2, {_TOTALS} FROM mart WHERE category_2 IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 15
"""

TOP_AUTHORS_AND_CATEGORIES = f"""
SELECT 'authors' AS ranking, * RENAME (author_name AS label) FROM ({TOP_AUTHORS})
UNION ALL SELECT 'categories', * FROM ({CATEGORY_DISTRIBUTION})
"""

RATING_HISTOGRAM = f"""{WITH_MART}, rated AS (
    SELECT avg_rating AS stars FROM mart WHERE avg_rating > 0
), span AS (
    SELECT CASE WHEN min(stars) = max(stars) THEN 0.5 ELSE 0 END AS margin,
        min(stars) - margin AS low, max(stars) + margin AS high, avg(stars) AS mean_rating
    FROM rated HAVING count(*) > 0
), bins AS (
    SELECT bin_no::INT AS bin_no, low + (high - low) / 20 * (bin_no - 1) AS bin_low,
        low + (high - low) / 20 * bin_no AS bin_high, mean_rating
    FROM (SELECT *, unnest(range(1, 21)) AS bin_no FROM span)
)
SELECT bin_no, bin_low, bin_high,
    (
        SELECT count(*) FROM rated
        WHERE stars >= bin_low - 1e-9 AND (stars < bin_high - 1e-9 OR bin_no = 20)
    ) AS book_count,
    mean_rating
FROM bins
"""

BI_MEASURES = f"""{WITH_MART}
SELECT category, collect_year, collect_month, author_name, sum(total_revenue) AS total_revenue,
    sum(total_sold)::BIGINT AS total_sold,
    sum(total_revenue)::DOUBLE / sum(total_sold) AS average_price,
    avg(avg_rating) AS average_rating, count(DISTINCT author_name) AS unique_authors,
    first(title ORDER BY total_sold DESC, title DESC) AS top_performer
FROM mart
GROUP BY GROUPING SETS (CUBE (category, collect_year, collect_month), (author_name))
HAVING count(*) > 0
"""

REVENUE_GROWTH = f"""{WITH_MART}, monthly AS (
    SELECT collect_year, collect_month, sum(total_revenue) AS revenue,
        collect_year * 12 + collect_month AS month_no
    FROM mart GROUP BY ALL
)
SELECT m.collect_year, m.collect_month, m.revenue AS monthly_revenue, p.revenue AS previous_revenue,
    coalesce((m.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0)::DOUBLE, 0) AS revenue_growth
FROM monthly m LEFT JOIN monthly p ON p.month_no = m.month_no - 1
"""

_MONTH_CELLS = ", ".join(
    f"sum(total_revenue) FILTER (collect_month = {month}) AS m{month:02d}"
    for month in range(1, 13)
)

CATEGORY_PERIOD_MATRIX = f"""{WITH_MART}
SELECT category, collect_year, {_MONTH_CELLS}, sum(total_revenue) AS year_revenue
FROM mart GROUP BY ALL
"""

PRICE_SEGMENTS = f"""{WITH_MART}, banded AS (
    SELECT *, total_revenue::DOUBLE / total_sold AS price,
        CASE WHEN price < 50000 THEN 1 WHEN price < 100000 THEN 2 WHEN price < 200000 THEN 3
            WHEN price < 500000 THEN 4 ELSE 5 END AS band
    FROM mart
)
SELECT 'month' AS slice_name, collect_year, collect_month, NULL::TEXT AS category, band, {_TOTALS}
FROM banded GROUP BY collect_year, collect_month, band
UNION ALL SELECT 'all', NULL, NULL, NULL, band, {_TOTALS} FROM banded GROUP BY band
UNION ALL SELECT 'category', NULL, NULL, category, band, {_TOTALS}
FROM banded GROUP BY category, band
"""

RATING_BY_CATEGORY = f"""{WITH_MART}
SELECT category, count(*) AS rated_rows,
    count(*) FILTER (stars < 2) AS stars_1, count(*) FILTER (floor(stars) = 2) AS stars_2,
    count(*) FILTER (floor(stars) = 3) AS stars_3, count(*) FILTER (floor(stars) = 4) AS stars_4,
    count(*) FILTER (stars >= 5) AS stars_5,
    first(title ORDER BY stars DESC, title DESC) AS top_rated_title,
    CASE WHEN count(DISTINCT stars) > 1 AND count(DISTINCT total_sold) > 1
        THEN corr(stars, total_sold) END AS rating_sales_correlation
FROM (SELECT *, round(avg_rating, 6) AS stars FROM mart) WHERE stars > 0 GROUP BY category
"""

TOP_AUTHORS_BY_UNITS = f"""{WITH_LISTINGS}
SELECT row_number() OVER (ORDER BY sum(units) DESC, author_name)::INT AS rank_no, author_name,
    sum(units)::BIGINT AS total_sold
FROM listings WHERE author_name IS NOT NULL GROUP BY author_name QUALIFY rank_no <= 5
"""

AVG_PRICE_BY_CATEGORY = """
SELECT category_1, avg(discount_price)::DOUBLE AS avg_price
FROM staging_books WHERE category_1 IS NOT NULL GROUP BY ALL
"""

DISCOUNT_SALES_CORRELATION = " UNION ALL ".join(f"""
    SELECT '{measure}' AS measure,
        nullif(corr({measure}, discount_percent), 'NaN') AS discount_percent,
        nullif(corr({measure}, sold_count_numeric), 'NaN') AS sold_count_numeric
    FROM staging_books
    """ for measure in ("discount_percent", "sold_count_numeric"))

INSIGHTS_REPORT = f"""
SELECT 'top_authors' AS section, author_name AS label, total_sold::DOUBLE AS metric
FROM ({TOP_AUTHORS_BY_UNITS})
UNION ALL SELECT 'avg_price', * FROM ({AVG_PRICE_BY_CATEGORY})
UNION ALL
SELECT 'correlation', 'discount_vs_units', nullif(corr(discount_percent, sold_count_numeric), 'NaN')
FROM staging_books
"""

DISCOUNT_PERFORMANCE = f"""{WITH_LISTINGS}
SELECT collect_year, collect_month,
    (((original_price - discount_price) * 1000)::HUGEINT // (original_price * 100)::HUGEINT)::INT
        * 10 AS depth_from,
    count(*) AS listings, sum(greatest(units, 0))::BIGINT AS total_sold,
    sum(greatest(revenue, 0)) AS total_revenue,
    sum(greatest(units, 0) * (original_price - discount_price)) AS discount_given,
    avg(greatest(units, 0)) AS avg_sold
FROM listings
WHERE time_collect IS NOT NULL AND discount_price > 0 AND discount_price <= original_price
GROUP BY ALL
"""

AUTHOR_REVENUE_RANKING = f"""{WITH_MART}
SELECT author_name, row_number() OVER ranks AS rank_no, total_sold, total_revenue,
    total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (), 0)::DOUBLE AS revenue_share,
    (sum(total_revenue) OVER ranks)::DOUBLE / nullif(sum(total_revenue) OVER (), 0)::DOUBLE
        AS cumulative_share
FROM (SELECT author_name, {_SUMS} FROM mart GROUP BY ALL)
WINDOW ranks AS (ORDER BY total_revenue DESC, author_name)
"""

TOP_RATED_BOOKS = f"""{WITH_LISTINGS}, rated AS (
    SELECT product_first_seq, title, author_name, sum(units) AS sold,
        ((sum(rating) * 2000000)::BIGINT + count(rating)) // (2 * count(rating)) AS millionths
    FROM sales
    GROUP BY collect_year, collect_month, first_category_2, product_first_seq, title, author_name
), books AS (
    SELECT product_first_seq, title, author_name,
        (floor(avg(millionths) + 0.5)::BIGINT * 0.000001)::DECIMAL(7,6) AS book_rating,
        count(*) AS rated_rows, sum(sold)::BIGINT AS total_sold
    FROM rated WHERE millionths BETWEEN 1 AND 5000000 GROUP BY ALL
)
SELECT *, (row_number() OVER (
    ORDER BY book_rating DESC, total_sold DESC, product_first_seq, author_name
))::INT AS rank_no
FROM books QUALIFY rank_no <= 50
"""
