"""DuckDB SQL definitions of the star schema and dimension queries.

On an initial load, a dimension member's surrogate key is the `ingest_seq` of its first row.
"""

from shelfmart.plans.feeds_sql import CSV_STAGING_REFRESH
from shelfmart.plans.shared_sql import WITH_LISTINGS, folded, slugify_sql


def _member_id_sql(key: str) -> str:
    return f"CASE WHEN l.{key} IS NOT NULL THEN min(l.ingest_seq) OVER (PARTITION BY l.{key}) END"


WAREHOUSE_LOAD = f"""{WITH_LISTINGS}
SELECT l.ingest_seq, l.batch_id, l.ingest_seq AS fact_id, p.ingest_seq AS product_id,
    {_member_id_sql("author_name")} AS author_id,
    {_member_id_sql("publisher_name")} AS publisher_id,
    {_member_id_sql("supplier_name")} AS supplier_id,
    c.ingest_seq AS category_id,
    {_member_id_sql("time_collect")} AS date_id,
    p.title, p.language, p.page_count, p.weight, p.dimensions, p.publish_year, p.url, p.url_img,
    l.author_name, l.publisher_name, l.supplier_name, c.category_1, c.category_2, c.category_3,
    l.time_collect, l.original_price, l.discount_price, l.discount_percent, l.rating,
    l.rating_count, l.sold_count_numeric
FROM listings l
LEFT JOIN staging_books p ON p.ingest_seq = l.product_first_seq
LEFT JOIN staging_books c ON c.ingest_seq = l.category_first_seq
"""

LOAD_FACT = f"""
SELECT fact_id, batch_id, category_id, supplier_id, publisher_id, author_id, product_id, date_id,
    original_price, discount_price, discount_percent, rating, rating_count, sold_count_numeric
FROM ({WAREHOUSE_LOAD})
"""


def _new_member_count_sql(key: str) -> str:
    return f"""(
        SELECT count(member)
        FROM (SELECT {key} AS member, min(batch_id) AS arrival FROM listings GROUP BY 1)
        WHERE arrival = batches.batch_id
    )"""


WAREHOUSE_INCREMENTAL_LOAD = f"""{WITH_LISTINGS}, batches AS (
    SELECT batch_id, count(*) AS fact_rows, sum(units)::BIGINT AS total_units
    FROM listings GROUP BY ALL
)
SELECT *,
    {_new_member_count_sql("author_name")} AS new_authors,
    {_new_member_count_sql("publisher_name")} AS new_publishers,
    {_new_member_count_sql("supplier_name")} AS new_suppliers,
    {_new_member_count_sql("category_first_seq")} AS new_categories,
    {_new_member_count_sql("product_first_seq")} AS new_products,
    {_new_member_count_sql("time_collect")} AS new_dates
FROM batches
"""

LOAD_DIM_AUTHOR = f"""{WITH_LISTINGS}
SELECT author_name, author_id, author_id AS previous_id FROM stored_authors
UNION ALL
SELECT author_name,
    min(ingest_seq) + greatest(
        (SELECT max(author_id) FROM stored_authors) + 1 - (SELECT min(ingest_seq) FROM listings), 0
    ),
    NULL
FROM listings ANTI JOIN stored_authors USING (author_name)
WHERE author_name IS NOT NULL GROUP BY author_name
"""

ASSIGN_SURROGATE_KEYS = f"""
SELECT (SELECT greatest(max(author_id), 0) FROM stored_authors)
    + row_number() OVER (ORDER BY author_name) AS author_id, author_name
FROM ({LOAD_DIM_AUTHOR}) WHERE previous_id IS NULL
"""


def _party_dimension_sql(role: str) -> str:
    return f"""{WITH_LISTINGS}
    SELECT min(ingest_seq) AS {role}_id, {role}_name, min(ingest_seq) AS first_seq,
        min(batch_id) AS first_batch_id
    FROM listings WHERE {role}_name IS NOT NULL GROUP BY ALL
    """


LOAD_DIM_PUBLISHER = _party_dimension_sql("publisher")

LOAD_DIM_SUPPLIER = _party_dimension_sql("supplier")

LOAD_DIM_CATEGORY = f"""{WITH_LISTINGS}
SELECT ingest_seq AS category_id, category_1, category_2, category_3, ingest_seq AS first_seq,
    min(batch_id) OVER (PARTITION BY category_first_seq) AS first_batch_id
FROM listings QUALIFY ingest_seq = category_first_seq
"""

LOAD_DIM_PRODUCT = f"""{WITH_LISTINGS}
SELECT product_first_seq, ingest_seq AS product_id, title, language, page_count, weight, dimensions,
    publish_year, url, url_img
FROM listings WHERE ingest_seq = product_first_seq
"""

LOAD_DIM_DATE = f"""{WITH_LISTINGS}
SELECT time_collect, min(ingest_seq) AS date_id, time_collect::DATE AS collect_date, collect_year,
    collect_month, day(time_collect)::INT AS collect_day, hour(time_collect)::INT AS collect_hour
FROM listings WHERE time_collect IS NOT NULL GROUP BY ALL
"""

CALENDAR_DIM = """
WITH days AS (
    SELECT unnest(range(
        date_trunc('year', min(time_collect)),
        date_trunc('year', max(time_collect)) + INTERVAL 1 YEAR,
        INTERVAL 1 DAY
    ))::DATE AS d
    FROM staging_books
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, dayname(d) AS day_of_week,
    ['Thứ Hai', 'Thứ Ba', 'Thứ Tư', 'Thứ Năm', 'Thứ Sáu', 'Thứ Bảy', 'Chủ Nhật'][isodow(d)]
        AS day_of_week_vn,
    day(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year,
    date_trunc('week', d)::DATE AS week_start_date,
    date_trunc('week', d)::DATE + 6 AS week_end_date,
    week(d)::INT AS week_of_year, month(d)::INT AS month, monthname(d) AS month_name,
    strftime(d, '%Y-%m') AS month_year, quarter(d)::INT AS quarter,
    'Q' || quarter(d) AS quarter_name, year(d)::INT AS year, day(d) = 1 AS is_first_day_of_month,
    day(d + 1) = 1 AS is_last_day_of_month, isodow(d) > 5 AS is_weekend,
    count(holiday_date) > 0 AS is_holiday, isodow(d) <= 5 AND count(holiday_date) = 0 AS is_workday,
    min(holiday_name) AS holiday_name
FROM days LEFT JOIN holidays ON holiday_date = d GROUP BY d
"""

AUTHOR_PROFILE = f"""{WITH_LISTINGS}
SELECT author_name, {slugify_sql("author_name")} AS slug,
    {folded("author_name")} AS author_name_normalized,
    count(DISTINCT product_first_seq) AS total_books, sum(units)::BIGINT AS total_sold,
    avg(rating)::DOUBLE AS avg_rating
FROM listings WHERE author_name IS NOT NULL GROUP BY author_name
"""


def _party_profile_sql(role: str) -> str:
    return f"""{WITH_LISTINGS}
    SELECT '{role}' AS party_role, {role}_name AS party_name, {slugify_sql(f"{role}_name")} AS slug,
        count(DISTINCT product_first_seq) AS total_products, avg(rating)::DOUBLE AS avg_rating
    FROM listings WHERE {role}_name IS NOT NULL GROUP BY {role}_name
    """


PUBLISHER_PROFILE = f"""
SELECT party_name AS publisher_name, slug, total_products AS total_books, avg_rating
FROM ({_party_profile_sql("publisher")})
"""

SUPPLIER_PROFILE = f"""
SELECT party_name AS supplier_name, slug, total_products FROM ({_party_profile_sql("supplier")})
"""

PUBLISHER_SUPPLIER_PROFILES = f"""
SELECT * FROM ({_party_profile_sql("publisher")}) UNION ALL SELECT * FROM ({_party_profile_sql("supplier")})
"""

CATEGORY_HIERARCHY = f"""{WITH_LISTINGS}, first_level AS (
    SELECT * FROM listings WHERE trim(category_1, ' ') <> ''
), second_level AS (
    SELECT * FROM first_level WHERE trim(category_2, ' ') <> ''
), nodes AS (
    SELECT category_1 AS level_1, category_2 AS level_2, category_3 AS level_3, 3 AS category_level,
        category_1 || ' > ' || category_2 AS parent_path, product_first_seq
    FROM second_level WHERE trim(category_3, ' ') <> ''
    UNION ALL
    SELECT category_1, category_2, NULL, 2, category_1, product_first_seq FROM second_level
    UNION ALL
    SELECT category_1, NULL, NULL, 1, NULL, product_first_seq FROM first_level
)
SELECT level_1, level_2, level_3, category_level, full_path, parent_path,
    {slugify_sql("full_path")} AS slug, count(DISTINCT product_first_seq) AS total_products
FROM (SELECT *, concat_ws(' > ', level_1, level_2, level_3) AS full_path FROM nodes) GROUP BY ALL
"""

AUTHOR_NAME_VARIANTS = f"""{WITH_LISTINGS}, spellings AS (
    SELECT author_name, {slugify_sql("author_name")} AS name_key, count(*) AS listings
    FROM listings GROUP BY ALL
)
SELECT author_name, name_key,
    first_value(author_name) OVER (PARTITION BY name_key ORDER BY listings DESC, author_name)
        AS canonical_name,
    listings, count(*) OVER (PARTITION BY name_key) AS variants
FROM spellings WHERE name_key <> '' QUALIFY variants > 1
"""

COAUTHOR_CREDIT = f"""{WITH_LISTINGS}, teams AS (
    SELECT units, revenue,
        list_distinct([nullif(trim(piece, ' '), '') FOR piece IN string_split(author, ',')]) AS team
    FROM sales
)
SELECT person_name, count(*) AS listings, count(*) FILTER (len(team) > 1) AS shared_listings,
    sum(units / len(team)) AS credited_sold, sum(revenue::DOUBLE / len(team)) AS credited_revenue,
    len(list_distinct(flatten(list(team)))) - 1 AS coauthors
FROM (SELECT *, unnest(team) AS person_name FROM teams) GROUP BY person_name
"""

_STAGED_AND_IMPORTED = f"""(
    SELECT row_number() OVER () AS ingest_seq, * FROM (
        SELECT * EXCLUDE (ingest_seq) FROM staging_books
        UNION ALL BY NAME FROM ({CSV_STAGING_REFRESH})
    )
)"""

CSV_TO_WAREHOUSE = f"""{WITH_LISTINGS.replace("staging_books", _STAGED_AND_IMPORTED)}, sold AS (
    SELECT collect_year, collect_month, sum(units)::BIGINT AS sold, sum(revenue) AS earned
    FROM sales GROUP BY ALL
)
SELECT collect_year, collect_month, count(*) AS fact_rows, count(line_id) AS imported_rows,
    count(DISTINCT product_first_seq) AS products, count(DISTINCT author_name) AS authors,
    coalesce(sold, 0) AS total_sold, coalesce(earned, 0) AS total_revenue
FROM listings LEFT JOIN sold USING (collect_year, collect_month) GROUP BY ALL
"""

_MISSING_KEYS = {
    "date_key": "time_collect IS NULL",
    "product_key": "(time_collect IS NULL OR slug IS NULL)",
    **{
        f"{role}_key": f"{role}_name IS NULL"
        for role in ("author", "publisher", "supplier")
    },
    "category_key": "coalesce(trim(category_1, ' '), '') = ''",
}


def _fact_rule_sql(
    name: str, description: str, severity: str, fail_condition: str, action: str
) -> str:
    return f"""
    SELECT 'fact_book_sales' AS table_name, '{name}' AS rule_name,
        '{description}' AS rule_description, '{severity}' AS severity, count(*) AS records_checked,
        count(*) FILTER ({fail_condition}) AS records_failed, '{action}' AS action,
        count(*) FILTER (NOT ({" OR ".join(_MISSING_KEYS.values())})) AS records_published
    FROM listings
    """


_RULES = [
    *[
        _fact_rule_sql(
            f"{key}_not_null",
            f"{key} must not be null.",
            "CRITICAL",
            fail_condition,
            "quarantine",
        )
        for key, fail_condition in _MISSING_KEYS.items()
    ],
    *[
        _fact_rule_sql(
            f"{name}_in_range",
            f"{column} must be null or lie between 0 and {max_value}.",
            "WARNING",
            f"{column} NOT BETWEEN 0 AND {max_value}",
            "auto_fix",
        )
        for name, column, max_value in [
            ("percent", "discount_percent", 100),
            ("rating", "rating", 5),
        ]
    ],
    *[
        f"""SELECT 'dim_{name}', 'slug_unique', 'No two rows may have the same slug.', 'INFO',
            count(*), count(*) - count(DISTINCT slug), 'logged', count(*) FROM ({dimension_sql})"""
        for name, dimension_sql in [
            ("author", AUTHOR_PROFILE),
            ("publisher", PUBLISHER_PROFILE),
            ("supplier", SUPPLIER_PROFILE),
            ("category", CATEGORY_HIERARCHY),
        ]
    ],
]

EXTENDED_WAREHOUSE_AUDIT = f"""{WITH_LISTINGS}
SELECT * EXCLUDE (action), if(records_failed > 0, action, 'none') AS action_taken
FROM ({" UNION ALL ".join(_RULES)})
"""
