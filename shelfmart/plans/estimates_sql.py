"""DuckDB SQL definition of the sales forecast. Other estimates are tested against error bounds."""

from shelfmart.plans.shared_sql import WITH_MART

FORECAST_CATEGORY_SALES = f"""{WITH_MART}, series AS (
    SELECT category, collect_year * 12 + collect_month AS month_no, sum(total_sold) AS sold
    FROM mart GROUP BY ALL
), lines AS (
    SELECT category, count(*) AS months_used, regr_slope(sold, month_no) AS monthly_trend,
        regr_intercept(sold, month_no) AS intercept,
        (SELECT max(month_no) FROM series) + unnest([1, 2, 3]) AS ahead
    FROM series GROUP BY category HAVING count(*) >= 6
)
SELECT category, (ahead - 1) // 12 AS collect_year, (ahead - 1) % 12 + 1 AS collect_month,
    months_used, monthly_trend, greatest(intercept + monthly_trend * ahead, 0) AS forecast_sold
FROM lines
"""
