"""Running totals for dashboards. There is no watermark, so late rows still update their period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmart.functions.listings import is_mart_eligible
from shelfmart.functions.text import coalesce_empty
from shelfmart.functions.times import MONTH_KEY, hour_start, month_columns
from shelfmart.operators.marts import sales_measures
from shelfmart.schemas import REVENUE
from shelfmart.sources.tables import Table
from shelfmart.streaming.batches import Progress, start_upsert_stream
from shelfmart.warehouse import Warehouse

# Minimum attempt count and failure rate for an hour to trigger an alert.
ALERT_ATTEMPTS = 5
ALERT_FAILURE_RATE = 0.5


def category_sales(warehouse: Warehouse) -> Table:
    """Return the table of sales by month and second-level category."""
    columns = {
        "collect_year": "int",
        "collect_month": "int",
        "category": "string",
        "total_sold": "bigint",
        "total_revenue": REVENUE,
        "avg_rating": "double",
        "record_count": "bigint",
    }
    return warehouse.table("live/category_sales", columns)


def crawl_health(warehouse: Warehouse) -> Table:
    """Return the table of hourly crawler attempts, failures and latency."""
    columns = {
        "hour_start": "timestamp_ntz",
        "attempts": "bigint",
        "failed": "bigint",
        "failure_rate": "double",
        "avg_elapsed_ms": "double",
        "is_alert": "boolean",
    }
    return warehouse.table("live/crawl_health", columns)


def stream_category_sales(
    listings: DataFrame, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Incrementally update `category_sales`. The state holds one row per month and category."""
    key_columns = [*MONTH_KEY, "category"]
    totals = (
        listings.filter(is_mart_eligible())
        .withColumns({**month_columns(), "category": coalesce_empty("category_2")})
        .groupBy(*key_columns)
        .agg(*sales_measures())
    )
    return start_upsert_stream(totals, category_sales(warehouse), key_columns, progress)


def stream_crawl_health(
    attempts: DataFrame, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Incrementally update `crawl_health`, deduplicating attempts however late duplicates arrive.

    The state retains every attempt ID, so use the RocksDB state store for large logs.
    """
    attempt_log = attempts.select("attempt_id", "attempted_at", "elapsed_ms", "outcome")
    num_attempts = F.count("*")
    num_failed = F.count_if(F.col("outcome") == "failed")
    is_alert = (num_attempts >= ALERT_ATTEMPTS) & (
        num_failed >= num_attempts * ALERT_FAILURE_RATE
    )
    totals = (
        attempt_log.dropDuplicates(["attempt_id"])
        .groupBy(hour_start("attempted_at").alias("hour_start"))
        .agg(
            num_attempts.alias("attempts"),
            num_failed.alias("failed"),
            (num_failed / num_attempts).alias("failure_rate"),
            F.avg("elapsed_ms").alias("avg_elapsed_ms"),
            is_alert.alias("is_alert"),
        )
    )
    return start_upsert_stream(
        totals, crawl_health(warehouse), ["hour_start"], progress
    )
