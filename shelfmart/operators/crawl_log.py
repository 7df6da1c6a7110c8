"""Crawl log analysis: run metrics, reconciliation with stored pages, and the recrawl queue.

The log has at-least-once delivery, so it may contain duplicate rows for an attempt.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.extraction.fields import ACCEPTED
from shelfmart.functions.numbers import safe_divide
from shelfmart.functions.times import seconds_between, wall_clock
from shelfmart.operators.keyed import last_per_key, join_skewed

_SUCCESS_OUTCOMES = ("inserted", "updated")


def crawl_run_metrics(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute each run's duration, counts, throughput and status from the deduplicated log."""
    outcomes = (*_SUCCESS_OUTCOMES, "failed")
    first_error = """
        min_by(error_message, struct(attempted_at, attempt_id))
        FILTER (WHERE outcome = 'failed' AND error_message IS NOT NULL)
    """
    attempt_stats = (
        attempts.drop("url", "elapsed_ms")
        .distinct()
        .groupBy("run_id")
        .agg(
            F.max("attempted_at").alias("last_attempt"),
            F.expr("concat(min(page_no), '-', max(page_no))").alias("page_range"),
            F.count("*").alias("total_found"),
            *[
                F.count_if(F.col("outcome") == name).alias(f"total_{name}")
                for name in outcomes
            ],
            F.expr(first_error).alias("error_message"),
        )
    )
    count_cols = ["total_found", *[f"total_{name}" for name in outcomes]]
    end_time = F.coalesce("last_attempt", "launched_at")
    duration = seconds_between(F.col("launched_at"), end_time)
    status = F.expr("""
        CASE WHEN total_failed = total_found THEN 'FAILED'
             WHEN total_failed = 0 THEN 'SUCCESS'
             ELSE 'PARTIAL' END
    """)
    return (
        runs.join(attempt_stats, "run_id", "left")
        .fillna(0, count_cols)
        .select(
            "run_id",
            F.to_date("launched_at").alias("crawl_date"),
            F.col("launched_at").alias("start_time"),
            end_time.alias("end_time"),
            duration.alias("duration_seconds"),
            "category_crawled",
            "page_range",
            *count_cols,
            safe_divide(F.col("total_found"), duration).alias("records_per_second"),
            safe_divide(duration, F.col("total_found")).alias("avg_processing_time"),
            status.alias("status"),
            "error_message",
        )
    )


def find_crawl_log_mismatches(
    attempts: DataFrame, page_statuses: DataFrame
) -> DataFrame:
    """Return each run's URLs whose latest logged attempt and latest stored page disagree.

    The `mismatch` is `recoverable` if the log reports a failure but the page yields a listing,
    so no refetch is needed; `unconfirmed` if the log reports a success without an accepted page;
    and `unlogged` if a stored page has no log entry.
    """
    join_keys = ["run_id", "url"]
    latest_attempts = last_per_key(attempts, join_keys, ["attempted_at", "attempt_id"])
    latest_pages = last_per_key(page_statuses, join_keys, ["fetch_id"])
    is_accepted = F.col("status").eqNullSafe(ACCEPTED)
    mismatch = (
        F.when(F.isnull("attempt_id"), "unlogged")
        .when((F.col("outcome") == "failed") & is_accepted, "recoverable")
        .when(F.col("outcome").isin(*_SUCCESS_OUTCOMES) & ~is_accepted, "unconfirmed")
    )
    return (
        latest_attempts.join(latest_pages, join_keys, "full")
        .select(
            *join_keys,
            mismatch.alias("mismatch"),
            "attempt_id",
            "outcome",
            "fetch_id",
            "status",
        )
        .filter("mismatch IS NOT NULL")
    )


def recrawl_queue(
    catalog: DataFrame, listings: DataFrame, attempts: DataFrame, stale_before: datetime
) -> DataFrame:
    """Return catalog URLs to recrawl: those `failing` since their last success, or `stale`."""
    observations = catalog.selectExpr(
        "url", "time_collect", "true AS in_catalog"
    ).unionByName(listings.selectExpr("url", "time_collect", "false AS in_catalog"))
    catalog_urls = (
        observations.filter("url != ''")
        .groupBy("url")
        .agg(
            F.max("time_collect").alias("last_seen"),
            F.max("in_catalog").alias("in_catalog"),
        )
        .filter("in_catalog")
    )
    sequenced_attempts = attempts.withColumn(
        "moment", F.struct("attempted_at", "attempt_id")
    )
    last_successes = (
        sequenced_attempts.filter(F.col("outcome").isin(*_SUCCESS_OUTCOMES))
        .groupBy("url")
        .agg(F.max("moment").alias("last_success"))
    )
    failure_counts = (
        join_skewed(
            sequenced_attempts.filter("outcome = 'failed'"), last_successes, "url"
        )
        .filter("last_success IS NULL OR moment > last_success")
        .dropDuplicates(["attempt_id"])
        .groupBy("url")
        .agg(F.count("*").alias("open_failures"))
    )
    is_stale = F.isnull("last_seen") | (F.col("last_seen") < wall_clock(stale_before))
    reason = F.when(F.col("open_failures") > 0, "failing").when(is_stale, "stale")
    return (
        catalog_urls.join(failure_counts, "url", "left")
        .fillna(0, ["open_failures"])
        .select("url", reason.alias("reason"), "last_seen", "open_failures")
        .filter("reason IS NOT NULL")
    )
