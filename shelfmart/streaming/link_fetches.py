"""Stream-stream join of list page links to the product fetches that follow within an hour."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmart.extraction.layouts import LIST_LAYOUT, ListLayout
from shelfmart.extraction.links import extract_product_links
from shelfmart.functions.times import seconds_between, wall_clock, watermark_time
from shelfmart.sources.scratch import materialize
from shelfmart.sources.tables import Table
from shelfmart.streaming.batches import Progress, start_stream
from shelfmart.warehouse import Warehouse

WAIT_SECONDS = 3600
WATERMARK_DELAY = "1 minute"
SALT_BUCKETS = 4

_LINK_COLUMNS = {
    "list_id": "bigint",
    "link_no": "int",
    "run_id": "bigint",
    "url": "string",
    "listed_at": "timestamp_ntz",
}


def link_fetches(warehouse: Warehouse) -> Table:
    """Return the table of link-fetch matches. An unmatched link has one row with null `fetch_id`."""
    columns = {**_LINK_COLUMNS, "fetch_id": "bigint", "lag_seconds": "bigint"}
    return warehouse.table("live/link_fetches", columns)


def _extract_links(list_pages: DataFrame, layout: ListLayout) -> DataFrame:
    links = extract_product_links(list_pages, layout)
    return links.withColumnRenamed("fetched_at", "listed_at").select(*_LINK_COLUMNS)


def _event_time(timestamp_col: str) -> Column:
    """Return the event time as a non-nullable column.

    Otherwise Spark infers non-nullability in only some batches and then rejects the state schema.
    """
    return F.coalesce(
        watermark_time(F.col(timestamp_col)), F.timestamp_seconds(F.lit(0))
    )


def _time_bucket(timestamp_col: str) -> Column:
    return F.floor(F.unix_seconds(timestamp_col) / WAIT_SECONDS)


def stream_link_fetches(
    list_pages: DataFrame,
    product_pages: DataFrame,
    warehouse: Warehouse,
    config: Progress,
    layout: ListLayout = LIST_LAYOUT,
    watermark_delay: str = WATERMARK_DELAY,
    num_salts: int = SALT_BUCKETS,
) -> StreamingQuery:
    """Write matches immediately, and unmatched links once both streams pass their join window.

    Each stream must arrive in `fetched_at` order, within `watermark_delay`; the state then holds
    about an hour of rows. To reduce skew from hot URLs, each fetch is assigned to one bucket
    (`lane`) by its hour and a salt, and each link is replicated to every bucket its fetches can
    fall into. `num_salts` must stay the same across restarts. Late rows can't be matched; they are
    reported by `await_termination`, which counts a link once per bucket.

    After a restart the watermark advances only once both streams have received new data, so an
    idle stream delays unmatched links but never loses them.
    """
    buckets_per_link = 2 * num_salts
    first_bucket = _time_bucket("link_time") * num_salts
    links = (
        _extract_links(list_pages, layout)
        .withColumn("link_time", _event_time("listed_at"))
        .withColumn(
            "lane",
            F.explode(F.sequence(first_bucket, first_bucket + buckets_per_link - 1)),
        )
        .withWatermark("link_time", watermark_delay)
    )
    fetches = (
        product_pages.withColumn("fetch_time", _event_time("fetched_at"))
        .withColumn("salt", F.pmod(F.hash("fetch_id"), F.lit(num_salts)))
        .withColumn("lane", _time_bucket("fetch_time") * num_salts + F.col("salt"))
        .select("fetch_id", "run_id", "url", "fetched_at", "fetch_time", "lane")
        .withWatermark("fetch_time", watermark_delay)
    )
    join_condition = F.expr(f"""
        link.run_id = page.run_id AND link.url = page.url AND link.lane = page.lane
        AND fetch_time >= link_time AND fetch_time <= link_time + INTERVAL {WAIT_SECONDS} SECONDS
    """)
    lag = seconds_between(F.col("listed_at"), F.col("fetched_at"))
    joined = (
        links.alias("link")
        .join(fetches.alias("page"), join_condition, "left")
        .select(
            *[f"link.{name}" for name in _LINK_COLUMNS],
            "fetch_id",
            lag.alias("lag_seconds"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        df = materialize(batch_df)
        # All buckets of a link expire in the same batch. It is unmatched if none of them matched.
        miss_counts = df.filter("fetch_id IS NULL").groupBy(*_LINK_COLUMNS).count()
        unmatched = miss_counts.filter(F.col("count") == buckets_per_link).drop("count")
        results = df.filter("fetch_id IS NOT NULL").unionByName(
            unmatched, allowMissingColumns=True
        )
        link_fetches(warehouse).append_once(results, batch_label)

    return start_stream(joined, write_batch, config)


def flush_pending_links(
    list_pages: DataFrame, warehouse: Warehouse, layout: ListLayout = LIST_LAYOUT
) -> None:
    """Write pending links as unmatched, once both streams have stopped permanently.

    No further rows will advance the watermark past them. Pages before the latest unmatched link
    are already finalized and aren't parsed again.
    """
    table = link_fetches(warehouse)
    existing = table.read()
    last_unmatched_at = F.coalesce(F.max("listed_at"), wall_clock(datetime.min))
    cutoff = existing.filter("fetch_id IS NULL").select(last_unmatched_at).scalar()
    recent_links = _extract_links(
        list_pages.filter(F.col("fetched_at") >= cutoff), layout
    )
    existing_keys = (
        existing.filter(F.col("listed_at") >= cutoff)
        .select("list_id", "link_no")
        .distinct()
    )
    table.append(recent_links.join(existing_keys, existing_keys.columns, "left_anti"))
