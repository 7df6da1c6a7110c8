"""Alerts for books whose price has dropped significantly since the previous observation.

Each book's last price is stored in a table rather than in per-key streaming state, which would
send all rows for a hot key, such as a bestseller, to a single task.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmart.functions.numbers import safe_divide
from shelfmart.operators.history import get_price_observations
from shelfmart.operators.keyed import first_per_key
from shelfmart.operators.ordered import slice_hot_keys, with_running_aggregates
from shelfmart.schemas import PRICE
from shelfmart.sources.scratch import materialize
from shelfmart.sources.tables import Table
from shelfmart.streaming.batches import Progress, start_stream
from shelfmart.warehouse import Warehouse

LEAST_DROP = Decimal("0.2")

# The listing columns required to compute alerts.
LISTING_COLUMNS = ("ingest_seq", "url", "time_collect", "discount_price")

# Each batch appends its latest prices. After this many batches, compact to one row per book.
BATCHES_BEFORE_COMPACTION = 30

_SIGHTING = {
    "ingest_seq": "bigint",
    "slug": "string",
    "time_collect": "timestamp_ntz",
    "discount_price": PRICE,
}
_ARRIVAL = ["is_new", "ingest_seq"]


def price_alerts(warehouse: Warehouse) -> Table:
    """Return the alerts table. Each row holds the triggering listing and the previous observation."""
    alert_columns = {
        "previous_time": "timestamp_ntz",
        "previous_price": PRICE,
        "drop_ratio": "double",
    }
    return warehouse.table("live/price_alerts", {**_SIGHTING, **alert_columns})


def _recency_key() -> Column:
    """Build a sort key that is highest for the latest observation. Ties go to the first ingested."""
    tiebreaker = F.bitwise_not("ingest_seq").alias("earliness")
    return F.struct("time_collect", tiebreaker, "ingest_seq", "discount_price")


def _get_latest_observations(observations: DataFrame) -> DataFrame:
    order_by = [F.desc("time_collect"), "ingest_seq"]
    return first_per_key(observations.select(*_SIGHTING), ["slug"], order_by)


def detect_price_drops(
    stored: DataFrame, incoming: DataFrame, least_drop: Decimal
) -> DataFrame:
    """Return incoming observations priced at least `least_drop` below the latest prior one."""
    observations = stored.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    sliced = slice_hot_keys(observations, "slug", _ARRIVAL)
    price = F.col("discount_price")
    previous_price = F.col("previous.discount_price")
    return (
        with_running_aggregates(
            sliced, "slug", _ARRIVAL, previous=(F.max, _recency_key())
        )
        .filter("time_collect > previous.time_collect")
        .filter(price <= previous_price * (1 - least_drop))
        .select(
            *_SIGHTING,
            F.col("previous.time_collect").alias("previous_time"),
            previous_price.alias("previous_price"),
            (1 - safe_divide(price, previous_price)).alias("drop_ratio"),
        )
    )


def stream_price_drops(
    listings: DataFrame,
    warehouse: Warehouse,
    progress: Progress,
    least_drop: Decimal = LEAST_DROP,
) -> StreamingQuery:
    """Append an alert for each listing at least `least_drop` below the book's previous price.

    Listings must arrive in `ingest_seq` order. A listing that isn't newer than all previous
    listings of the same book is treated as late or duplicate, and is ignored.
    """
    last_prices = warehouse.table("live/last_prices", _SIGHTING)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        incoming = materialize(batch_df)
        latest = materialize(_get_latest_observations(incoming))
        stored = _get_latest_observations(
            last_prices.read().join(latest, "slug", "left_semi")
        )
        # Write alerts first: a replay after prices are saved would treat the whole batch as late.
        price_alerts(warehouse).append_once(
            detect_price_drops(stored, incoming, least_drop), batch_label
        )
        last_prices.append_once(latest, batch_label)
        if len(last_prices.locations()) > BATCHES_BEFORE_COMPACTION:
            last_prices.replace(_get_latest_observations(last_prices.read()))

    return start_stream(get_price_observations(listings), process_batch, progress)
