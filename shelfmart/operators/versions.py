"""The SCD Type 2 product dimension and the enriched fact table that references it.

Observations of frequently crawled books (hot keys) are first deduplicated to one per day. This
bounds each window partition by the number of calendar days or by a task's even share of the rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfmart.functions.listings import BESTSELLER_UNITS, revenue
from shelfmart.functions.numbers import coalesce_zero
from shelfmart.functions.times import date_key
from shelfmart.functions.urls import url_slug
from shelfmart.operators.history import EVENT_TIME_ORDER, collected_since, observations
from shelfmart.operators.keyed import (
    find_hot_keys,
    last_per_key,
    join_skewed,
    union_with_label,
)
from shelfmart.schemas import REVENUE, listing_columns
from shelfmart.sources.scratch import materialize

# A change in any of these starts a new version.
TRACKED_COLUMNS = (
    "title",
    "publish_year",
    "language",
    "page_count",
    "weight",
    "dimensions",
    "url_img",
)

HISTORY_COLUMNS = {
    "slug": "string",
    "version_number": "int",
    **listing_columns(*TRACKED_COLUMNS, "url"),
    "effective_date": "date",
    "expiration_date": "date",
    "is_current": "boolean",
}

END_OF_TIME = date(9999, 12, 31)

_DAILY_SNAPSHOT_COLUMNS = ("slug", "effective_date", *TRACKED_COLUMNS, "url")


def _book_window() -> WindowSpec:
    return Window.partitionBy("slug").orderBy("effective_date")


def _get_dated_observations(listings: DataFrame) -> DataFrame:
    day = F.to_date("time_collect")
    return observations(listings, *TRACKED_COLUMNS, "url").withColumn(
        "effective_date", day
    )


def _get_daily_snapshots(observations_df: DataFrame) -> DataFrame:
    return last_per_key(
        observations_df, ["slug", "effective_date"], EVENT_TIME_ORDER
    ).select(*_DAILY_SNAPSHOT_COLUMNS)


def _build_versions(snapshots: DataFrame) -> DataFrame:
    attributes = F.struct(*TRACKED_COLUMNS)
    next_start = F.lead("effective_date").over(_book_window())
    scd_cols = {
        "version_number": F.row_number().over(_book_window()),
        "expiration_date": F.coalesce(F.date_sub(next_start, 1), F.lit(END_OF_TIME)),
        "is_current": F.isnull(next_start),
    }
    return (
        snapshots.withColumn(
            "changed", ~attributes.eqNullSafe(F.lag(attributes).over(_book_window()))
        )
        .filter("changed")
        .withColumns(scd_cols)
        .select(*HISTORY_COLUMNS)
    )


def build_product_scd2(listings: DataFrame) -> DataFrame:
    """Build one version per change of a book's attributes, valid until the day before the next.

    Only the last observation of each day is used. Except for hot keys, rows are shuffled once, and
    are sorted beforehand so that each book's repeated text compresses well.
    """
    observations_df = _get_dated_observations(listings)
    hot_keys = F.broadcast(materialize(find_hot_keys(observations_df, "slug")))
    if not hot_keys.isEmpty():
        hot_snapshots = last_per_key(
            observations_df.join(hot_keys, "slug"),
            ["slug", "effective_date"],
            EVENT_TIME_ORDER,
        )
        observations_df = observations_df.join(
            hot_keys, "slug", "left_anti"
        ).unionByName(hot_snapshots)
    event_time_window = Window.partitionBy("slug").orderBy(
        "effective_date", *EVENT_TIME_ORDER
    )
    return _build_versions(
        observations_df.sortWithinPartitions("slug")
        .withColumn("next_day", F.lead("effective_date").over(event_time_window))
        .filter("NOT (next_day <=> effective_date)")
    )


def find_affected_books(batch: DataFrame) -> DataFrame:
    """Return each `slug` in the batch with `since`, the earliest date its history may change."""
    return (
        _get_dated_observations(batch)
        .groupBy("slug")
        .agg(F.min("effective_date").alias("since"))
    )


def rebuild_versions(
    history: DataFrame, listings: DataFrame, affected_books: DataFrame
) -> DataFrame:
    """Rebuild all versions of the books from `find_affected_books`, given their pre-batch history.

    Late-arriving rows can split, shift or remove existing versions, so appending isn't enough.
    Versions that start before a book's `since` date keep their effective dates and are used in
    place of its earlier listings. Only listings from that date on are read in full.
    """
    earliest = affected_books.select(F.min("since").cast("timestamp_ntz")).scalar()
    recent_snapshots = _get_daily_snapshots(
        _get_dated_observations(listings.filter(collected_since(listings, earliest)))
    )
    snapshots = union_with_label(
        "source",
        history=history.select(*_DAILY_SNAPSHOT_COLUMNS),
        listings=recent_snapshots,
    )
    source_filter = F.expr("source = IF(effective_date < since, 'history', 'listings')")
    return _build_versions(snapshots.join(affected_books, "slug").filter(source_filter))


def history_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two histories and return the versions that were `inserted`, `deleted` or `updated`."""
    join_keys = ["slug", "effective_date"]
    version = F.struct(*[name for name in HISTORY_COLUMNS if name not in join_keys])
    return (
        old.select(*join_keys, version.alias("old"))
        .join(new.select(*join_keys, version.alias("new")), join_keys, "full")
        .filter("NOT (old <=> new)")
        .selectExpr(
            *join_keys,
            """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                    ELSE 'updated' END AS change_type""",
            "old.version_number AS old_version_number",
            "old.expiration_date AS old_expiration_date",
            "new.version_number AS new_version_number",
            "new.expiration_date AS new_expiration_date",
        )
    )


def find_invalid_versions(history: DataFrame) -> DataFrame:
    """Return versions that leave a gap, overlap the next, or have a wrong `is_current` flag."""
    next_start = F.lead("effective_date").over(_book_window())
    return history.withColumn("next_start", next_start).filter(
        "NOT (is_current <=> (next_start IS NULL)) OR datediff(next_start, expiration_date) != 1"
    )


def _with_version(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Add `slug` and `version_number` using an as-of join bucketed by year.

    Each listing is joined to its book's versions that start in the same year, plus the last one
    from earlier years, and takes the latest that starts on or before its date. The cost does not
    depend on the time span between dates.
    """
    join_keys = ["slug", "effective_year"]
    year = F.year("effective_date").alias("effective_year")
    start = F.when(
        F.isnotnull("version_number"), F.struct("effective_date", "version_number")
    )
    prior_years_window = (
        Window.partitionBy("slug")
        .orderBy("effective_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    versions_by_year = (
        history.select("slug", year, start.alias("start"))
        .unionByName(
            _get_dated_observations(listings).select("slug", year).distinct(),
            allowMissingColumns=True,
        )
        .groupBy(join_keys)
        .agg(F.collect_list("start").alias("starts"))
        .withColumn("carried", F.max(F.array_max("starts")).over(prior_years_window))
    )
    dated_listings = listings.withColumns(
        {"slug": url_slug(), "effective_date": F.to_date("time_collect")}
    )
    candidates = F.filter(
        "starts", lambda start: start.effective_date <= F.col("effective_date")
    )
    return (
        join_skewed(dated_listings.select("*", year), versions_by_year, join_keys)
        .withColumn(
            "version_number",
            F.coalesce(F.array_max(candidates), "carried").version_number,
        )
        .drop("effective_year", "starts", "carried")
    )


def build_enriched_facts(
    listings: DataFrame,
    history: DataFrame,
    data_source: str,
    bestseller_units: int = BESTSELLER_UNITS,
    also: Sequence[Column | str] = (),
) -> DataFrame:
    """Build one row per listing with date key, revenue, flags and point-in-time product version.

    `also` lists extra columns, which may reference listing columns, `slug` and `version_number`.
    """
    on_sale = F.expr(
        "coalesce(0 < discount_price AND discount_price < original_price, false)"
    )
    units = coalesce_zero("sold_count_numeric")
    return _with_version(listings, history).select(
        "ingest_seq",
        "batch_id",
        date_key("time_collect").alias("date_key"),
        "slug",
        "version_number",
        units.alias("quantity_sold"),
        coalesce_zero("rating_count", "int").alias("review_count"),
        coalesce_zero(revenue(), REVENUE).alias("revenue"),
        on_sale.alias("is_on_sale"),
        (units >= bestseller_units).alias("is_bestseller"),
        "url",
        F.col("time_collect").alias("crawl_timestamp"),
        F.lit(data_source).alias("data_src"),
        *also,
    )
