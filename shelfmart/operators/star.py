"""The star schema: six dimensions with surrogate keys, and one fact row per listing."""

from collections.abc import Callable, Container, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.listings import category_key, product_key
from shelfmart.functions.numbers import total
from shelfmart.functions.text import trim_to_null
from shelfmart.functions.times import MONTH_KEY, month_columns, wall_clock
from shelfmart.operators.keyed import split_by_bloom_filter, union_with_label, union_all
from shelfmart.operators.ordered import get_max_id
from shelfmart.schemas import Columns, listing_columns

PARTIES = ("author", "publisher", "supplier")

MEASURES = listing_columns(
    "original_price",
    "discount_price",
    "discount_percent",
    "rating",
    "rating_count",
    "sold_count_numeric",
)

CALENDAR_COLUMNS = {
    "collect_date": "date",
    "collect_year": "int",
    "collect_month": "int",
    "collect_day": "int",
    "collect_hour": "int",
}

# Lineage columns: the staged row and batch in which a member first appeared.
_ORIGIN = {"first_seq": "bigint", "first_batch_id": "bigint"}


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension's attributes and natural key. Rows with a null key produce no member."""

    name: str
    plural: str
    attributes: Columns
    key: Callable[[], Column]

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def columns(self) -> Columns:
        """The schema of the dimension table."""
        return {self.id_column: "bigint", **self.attributes, **_ORIGIN}


def _party_dimension(role: str) -> Dimension:
    return Dimension(
        role, f"{role}s", {f"{role}_name": "string"}, partial(F.col, f"{role}_name")
    )


AUTHOR, PUBLISHER, SUPPLIER = map(_party_dimension, PARTIES)
CATEGORY = Dimension(
    "category",
    "categories",
    listing_columns("category_1", "category_2", "category_3"),
    category_key,
)
PRODUCT = Dimension(
    "product",
    "products",
    listing_columns(
        "title",
        "language",
        "page_count",
        "weight",
        "dimensions",
        "publish_year",
        "url",
        "url_img",
    ),
    product_key,
)
DATE = Dimension(
    "date", "dates", listing_columns("time_collect"), partial(F.col, "time_collect")
)

# Ordered smallest to largest, so most text columns are replaced by ids before facts are shuffled.
SMALL_DIMENSIONS = (CATEGORY, SUPPLIER, PUBLISHER, AUTHOR)
DIMENSIONS = (*SMALL_DIMENSIONS, PRODUCT, DATE)

# The month is denormalized into the fact table. The timestamp dimension has nearly as many rows,
# so monthly marts would otherwise shuffle every fact to join it, and couldn't prune files by month.
FACT_COLUMNS = {
    "fact_id": "bigint",
    "batch_id": "bigint",
    **dict.fromkeys(MONTH_KEY, "int"),
    **{dimension.id_column: "bigint" for dimension in DIMENSIONS},
    **MEASURES,
}


@dataclass(frozen=True)
class StarSchema:
    """A fact table and its dimension tables."""

    fact: DataFrame
    members: Mapping[Dimension, DataFrame]

    def flattened(self) -> DataFrame:
        """Left-join all dimension attributes onto the fact table, with nulls where unmatched."""
        denormalized = self.fact
        for dimension in reversed(DIMENSIONS):
            members = self.members[dimension].select(
                dimension.id_column, *dimension.attributes
            )
            denormalized = denormalized.join(members, dimension.id_column, "left")
        return denormalized


@dataclass(frozen=True)
class LoadStats:
    """Statistics for a load: row count, multi-batch flag, minimum `ingest_seq` and time range."""

    rows: int
    has_several_batches: bool
    lowest_seq: int
    earliest: datetime | None
    latest: datetime | None

    @classmethod
    def of(cls, listings: DataFrame) -> Self:
        """Compute load statistics from the listings."""
        stats = listings.selectExpr(
            "count(*)",
            "min(batch_id) IS DISTINCT FROM max(batch_id)",
            "coalesce(min(ingest_seq), 0)",
            "min(time_collect)",
            "max(time_collect)",
        )
        return cls(*stats.first())

    def within_reach(self, dimension: Dimension, members: DataFrame) -> DataFrame:
        """Filter the stored members to those that the load may reference.

        The timestamp dimension has nearly as many rows as the fact table. Filtering it to the
        load's time range enables file skipping and keeps the cost proportional to the load size.
        Spark skips files on DATE but not TIMESTAMP_NTZ predicates, so the filter uses both.
        """
        if dimension is not DATE:
            return members
        if self.earliest is None:
            return members.limit(0)
        bounds = (wall_clock(self.earliest), wall_clock(self.latest))
        day = F.col("collect_date")
        in_date_range = day.isNull() | day.between(*map(F.to_date, bounds))
        return members.filter(in_date_range & DATE.key().between(*bounds))


def _with_party_names(listings: DataFrame) -> DataFrame:
    return listings.withColumns(
        {f"{role}_name": trim_to_null(role) for role in PARTIES}
    )


def reduce_for_small_dimensions(listings: DataFrame) -> DataFrame:
    """Pre-aggregate the listings for all `SMALL_DIMENSIONS` in one scan.

    Each row holds one distinct raw party or category value with its minimum `ingest_seq` and
    `batch_id`, so `extract_members` returns the same members as it would for the full listings.
    """
    grouping_sets = [*([role] for role in PARTIES), list(CATEGORY.attributes)]
    return listings.groupingSets(grouping_sets, *PARTIES, *CATEGORY.attributes).agg(
        F.min("ingest_seq").alias("ingest_seq"), F.min("batch_id").alias("batch_id")
    )


def extract_members(dimension: Dimension, listings: DataFrame) -> DataFrame:
    """Extract distinct members, each with its first row's attributes and `ingest_seq` as its id."""
    members = (
        _with_party_names(listings)
        .groupBy(*dimension.attributes)
        .agg(
            F.min("ingest_seq").alias("first_seq"),
            F.min("batch_id").alias("first_batch_id"),
        )
        .withColumn("member", dimension.key())
        .filter("member IS NOT NULL")
    )
    # With multiple attributes, several value combinations can share a natural key. Picking one
    # requires a sort, which is why the listings are first deduplicated on the attributes.
    if len(dimension.attributes) > 1:
        first_row = F.min_by(F.struct(*dimension.attributes), "first_seq").alias(
            "first_row"
        )
        lineage_aggs = [F.min(name).alias(name) for name in _ORIGIN]
        members = (
            members.groupBy("member")
            .agg(*lineage_aggs, first_row)
            .select("*", "first_row.*")
        )
    return members.withColumn(dimension.id_column, F.col("first_seq"))


def find_missing_members(
    dimension: Dimension, listings: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the members from `extract_members` that are not in the stored dimension."""
    stored_keys = stored.select(dimension.key().alias("member"))
    return extract_members(dimension, listings).join(stored_keys, "member", "left_anti")


def prefilter_stored_members(
    dimension: Dimension, listings: DataFrame, stored: DataFrame
) -> DataFrame:
    """Bloom-filter stored members by listing keys without a shuffle. May keep false positives."""
    return split_by_bloom_filter(
        stored, dimension.key(), _with_party_names(listings).select(dimension.key())
    )[0]


def build_new_members(
    dimension: Dimension,
    listings: DataFrame,
    stored: DataFrame,
    known: DataFrame,
    stats: LoadStats,
) -> DataFrame:
    """Build the new members to insert into a dimension, with ids above all stored ones.

    `known` holds the stored members that the listings may reference.
    """
    id_offset = F.greatest(
        get_max_id(stored, dimension.id_column) + 1 - stats.lowest_seq, F.lit(0)
    )
    return (
        find_missing_members(dimension, listings, known)
        .withColumn(dimension.id_column, F.col("first_seq") + id_offset)
        .select(*dimension.columns)
    )


def find_duplicate_members(dimension: Dimension, members: DataFrame) -> DataFrame:
    """Return natural keys (`member`) and surrogate keys (`id`) that are null or duplicated."""
    return (
        members.select(
            dimension.key().alias("member"), F.col(dimension.id_column).alias("id")
        )
        .groupingSets([["member"], ["id"]], "member", "id")
        .count()
        .filter("count > 1 OR (member IS NULL AND id IS NULL)")
    )


def enrich_dim_date(dates: DataFrame) -> DataFrame:
    """Add or recompute the five calendar columns of the timestamp dimension."""
    return dates.withColumns(
        {
            "collect_date": F.to_date("time_collect"),
            **month_columns(),
            "collect_day": F.dayofmonth("time_collect"),
            "collect_hour": F.hour("time_collect"),
        }
    )


def _key_hash(dimension: Dimension) -> Column:
    return F.when(dimension.key().isNotNull(), F.xxhash64(dimension.key()))


def find_hash_collisions(dimension: Dimension, members: DataFrame) -> DataFrame:
    """Return each `key_hash` shared by more than one member."""
    return (
        members.groupBy(_key_hash(dimension).alias("key_hash"))
        .count()
        .filter("count > 1")
    )


def load_fact(
    listings: DataFrame,
    members: Mapping[Dimension, DataFrame],
    hashed_dims: Container[Dimension] = (),
) -> DataFrame:
    """Build one fact row per listing, with `ingest_seq` as `fact_id` and null ids where unmatched.

    The dimensions are stored tables, so Spark broadcasts those that are small enough and splits
    skewed partitions in the other joins. `hashed_dims` are joined on a hash of the natural key to
    avoid shuffling its text. This is exact provided they contain every listing's member and have
    no hash collisions (see `find_hash_collisions`).
    """
    join_keys = {
        dim: _key_hash(dim) if dim in hashed_dims else dim.key() for dim in DIMENSIONS
    }
    facts = (
        _with_party_names(listings)
        .withColumnRenamed("ingest_seq", "fact_id")
        .withColumns(
            {f"{dimension.name}_member": key for dimension, key in join_keys.items()}
        )
    )
    for dimension, key in join_keys.items():
        join_col = f"{dimension.name}_member"
        id_lookup = members[dimension].select(key.alias(join_col), dimension.id_column)
        facts = facts.join(id_lookup, join_col, "left")
    return facts.withColumns(month_columns()).select(*FACT_COLUMNS)


def find_orphan_keys(star: StarSchema) -> DataFrame:
    """Return fact foreign keys with no matching dimension member, as `id_column` and `id`.

    All six dimensions are checked in a single aggregation, which needs no sort.
    """
    id_columns = [dimension.id_column for dimension in DIMENSIONS]
    foreign_keys = star.fact.select(F.posexplode(F.array(*id_columns)), F.lit(False))
    member_ids = [
        star.members[dimension].select(F.lit(index), dimension.id_column, F.lit(True))
        for index, dimension in enumerate(DIMENSIONS)
    ]
    return (
        union_all(
            ids.toDF("dimension_no", "id", "is_known")
            for ids in (foreign_keys, *member_ids)
        )
        .groupBy("dimension_no", "id")
        .agg(F.bool_or("is_known").alias("is_known"))
        .filter("id IS NOT NULL AND NOT is_known")
        .select(
            F.get(F.lit(id_columns), F.col("dimension_no")).alias("id_column"), "id"
        )
    )


def summarize_batches(star: StarSchema) -> DataFrame:
    """Return the fact row count, total units and new member counts for each loaded batch."""
    dimensions = (AUTHOR, PUBLISHER, SUPPLIER, CATEGORY, PRODUCT, DATE)
    new_members = {
        f"new_{d.plural}": star.members[d].select("first_batch_id") for d in dimensions
    }
    new_member_counts = (
        union_with_label("kind", **new_members)
        .groupBy(F.col("first_batch_id").alias("batch_id"))
        .pivot("kind", list(new_members))
        .count()
    )
    fact_totals = star.fact.groupBy("batch_id").agg(
        F.count("*").alias("fact_rows"),
        total("sold_count_numeric").alias("total_units"),
    )
    return fact_totals.join(new_member_counts, "batch_id", "left").fillna(0)
