"""Loads listings into the star schema."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.jobs import Report
from shelfmart.jobs.audits import require_count, require_no_violations, require_unique
from shelfmart.operators.keyed import join_skewed, split_by_bloom_filter
from shelfmart.operators.star import (
    DATE,
    DIMENSIONS,
    PRODUCT,
    SMALL_DIMENSIONS,
    Dimension,
    LoadStats,
    StarSchema,
    find_hash_collisions,
    find_orphan_keys,
    enrich_dim_date,
    prefilter_stored_members,
    load_fact,
    extract_members,
    build_new_members,
    find_duplicate_members,
    reduce_for_small_dimensions,
)
from shelfmart.session import run_concurrently
from shelfmart.sources.scratch import materialize
from shelfmart.warehouse import Warehouse


def load_dimension(
    listings: DataFrame,
    warehouse: Warehouse,
    dimension: Dimension,
    extent: LoadStats | None = None,
) -> DataFrame:
    """Append new dimension members and return all members that the listings may reference.

    Existing members and their IDs never change. Pass `extent` to avoid recomputing load statistics.
    """
    table = warehouse.dimension(dimension)
    existing_df = table.read()
    use_prefilter = dimension not in SMALL_DIMENSIONS and table.exists()
    if table.exists():
        extent = extent or LoadStats.of(listings)
        candidates = extent.within_reach(dimension, existing_df)
        if use_prefilter:
            candidates = materialize(
                prefilter_stored_members(dimension, listings, candidates)
            )
        new_members = build_new_members(
            dimension, listings, existing_df, candidates, extent
        )
    else:
        candidates, new_members = existing_df, extract_members(dimension, listings)

    def audit(written_df: DataFrame) -> None:
        duplicates = find_duplicate_members(
            dimension, candidates.unionByName(written_df)
        )
        require_no_violations(
            duplicates, f"Expected distinct {dimension.plural} with distinct ids"
        )
        if use_prefilter:
            ids = written_df.select(dimension.id_column)
            reused_ids = (
                split_by_bloom_filter(existing_df, dimension.id_column, ids)[0]
                .select(ids.columns)
                .intersect(ids)
            )
            require_no_violations(
                reused_ids, f"Expected new {dimension.plural} with unused ids"
            )

    output_df = enrich_dim_date(new_members) if dimension is DATE else new_members
    return candidates.unionByName(table.append(output_df, audit))


def _load_dimensions(
    listings: DataFrame, warehouse: Warehouse, extent: LoadStats
) -> dict[Dimension, DataFrame]:
    """Load all dimensions concurrently. Small dimensions share a single scan of the listings."""

    def build_tasks(df: DataFrame, dimensions: Sequence[Dimension]) -> list[partial]:
        return [
            partial(load_dimension, df, warehouse, dim, extent) for dim in dimensions
        ]

    def load_small_dims() -> list[DataFrame]:
        reduced_df = materialize(reduce_for_small_dimensions(listings))
        return run_concurrently(
            warehouse.spark, *build_tasks(reduced_df, SMALL_DIMENSIONS)
        )

    large_dims = DIMENSIONS[len(SMALL_DIMENSIONS) :]
    small_dfs, *large_dfs = run_concurrently(
        warehouse.spark, load_small_dims, *build_tasks(listings, large_dims)
    )
    return dict(zip(DIMENSIONS, small_dfs + large_dfs))


def fill_calendar_columns(warehouse: Warehouse) -> None:
    """Backfill missing calendar columns in the date dimension, preserving existing IDs."""
    table = warehouse.dimension(DATE)
    dates = table.read()
    if not dates.filter("collect_date IS NULL").isEmpty():
        table.replace(enrich_dim_date(dates))


def load_star(
    listings: DataFrame, warehouse: Warehouse, batch_ids: Sequence[int] | None = None
) -> Report:
    """Load the given batches, or all by default. Previously loaded batches are overwritten.

    Dimensions are published first, then the facts in a single commit, so an interrupted load leaves
    only dimension members, which the next attempt reuses.
    """
    spark = warehouse.spark
    if batch_ids is not None:
        listings = listings.filter(F.col("batch_id").isin(list(batch_ids)))
    load_stats = LoadStats.of(listings)
    members = _load_dimensions(listings, warehouse, load_stats)

    def audit(facts: DataFrame) -> None:
        run_concurrently(
            spark,
            lambda: require_count(facts.count(), load_stats.rows, "fact rows"),
            lambda: require_no_violations(
                find_orphan_keys(StarSchema(facts, members)), "Facts lack their members"
            ),
        )

    partitions = [[batch_id] for batch_id in batch_ids or ()]
    fact_table = replace(
        warehouse.fact, gather_partitions=load_stats.has_several_batches
    )
    hashed_dims = (
        [] if find_hash_collisions(PRODUCT, members[PRODUCT]).count() else [PRODUCT]
    )
    fact_table.replace_partitions(
        load_fact(listings, members, hashed_dims), partitions, audit
    )
    return {"fact_rows": load_stats.rows}


def last_batch_id(df: DataFrame) -> int:
    """Return the maximum `batch_id`, or 0 if there are no rows."""
    return df.agg(F.max("batch_id")).first()[0] or 0


def find_changed_batches(
    listings: DataFrame, source_stats: DataFrame, target_stats: DataFrame
) -> DataFrame | None:
    """Return listings from batches whose source and target stats differ, or None if none do."""
    changed_batches = materialize(
        source_stats.subtract(target_stats).select("batch_id")
    )
    min_batch_id = changed_batches.agg(F.min("batch_id")).first()[0]
    if min_batch_id is None:
        return None
    # The lower bound lets the scan skip files from earlier batches.
    return listings.filter(F.col("batch_id") >= min_batch_id).join(
        changed_batches, "batch_id", "left_semi"
    )


def load_new_batches(listings: DataFrame, warehouse: Warehouse) -> Report:
    """Incrementally load new and changed batches into the star schema.

    Batches that gained or lost rows are reloaded, and those no longer in staging are retained. The
    load fails on a duplicate `ingest_seq`, e.g. when two sources numbered their rows independently.
    """

    def compute_checksums(df: DataFrame) -> DataFrame:
        return df.groupBy("batch_id").agg(
            F.count("*"), F.bit_xor(F.xxhash64("ingest_seq"))
        )

    loaded_ids = warehouse.fact.read().selectExpr("batch_id", "fact_id AS ingest_seq")
    pending_df = find_changed_batches(
        listings, compute_checksums(listings), compute_checksums(loaded_ids)
    )
    if pending_df is None:
        return {"fact_rows": 0}

    min_ingest_seq = pending_df.select(F.min("ingest_seq")).scalar()
    collision_candidates = loaded_ids.filter(F.col("ingest_seq") >= min_ingest_seq)
    retained_ids = join_skewed(
        collision_candidates,
        pending_df.select("batch_id").distinct(),
        "batch_id",
        "left_anti",
    )
    ids = pending_df.select(*loaded_ids.columns).unionByName(retained_ids)
    require_unique(
        ids, "ingest_seq", problem="Different rows were staged under one ingest_seq"
    )
    return load_star(pending_df, warehouse)
