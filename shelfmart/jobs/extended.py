"""Loads the extended model and publishes a copy with data quality rules enforced."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.times import wall_clock
from shelfmart.jobs import Report
from shelfmart.jobs.audits import require_count, require_no_violations
from shelfmart.jobs.quality import rules_log
from shelfmart.operators import extended, quality
from shelfmart.operators.extended import FACT_TABLE, DIMENSION_KEYS
from shelfmart.operators.keyed import union_all
from shelfmart.operators.versions import build_product_scd2
from shelfmart.session import run_concurrently
from shelfmart.sources.formats import PACKED_PARQUET
from shelfmart.warehouse import Warehouse

LOADED_PREFIX = "extended"
PUBLISHED_PREFIX = "published"
FACT_QUARANTINE = "quarantine/extended_facts"


def read_loaded_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the six dimensions and the fact table from the latest load, keyed by name."""
    return {
        name: warehouse.table(f"{LOADED_PREFIX}/{name}").read()
        for name in (*DIMENSION_KEYS, FACT_TABLE)
    }


def load_extended_warehouse(
    listings: DataFrame, holidays: DataFrame, warehouse: Warehouse, data_source: str
) -> Report:
    """Rebuild the six dimensions and then the fact table, checking referential integrity.

    If the warehouse has a product history, it is reused and must cover all the listings.
    """
    spark = warehouse.spark
    history_table = warehouse.product_history
    history = (
        history_table.read() if history_table.exists() else build_product_scd2(listings)
    )
    dims = extended.dimensions(listings, holidays, history)
    write_tasks = [
        partial(warehouse.table(f"{LOADED_PREFIX}/{n}").replace, dims[n]) for n in dims
    ]
    written_dims = dict(zip(dims, run_concurrently(spark, *write_tasks)))
    expected_count = listings.count()

    def audit(facts: DataFrame) -> None:
        eligible_df = facts.filter("slug IS NOT NULL AND date_key IS NOT NULL")
        unmatched_df = eligible_df.filter("version_number IS NULL").select(
            "batch_id", "slug", "date_key"
        )
        key_violations = extended.find_key_violations(
            {**written_dims, FACT_TABLE: facts}
        )
        run_concurrently(
            spark,
            lambda: require_count(facts.count(), expected_count, "fact rows"),
            lambda: require_no_violations(
                unmatched_df, "The product history lacks a batch"
            ),
            lambda: require_no_violations(
                key_violations, "Keys don't have exactly one member"
            ),
        )

    facts = extended.build_keyed_facts(
        listings, written_dims["dim_product"], data_source
    )
    warehouse.table(
        f"{LOADED_PREFIX}/{FACT_TABLE}", file_format=PACKED_PARQUET
    ).replace(facts, audit)
    row_counts = run_concurrently(spark, *[df.count for df in written_dims.values()])
    return dict(zip(written_dims, row_counts)) | {FACT_TABLE: expected_count}


def publish_extended_warehouse(warehouse: Warehouse, now: datetime) -> Report:
    """Publish the loaded tables with quality rules enforced, and log the result of each rule.

    Fact rows with a missing key are quarantined, and out-of-range values are set to null.
    """
    spark = warehouse.spark
    tables = read_loaded_tables(warehouse)
    rules = extended.get_publishing_rules()
    valid_df, rejected_df = quality.enforce_rules(tables[FACT_TABLE], rules[FACT_TABLE])
    quarantined_count = warehouse.table(FACT_QUARANTINE).replace(rejected_df).count()

    def audit(facts: DataFrame) -> None:
        total_count = facts.count() + quarantined_count
        require_count(
            total_count, tables[FACT_TABLE].count(), "published or withheld facts"
        )

    def publish(name: str) -> int:
        table = warehouse.table(
            f"{PUBLISHED_PREFIX}/{name}", file_format=PACKED_PARQUET
        )
        df = (
            table.replace(valid_df, audit)
            if name == FACT_TABLE
            else table.replace(tables[name])
        )
        return df.count()

    def check_rules(name: str) -> DataFrame:
        checks = quality.quality_rules(
            tables[name], rules[name], DIMENSION_KEYS.get(name, "fact_id")
        )
        metadata_cols = {
            "table_name": F.lit(name),
            "records_published": F.lit(row_counts[name]),
        }
        return checks.withColumns(metadata_cols)

    row_counts = dict(
        zip(
            DIMENSION_KEYS,
            run_concurrently(
                spark, *[partial(publish, name) for name in DIMENSION_KEYS]
            ),
        )
    )
    row_counts[FACT_TABLE] = publish(FACT_TABLE)
    checks = union_all(
        run_concurrently(spark, *[partial(check_rules, name) for name in rules])
    )
    rules_log(warehouse).append(checks.withColumn("check_time", wall_clock(now)))
    return row_counts | {"quarantined_facts": quarantined_count}
