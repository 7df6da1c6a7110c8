"""Logs data quality metrics and validates staging before the warehouse load."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.times import wall_clock
from shelfmart.jobs import Report
from shelfmart.operators import quality
from shelfmart.operators.keyed import union_all
from shelfmart.schemas import STAGING
from shelfmart.session import concurrent_file_writers
from shelfmart.sources.tables import Table
from shelfmart.warehouse import Warehouse

PROFILE_LOG = "logs/quality_profiles"
RULES_LOG = "logs/quality_rules"
REASONS_REPORT = "reports/validation_counts"


def rules_log(warehouse: Warehouse) -> Table:
    """Return the log, one row per rule check. `records_published` is null for unpublished data."""
    schema = {
        "check_time": "timestamp_ntz",
        **dict.fromkeys(
            ("table_name", "rule_name", "rule_description", "severity"), "string"
        ),
        **dict.fromkeys(
            ("records_checked", "records_passed", "records_failed"), "bigint"
        ),
        "failure_rate": "decimal(5,2)",
        "sample_failed_records": "string",
        "action_taken": "string",
        "records_published": "bigint",
    }
    return warehouse.table(RULES_LOG, schema)


def log_profiles(
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    now: datetime,
    expectations: Mapping[str, quality.Expectation] = quality.TABLE_EXPECTATIONS,
) -> Report:
    """Append each table's counts of rows, incomplete rows and duplicate keys to the quality log."""
    profiles = union_all(
        quality.quality_profile(df, name, expectations[name])
        for name, df in tables.items()
    )
    logged_df = warehouse.table(PROFILE_LOG).append(
        profiles.withColumn("check_time", wall_clock(now))
    )
    return {
        "profiles": [row.asDict() for row in logged_df.drop("check_time").collect()]
    }


def log_rule_checks(
    df: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    rules: Sequence[quality.Rule],
    table_name: str = "staging_books",
    id_col: str = "ingest_seq",
) -> Report:
    """Append each rule's failure count and sample failed records to the quality log."""
    checks = quality.quality_rules(df, rules, id_col).withColumns(
        {"table_name": F.lit(table_name), "check_time": wall_clock(now)}
    )
    logged_df = rules_log(warehouse).append(checks)
    return dict(logged_df.select("rule_name", "records_failed").collect())


def validated_listings(warehouse: Warehouse) -> Table:
    """Return the validation output, partitioned into `verdict=valid` and `verdict=quarantined`."""
    schema = {
        **STAGING,
        "is_valid": "boolean",
        "reasons": "array<string>",
        "verdict": "string",
    }
    return warehouse.table(
        "validated_listings", schema, partition_by=["verdict"], gather_partitions=False
    )


def read_valid_listings(warehouse: Warehouse) -> DataFrame:
    """Read the valid listings. Raise FileNotFoundError if validation has never run."""
    table = validated_listings(warehouse)
    if not table.exists():
        raise FileNotFoundError(
            f"Staging was never validated: {table.path} doesn't exist."
        )
    return table.read().filter("verdict = 'valid'").select(*STAGING)


def validate_staging(listings: DataFrame, warehouse: Warehouse) -> Report:
    """Keep valid listings unchanged and quarantine the rest with failure reasons, in one write."""
    verdict = F.when(F.col("is_valid"), "valid").otherwise("quarantined")
    validated_df = quality.validate_listings(listings).withColumn("verdict", verdict)
    with concurrent_file_writers(listings.sparkSession):
        written_df = validated_listings(warehouse).replace(validated_df)

    outcomes = written_df.withColumn(
        "reason", F.explode(F.array_append("reasons", verdict))
    )
    counts = outcomes.groupBy("batch_id", "reason").agg(F.count("*").alias("listings"))
    report_df = warehouse.table(REASONS_REPORT).replace(counts)
    return dict(report_df.groupBy("reason").agg(F.sum("listings")).collect())
