"""Data quality: table profiling, declarative constraints and validation before warehouse loads."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.numbers import coalesce_zero, total
from shelfmart.functions.text import is_blank, true_condition_names
from shelfmart.operators.keyed import (
    join_skewed,
    split_by_bloom_filter,
    top_n_per_group,
    union_all,
)
from shelfmart.schemas import LISTING
from shelfmart.sources.scratch import materialize

CRITICAL = "CRITICAL"
WARNING = "WARNING"
INFO = "INFO"
# How `enforce_rules` handles a failure: do nothing, set the value to null, or quarantine the row.
LOGGED = "logged"
AUTO_FIX = "auto_fix"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class Expectation:
    """A table's expected unique key and required (non-null) columns."""

    key: Sequence[str]
    required: Sequence[str]


_REQUIRED_LISTING_COLUMNS = ("title", "author", "discount_price", "url", "time_collect")

TABLE_EXPECTATIONS = {
    "staging_books": Expectation(("url", "time_collect"), _REQUIRED_LISTING_COLUMNS),
    "catalog_books": Expectation(("url",), _REQUIRED_LISTING_COLUMNS),
    "crawl_attempts": Expectation(("attempt_id",), ("page_no", "outcome")),
}


def quality_profile(
    df: DataFrame, table_name: str, expectation: Expectation
) -> DataFrame:
    """Return one row counting all records, those with a null required column, and duplicates."""
    has_required_null = reduce(
        operator.or_, map(F.isnull, expectation.required), F.lit(False)
    )
    counts_per_key = df.groupBy(*expectation.key).agg(
        F.count("*").alias("total_records"),
        F.count_if(has_required_null).alias("null_count"),
    )
    return counts_per_key.agg(
        F.lit(table_name).alias("table_name"),
        total("total_records").alias("total_records"),
        total("null_count").alias("null_count"),
        total(F.col("total_records") - 1).alias("duplicate_count"),
    )


@dataclass(frozen=True, eq=False)
class RowRule:
    """A rule evaluated independently for each row. A row passes if `fails` is false or null."""

    name: str
    severity: str
    description: str
    column: str
    fails: Column
    action: str = LOGGED


@dataclass(frozen=True)
class Unique:
    """A uniqueness constraint. Only the row with the lowest id per key passes; nulls are equal."""

    name: str
    severity: str
    key: Sequence[str]
    action: ClassVar[str] = LOGGED

    @property
    def description(self) -> str:
        return f"No two rows may have the same {' and '.join(self.key)}."

    def failing(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return the rows that violate the rule."""
        return df.join(_min_id_per_key(df, self.key, id_column), id_column, "left_anti")


@dataclass(frozen=True, eq=False)
class ForeignKey:
    """A foreign key constraint: `column` must be null or appear in the only column of `known`."""

    name: str
    severity: str
    column: str
    known: DataFrame
    action: ClassVar[str] = LOGGED

    @property
    def description(self) -> str:
        return f"{self.column} must be null or occur in the table that it refers to."

    def failing(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return the rows that violate the rule."""
        non_null_keys = df.select(id_column, self.column).filter(
            F.isnotnull(self.column)
        )
        return join_skewed(
            non_null_keys,
            self.known.toDF(self.column).distinct(),
            self.column,
            "left_anti",
        )


Rule = RowRule | Unique | ForeignKey


def not_null(name: str, severity: str, column: str, action: str = LOGGED) -> RowRule:
    """Create a rule that requires the column to be non-null."""
    return RowRule(
        name, severity, f"{column} must not be null.", column, F.isnull(column), action
    )


def in_range(
    name: str,
    severity: str,
    column: str,
    min_value: float,
    max_value: float,
    action: str = LOGGED,
) -> RowRule:
    """Create a rule that requires the column to be null or within the inclusive bounds."""
    description = f"{column} must be null or lie between {min_value} and {max_value}."
    is_out_of_range = ~F.col(column).between(min_value, max_value)
    return RowRule(name, severity, description, column, is_out_of_range, action)


def get_staging_rules(catalog: DataFrame) -> list[Rule]:
    """Return the warehouse's data quality rules for staged listings."""
    return [
        not_null("title_not_null", CRITICAL, "title"),
        not_null("time_not_null", CRITICAL, "time_collect"),
        RowRule(
            "author_known",
            CRITICAL,
            "author can't be blank.",
            "author",
            is_blank("author"),
        ),
        not_null("price_not_null", WARNING, "original_price"),
        in_range("percent_in_range", WARNING, "discount_percent", 0, 100),
        in_range("rating_in_range", WARNING, "rating", 0, 5),
        Unique("observation_unique", INFO, ("url", "time_collect")),
        ForeignKey("url_in_catalog", INFO, "url", catalog.select("url")),
    ]


def _min_id_per_key(df: DataFrame, key: Sequence[str], id_column: str) -> DataFrame:
    """Return the lowest id per key. Ids are unique, so joining back on them avoids skew."""
    return df.groupBy(*key).agg(F.min(id_column).alias(id_column)).select(id_column)


def find_rule_failures(
    df: DataFrame, rules: Sequence[Rule], id_column: str
) -> DataFrame:
    """Return the `rule_name` and row id of each failure. All row-level rules share one scan."""
    failed_rule_names = [
        F.when(rule.fails, rule.name) for rule in rules if isinstance(rule, RowRule)
    ]
    rule_name = F.explode(F.array(*failed_rule_names).cast("array<string>")).alias(
        "rule_name"
    )
    row_failures = df.select(rule_name, id_column).filter("rule_name IS NOT NULL")
    table_failures = [
        rule.failing(df, id_column).select(
            F.lit(rule.name).alias("rule_name"), id_column
        )
        for rule in rules
        if not isinstance(rule, RowRule)
    ]
    return union_all([row_failures, *table_failures])


def quality_rules(
    df: DataFrame, rules: Sequence[Rule], id_column: str, sample_size: int = 5
) -> DataFrame:
    """Report each rule's checked, passed and failed counts, lowest failing ids (JSON) and action."""
    failures = materialize(find_rule_failures(df, rules, id_column))
    samples = (
        top_n_per_group(failures, ["rule_name"], [id_column], sample_size)
        .groupBy("rule_name")
        .agg(
            F.to_json(F.sort_array(F.collect_list(F.struct(id_column)))).alias("sample")
        )
    )
    rule_metadata = F.array(
        *[
            F.struct(*map(F.lit, (r.name, r.description, r.severity, r.action)))
            for r in rules
        ]
    )
    checked_count = F.col("records_checked")
    failed_count = coalesce_zero("count")
    failure_percent = F.try_divide(
        failed_count.cast("decimal(19,0)") * 100, checked_count
    )
    return (
        df.agg(F.count("*").alias("records_checked"))
        .select(
            F.inline(rule_metadata).alias(
                "rule_name", "description", "severity", "action"
            ),
            checked_count,
        )
        .join(failures.groupBy("rule_name").count(), "rule_name", "left")
        .join(samples, "rule_name", "left")
        .select(
            "rule_name",
            "severity",
            checked_count,
            (checked_count - failed_count).alias("records_passed"),
            failed_count.alias("records_failed"),
            coalesce_zero(failure_percent, "decimal(5,2)").alias("failure_rate"),
            F.coalesce("sample", F.lit("[]")).alias("sample_failed_records"),
            F.col("description").alias("rule_description"),
            F.when(failed_count > 0, F.col("action"))
            .otherwise("none")
            .alias("action_taken"),
        )
    )


def enforce_rules(
    df: DataFrame, rules: Sequence[RowRule]
) -> tuple[DataFrame, DataFrame]:
    """Return accepted rows with auto-fixes applied, and quarantined rows with `failed_rules`."""
    quarantine_conditions = [rule.fails for rule in rules if rule.action == QUARANTINE]
    is_quarantined = F.coalesce(
        reduce(operator.or_, quarantine_conditions, F.lit(False)), F.lit(False)
    )
    accepted = df.filter(~is_quarantined)
    for rule in rules:
        if rule.action == AUTO_FIX:
            fixed_value = F.when(rule.fails, None).otherwise(F.col(rule.column))
            accepted = accepted.withColumn(rule.column, fixed_value)
    failed_rules = true_condition_names({rule.name: rule.fails for rule in rules})
    return accepted, df.filter(is_quarantined).withColumn("failed_rules", failed_rules)


def _flag_first_occurrence(listings: DataFrame) -> DataFrame:
    """Add `is_first`, which is null for an exact duplicate of an earlier listing.

    A listing with a unique content hash cannot be a duplicate and needs no shuffle. Only candidate
    duplicates are shuffled and compared field by field.
    """
    content_hash = F.xxhash64(*LISTING)
    hash_counts = listings.groupBy(content_hash.alias("content")).count()
    duplicate_hashes = materialize(hash_counts.filter("count > 1").select("content"))
    candidates, unique_listings = split_by_bloom_filter(
        listings, content_hash, duplicate_hashes
    )
    candidates = materialize(candidates)
    is_first = F.when(F.isnotnull("ingest_seq"), True)
    first_occurrences = _min_id_per_key(
        candidates, list(LISTING), "ingest_seq"
    ).withColumn("is_first", is_first)
    flagged = candidates.join(first_occurrences, "ingest_seq", "left")
    return flagged.unionByName(unique_listings.withColumn("is_first", is_first))


def validate_listings(listings: DataFrame) -> DataFrame:
    """Add each listing's rejection `reasons`, and `is_valid`, which is true if there are none."""
    reasons = true_condition_names(
        {
            "no_title": is_blank("title"),
            "no_url": is_blank("url"),
            "no_time": F.isnull("time_collect"),
            "no_price": F.expr("greatest(original_price, discount_price, 0) = 0"),
            "bad_rating": F.expr("rating NOT BETWEEN 0 AND 5"),
            "bad_units": F.expr("sold_count_numeric < 0"),
            "repeat": F.isnull("is_first"),
        }
    )
    return (
        _flag_first_occurrence(listings)
        .withColumn("reasons", reasons)
        .withColumn("is_valid", F.size("reasons") == 0)
        .drop("is_first")
    )
