"""Seeded random imputation of missing fields.

The values are synthetic, so imputation is opt-in and every row lists its filled fields in
`imputed_fields`. Sampling uses a hash of the seed, field and row ID, so results don't depend on
partitioning or task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.text import (
    contains_ignore_case,
    true_condition_names,
    coalesce_empty,
)
from shelfmart.functions.times import wall_clock
from shelfmart.operators.cleaning import (
    conform_listings,
    default_value,
    missing_essential_fields,
)
from shelfmart.operators.ordered import with_row_number
from shelfmart.schemas import LISTING
from shelfmart.sources.scratch import materialize

POOLED_FIELDS = ("publisher", "supplier", "category_2", "category_3", "dimensions")

# Inclusive ranges for imputed numeric values: (min, max, decimal places).
IMPORT_RANGES = {
    "rating": (3.5, 4.8, 1),
    "rating_count": (10, 500, 0),
    "sold_count_numeric": (50, 2000, 0),
    "publish_year": (2020, 2025, 0),
    "page_count": (100, 400, 0),
    "weight": (0.2, 2.5, 1),
}
REPAIR_RANGES = {
    **IMPORT_RANGES,
    "publish_year": (2020, 2024, 0),
    "page_count": (150, 400, 0),
}
SCHOOL_BOOK_PAGES = (100, 300, 0)

SOLD_LABEL_PREFIX = "Đã bán "


@dataclass(frozen=True)
class Pools:
    """Candidate text values (`texts`, indexed by `pool_no`) and index ranges by field (`numbers`)."""

    texts: DataFrame
    numbers: Mapping[str, range]

    @classmethod
    def of(cls, fill_pools: DataFrame) -> Self:
        """Build pools of any size by indexing sorted, distinct (`field_name`, `fill_value`) pairs."""
        candidates = fill_pools.filter(F.col("field_name").isin(*POOLED_FIELDS))
        distinct_values = candidates.select("field_name", "fill_value").distinct()
        indexed_values = materialize(
            with_row_number(distinct_values, distinct_values.columns, "pool_no")
        )
        bounds = (
            indexed_values.groupBy("field_name")
            .agg(F.min("pool_no"), F.max("pool_no"))
            .collect()
        )
        return cls(
            indexed_values,
            {field: range(first, last + 1) for field, first, last in sorted(bounds)},
        )


@dataclass(frozen=True)
class _ImputationSampler:
    seed: int
    row_id: str

    def among(self, field: str, num_choices: int) -> Column:
        row_hash = F.xxhash64(F.lit(f"{self.seed}:{field}"), self.row_id)
        return F.pmod(row_hash, F.lit(num_choices))

    def number(
        self, field: str, min_value: float, max_value: float, decimal_places: int
    ) -> Column:
        scale = 10**decimal_places
        low = round(min_value * scale)
        high = round(max_value * scale)
        return ((low + self.among(field, high - low + 1)) / scale).cast(LISTING[field])

    def join_texts(self, df: DataFrame, pools: Pools) -> DataFrame:
        """Join a sampled value from each pool to every row as `picked_<field>`, used by `values`."""
        for field, index_range in pools.numbers.items():
            pool = pools.texts.filter(F.col("field_name") == field)
            lookup = pool.selectExpr("pool_no", f"fill_value AS picked_{field}")
            join_condition = F.col("pool_no") == index_range.start + self.among(
                field, len(index_range)
            )
            df = df.join(lookup, join_condition, "left").drop("pool_no")
        return df

    def values(self, pools: Pools, ranges: Mapping[str, tuple]) -> dict[str, Column]:
        text_values = {field: F.col(f"picked_{field}") for field in pools.numbers}
        numeric_values = {
            field: self.number(field, *bounds) for field, bounds in ranges.items()
        }
        sold_label = F.concat(
            F.lit(SOLD_LABEL_PREFIX),
            numeric_values["sold_count_numeric"].cast("string"),
        )
        return {**text_values, **numeric_values, "sold_count": sold_label}


def _fill_missing(
    df: DataFrame, is_missing: dict[str, Column], fill_values: dict[str, Column]
) -> DataFrame:
    """Fill missing values. `sold_count` and `sold_count_numeric` are always filled together."""
    is_sold_count_missing = is_missing["sold_count"] | is_missing["sold_count_numeric"]
    is_missing = {
        **is_missing,
        "sold_count": is_sold_count_missing,
        "sold_count_numeric": is_sold_count_missing,
    }
    fields = [field for field in LISTING if field in fill_values]
    filled_cols = {
        name: F.when(is_missing[name], fill_values[name]).otherwise(F.col(name))
        for name in fields
    }
    imputed_fields = true_condition_names({name: is_missing[name] for name in fields})
    temp_cols = [f"picked_{field}" for field in POOLED_FIELDS]
    return df.withColumns({**filled_cols, "imputed_fields": imputed_fields}).drop(
        *temp_cols
    )


def _is_null_or_default(fields: Sequence[str]) -> dict[str, Column]:
    return {field: F.isnull(F.nullif(field, default_value(field))) for field in fields}


def impute_listings(
    listings: DataFrame, row_id_col: str, pools: Pools, seed: int
) -> DataFrame:
    """Impute null, '' and 0 in the pooled text fields and `IMPORT_RANGES` fields of every row."""
    sampler = _ImputationSampler(seed, row_id_col)
    fill_values = sampler.values(pools, IMPORT_RANGES)
    return _fill_missing(
        sampler.join_texts(listings, pools),
        _is_null_or_default(list(fill_values)),
        fill_values,
    )


def clean_for_import(
    raw_listings: DataFrame, row_id_col: str, pools: Pools, seed: int, now: datetime
) -> DataFrame:
    """Cast raw CSV columns and impute as in `impute_listings`; empty timestamps become `now`."""
    flagged_listings = raw_listings.withColumn("no_time", F.col("time_collect") == "")
    sampler = _ImputationSampler(seed, row_id_col)
    listings = sampler.join_texts(
        conform_listings(flagged_listings, keep=[row_id_col, "no_time"]), pools
    )
    fill_values = sampler.values(pools, IMPORT_RANGES)
    is_missing = {
        **_is_null_or_default(list(fill_values)),
        "time_collect": F.col("no_time"),
    }
    return _fill_missing(
        listings, is_missing, {**fill_values, "time_collect": wall_clock(now)}
    ).drop("no_time")


def repair_incomplete(catalog: DataFrame, pools: Pools, seed: int) -> DataFrame:
    """Impute blank text and zeros, but only for books missing an essential field.

    School books use a lower page count range. Numeric nulls are kept. The repair is idempotent.
    """
    sampler = _ImputationSampler(seed, "id_book")
    fill_values = sampler.values(pools, REPAIR_RANGES)
    is_school_book = contains_ignore_case(
        F.col("title"), "toán"
    ) | contains_ignore_case(F.col("category_1"), "giáo khoa")
    school_page_count = sampler.number("page_count", *SCHOOL_BOOK_PAGES)
    fill_values["page_count"] = F.when(is_school_book, school_page_count).otherwise(
        fill_values["page_count"]
    )

    is_blank_or_zero = {
        **{field: ~coalesce_empty(field).rlike(r"(?U)\S") for field in pools.numbers},
        **{field: F.col(field) == 0 for field in REPAIR_RANGES},
        "sold_count": coalesce_empty("sold_count") == "",
    }
    is_missing = {
        field: F.col("incomplete") & condition
        for field, condition in is_blank_or_zero.items()
    }
    flagged_catalog = catalog.withColumn(
        "incomplete", F.size(missing_essential_fields()) > 0
    )
    return _fill_missing(
        sampler.join_texts(flagged_catalog, pools), is_missing, fill_values
    ).drop("incomplete")
