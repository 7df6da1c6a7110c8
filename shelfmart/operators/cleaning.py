"""Casts listings to their schema and normalizes missing values."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.listings import (
    MIN_PRICE,
    MAX_WEIGHT_KG,
    UNCATEGORIZED,
    UNKNOWN_NAME,
    effective_price,
)
from shelfmart.functions.numbers import parse_number, to_number
from shelfmart.functions.text import true_condition_names, coalesce_empty
from shelfmart.functions.times import parse_time, wall_clock
from shelfmart.schemas import LISTING

# Replacements for missing values in reports. None excludes the value from averages.
REPORTING_DEFAULTS = {
    "author": UNKNOWN_NAME,
    "publisher": UNKNOWN_NAME,
    "supplier": UNKNOWN_NAME,
    "category_2": UNCATEGORIZED,
    "category_3": UNCATEGORIZED,
    "language": "Tiếng Việt",
    "sold_count": None,
    "rating": None,
    "publish_year": None,
    "page_count": None,
    "weight": None,
}

# A book missing any of these fields needs repair.
ESSENTIAL_FIELDS = (
    "publisher",
    "supplier",
    "category_2",
    "publish_year",
    "page_count",
    "weight",
    "rating",
)


def default_value(field: str) -> Column:
    """Return the default for a missing field: '' for strings, 0 for numbers, null for times."""
    dtype = LISTING[field]
    return F.lit({"string": "", "timestamp_ntz": None}.get(dtype, 0)).cast(dtype)


def _convert_value(value: Column, from_type: str, to_type: str) -> Column:
    if to_type == "timestamp_ntz":
        return parse_time(value) if from_type == "string" else value.try_cast(to_type)
    if to_type in ("string", from_type):
        return value.cast(to_type)
    return (
        parse_number(value, to_type)
        if from_type == "string"
        else to_number(value, to_type)
    )


def conform_listings(
    df: DataFrame, keep: Sequence[str] = (), fill_nulls: bool = True
) -> DataFrame:
    """Select the `keep` columns, then the 22 listing fields in schema order, cast to their types.

    Missing columns and unparseable or out-of-range values get the field's default.
    Nulls do too, unless `fill_nulls` is False.
    """
    dtypes = dict(df.dtypes)

    def conform_field(field: str) -> Column:
        if field not in dtypes:
            return default_value(field)
        if dtypes[field] == LISTING[field] and not fill_nulls:
            return F.col(field)
        value = _convert_value(F.col(field), dtypes[field], LISTING[field])
        filled = F.coalesce(value, default_value(field))
        return filled if fill_nulls else F.when(F.isnotnull(field), filled)

    return df.select(*keep, *[conform_field(field).alias(field) for field in LISTING])


def coerce_measures(df: DataFrame, now: datetime) -> DataFrame:
    """Cast prices and discount percent to numbers (0 if invalid); fill missing times with `now`."""
    dtypes = dict(df.dtypes)

    def cast_field(field: str) -> Column:
        return _convert_value(F.col(field), dtypes[field], LISTING[field])

    measures = ("original_price", "discount_price", "discount_percent")
    is_time_missing = coalesce_empty(F.col("time_collect").cast("string")) == ""
    return df.withColumns(
        {
            **{
                field: F.coalesce(cast_field(field), default_value(field))
                for field in measures
            },
            "time_collect": F.when(is_time_missing, wall_clock(now)).otherwise(
                cast_field("time_collect")
            ),
        }
    )


def replace_missing(
    df: DataFrame, defaults: Mapping[str, object] = REPORTING_DEFAULTS
) -> DataFrame:
    """Replace null, NaN, 0, '', '0' and '0.0' with each column's default."""
    dtypes = dict(df.dtypes)

    def fill_column(name: str) -> Column:
        value, dtype = F.col(name), dtypes[name]
        is_missing = value.isin("", "0", "0.0") if dtype == "string" else value == 0
        if dtype in ("float", "double"):
            is_missing |= F.isnan(value)
        return F.when(~is_missing, value).otherwise(F.lit(defaults[name]).cast(dtype))

    return df.withColumns({name: fill_column(name) for name in defaults})


def correct_scrape_errors(listings: DataFrame) -> DataFrame:
    """Fix known scraping errors and list the `corrected_fields`. No values are imputed.

    Prices below 1000 dong were scraped in thousands, and weights above 10 in grams. The discount
    percent is recomputed from the prices, as scraping keeps its sign and drops its decimal point.
    """

    def rescale(field: str, condition: str, factor: str) -> Column:
        return F.expr(f"IF({condition}, {field} * {factor}, {field})").cast(
            LISTING[field]
        )

    original, selling = (
        rescale(price, f"{price} > 0 AND {price} < {MIN_PRICE}", "1000")
        for price in ("original_price", "discount_price")
    )
    percent = F.when(
        (selling > 0) & (selling <= original), (original - selling) * 100 / original
    )
    corrected = {
        "original_price": original,
        "discount_price": selling,
        "discount_percent": F.coalesce(
            percent.cast(LISTING["discount_percent"]), "discount_percent"
        ),
        "weight": rescale("weight", f"weight > {MAX_WEIGHT_KG}", "0.001"),
    }
    changed = true_condition_names(
        {name: value != F.col(name) for name, value in corrected.items()}
    )
    return listings.withColumns({**corrected, "corrected_fields": changed})


def with_effective_price(listings: DataFrame) -> DataFrame:
    """Add `price`: the selling price if there is one, else the list price."""
    return listings.withColumn("price", effective_price())


def missing_essential_fields() -> Column:
    """Return the names of essential fields set to '' or 0. Nulls count as unknown, not missing."""
    return true_condition_names(
        {name: F.col(name) == default_value(name) for name in ESSENTIAL_FIELDS}
    )


def find_incomplete(catalog: DataFrame) -> DataFrame:
    """Return books that lack essential fields, with the field names in `missing_fields`."""
    return catalog.withColumn("missing_fields", missing_essential_fields()).filter(
        "size(missing_fields) > 0"
    )
