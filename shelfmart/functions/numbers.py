"""Numeric parsing and aggregates that never fail on invalid or degenerate input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmart.schemas import REVENUE


def to_number(value: Column, data_type: str) -> Column:
    """Cast to a decimal or integer type, rounding half up. Return null on overflow."""
    rounded = (
        value if data_type.startswith("decimal") else value.try_cast("decimal(19,0)")
    )
    return rounded.try_cast(data_type)


def parse_number(text: Column, data_type: str) -> Column:
    """Parse digits with an optional minus sign and decimal fraction; otherwise return null."""
    return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), to_number(text, data_type))


def coalesce_zero(value: Column | str, data_type: str = "bigint") -> Column:
    """Replace null with 0 and cast to the given type."""
    return F.coalesce(value, F.lit(0)).cast(data_type)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient as an unrounded double, or null if the divisor is 0."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def total(value: Column | str) -> Column:
    """Aggregate: sum integers, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def sum_money(amount: Column | str) -> Column:
    """Aggregate: sum monetary amounts exactly, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(amount), REVENUE)


def exact_mean(value: Column | str) -> Column:
    """Aggregate: compute the mean of scale-2 decimals as the nearest double, deterministically.

    Spark's built-in decimal average keeps only six places, and summing doubles is order-dependent.
    """
    return safe_divide(F.sum(value) * 100, F.count(value) * 100)


def has_variation(value: Column | str) -> Column:
    """Aggregate: check whether values differ. Avoids variance, which is prone to rounding error."""
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: compute the correlation over non-null pairs; null if either column is constant."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_variation(x) & has_variation(y), correlation)
