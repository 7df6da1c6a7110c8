"""Feature engineering for raw catalog fields. Unknown values are null."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmart.functions.listings import MIN_PRICE


def log_ratio(value: Column, baseline: float) -> Column:
    """Return ln(value / baseline) for a positive value, which centres the feature near 0."""
    return F.log(value.cast("double") / baseline)


def list_price() -> Column:
    """Return the greater of the two prices, rescaled if it was scraped in thousands."""
    price = F.greatest("original_price", "discount_price").cast("double")
    return F.when(price < MIN_PRICE, price * 1000).otherwise(price)


def with_unknown_flags(columns: Mapping[str, Column]) -> dict[str, Column]:
    """Impute nulls with 0 and add a missing-value indicator for each feature."""
    features = {}
    for name, column in columns.items():
        features[name] = F.coalesce(column.cast("double"), F.lit(0.0))
        features[f"{name}_unknown"] = F.isnull(column).cast("double")
    return features
