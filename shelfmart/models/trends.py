"""Per-category least-squares regressions, solved in closed form from a single aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.listings import category_label
from shelfmart.functions.numbers import safe_divide, total, has_variation
from shelfmart.functions.text import coalesce_empty
from shelfmart.functions.times import MONTH_KEY, month_index, month_of_index
from shelfmart.sources.scratch import materialize

# Two features whose squared correlation is this close to 1 are collinear up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-10


def discount_response_model(listings: DataFrame, least_rows: int = 200) -> DataFrame:
    """Fit ln(units) = intercept + depth_effect * discount depth + price_effect * ln(list price).

    The coefficients are null for a category with too few rows or without a unique solution.
    """
    observations = listings.filter(
        "sold_count_numeric > 0 AND discount_price >= 1000 AND discount_price <= original_price"
    ).select(
        coalesce_empty("category_2").alias("category"),
        (
            1
            - safe_divide(
                F.expr("discount_price * 100"), F.expr("original_price * 100")
            )
        ).alias("depth"),
        F.log("original_price").alias("price"),
        F.log("sold_count_numeric").alias("units"),
    )
    depth_variance = F.var_pop("depth")
    price_variance = F.var_pop("price")
    depth_price_cov = F.covar_pop("depth", "price")
    depth_units_cov = F.covar_pop("depth", "units")
    price_units_cov = F.covar_pop("price", "units")

    determinant = depth_variance * price_variance - depth_price_cov * depth_price_cov
    is_solvable = (
        (F.count("*") >= least_rows)
        & has_variation("depth")
        & has_variation("price")
        & (determinant > _COLLINEARITY_TOLERANCE * depth_variance * price_variance)
    )
    divisor = F.when(is_solvable, determinant)
    depth_effect = (
        price_variance * depth_units_cov - depth_price_cov * price_units_cov
    ) / divisor
    price_effect = (
        depth_variance * price_units_cov - depth_price_cov * depth_units_cov
    ) / divisor
    intercept = (
        F.avg("units") - depth_effect * F.avg("depth") - price_effect * F.avg("price")
    )
    explained_variance = depth_effect * depth_units_cov + price_effect * price_units_cov
    return observations.groupBy("category").agg(
        F.count("*").alias("listings"),
        intercept.alias("intercept"),
        depth_effect.alias("depth_effect"),
        price_effect.alias("price_effect"),
        F.when(
            has_variation("units"), F.try_divide(explained_variance, F.var_pop("units"))
        ).alias("r_squared"),
    )


def forecast_category_sales(
    mart: DataFrame, horizon: int = 3, min_months: int = 6
) -> DataFrame:
    """Extrapolate each category's linear unit sales trend `horizon` months past the mart's end.

    Months without sales are excluded from the fit, not treated as 0. Forecasts are clipped at 0.
    """
    monthly_sales = materialize(
        mart.groupBy(
            category_label().alias("category"), month_index().alias("month")
        ).agg(total("total_sold").alias("sold"))
    )
    trends = (
        monthly_sales.groupBy("category")
        .agg(
            F.count("*").alias("months_used"),
            F.regr_slope("sold", "month").alias("monthly_trend"),
            F.avg("sold").alias("mean_sold"),
            F.avg("month").alias("mean_month"),
        )
        .filter(F.col("months_used") >= min_months)
        .withColumn("last_month", monthly_sales.select(F.max("month")).scalar())
    )
    return (
        trends.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("month", F.expr("last_month + step"))
        .withColumns(month_of_index(F.col("month")))
        .selectExpr(
            "category",
            *MONTH_KEY,
            "months_used",
            "monthly_trend",
            "greatest(mean_sold + monthly_trend * (month - mean_month), 0) AS forecast_sold",
        )
    )
