"""Estimation queries based on sketches, fitted trends and ML models."""

from pyspark.sql import DataFrame, SparkSession

from shelfmart.jobs import models as model_jobs
from shelfmart.jobs.marts import summarize_batches
from shelfmart.models import price_tiers, trends
from shelfmart.operators import sketches
from shelfmart.operators.marts import aggregate_by_category_month
from shelfmart.sources.inputs import read_input
from shelfmart.warehouse import Warehouse


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "staging_books")


def _get_predictions(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    warehouse = Warehouse.in_scratch(spark)
    model_jobs.predict(read_input(spark, data_dir, "catalog_books"), warehouse, model)
    return model_jobs.predictions_table(warehouse, model).read()


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct books and authors per month, year and category from stored summaries."""
    warehouse = Warehouse.in_scratch(spark)
    summarize_batches(_read_listings(spark, data_dir), warehouse)
    return sketches.approx_distinct_counts(warehouse.distinct_summaries.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per year and category."""
    return sketches.approx_price_quantiles(_read_listings(spark, data_dir))


def approx_most_crawled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently crawled books and authors (heavy hitters)."""
    return sketches.approx_heavy_hitters(_read_listings(spark, data_dir))


def discount_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the sales response to discounts per category, controlling for list price."""
    return trends.discount_response_model(_read_listings(spark, data_dir))


def forecast_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's unit sales for the next three months from its linear trend."""
    return trends.forecast_category_sales(
        aggregate_by_category_month(_read_listings(spark, data_dir))
    )


def learn_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster books that have a price into five price tiers."""
    return price_tiers.learn_price_tiers(read_input(spark, data_dir, "catalog_books"))


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each book's category from its title, author and publisher."""
    return _get_predictions(spark, data_dir, "category")


def predict_missing_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each book's weight from its page count and dimensions."""
    return _get_predictions(spark, data_dir, "weight")


def predict_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each book's probability of being a bestseller."""
    return _get_predictions(spark, data_dir, "bestsellers")
