"""Predicts book weight with a log-log regression, as weight scales with area and page count."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.listings import MAX_WEIGHT_KG
from shelfmart.models.features import list_price, log_ratio, with_unknown_flags
from shelfmart.models.holdout import TEST_FILTER, TRAIN_FILTER, with_train_test_split

# Valid range in kilograms. Larger values are mistakenly in grams and are excluded from training.
LIGHTEST, HEAVIEST = 0.001, float(MAX_WEIGHT_KG)


def _build_features() -> dict[str, Column]:
    """Build page count and cover area features. Page count falls back to thickness, then price."""
    dims = F.regexp_extract_all(
        F.translate("dimensions", ",", "."), F.lit(r"(\d+(?:\.\d+)?)")
    )
    height, width, depth = (
        F.get(dims, index).try_cast("decimal(5,2)") for index in range(3)
    )
    pages = log_ratio(F.col("page_count"), 200)
    thickness = log_ratio(depth, 1)
    price = log_ratio(list_price(), 100_000)
    return with_unknown_flags(
        {
            "pages": pages,
            "area": log_ratio(height * width, 300),
            "thickness": F.when(F.isnull(pages), thickness),
            "price": F.when(F.isnull(F.coalesce(pages, thickness)), price),
        }
    )


def predict_missing_weight(catalog: DataFrame) -> DataFrame:
    """Return each book's `predicted_weight` in kilograms, or null if the training set is empty."""
    features = _build_features()
    books = with_train_test_split(
        catalog, F.col("weight").between(LIGHTEST, HEAVIEST)
    ).withColumns(features)
    books = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        books
    )
    train = books.filter(TRAIN_FILTER).select(
        "features", F.log("weight").alias("label")
    )

    predicted = F.lit(None).cast("double")
    if not train.isEmpty():
        books = (
            LinearRegression(solver="normal", regParam=1e-4).fit(train).transform(books)
        )
        predicted = F.least(
            F.greatest(F.exp("prediction"), F.lit(LIGHTEST)), F.lit(HEAVIEST)
        )
    return books.select(
        "id_book", "row_use", "weight", predicted.alias("predicted_weight")
    )


def weight_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the test set's size and median relative error."""
    return predictions.filter(TEST_FILTER).selectExpr(
        "count(*) AS test_rows",
        "percentile_approx(abs(predicted_weight - weight) / weight, 0.5) AS median_relative_error",
    )
