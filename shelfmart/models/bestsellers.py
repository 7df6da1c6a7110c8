"""Predict bestseller probability, including for books with no published sales count."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.listings import BESTSELLER_UNITS
from shelfmart.functions.numbers import safe_divide, total
from shelfmart.functions.text import slugify
from shelfmart.models.features import list_price, log_ratio, with_unknown_flags
from shelfmart.models.holdout import TEST_FILTER, TRAIN_FILTER, with_train_test_split
from shelfmart.operators.ordered import with_running_totals

# Feature hashing dimension, fixed so the model size doesn't grow with the catalog.
_NUM_FEATURES = 1 << 12
# L2 penalty, divided by the training row count. Prevents large weights for rare publishers.
_PENALTY = 1.0


def _build_features(reference_year: int) -> dict[str, Column]:
    age = F.greatest(reference_year - F.col("publish_year"), F.lit(0))
    discount = 1 - safe_divide(F.col("discount_price"), F.col("original_price"))
    numeric_features = {
        "stars": F.when(F.col("rating") > 0, F.least("rating", F.lit(5)) - 4),
        "price": log_ratio(list_price(), 100_000),
        "discount": F.when(discount.between(0, 0.9), discount * 5),
        "pages": log_ratio(F.col("page_count"), 200),
        # Control for age, since sales counts accumulate over time.
        "age": F.when(F.col("publish_year") > 0, log_ratio(age + 1, 3)),
    }
    categorical_features = {
        name: slugify(name) for name in ("category_1", "category_2", "publisher")
    }
    return {**with_unknown_flags(numeric_features), **categorical_features}


def predict_bestsellers(
    catalog: DataFrame, bestseller_units: int = BESTSELLER_UNITS
) -> DataFrame:
    """Fit a logistic regression and return each book's bestseller probability as `score`."""
    units_sold = F.col("sold_count_numeric")
    books = with_train_test_split(catalog, units_sold > 0).withColumn(
        "is_bestseller", F.when(units_sold > 0, units_sold >= bestseller_units)
    )
    p99_year = F.expr("coalesce(percentile_approx(nullif(publish_year, 0), 0.99), 0)")
    train_count, reference_year = (
        books.filter(TRAIN_FILTER).agg(F.count("*"), p99_year).first()
    )

    score = F.lit(None).cast("double")
    if train_count:
        features = _build_features(reference_year)
        hasher = FeatureHasher(
            numFeatures=_NUM_FEATURES, inputCols=[*features], outputCol="features"
        )
        books = hasher.transform(books.withColumns(features))
        train_df = books.filter(TRAIN_FILTER).selectExpr(
            "features", "double(is_bestseller) AS label"
        )
        classifier = LogisticRegression(
            family="binomial",
            regParam=_PENALTY / train_count,
            standardization=False,
            tol=1e-4,
        )
        books = classifier.fit(train_df).transform(books)
        score = vector_to_array(F.col("probability"))[1]
    return books.select("id_book", "row_use", "is_bestseller", score.alias("score"))


def ranking_quality(predictions: DataFrame) -> DataFrame:
    """Return a single row with the test set's row count and ROC AUC."""
    counts_by_score = (
        predictions.filter(TEST_FILTER)
        .groupBy("score")
        .agg(
            F.expr("count_if(is_bestseller) AS hits"),
            F.expr("count_if(!is_bestseller) AS rest"),
        )
    )
    # Pairs with tied scores count as 0.5.
    concordant_pairs = F.expr("hits * (rest_so_far - rest / 2)")
    total_pairs = F.sum("hits").cast("double") * F.sum("rest")
    return with_running_totals(counts_by_score, ["score"], rest_so_far="rest").agg(
        total(F.expr("hits + rest")).alias("test_rows"),
        safe_divide(F.sum(concordant_pairs), total_pairs).alias("area_under_roc"),
    )
