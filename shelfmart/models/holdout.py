"""Splits the catalog into training, test and unlabelled rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN_FILTER = "row_use = 'train'"
TEST_FILTER = "row_use = 'test'"


def with_train_test_split(catalog: DataFrame, has_label: Column) -> DataFrame:
    """Add `row_use`: `missing` if unlabelled, `test` if the id is divisible by 5, else `train`."""
    split = F.when(F.col("id_book") % 5 == 0, "test").otherwise("train")
    return catalog.withColumn("row_use", F.when(has_label, split).otherwise("missing"))
