"""Tests that row numbering and running aggregates over slices match single-window results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfmart.operators.keyed import find_hot_keys
from shelfmart.operators.ordered import (
    SLICE_COLUMN,
    assign_surrogate_keys,
    slice_hot_keys,
    with_running_aggregates,
)
from tests.support import assert_same_rows, create_df, values

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    rng = random.Random(5)
    keys = ["hot"] * 30 + list("abcdefghijklmnopqrstuvwxyz")
    skewed_rows = [
        {
            "key": rng.choice(keys),
            "at": position,
            "n": rng.choice([None, *range(-50, 50)]),
        }
        for position in rng.sample(range(5000), 2000)
    ]
    return create_df(
        spark, {"key": "string", "at": "bigint", "n": "bigint"}, skewed_rows
    )


@pytest.mark.parametrize("inclusive", [False, True])
def test_running_aggregates_carry_across_slices(rows, inclusive):
    sliced = slice_hot_keys(rows, "key", ["at"])
    assert sliced.filter("key = 'hot'").select(SLICE_COLUMN).distinct().count() > 3

    actual = with_running_aggregates(
        sliced,
        "key",
        ["at"],
        inclusive,
        low=(F.min, "n"),
        high=(F.max, "n"),
        total=(F.sum, "n"),
    )
    window = (
        Window.partitionBy("key")
        .orderBy("at")
        .rowsBetween(-5000, 0 if inclusive else -1)
    )
    expected = rows.withColumns(
        {
            "low": F.min("n").over(window),
            "high": F.max("n").over(window),
            "total": F.coalesce(F.sum("n").over(window), F.lit(0)),
        }
    )
    assert_same_rows(actual.drop(SLICE_COLUMN), expected)


def test_only_hot_keys_are_sliced_and_materialized(rows):
    assert values(find_hot_keys(rows, "key"), "key") == ["hot"]
    non_hot_df = slice_hot_keys(rows, "key", ["at"]).filter("key != 'hot'")
    assert len(set(values(non_hot_df, SLICE_COLUMN))) == 1
    assert not slice_hot_keys(rows.filter("key != 'hot'"), "key", ["at"]).inputFiles()


@pytest.mark.parametrize("stored, first_id", [([], 1), ([3, 70], 71), ([-9], 1)])
def test_surrogate_keys_are_sequential_and_above_existing_ids(
    spark, rows, stored, first_id
):
    existing = create_df(spark, {"id": "bigint"}, [{"id": id_} for id_ in stored])
    actual = assign_surrogate_keys(
        rows.repartition(first_id), existing, ["key", "at"], "id"
    )
    expected = enumerate(values(rows, "key", "at"), first_id)
    assert values(actual, "id", "key", "at") == [(id_, *row) for id_, row in expected]
