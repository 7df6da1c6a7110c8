"""Tests for sketch error bounds, fits against brute-force results, and held-out model quality."""

import math
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmart.jobs.models import MODELS
from shelfmart.models import price_tiers, trends
from shelfmart.plans import estimates
from shelfmart.plans.shared_sql import EFFECTIVE_PRICE, WITH_LISTINGS
from shelfmart.sources.inputs import read_input
from tests.support import assert_same_rows, catalog, records, run_sql, staged, values


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""{WITH_LISTINGS}
        SELECT collect_year, collect_month, category_1, count(*) AS listings,
            count(DISTINCT slug) AS approx_books, count(DISTINCT author_name) AS approx_authors
        FROM listings WHERE time_collect IS NOT NULL AND category_1 IS NOT NULL
        GROUP BY ROLLUP (collect_year, collect_month, category_1) HAVING count(*) > 0
    """
    estimated = records(estimates.approx_distinct_counts(spark, data_dir))
    expected, actual = (
        {tuple(row.values())[:4]: row for row in rows}
        for rows in (run_sql(data_dir, exact_sql), estimated)
    )
    assert actual.keys() == expected.keys()
    for group, row in expected.items():
        for column in ("approx_books", "approx_authors"):
            tolerance = max(2, 0.05 * row[column]) if row[column] else 0
            assert abs(actual[group][column] - row[column]) <= tolerance


def test_price_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact_sql = f"""
        SELECT year(time_collect) AS year, coalesce(category_2, '') AS category,
            list(price ORDER BY price) AS prices
        FROM (SELECT *, {EFFECTIVE_PRICE} AS price FROM staging_books)
        WHERE time_collect IS NOT NULL AND price > 0 GROUP BY ALL
    """
    groups = {
        (row["year"], row["category"]): row["prices"]
        for row in run_sql(data_dir, exact_sql)
    }
    actual = records(estimates.approx_price_quantiles(spark, data_dir))
    assert len(actual) == len(groups)
    for row in actual:
        prices = groups[row["collect_year"], row["category"]]
        n = len(prices)
        assert (row["listings"], row["min_price"], row["max_price"]) == (
            n,
            prices[0],
            prices[-1],
        )
        for percentile in (10, 50, 90, 99):
            rank = percentile * n / 100
            candidates = [
                price
                for i, price in enumerate(prices, 1)
                if abs(i - rank) <= n / 100 + 1
            ]
            assert row[f"p{percentile}"] in candidates


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_ones(
    spark, data_dir
):
    exact_sql = f"""{WITH_LISTINGS}
        SELECT 'book' AS kind, slug AS label, count(*) AS n FROM listings GROUP BY ALL
        UNION ALL SELECT 'author', author_name, count(*) FROM listings GROUP BY ALL
    """
    counts = {
        (row["kind"], row["label"]): row["n"] for row in run_sql(data_dir, exact_sql)
    }
    row_count = sum(counts.values()) // 2
    estimated = records(estimates.approx_most_crawled(spark, data_dir))
    actual = {(row["kind"], row["label"]): row for row in estimated}
    assert {
        key for key, n in counts.items() if key[1] and n >= 0.002 * row_count
    } <= actual.keys()
    for key, row in actual.items():
        assert row["label"] and row["total_listings"] == row_count
        assert (
            counts[key]
            >= 0.001 * row_count
            >= abs(row["approx_listings"] - counts[key])
        )


def test_discount_response_matches_least_squares(spark, data_root):
    input_dir = f"{data_root}/sf0.01"
    training_sql = """
        SELECT coalesce(category_2, '') AS category, list([
            1, 1 - discount_price::DOUBLE / original_price, ln(original_price),
            ln(sold_count_numeric)
        ]) AS points
        FROM staging_books
        WHERE sold_count_numeric > 0 AND discount_price BETWEEN 1000 AND original_price GROUP BY ALL
    """
    expected = []
    for group in run_sql(input_dir, training_sql):
        points = np.array(group["points"])
        fit = [None] * 4
        if len(points) >= 200:
            coeffs, residual, *_ = np.linalg.lstsq(points[:, :3], points[:, 3])
            fit = [
                *coeffs.tolist(),
                float(1 - residual[0] / len(points) / points[:, 3].var()),
            ]
        columns = (
            "category",
            "listings",
            "intercept",
            "depth_effect",
            "price_effect",
            "r_squared",
        )
        expected.append(dict(zip(columns, [group["category"], len(points), *fit])))
    assert_same_rows(estimates.discount_response_model(spark, input_dir), expected)


def test_discount_response_is_null_without_unique_solution(spark):
    def make_rows(category, *price_pairs, units=(3, 9, 27)):
        return [
            {
                "category_2": category,
                "original_price": original,
                "discount_price": discounted,
            }
            | {"sold_count_numeric": sold_count}
            for original, discounted in price_pairs
            for sold_count in units
        ]

    listings = staged(
        spark,
        *make_rows("one depth", (30_000, 21_000), (70_000, 49_000), (110_000, 77_000)),
        *make_rows("one price", (50_000, 10_000), (50_000, 20_000), (50_000, 30_000)),
        *make_rows("two points", (30_000, 10_000), (70_000, 60_000)),
        *make_rows(
            "flat", (30_000, 10_000), (70_000, 60_000), (90_000, 20_000), units=(7,)
        ),
    )
    fits = trends.discount_response_model(listings.repartition(5), least_rows=3)
    assert values(
        fits.select("category", F.round(F.exp("intercept"), 6), "r_squared")
    ) == [
        ("flat", 7.0, None),
        ("one depth", None, None),
        ("one price", None, None),
        ("two points", None, None),
    ]


def squared_error(rows: list[dict]) -> float:
    return sum(math.log(float(row["price"]) / row["tier_price"]) ** 2 for row in rows)


def test_price_tiers_match_brute_force_optimum(spark):
    rng = random.Random(3)
    prices = sorted(
        rng.choices([rng.randrange(1000, 900_000) for _ in range(14)], k=60)
    )
    log_prices = np.log(prices)
    split_points = [i for i in range(1, 60) if prices[i] > prices[i - 1]]
    min_error = min(
        sum(segment.var() * len(segment) for segment in np.split(log_prices, split))
        for split in combinations(split_points, 4)
    )
    books = catalog(spark, *[{"discount_price": p} for p in [*prices, 999]])
    actual = records(price_tiers.learn_price_tiers(books).orderBy("price"))
    assert [row["price"] for row in actual] == prices
    assert {b["tier_no"] - a["tier_no"] for a, b in pairwise(actual)} == {0, 1}
    assert squared_error(actual) == pytest.approx(min_error)


@pytest.mark.parametrize(
    "prices",
    [
        pytest.param(
            [1000] + [50_000_000 + Decimal(n) / 100 for n in range(2100)], id="cents"
        ),
        pytest.param(
            [
                *np.random.default_rng(4).lognormal(11, 0.5, 2500).astype(int).tolist(),
                10**12,
            ],
            id="an outlier",
        ),
    ],
)
def test_high_cardinality_prices_yield_five_near_optimal_tiers(spark, prices):
    log_prices = np.sort(np.log(np.array(prices, float)))
    _, min_error = price_tiers.find_optimal_split(
        np.ones(len(log_prices)), log_prices, 5
    )
    books = catalog(spark, *[{"discount_price": price} for price in prices])
    actual = records(price_tiers.learn_price_tiers(books))
    assert {row["tier_no"] for row in actual} == {1, 2, 3, 4, 5}
    assert squared_error(actual) <= 1.05 * min_error


@pytest.mark.parametrize(
    "prices, tiers", [([], []), ([5000] * 2, [1, 1]), ([9000, 2000], [2, 1])]
)
def test_fewer_prices_than_tiers(spark, prices, tiers):
    actual = price_tiers.learn_price_tiers(
        catalog(spark, *[{"discount_price": p} for p in prices])
    )
    assert [tier for _, tier in values(actual, "id_book", "tier_no")] == tiers


def held_out(predictions) -> list[dict]:
    return records(predictions.filter("row_use = 'test'"))


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.55), ("sf0.1", 0.75)])
def test_category_accuracy_on_held_out_books(spark, data_root, scale, least):
    predictions = estimates.predict_missing_category(spark, f"{data_root}/{scale}")
    accuracy = np.mean(
        [r["predicted_category"] == r["category_2"] for r in held_out(predictions)]
    )
    assert accuracy >= least
    assert MODELS["category"][1](predictions).first().accuracy == pytest.approx(
        accuracy
    )


def test_weight_error_on_held_out_books(spark, data_root):
    predictions = estimates.predict_missing_weight(spark, f"{data_root}/sf0.01")
    errors = [
        abs(r["predicted_weight"] / float(r["weight"]) - 1)
        for r in held_out(predictions)
    ]
    assert np.median(errors) <= 0.2
    reported_error = MODELS["weight"][1](predictions).first().median_relative_error
    assert reported_error == pytest.approx(np.median(errors), abs=0.005)


def test_bestseller_auc_on_held_out_books(spark, data_root):
    predictions = estimates.predict_bestsellers(spark, f"{data_root}/sf0.1")
    scores = defaultdict(list)
    for row in held_out(predictions):
        scores[row["is_bestseller"]].append(row["score"])
    auc = (np.sign(np.subtract.outer(scores[True], scores[False])).mean() + 1) / 2
    assert auc >= 0.75
    reported_auc = MODELS["bestsellers"][1](predictions).first().area_under_roc
    assert reported_auc == pytest.approx(auc)


def test_auc_is_exact_for_near_zero_scores(spark):
    scores = [(True, 3e-9), (True, 2e-9), (False, 2e-9), (False, 1e-9)]
    predictions = spark.createDataFrame(scores, "is_bestseller boolean, score double")
    metrics = MODELS["bestsellers"][1](predictions.withColumn("row_use", F.lit("test")))
    assert values(metrics) == [(4, 0.875)]


LABELS = {
    "category": (
        "category_2",
        "'Khác'",
        "predicted_category",
        "trim(predicted_category) != ''",
    ),
    "weight": (
        "weight",
        "9.5",
        "predicted_weight",
        "predicted_weight BETWEEN 0.001 AND 10",
    ),
    "bestsellers": ("sold_count_numeric", "5000", "score", "score BETWEEN 0 AND 1"),
}


@pytest.mark.parametrize("model", MODELS)
def test_predictions_cover_all_books_without_label_leakage(spark, data_dir, model):
    (label_col, new_label, output_col, is_valid), (predict, _) = (
        LABELS[model],
        MODELS[model],
    )
    books = read_input(spark, data_dir, "catalog_books")
    relabelled = books.withColumn(
        label_col, F.expr(f"IF(id_book % 5 = 0, {new_label}, {label_col})")
    )
    predictions = predict(books).select("id_book", output_col)
    assert predictions.filter(is_valid).count() == books.count()
    assert_same_rows(predict(relabelled).select("id_book", output_col), predictions)


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_zero_or_one_training_row(spark, model):
    (label_col, _, output_col, is_valid), (predict, _) = LABELS[model], MODELS[model]
    unlabelled = dict.fromkeys(
        [label_col, "title", "publisher", "page_count", "dimensions", "rating"]
    )
    assert values(predict(catalog(spark, unlabelled)), "row_use", output_col) == [
        ("missing", None)
    ]
    assert predict(catalog(spark, {}, unlabelled)).filter(is_valid).count() == 2
