"""Clusters books into price tiers using weighted k-means on log price.

Spark aggregates the distinct prices into bins, and only per-bin statistics are collected to the
driver. In one dimension the bins can be clustered exactly, so there is no seed and no local
optimum. High-error bins are then subdivided until the tiers are provably near the global optimum.
"""

import math
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.listings import MIN_PRICE
from shelfmart.operators.cleaning import with_effective_price
from shelfmart.sources.scratch import materialize

# Bins added per refinement pass, allocated to the bins with the largest error bounds.
_NEW_BINS = 256


@dataclass(frozen=True)
class _PriceBin:
    """A bin's minimum and maximum price, book count and mean log price (`centre`)."""

    lowest: Decimal
    highest: Decimal
    books: int
    centre: float

    @property
    def hidden_error(self) -> float:
        """Upper bound on the within-bin sum of squared errors."""
        below = self.centre - math.log(self.lowest)
        above = math.log(self.highest) - self.centre
        return (
            max(self.books * below * above, 1e-30)
            if self.lowest < self.highest
            else 0.0
        )


def _bin_prices(prices: DataFrame, edges: list[float]) -> list[_PriceBin]:
    splits = [-math.inf, 0.0, *edges, math.inf]
    # Decimal sums don't depend on row order, which keeps the tiers deterministic.
    log_sum = F.sum(
        F.log("price").cast("decimal(19,17)") * F.col("count").cast("decimal(15,0)")
    )
    bin_stats = (
        Bucketizer(splits=splits, inputCol="value", outputCol="range_no")
        .transform(prices.withColumn("value", F.col("price").cast("double")))
        .groupBy("range_no")
        .agg(F.min("price"), F.max("price"), F.sum("count"), log_sum)
    )
    rows = sorted(bin_stats.collect())
    return [
        _PriceBin(low, high, count, float(total / count))
        for _, low, high, count, total in rows
    ]


def _refine_bin_edges(bins: list[_PriceBin]) -> list[float]:
    """Subdivide bins in proportion to their error's cube root, as n parts cut the error by n^2."""
    scores = np.cbrt([b.hidden_error for b in bins])
    allocations = np.floor(scores / scores.sum() * _NEW_BINS).astype(int) + (
        scores == scores.max()
    )
    edges = {float(b.lowest) for b in bins}
    for b, num_parts in zip(bins, allocations):
        edges.update(
            np.geomspace(float(b.lowest), float(b.highest), num_parts + 1)[1:].tolist()
        )
    return sorted(edges)


def find_optimal_split(
    weights: np.ndarray, centres: np.ndarray, k: int
) -> tuple[list[int], float]:
    """Solve 1-D k-means on ascending centres; return cluster start indices and squared error."""
    # errors[i, j] is the squared error of one cluster spanning centres i to j - 1.
    errors = np.full((len(weights) + 1,) * 2, np.inf)
    for start, centre in enumerate(centres):
        tail_weights = weights[start:]
        offsets = centres[start:] - centre
        squares = np.cumsum(tail_weights * offsets**2)
        sums = np.cumsum(tail_weights * offsets)
        errors[start, start + 1 :] = np.maximum(
            squares - sums**2 / np.cumsum(tail_weights), 0
        )

    min_errors, backpointers = errors[0], []
    for _ in range(k - 1):
        candidate_errors = min_errors[:, None] + errors
        backpointers.append(candidate_errors.argmin(axis=0))
        min_errors = candidate_errors.min(axis=0)
    bounds = [len(weights)]
    for best_starts in reversed(backpointers):
        bounds.insert(0, int(best_starts[bounds[0]]))
    return [0, *bounds[:-1]], float(min_errors[-1])


def _fit_tiers(
    prices: DataFrame, num_tiers: int, tolerance: float
) -> list[tuple[Decimal, float]]:
    """Return each tier's minimum price and geometric mean price."""
    edges = []
    while bins := _bin_prices(prices, edges):
        counts, centres = np.array([(b.books, b.centre) for b in bins]).T
        starts, error = find_optimal_split(counts, centres, min(num_tiers, len(bins)))
        binning_error = sum(b.hidden_error for b in bins)
        # By the triangle inequality, no clustering of the unbinned prices has a lower error.
        lower_bound = max(math.sqrt(error) - math.sqrt(binning_error), 0) ** 2
        if not binning_error or error + binning_error <= (1 + tolerance) * lower_bound:
            means = np.add.reduceat(counts * centres, starts) / np.add.reduceat(
                counts, starts
            )
            return [
                (bins[start].lowest, math.exp(mean))
                for start, mean in zip(starts, means)
            ]
        edges = _refine_bin_edges(bins)
    return []


def learn_price_tiers(
    catalog: DataFrame, num_tiers: int = 5, tolerance: float = 0.05
) -> DataFrame:
    """Return each priced book with its `tier_no` (1 is cheapest) and the tier's geometric mean.

    The clustering's squared error is within a relative `tolerance` of the optimum.
    """
    books = with_effective_price(catalog).filter(F.col("price") >= MIN_PRICE)
    prices = materialize(books.groupBy("price").count())
    tier_no = F.lit(None).cast("int")
    tier_price = F.lit(None).cast("double")
    for number, (min_price, mean) in enumerate(
        _fit_tiers(prices, num_tiers, tolerance), start=1
    ):
        tier_no = F.when(F.col("price") >= min_price, number).otherwise(tier_no)
        tier_price = F.when(F.col("price") >= min_price, mean).otherwise(tier_price)
    tier_columns = {"tier_no": tier_no, "tier_price": tier_price}
    return books.select("id_book", "price").withColumns(tier_columns)
