"""Cluster each category's prices into budget, middle and premium tiers with k-means.

Prices are one-dimensional, so a tier assignment is fully defined by the inclusive upper bounds of
tiers 1 and 2. Centroids are stored as exact fractions of cents, so a price midway between two
centroids is an exact tie and is assigned to the lower tier.
"""

import math
import sys
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, map_from_arrays

from tillbook.functions.money import from_cents
from tillbook.operators.catalog import priced_products
from tillbook.runtime import materialize
from tillbook.scaling.limits import MAX_GROUP_ROWS

# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def category_price_tiers(products: DataFrame) -> DataFrame:
    """Return the product count, price range and mean price per category and non-empty tier.

    Centroids start at the min, mean and max price and are updated until no product changes tier.
    Products are first aggregated into a price histogram. A category with few enough distinct prices
    is clustered in a single task; larger ones need one distributed aggregation per iteration.
    """
    histogram = priced_products(products).groupBy("product_cat_id", "cents").count()
    category_stats = histogram.groupBy("product_cat_id").agg(
        count("*").alias("prices"), *_price_aggregates()
    )
    large_categories = category_stats.where(
        col("prices") > MAX_GROUP_ROWS.of(products)
    ).collect()
    is_large = col("product_cat_id").isin(
        [row.product_cat_id for row in large_categories]
    )

    assignments = (
        histogram.where(~is_large)
        .groupBy("product_cat_id")
        .applyInArrow(
            _run_local_kmeans, "product_cat_id int, cents long, count long, tier int"
        )
    )
    if large_categories:
        large_histogram = materialize(histogram.where(is_large), "price-histogram")
        assignments = assignments.unionByName(
            _run_distributed_kmeans(large_histogram, large_categories)
        )
    return _summarise_tiers(assignments).select(
        "product_cat_id",
        "tier",
        col("products").alias("tot_products"),
        from_cents(col("lowest")).alias("min_price"),
        from_cents(col("highest")).alias("max_price"),
        (col("total") / col("products") / 100).alias("avg_price"),
    )


def _price_aggregates() -> list[Column]:
    return [
        F.min("cents").alias("lowest"),
        F.max("cents").alias("highest"),
        F.sum(col("cents") * col("count")).alias("total"),
        F.sum("count").alias("products"),
    ]


def _summarise_tiers(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("product_cat_id", "tier").agg(*_price_aggregates())


def _initial_centroids(
    min_cents: int, max_cents: int, total_cents: int, products: int
) -> list[Fraction]:
    return [Fraction(min_cents), Fraction(total_cents, products), Fraction(max_cents)]


def _tier_upper_bounds(centroids: Sequence[Fraction]) -> list[int]:
    return [math.floor((lower + upper) / 2) for lower, upper in pairwise(centroids)]


def _run_local_kmeans(histogram: pa.Table) -> pa.Table:
    """Run k-means in memory on one category's price histogram and add the ``tier`` column."""
    histogram = histogram.sort_by("cents")
    prices = histogram["cents"].to_numpy()
    counts = histogram["count"].to_numpy()
    cumulative_counts = np.concatenate(([0], np.cumsum(counts))).tolist()
    cumulative_cents = np.concatenate(([0], np.cumsum(prices * counts))).tolist()

    centroids = _initial_centroids(
        int(prices[0]), int(prices[-1]), cumulative_cents[-1], cumulative_counts[-1]
    )
    previous = None
    while centroids != previous:
        previous = list(centroids)
        split_indices = np.searchsorted(
            prices, _tier_upper_bounds(previous), side="right"
        )
        for tier, (start, end) in enumerate(pairwise([0, *split_indices, len(prices)])):
            if start < end:
                size = cumulative_counts[end] - cumulative_counts[start]
                centroids[tier] = Fraction(
                    cumulative_cents[end] - cumulative_cents[start], size
                )
    tiers = 1 + np.searchsorted(_tier_upper_bounds(centroids), prices, side="left")
    return histogram.append_column("tier", pa.array(tiers, pa.int32()))


def _run_distributed_kmeans(
    histogram: DataFrame, category_stats: list[Row]
) -> DataFrame:
    """Run k-means on large categories and add ``tier``, collecting only per-tier aggregates."""
    centroids = {
        row.product_cat_id: _initial_centroids(
            row.lowest, row.highest, row.total, row.products
        )
        for row in category_stats
    }
    while True:
        previous = {category: list(values) for category, values in centroids.items()}
        bounds_by_category = map_from_arrays(
            lit(list(previous)),
            lit([_tier_upper_bounds(values) for values in previous.values()]),
        )
        upper_bounds = bounds_by_category[col("product_cat_id")]
        above_bounds = (
            (col("cents") > upper_bounds[index]).cast("int") for index in range(2)
        )
        assignments = histogram.withColumn("tier", sum(above_bounds, lit(1)))
        for row in _summarise_tiers(assignments).collect():
            centroids[row.product_cat_id][row.tier - 1] = Fraction(
                row.total, row.products
            )
        if centroids == previous:
            return assignments
