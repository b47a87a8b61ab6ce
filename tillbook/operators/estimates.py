"""Approximate aggregates using mergeable sketches, where exact results need a large shuffle."""

import datetime
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
)

from tillbook.functions.dates import calendar_periods, explode_periods, year_month_of
from tillbook.functions.money import from_cents, sum_cents
from tillbook.operators.orders import dated_orders, item_facts, deduplicate_items

# 2^14 registers give a standard error of 0.8% in about 8 KB.
SKETCH_LOG_SIZE = 14
# Limits the relative rank error of a quantile to 1 / 10,000.
QUANTILE_ACCURACY = 10_000
ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Number of tasks that merge the per-partition sketches before the final merge.
SKETCH_MERGE_TASKS = 100


def daily_sketches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of order and customer ids per ``day``, for orders with items."""
    order_ids_with_items = item_facts(items).select("order_id").distinct()
    return (
        dated_orders(orders)
        .join(order_ids_with_items, "order_id")
        .groupBy("day")
        .agg(
            hll_sketch_agg("order_id", SKETCH_LOG_SIZE).alias("orders"),
            hll_sketch_agg("order_customer_id", SKETCH_LOG_SIZE).alias("customers"),
        )
    )


def _distinct_estimates() -> list[Column]:
    return [
        hll_sketch_estimate(hll_union_agg(sketch)).alias(f"approx_{sketch}")
        for sketch in ("orders", "customers")
    ]


def approx_period_distincts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per day, month and year from the daily sketches."""
    periods = sketches.select("*", explode_periods(calendar_periods(col("day"))))
    return periods.groupBy("grain", "period").agg(*_distinct_estimates())


def approx_range_distincts(
    sketches: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Estimate distinct orders and customers over an inclusive date range, as a single row."""
    in_range = col("day").between(start_date.isoformat(), end_date.isoformat())
    return sketches.where(in_range).agg(*_distinct_estimates())


def approx_order_value_quantiles(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the monthly count and approximate p50, p90 and p99 value of orders with items."""
    probabilities = list(ORDER_VALUE_QUANTILES.values())
    monthly = (
        deduplicate_items(items, "order_id", "cents")
        .groupBy("order_id")
        .agg(sum_cents("cents"))
        .join(dated_orders(orders), "order_id")
        .groupBy(trunc("day", "month").alias("month"))
        .agg(
            count("*").alias("order_count"),
            percentile_approx("cents", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantile_columns = (
        from_cents(col("quantiles")[index]).alias(name)
        for index, name in enumerate(ORDER_VALUE_QUANTILES)
    )
    month = year_month_of(col("month")).alias("order_month")
    return monthly.select(month, "order_count", *quantile_columns)


def approx_best_sellers(
    items: DataFrame, min_share: float = 0.002, max_error: float = 0.0005
) -> DataFrame:
    """Return products that account for at least ``min_share`` of item rows, with estimated counts.

    Each count's error is at most ``max_error`` times the total row count. There are no false
    negatives, and any false positive has a share within ``2 * max_error`` of ``min_share``. Runs
    in a single pass and shuffles only fixed-size frequent-item sketches.
    """
    if not 0 < 2 * max_error <= min_share:
        raise ValueError("max_error must be positive and at most half of min_share")
    # The sketch's error is at most 3.5 / max_tracked of the total row count.
    max_tracked = math.ceil(3.5 / max_error)
    cutoff = min_share - max_error
    merge_expr = f"approx_top_k_combine(sketch, {max_tracked})"
    return (
        items.select(col("order_item_product_id").alias("product_id"))
        .dropna()
        .withColumn("merge_task", spark_partition_id() % SKETCH_MERGE_TASKS)
        .groupBy("merge_task")
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {max_tracked})").alias("sketch"),
            count("*").alias("rows"),
        )
        # Group by a constant key so that empty input yields no rows instead of an empty sketch.
        .groupBy(lit("all").alias("scope"))
        .agg(expr(merge_expr).alias("sketch"), F.sum("rows").alias("rows"))
        .select("rows", inline(expr(f"approx_top_k_estimate(sketch, {max_tracked})")))
        .where(col("count") >= col("rows") * cutoff)
        .select(col("item").alias("product_id"), col("count").alias("approx_lines"))
    )
