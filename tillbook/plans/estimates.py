"""Sketch-based estimates over the stored orders and items."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import estimates
from tillbook.runtime import scratch_dir
from tillbook.sinks.files import write_parquet
from tillbook.sources.tables import ShopTables


def approx_period_distincts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct orders and buyers per period.

    Estimates are reported by day, month and year.
    """
    shop = ShopTables(spark, data_dir)
    path = f"{output_dir or scratch_dir(spark, 'distincts')}/daily_sketches"
    sketches = write_parquet(
        estimates.daily_sketches(shop.orders, shop.items), path, num_files=None
    )
    return estimates.approx_period_distincts(sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month."""
    shop = ShopTables(spark, data_dir)
    return estimates.approx_order_value_quantiles(shop.orders, shop.items)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that account for at least 0.2% of item rows, with estimated counts."""
    return estimates.approx_best_sellers(ShopTables(spark, data_dir).items)
