"""Forecast each category's daily revenue from its recent level and weekly seasonality."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    date_add,
    date_diff,
    explode,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tillbook.functions.money import from_cents, sum_or_zero
from tillbook.operators.product_sales import category_sales

LEVEL_WEEKS = 8
SEASONALITY_WEEKS = 52
# Each weekday's highest values are promotions and one-off orders, so seasonality excludes them.
NON_OUTLIER_SHARE = 0.9


def forecast_category_revenue(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    start_date: datetime.date,
    days: int = 28,
) -> DataFrame:
    """Forecast daily revenue from ``start_date`` for each category with sales before that date.

    ``forecast_amount`` is the category's mean over the last eight weeks, weighted by the last
    year's day-of-week seasonality. It uses only earlier days. The output also has ``actual_amount``
    and a seasonal naive baseline, ``last_week_amount``: the same weekday in the last known week.
    """
    start = lit(start_date.isoformat()).cast("date")
    offset = col("offset")
    window_entry = when(offset >= -7 * SEASONALITY_WEEKS, struct("offset", "cents"))
    recent_cents = when(offset.between(-7 * LEVEL_WEEKS, -1), col("cents"))
    categories = (
        category_sales(orders, items, products)
        .withColumn("offset", date_diff("day", start))
        .where(col("product_cat_id").isNotNull() & (offset < days))
        .groupBy("product_cat_id", "offset")
        .agg(F.sum("cents").alias("cents"))
        .groupBy("product_cat_id")
        .agg(
            (-F.min("offset")).alias("age"),
            sum_or_zero(recent_cents).alias("recent"),
            map_from_entries(collect_list(window_entry)).alias("by_offset"),
        )
        .where(col("age") > 0)
        .withColumn("rhythm", transform(sequence(lit(0), lit(6)), _weekday_weight))
    )

    weekday = pmod(offset, 7)
    weekly_cents = col("recent") * 7 / least("age", lit(7 * LEVEL_WEEKS))
    weekday_share = get("rhythm", weekday) / _sum_array(col("rhythm"))
    horizon_offsets = explode(sequence(lit(0), lit(days - 1)))
    return categories.withColumn("offset", horizon_offsets).select(
        "product_cat_id",
        date_add(start, offset).alias("forecast_date"),
        _amount_at_offset(offset).alias("actual_amount"),
        (weekly_cents * weekday_share / 100).alias("forecast_amount"),
        _amount_at_offset(weekday - 7).alias("last_week_amount"),
    )


def _cents_at_offset(offset: Column) -> Column:
    return try_element_at("by_offset", offset)


def _amount_at_offset(offset: Column) -> Column:
    return from_cents(coalesce(_cents_at_offset(offset), lit(0)))


def _sum_array(cents: Column) -> Column:
    return aggregate(cents, lit(0).cast("long"), lambda acc, x: acc + x)


def _weekday_weight(weekday: Column) -> Column:
    """Sum a weekday's non-outlier cents, plus one so that weights are uniform without sales."""
    offsets = sequence(weekday - 7 * SEASONALITY_WEEKS, lit(-1), lit(7))
    daily_cents = sort_array(array_compact(transform(offsets, _cents_at_offset)))
    trimmed = F.slice(
        daily_cents, 1, ceil(size(daily_cents) * NON_OUTLIER_SHARE).cast("int")
    )
    return greatest(_sum_array(trimmed), lit(0)) + 1


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute total squared error and MAE for the ``forecast`` and the ``last_week`` baseline."""
    predictions = forecast.select(
        col("actual_amount").cast("double").alias("actual"),
        col("forecast_amount").alias("forecast"),
        col("last_week_amount").cast("double").alias("last_week"),
    ).unpivot("actual", ["forecast", "last_week"], "method", "predicted")
    error = col("predicted") - col("actual")
    return predictions.groupBy("method").agg(
        F.sum(error * error).alias("squared_error"),
        avg(F.abs(error)).alias("mean_error"),
    )
