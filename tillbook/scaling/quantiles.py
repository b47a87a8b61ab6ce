"""Exact integer quantiles, computed without sorting an entire group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    struct,
    when,
)

BAND_BITS = 18


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    band_bits: int = BAND_BITS,
) -> DataFrame:
    """Compute nearest-rank quantiles per group: 1-based rank ceil(q * n) of n non-null values.

    The result contains the keys, ``value_count``, ``value_mean`` and one column per quantile. Null
    keys are grouped like any other key.

    Values are first aggregated into a histogram, then into bands of ``2 ** band_bits`` consecutive
    values. Cumulative band counts locate the band containing each rank, and only those bands are
    scanned value by value. Each window partition holds at most one band, or one row per band.
    """
    # Non-nullable, so the join below adds no null filter and both its sides reuse one shuffle.
    long_value = coalesce(col(value_col).cast("long"), lit(0))
    histogram = (
        df.where(col(value_col).isNotNull())
        .groupBy(struct(*keys).alias("group"), long_value.alias("value"))
        .agg(count("*").alias("weight"))
        .withColumn("band", shiftright("value", band_bits))
    )
    group_window = Window.partitionBy("group")
    bands = (
        histogram.groupBy("group", "band")
        .agg(
            F.sum("weight").alias("band_weight"),
            F.sum(col("value").cast("double") * col("weight")).alias("band_sum"),
        )
        .withColumns(
            {
                "value_count": F.sum("band_weight").over(group_window),
                "value_sum": F.sum("band_sum").over(group_window),
                "band_end": F.sum("band_weight").over(group_window.orderBy("band")),
            }
        )
    )

    ranks = {name: _position(quantile) for name, quantile in quantiles.items()}
    band_offset = col("band_end") - col("band_weight")
    in_band = [
        rank.between(band_offset + 1, col("band_end")) for rank in ranks.values()
    ]
    band_window = Window.partitionBy("group", "band").orderBy("value")
    cumulative_count = band_offset + F.sum("weight").over(band_window)
    quantile_aggs = [
        F.min(when(col("reached") >= rank, col("value"))).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        histogram.join(
            bands.where(array_contains(array(*in_band), True)), ["group", "band"]
        )
        .withColumn("reached", cumulative_count)
        .groupBy("group", "value_count")
        .agg(
            F.max(col("value_sum") / col("value_count")).alias("value_mean"),
            *quantile_aggs,
        )
        .select("group.*", "value_count", "value_mean", *quantiles)
    )


def _position(quantile: Fraction) -> Column:
    if not 0 < quantile <= 1:
        raise ValueError(f"a quantile must be above 0 and at most 1, not {quantile}")
    numerator = quantile.numerator
    denominator = quantile.denominator
    return expr(f"(value_count * {numerator} + {denominator - 1}) DIV {denominator}")
