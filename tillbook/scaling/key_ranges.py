"""Key range filters for looking up a batch's keys in a much larger stored table."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, signum

MAX_KEY_RANGES = 16


def key_ranges(
    keys: DataFrame, key: str, max_ranges: int = MAX_KEY_RANGES
) -> list[tuple[int, int]]:
    """Return up to ``max_ranges`` inclusive ranges that cover all keys and skip the widest gaps."""
    value = col(key).cast("double")
    # Log-scale buckets, 1% wide: fewer than 9,000 cover all 64-bit integers, bounding the collect.
    bucket = floor(signum(value) * log1p(F.abs(value)) * 100)
    bucket_bounds = (
        keys.where(value.isNotNull()).groupBy(bucket).agg(F.min(key), F.max(key))
    )
    ranges = sorted((low, high) for _, low, high in bucket_bounds.collect())
    if not ranges:
        return []
    gaps = [(left[1], right[0]) for left, right in pairwise(ranges)]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    bounds = [
        ranges[0][0],
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        ranges[-1][1],
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def filter_by_key_ranges(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Filter to rows whose integer ``key`` falls in a few ranges that cover ``keys``.

    The range predicates are pushed down to the scan. IDs are assigned in increasing order and a
    batch mostly references recent ones, so Parquet can skip most of a table written in key order.
    """
    predicates = (
        f"({key} >= {low} AND {key} <= {high})" for low, high in key_ranges(keys, key)
    )
    return df.where(" OR ".join(predicates) or "false")


def filter_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Filter to rows whose ``key`` is in ``keys``. Neither side may have heavily repeated keys."""
    return filter_by_key_ranges(df, keys, key).join(keys.select(key), key, "left_semi")
