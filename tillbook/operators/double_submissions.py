"""Detect orders resubmitted under a different id, which every report would double-count.

Duplicate orders have the same customer, the same millisecond timestamp and the same non-empty
basket, defined as the multiset of (product, quantity) lines. Baskets and duplicate groups can be
arbitrarily large, so neither is collected into a list or compared pairwise. Instead, orders are
grouped by basket fingerprint and each group is then verified line by line.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnull, lit, shiftright, xxhash64

from tillbook.operators.orders import item_facts
from tillbook.runtime import materialize
from tillbook.scaling.joins import look_up

_SUBMISSION_KEYS = ["order_customer_id", "order_date"]
_LINE_COLUMNS = ["product_id", "quantity"]


def double_submitted_orders(
    orders: DataFrame, items: DataFrame, hash_bits: int = 64
) -> DataFrame:
    """Return each duplicate order with its group's original (lowest) order id and size.

    The originals themselves are excluded. On a hash collision, the fingerprint is extended by
    another ``hash_bits`` until no collisions remain, so the result is exact.
    """
    candidates = _find_duplicate_candidates(orders)
    lines = item_facts(items).select("item_id", "order_id", *_LINE_COLUMNS)
    lines = look_up(lines, candidates.select("order_id"), ["order_id"], "left_semi")
    lines = materialize(lines.distinct().drop("item_id"), "suspect-lines")
    for n_hashes in itertools.count(1):
        fingerprinted = candidates.join(
            _fingerprints(lines, n_hashes, hash_bits), "order_id"
        )
        duplicates = _group_by_fingerprint(materialize(fingerprinted, "fingerprints"))
        if _baskets_match(duplicates, lines):
            return duplicates.where(col("order_id") > col("original_order_id"))


def _find_duplicate_candidates(orders: DataFrame) -> DataFrame:
    """Return the distinct orders that share a customer and timestamp with another order."""
    submissions = orders.select("order_id", *_SUBMISSION_KEYS).dropna()
    groups = submissions.groupBy(*_SUBMISSION_KEYS).agg(
        (F.min("order_id") < F.max("order_id")).alias("shared")
    )
    shared_keys = materialize(groups.where("shared"), "shared-slots")
    candidates = look_up(
        submissions, shared_keys, _SUBMISSION_KEYS, "left_semi"
    ).dropDuplicates(["order_id"])
    return materialize(candidates, "suspect-orders")


def _fingerprints(lines: DataFrame, n_hashes: int, hash_bits: int) -> DataFrame:
    """Fingerprint each order by summing its line hashes, so row order does not matter."""
    # xxhash64 skips nulls, so hash a null flag for each column along with the values.
    inputs = [*_LINE_COLUMNS, *map(isnull, _LINE_COLUMNS)]
    hash_sums = (
        F.sum(
            shiftright(xxhash64(lit(seed), *inputs), 64 - hash_bits).cast(
                "decimal(28,0)"
            )
        )
        for seed in range(n_hashes)
    )
    return lines.groupBy("order_id").agg(array(*hash_sums).alias("fingerprint"))


def _group_by_fingerprint(orders: DataFrame) -> DataFrame:
    """Return orders that share a customer, timestamp and fingerprint, including the originals."""
    group_keys = [*_SUBMISSION_KEYS, "fingerprint"]
    groups = orders.groupBy(*group_keys).agg(
        F.min("order_id").alias("original_order_id"), count("*").alias("group_size")
    )
    groups = materialize(groups.where(col("group_size") > 1), "twin-groups")
    duplicates = look_up(orders, groups, group_keys).select(
        "order_id", "original_order_id", "group_size"
    )
    return materialize(duplicates, "twins")


def _baskets_match(duplicates: DataFrame, lines: DataFrame) -> bool:
    """Return whether each line in a group occurs the same number of times in all its orders."""
    line_keys = ["original_order_id", "group_size", *_LINE_COLUMNS]
    per_order = (
        look_up(lines, duplicates, ["order_id"]).groupBy("order_id", *line_keys).count()
    )
    is_match = (count("*") == col("group_size")) & (F.min("count") == F.max("count"))
    return (
        per_order.groupBy(*line_keys)
        .agg(is_match.alias("agreed"))
        .where("NOT agreed")
        .isEmpty()
    )
