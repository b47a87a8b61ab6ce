"""Duplicate detection using ID bitmaps, without shuffling the rows themselves.

Each bitmap covers a block of 64 consecutive IDs. IDs are assigned sequentially, so there are far
fewer bitmaps than rows. Sparse IDs give the same results with a smaller performance benefit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftright,
    when,
)

from tillbook.runtime import materialize
from tillbook.scaling.joins import split_skewed_ids
from tillbook.scaling.limits import MAX_BROADCAST_ROWS

IDS_PER_BLOCK = 64
BITMAPS_SCHEMA = "block long, present long, suspect long"


def _block_index(id_column: str) -> Column:
    return shiftright(id_column, 6)


def _bit_mask(id_column: str) -> Column:
    bit_position = col(id_column).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_position)


def is_in_bitmap(id_column: str, bitmap_column: str) -> Column:
    """Return a join condition matching a row to its block's bitmap if the ID's bit is set."""
    is_bit_set = col(bitmap_column).bitwiseAND(_bit_mask(id_column)) != 0
    return (_block_index(id_column) == col("block")) & is_bit_set


def id_bitmaps(rows: DataFrame, id_column: str) -> DataFrame:
    """Build bitmaps of ``present`` IDs and possibly duplicated (``suspect``) IDs per ``block``.

    IDs with an even row count cancel out under XOR. If one duplicate of each accounts for all the
    block's extra rows, only those IDs are duplicated; otherwise any ID in the block may be.
    """
    present = bit_or(_bit_mask(id_column))
    even_count_bits = present.bitwiseXOR(bit_xor(_bit_mask(id_column)))
    duplicate_count = count("*") - bit_count(present)
    candidate_bits = when(
        duplicate_count == bit_count(even_count_bits), even_count_bits
    ).otherwise(present)
    blocks = rows.groupBy(_block_index(id_column).alias("block"))
    return blocks.agg(present.alias("present"), candidate_bits.alias("suspect"))


def deduplicate_with_counts(
    rows: DataFrame, id_column: str, bitmaps: DataFrame | None = None
) -> DataFrame:
    """Deduplicate ``rows`` and add each row's occurrence count as ``copies``.

    IDs must be non-null, and rows with the same ID must be identical.

    Duplicates are rare, so when their bitmaps are small enough to broadcast, only candidate
    duplicates are shuffled. Other rows stay co-located with the rest of their order's items.
    Tables too large to guarantee this are shuffled directly, without building bitmaps.
    Pass ``bitmaps`` to reuse the materialized :func:`id_bitmaps` of ``rows``.
    """
    broadcast_limit = MAX_BROADCAST_ROWS.of(rows)
    row_count = None
    if bitmaps is None:
        if (row_count := rows.count()) > IDS_PER_BLOCK * broadcast_limit:
            return _deduplicate_by_block(rows, id_column)
        bitmaps = materialize(
            id_bitmaps(rows, id_column).where("suspect != 0"), "suspect-ids"
        )
    candidates = bitmaps.where("suspect != 0").select("block", "suspect")
    if (
        row_count is None or row_count > broadcast_limit
    ) and candidates.count() > broadcast_limit:
        return _deduplicate_by_block(rows, id_column)
    candidates = broadcast(candidates)
    is_candidate = is_in_bitmap(id_column, "suspect")
    unique_rows = rows.join(candidates, is_candidate, "left_anti").withColumn(
        "copies", lit(1)
    )
    return unique_rows.unionByName(
        _count_identical_rows(rows.join(candidates, is_candidate, "left_semi"))
    )


def _deduplicate_by_block(rows: DataFrame, id_column: str) -> DataFrame:
    """Repartition by ID block, then deduplicate and count the rows.

    Co-locating adjacent IDs makes later partial aggregation more effective. Only skewed IDs, which
    would overload their block's task, are aggregated before the shuffle.
    """
    non_skewed, skewed = split_skewed_ids(rows, id_column)
    blocks = non_skewed.withColumn("block", _block_index(id_column)).repartition(
        "block"
    )
    deduplicated = _count_identical_rows(blocks).drop("block")
    return (
        deduplicated
        if skewed is None
        else deduplicated.unionByName(_count_identical_rows(skewed))
    )


def _count_identical_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))
