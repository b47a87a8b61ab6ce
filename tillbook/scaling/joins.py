"""Joins that handle skewed join keys.

A table whose row count is small enough is broadcast. Otherwise the rows of each hot key are
distributed across several salts, and their matching rows are replicated for every salt. Adaptive
query execution alone is not enough: it splits a hot key only if both sides come directly from a
shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tillbook.scaling.limits import (
    MAX_BROADCAST_ROWS,
    MAX_GROUP_ROWS,
    shuffle_partitions,
)

# Expected number of sampled rows for a key that is exactly at the hot key threshold.
SAMPLES_PER_HOT_KEY = 100
SALTS_PER_PARTITION = 8
# Hot keys whose hashes share a prefix of this many bits share a row in the salt table. This caps
# the table at about a million rows without dropping any key.
RANGE_BITS = 20

# Matches the types that Spark cannot hash, at any nesting depth.
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b(?!:)")


@dataclass(frozen=True)
class HotKeys:
    """Keys that have too many rows for one task, and the number of salts for each."""

    key_hash: Column
    ranges: DataFrame

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys | None":
        """Detect hot keys by sampling, or return None if there are none.

        The row counts are estimates and affect only how rows are partitioned.
        """
        limit = MAX_GROUP_ROWS.of(rows)
        fraction = min(1.0, SAMPLES_PER_HOT_KEY / limit)
        # Cast so that a key hashes the same when the other join side uses a different type.
        schema = rows.schema.toNullable()
        key_hash = xxhash64(
            *(col(name).try_cast(schema[name].dataType) for name in keys)
        )
        counts = (
            rows.select(*keys)
            .sample(fraction, seed=1)
            .groupBy(key_hash.alias("key"))
            .count()
        )
        ranges = (
            counts.where(col("count") > limit * fraction)
            .groupBy(shiftright("key", 64 - RANGE_BITS).alias("_range"))
            .agg(
                F.min("key").alias("_low"),
                F.max("key").alias("_high"),
                F.max("count").alias("size"),
            )
            .toArrow()
        )
        if not len(ranges):
            return None
        max_salts = SALTS_PER_PARTITION * shuffle_partitions(rows)
        samples_per_salt = min(
            limit * fraction, pc.sum(ranges["size"]).as_py() / max_salts
        )
        num_salts = least(ceil(col("size") / samples_per_salt), lit(max_salts)).cast(
            "int"
        )
        ranges = rows.sparkSession.createDataFrame(ranges)
        return cls(key_hash, ranges.withColumn("_salts", num_salts).drop("size"))

    def with_salts(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a column with the salt count for each row's key, which is 1 unless the key is hot."""
        in_range = shiftright(self.key_hash, 64 - RANGE_BITS) == col("_range")
        in_range &= self.key_hash.between(col("_low"), col("_high"))
        joined = rows.join(broadcast(self.ranges), in_range, "left")
        return joined.withColumn(name, coalesce("_salts", lit(1))).drop(
            *self.ranges.columns
        )


def split_skewed_ids(
    rows: DataFrame, row_id: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those with non-skewed IDs and those with skewed IDs.

    An ID is skewed if it has too many duplicates for one task. The second result is None if no
    skew is detected.
    """
    hot_ids = HotKeys.find(rows, [row_id])
    if hot_ids is None:
        return rows, None
    tagged = hot_ids.with_salts(rows, "_parts")
    return tagged.where("_parts = 1").drop("_parts"), tagged.where("_parts > 1").drop(
        "_parts"
    )


def salt_hot_keys(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None = None,
    row_id: str | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join sides and the join keys, adding a salt column if ``rows`` has hot keys.

    ``like`` is a cheaper DataFrame to sample instead of ``rows`` when detecting hot keys.
    ``row_id`` names a column whose values are shared only by duplicates. The salt is then derived
    from that column alone, which preserves predicate pushdown and column pruning for all rows
    except those with heavily duplicated IDs.
    """
    hot_keys = HotKeys.find(rows if like is None else like, keys)
    if hot_keys is None:
        return rows, table, list(keys)
    salt = f"_salt_{len(keys)}"

    def add_salt(df: DataFrame, *hash_cols: Column | str) -> DataFrame:
        return hot_keys.with_salts(df, salt).withColumn(
            salt, pmod(F.hash(*hash_cols), salt)
        )

    # Hashing the partition ID spreads exact duplicates across salts. Unlike a random number, it
    # stays the same when a failed task is retried.
    if row_id is None:
        hashable = (
            name
            for name, dtype in rows.dtypes
            if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
        )
        salted = add_salt(rows, spark_partition_id(), *hashable)
    else:
        non_skewed, skewed = split_skewed_ids(rows, row_id)
        salted = add_salt(non_skewed, row_id)
        if skewed is not None:
            salted = salted.union(add_salt(skewed, spark_partition_id()))
    all_salts = explode(sequence(lit(0), col(salt) - 1))
    return (
        salted,
        hot_keys.with_salts(table, salt).withColumn(salt, all_salts),
        [*keys, salt],
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join to a table that has few rows per key, salting any hot keys in ``rows``.

    Supports inner, left, semi and anti joins.
    """
    rows, table, join_keys = salt_hot_keys(rows, table, keys, like)
    return rows.join(table, join_keys, how).drop(*join_keys[len(keys) :])


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Join to a narrow stored table by broadcast if it is small, else by :func:`salted_join`.

    ``size`` is the table's row count, if the caller already knows it.
    """
    if (table.count() if size is None else size) <= MAX_BROADCAST_ROWS.of(table):
        return rows.join(broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how, like)
