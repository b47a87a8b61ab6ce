"""Size thresholds for switching to a more distributed strategy. They never affect results.

Each is a Spark setting, so it can be tuned to a cluster's executor memory with ``--conf``.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """A positive integer threshold that can be overridden in the session config."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit in effect for the DataFrame's Spark session."""
        value = int(df.sparkSession.conf.get(self.setting, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.setting} must be at least 1, not {value}")
        return value


# Maximum rows of one key that a single task may process.
MAX_GROUP_ROWS = Limit("spark.tillbook.maxGroupRows", 100_000)
# Maximum rows, across all keys, that a task should group in memory.
MAX_TASK_ROWS = Limit("spark.tillbook.maxTaskRows", 1_000_000)
# Maximum rows to broadcast, assuming a few short values per row.
MAX_BROADCAST_ROWS = Limit("spark.tillbook.maxBroadcastRows", 1_000_000)
# Maximum products of one basket that may be collected into a single row.
MAX_BASKET_PRODUCTS = Limit("spark.tillbook.maxBasketProducts", 256)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's Spark session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_row_count(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so that ``size`` rows average at most ``MAX_TASK_ROWS`` per task.

    Spark sizes tasks by compressed bytes, which are a poor estimate of the memory needed for
    grouping and do not account for rows that a task will generate.
    """
    num_partitions = max(shuffle_partitions(df), math.ceil(size / MAX_TASK_ROWS.of(df)))
    return df.repartition(num_partitions, *keys)
