"""A month-partitioned upsert table with incrementally refreshed daily summaries."""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    struct,
)

from tillbook.functions.dates import year_month_of
from tillbook.sinks.batch_table import BatchTable
from tillbook.sinks.upsert_table import UpsertTable

DATE_COLUMNS_DDL = "day date, previous_day date, months string"
MONTHS_COLUMN = "months"

_RECENT, _UNDATED = "recent", "undated"


class MonthPartitionedTable(UpsertTable):
    """An upsert table that prunes partitions by month when reading specific days.

    Batches include the columns in ``DATE_COLUMNS_DDL`` and are partitioned by ``MONTHS_COLUMN``.
    Each row stores its own ``day`` and, in ``previous_day``, that of the row it replaced. The
    partition value contains both months, so reading a day also finds the updates that moved rows
    to another day. The few batches since the last compaction use a separate partition that is
    always scanned.
    """

    def start_from(self, df: DataFrame) -> None:
        df = _with_month_partition(df.withColumn("previous_day", col("day")))
        sort_cols = [MONTHS_COLUMN, self.key]
        self.batches.replace(
            0, df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        )

    def merge(
        self, batch_id: int, df: DataFrame, carry: Mapping[str, str] | None = None
    ) -> None:
        super().merge(
            batch_id, df, {"replaced_key": self.key, "left_day": "day", **(carry or {})}
        )

    def rows_of_days(self, days: Sequence[str | None]) -> DataFrame:
        """Read the latest rows whose ``day`` is one of these ISO dates. None matches a null day."""
        months = {_RECENT, *(day[:7] if day else _UNDATED for day in days)}
        partition_filter = col(MONTHS_COLUMN).rlike(
            "|".join(map(re.escape, sorted(months)))
        )
        day_filter = f"{_date_filter_sql('day', days)} OR {_date_filter_sql('previous_day', days)}"
        versions = self.batches.read().where(partition_filter).where(day_filter)
        return self._newest(versions).where(_date_filter_sql("day", days))

    def restate(
        self, summary: BatchTable, summarize: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Incrementally refresh a summary grouped by ``day`` up to the latest batch.

        Recomputes the summary for the ``day`` and ``previous_day`` of every row written since the
        last refresh, and copies all other days. Nothing is subtracted, so totals cannot drift.
        """
        summary_batch_id = summary.last_batch()
        latest_batch_id = self.batches.last_batch()
        if summary_batch_id == latest_batch_id:
            return
        if summary_batch_id is None:
            summary.replace(latest_batch_id, summarize(self.read()))
            return
        days_expr = "explode(array(string(day), string(previous_day)))"
        # Safe to collect: the result is bounded by the number of calendar days.
        affected = (
            self.batches.appended_after(summary_batch_id)
            .selectExpr(days_expr)
            .distinct()
            .collect()
        )
        days = [day for (day,) in affected]
        unchanged = summary.read().where(f"{_date_filter_sql('day', days)} IS NOT TRUE")
        refreshed = unchanged.unionByName(summarize(self.rows_of_days(days)))
        summary.replace(latest_batch_id, refreshed.hint("rebalance"))

    def _completed(self, updates: DataFrame) -> DataFrame:
        previous_day = expr("if(replaced_key IS NULL, day, left_day)")
        return updates.withColumns(
            {"previous_day": previous_day, MONTHS_COLUMN: lit(_RECENT)}
        )

    def _folded(self, versions: DataFrame) -> DataFrame:
        """Return the latest row per key, with ``previous_day`` set to its day in older runs."""
        original_day = min_by("previous_day", struct(*self.version))
        return _with_month_partition(self._newest(versions, previous_day=original_day))


def _with_month_partition(df: DataFrame) -> DataFrame:
    days = col("previous_day"), col("day")
    months = array(*(coalesce(year_month_of(day), lit(_UNDATED)) for day in days))
    return df.withColumn(MONTHS_COLUMN, array_join(array_distinct(months), "_"))


def _date_filter_sql(column: str, days: Sequence[str | None]) -> str:
    dates = ", ".join(f"DATE'{day}'" for day in days if day)
    conditions = [f"{column} IN ({dates})"] * bool(dates) + [f"{column} IS NULL"] * (
        None in days
    )
    return f"({' OR '.join(conditions) or 'false'})"
