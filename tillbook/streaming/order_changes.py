"""Streaming jobs for order changes. Duplicates count once, however far apart they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
)

from tillbook.functions.dates import MILLIS_PER_HOUR, utc_day
from tillbook.operators.order_history import CHANGE_SORT_KEYS, ordered_changes
from tillbook.runtime import cached, materialize
from tillbook.scaling.id_bitmaps import BITMAPS_SCHEMA
from tillbook.scaling.joins import look_up
from tillbook.scaling.key_ranges import filter_by_key_ranges
from tillbook.scaling.ordered import next_row
from tillbook.sinks.dated_table import (
    DATE_COLUMNS_DDL,
    MONTHS_COLUMN,
    MonthPartitionedTable,
)
from tillbook.sinks.upsert_table import UpsertTable
from tillbook.streaming.base import StreamJob, add_to_totals, deduplicate_across_batches

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"
LATENESS_THRESHOLD_MILLIS = MILLIS_PER_HOUR

WAITING_STATUSES = ("AWAITING_PAYMENT", "HELD")
STALLED_AFTER_MILLIS = 72 * MILLIS_PER_HOUR

_CHANGE_COLUMNS = ("order_id", *CHANGE_SORT_KEYS, "order_status", "is_deleted")
_CHANGE_SCHEMA = "order_id long, changed_at long, change_id long, order_status string, is_deleted boolean"


class LiveStatusCounts(StreamJob):
    """Maintain the current order count and oldest ``changed_at`` for each status.

    The latest change of each order is stored, and counts are aggregated by the day of that change.
    A batch recomputes only the affected days, which also finds the next oldest order when the
    oldest one leaves a status.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        latest = self.table(
            "latest", f"{_CHANGE_SCHEMA}, {DATE_COLUMNS_DDL}", MONTHS_COLUMN
        )
        self.latest = MonthPartitionedTable(latest, "order_id", CHANGE_SORT_KEYS)
        self.counts = self.table(
            "counts",
            "day date, order_status string, order_count long, oldest_changed_at long",
        )

    def transform(self, changes: DataFrame) -> DataFrame:
        return changes.select(*_CHANGE_COLUMNS, utc_day(col("changed_at")).alias("day"))

    def is_applied(self, batch_id: int) -> bool:
        return self.counts.has(batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.latest.merge(batch_id, batch)
        self.latest.restate(self.counts, _aggregate_daily_status_counts)

    def result(self) -> DataFrame:
        grouped = self.counts.read().groupBy("order_status")
        return grouped.agg(
            F.sum("order_count").alias("order_count"),
            F.min("oldest_changed_at").alias("oldest_changed_at"),
        )


def _aggregate_daily_status_counts(latest: DataFrame) -> DataFrame:
    grouped = latest.where(~col("is_deleted")).groupBy("day", "order_status")
    return grouped.agg(
        count("*").alias("order_count"), F.min("changed_at").alias("oldest_changed_at")
    )


class StatusChangeWindows(StreamJob):
    """Count changes per status in sliding windows, and how many arrived over an hour late.

    Windows never close: a change that arrives weeks late is still counted in its event-time
    windows.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        self.seen = self.table("seen", BITMAPS_SCHEMA)
        self.windows = self.table(
            "windows",
            "window_start long, order_status string, change_count long, late_count long",
        )

    def transform(self, changes: DataFrame) -> DataFrame:
        is_late = col("received_at") - col("changed_at") > LATENESS_THRESHOLD_MILLIS
        return changes.select(*CHANGE_SORT_KEYS, "order_status", is_late.alias("late"))

    def is_applied(self, batch_id: int) -> bool:
        return self.windows.has(batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        window = F.window(timestamp_millis("changed_at"), WINDOW_LENGTH, WINDOW_SLIDE)
        new_changes = deduplicate_across_batches(
            self.seen, batch_id, batch, "change_id"
        )
        increments = new_changes.withColumn("window", window).select(
            unix_millis("window.start").alias("window_start"),
            "order_status",
            lit(1).alias("change_count"),
            col("late").cast("long").alias("late_count"),
        )
        add_to_totals(
            self.windows, batch_id, increments, "window_start", "order_status"
        )

    def result(self) -> DataFrame:
        return self.windows.read()


class StalledOrders(StreamJob):
    """Alert on changes that left an order waiting past the timeout before its next change.

    The clock uses event time: the maximum ``changed_at`` seen so far. Each batch re-evaluates the
    orders it changes, updating or retracting their alerts, as well as orders that have just
    exceeded the timeout because event time advanced.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        timeout_millis: int = STALLED_AFTER_MILLIS,
    ):
        super().__init__(spark, store_dir)
        self.patience_millis = timeout_millis
        self.history = self.table("history", _CHANGE_SCHEMA)
        self.clock = self.table("clock", "changed_at long")
        alerts = self.table(
            "alerts",
            f"{_CHANGE_SCHEMA}, resumed_at long, is_stalled boolean, assessed_in long",
        )
        self.alerts = UpsertTable(alerts, "change_id", ["assessed_in"])

    def transform(self, changes: DataFrame) -> DataFrame:
        return changes.select(*_CHANGE_COLUMNS)

    def is_applied(self, batch_id: int) -> bool:
        return self.clock.has(batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.history.append(batch_id, batch.sortWithinPartitions("order_id"))
        new_changes = self.history.appended_after(batch_id - 1)
        times = self.clock.read(before=batch_id).withColumn(
            "earlier", col("changed_at")
        )
        times = times.unionByName(
            new_changes.select("changed_at"), allowMissingColumns=True
        )
        previous_time, now = times.agg(F.max("earlier"), F.max("changed_at")).first()
        if now is not None:
            self._assess(
                batch_id,
                new_changes,
                now if previous_time is None else previous_time,
                now,
            )
        self.clock.replace(
            batch_id, self.spark.sql("SELECT :now AS changed_at", {"now": now})
        )
        self.history.compact_if_due("order_id", DataFrame.distinct)

    def _assess(
        self, batch_id: int, new_changes: DataFrame, previous_time: int, now: int
    ) -> None:
        history = self.history.read()
        changed_at = col("changed_at")
        is_waiting = ~col("is_deleted") & col("order_status").isin(*WAITING_STATUSES)
        is_candidate = is_waiting & (changed_at < now - self.patience_millis)
        new_candidates = history.where(
            is_candidate & (changed_at >= previous_time - self.patience_millis)
        )

        resumed_at = col("after.changed_at")
        is_stalled = coalesce(resumed_at, lit(now)) - changed_at > self.patience_millis
        alert_columns = {
            "resumed_at": resumed_at,
            "is_stalled": is_stalled,
            "assessed_in": lit(batch_id),
        }
        with cached(
            _get_affected_history(history, new_changes.unionByName(new_candidates))
        ) as changes:
            with_next = ordered_changes(changes).with_columns(
                after=next_row("changed_at")
            )
            self.alerts.put(
                batch_id,
                with_next.to_frame().where(is_candidate).withColumns(alert_columns),
            )

    def result(self) -> DataFrame:
        stalled = self.alerts.read().where("is_stalled")
        return stalled.select(
            "change_id", "order_id", "order_status", "changed_at", "resumed_at"
        )


def _get_affected_history(history: DataFrame, affected_changes: DataFrame) -> DataFrame:
    """Return each order's changes from the earliest affected one onward, plus the preceding change.

    The successors of older changes are unaffected, so long histories need not be fully re-sorted.
    """
    cutoffs = affected_changes.groupBy("order_id").agg(
        F.min("changed_at").alias("since")
    )
    cutoffs = materialize(cutoffs, "touched-orders")
    changes = look_up(
        filter_by_key_ranges(history, cutoffs, "order_id"), cutoffs, ["order_id"]
    )
    is_older = col("changed_at") < col("since")
    latest_change = F.max(struct(*_CHANGE_COLUMNS)).alias("change")
    predecessors = (
        changes.where(is_older)
        .groupBy("order_id")
        .agg(latest_change)
        .select("change.*")
    )
    return changes.where(~is_older).drop("since").unionByName(predecessors)
