"""Incrementally update the stored orders and daily revenue from the change feed.

An order's state comes from its latest change, ordered by ``changed_at`` and then ``change_id``.
Both are stored with the order, so the result does not depend on batch boundaries. Replaying the
feed after an interruption is idempotent: only unapplied changes are merged.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx

from tillbook import schemas
from tillbook.functions.dates import order_day
from tillbook.operators.order_history import CHANGE_SORT_KEYS
from tillbook.operators.orders import deduplicate_items, deduplicate_orders
from tillbook.runtime import materialize
from tillbook.sinks.batch_table import BatchTable
from tillbook.sinks.dated_table import (
    DATE_COLUMNS_DDL,
    MONTHS_COLUMN,
    MonthPartitionedTable,
)
from tillbook.sinks.upsert_table import UpsertTable

NUM_FEED_BATCHES = 3

_ORDERS_SCHEMA = (
    "order_id long, order_date long, order_customer_id long, order_status string, "
    "is_deleted boolean, changed_at long, change_id long"
)
_LEDGER_SCHEMA = (
    "order_id long, order_status string, has_items boolean, amount double, is_deleted boolean, "
    f"changed_at long, change_id long, {DATE_COLUMNS_DDL}"
)
_REPORT_SCHEMA = "day date, order_status string, total_amount double, total_orders long"


def get_pending_batches(
    table: UpsertTable, changes: DataFrame, batches: int
) -> list[DataFrame]:
    """Split the unapplied changes by ``received_at`` into batches of roughly equal size."""
    if table.batches.has(1):
        changes = materialize(table.unapplied(changes), "pending-changes")
    percentiles = [i / batches for i in range(1, batches + 1)]
    earliest, latest, split_points = changes.agg(
        F.min("received_at"),
        F.max("received_at"),
        percentile_approx("received_at", percentiles, 100),
    ).first()
    if earliest is None:
        return []
    received = col("received_at")
    bounds = sorted({earliest - 1, *split_points[:-1], latest})
    return [
        changes.where((received > low) & (received <= high))
        for low, high in pairwise(bounds)
    ]


def _with_null_change_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(None) for name in CHANGE_SORT_KEYS})


class CurrentOrders:
    """The stored orders table, with inserts, updates and deletions merged in."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(
            BatchTable(spark, path, _ORDERS_SCHEMA), "order_id", CHANGE_SORT_KEYS
        )

    def start_from(self, orders: DataFrame) -> None:
        """Initialize the table with the deduplicated order export, unless already initialized."""
        if not self.table.is_started():
            initial_orders = deduplicate_orders(orders).withColumn(
                "is_deleted", lit(False)
            )
            self.table.start_from(_with_null_change_columns(initial_orders))

    def merge(self, changes: DataFrame) -> None:
        """Apply one batch of changes atomically."""
        self.table.merge(self.table.batches.next_batch(), changes)

    def apply_feed(self, changes: DataFrame, batches: int = NUM_FEED_BATCHES) -> None:
        """Apply pending changes in arrival order."""
        for batch in get_pending_batches(self.table, changes, batches):
            self.merge(batch)

    def read(self) -> DataFrame:
        """Return the non-deleted orders, each with the ID of its latest change, if any."""
        existing = self.table.read().where(~col("is_deleted"))
        return existing.select(
            *schemas.ORDERS_SCHEMA.names, col("change_id").alias("last_change_id")
        )


class RestatedRevenue:
    """The stored daily revenue for current orders, with orders and items deduplicated.

    A ledger stored alongside the report holds each order's item total. Items are therefore read
    only during initialization, and each batch recomputes only the affected days.
    """

    def __init__(self, spark: SparkSession, path: str):
        ledger = BatchTable(
            spark, f"{path}/ledger", _LEDGER_SCHEMA, partition_by=MONTHS_COLUMN
        )
        self.ledger = MonthPartitionedTable(ledger, "order_id", CHANGE_SORT_KEYS)
        self.report = BatchTable(spark, f"{path}/report", _REPORT_SCHEMA)

    def start_from(self, orders: DataFrame, items: DataFrame) -> None:
        """Initialize the ledger from the exports if needed, then refresh the report."""
        if not self.ledger.is_started():
            self.ledger.start_from(
                _with_null_change_columns(_build_initial_ledger(orders, items))
            )
        self._restate()

    def merge(self, changes: DataFrame) -> None:
        """Apply one batch of changes and recompute revenue for each order's old and new date."""
        self.ledger.merge(
            self.ledger.batches.next_batch(),
            changes.select(
                "order_id",
                order_day().alias("day"),
                "order_status",
                "is_deleted",
                *CHANGE_SORT_KEYS,
            ),
            carry={"has_items": "has_items", "amount": "amount"},
        )
        self._restate()

    def apply_feed(self, changes: DataFrame, batches: int = NUM_FEED_BATCHES) -> None:
        """Complete any interrupted batch, then apply pending changes in arrival order."""
        self._restate()
        for batch in get_pending_batches(self.ledger, changes, batches):
            self.merge(batch)

    def read(self) -> DataFrame:
        """Return revenue and order counts by ``order_date`` and status."""
        return self.report.read().withColumnRenamed("day", "order_date")

    def _restate(self) -> None:
        self.ledger.restate(self.report, _aggregate_daily_revenue)


def _build_initial_ledger(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Join orders to their item totals.

    Totals for orphaned items are kept as soft-deleted rows in case the order arrives later.
    """
    amounts = (
        deduplicate_items(items, "order_id", "subtotal")
        .where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("subtotal").alias("amount"), lit(True).alias("has_items"))
    )
    joined = deduplicate_orders(orders).join(amounts, "order_id", "full")
    return joined.withColumn("is_deleted", col("copies").isNull())


def _aggregate_daily_revenue(ledger: DataFrame) -> DataFrame:
    billed_orders = ledger.where(col("has_items") & ~col("is_deleted"))
    return billed_orders.groupBy("day", "order_status").agg(
        F.sum("amount").alias("total_amount"), count("*").alias("total_orders")
    )
