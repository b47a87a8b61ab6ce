"""Streaming jobs for orders and order items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.functions.dates import order_day
from tillbook.scaling.id_bitmaps import BITMAPS_SCHEMA
from tillbook.scaling.joins import look_up
from tillbook.scaling.key_ranges import filter_by_keys
from tillbook.streaming.base import StreamJob, add_to_totals, deduplicate_across_batches

_ARRIVALS_SCHEMA = (
    "order_id long, order_date date, order_status string, order_rows long, item_rows long, "
    "amount double"
)
_REPORT_SCHEMA = (
    "order_date date, order_status string, total_amount double, total_orders long"
)


class DailyRevenue(StreamJob):
    """Maintain revenue and distinct order counts per day and status from order and item streams.

    An item may arrive any time before or after its order, and duplicate rows fan out as in a join.
    A stream-stream join would keep every row in state and skew a large order onto one task.
    Instead, each batch is aggregated to one row per order and appended to a log. The report is
    incremented only by matches within the batch and against logged rows for the same orders.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        self.arrivals = self.table("arrivals", _ARRIVALS_SCHEMA)
        self.report = self.table("report", _REPORT_SCHEMA)

    def transform(self, orders: DataFrame, items: DataFrame) -> DataFrame:
        row_count = lit(1).cast("long")
        order_rows = orders.select(
            "order_id",
            order_day().alias("order_date"),
            "order_status",
            row_count.alias("order_rows"),
        )
        item_rows = items.where(col("order_item_order_id").isNotNull()).select(
            col("order_item_order_id").alias("order_id"),
            row_count.alias("item_rows"),
            col("order_item_subtotal").cast("double").alias("amount"),
        )
        return order_rows.unionByName(item_rows, allowMissingColumns=True)

    def is_applied(self, batch_id: int) -> bool:
        return self.report.has(batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.arrivals.append(
            batch_id, _aggregate_by_order(batch).sortWithinPartitions("order_id")
        )
        new_arrivals = self.arrivals.appended_after(batch_id - 1)
        old_arrivals = _aggregate_by_order(
            filter_by_keys(
                self.arrivals.read(before=batch_id), new_arrivals, "order_id"
            )
        )
        add_to_totals(
            self.report,
            batch_id,
            _compute_order_deltas(new_arrivals, old_arrivals),
            "order_date",
            "order_status",
        )
        self.arrivals.compact_if_due("order_id", _aggregate_by_order)

    def result(self) -> DataFrame:
        return self.report.read()


def _aggregate_by_order(arrivals: DataFrame) -> DataFrame:
    """Return one row per order. ``order_rows`` or ``item_rows`` is null if that side is missing."""
    return arrivals.groupBy("order_id").agg(
        *(F.max(name).alias(name) for name in ("order_date", "order_status")),
        *(F.sum(name).alias(name) for name in ("order_rows", "item_rows", "amount")),
    )


def _add_null_safe(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def _compute_order_deltas(
    new_arrivals: DataFrame, old_arrivals: DataFrame
) -> DataFrame:
    """Compute the report increments for each order in a batch.

    New items are matched with all of the order's rows, and earlier items only with its new rows.
    """

    def coalesce_sides(name: str) -> Column:
        return coalesce(f"new.{name}", f"old.{name}").alias(name)

    total_order_rows = _add_null_safe(col("new.order_rows"), col("old.order_rows"))
    amount_delta = _add_null_safe(
        col("new.amount") * total_order_rows, col("old.amount") * col("new.order_rows")
    )
    is_first_match = col("old.order_rows").isNull() | col("old.item_rows").isNull()
    return (
        new_arrivals.alias("new")
        .join(old_arrivals.alias("old"), "order_id", "left")
        .where(
            coalesce_sides("order_rows").isNotNull()
            & coalesce_sides("item_rows").isNotNull()
        )
        .select(
            coalesce_sides("order_date"),
            coalesce_sides("order_status"),
            amount_delta.alias("total_amount"),
            is_first_match.cast("long").alias("total_orders"),
        )
    )


class ItemLanding(StreamJob):
    """Store deduplicated order items, enriched with their product category."""

    def __init__(self, spark: SparkSession, store_dir: str, products: DataFrame):
        super().__init__(spark, store_dir)
        join_key = col("product_id").alias("order_item_product_id")
        self.categories = products.select(join_key, "product_cat_id")
        self.catalog_size = products.count()
        schema = StructType(list(schemas.ITEMS_SCHEMA)).add("product_cat_id", "integer")
        self.items = self.table("items", schema)
        self.seen = self.table("seen", BITMAPS_SCHEMA)

    def transform(self, items: DataFrame) -> DataFrame:
        return items.select(schemas.ITEMS_SCHEMA.names)

    def is_applied(self, batch_id: int) -> bool:
        return self.items.has(batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_items = deduplicate_across_batches(
            self.seen, batch_id, batch, "order_item_id"
        )
        join_keys = ["order_item_product_id"]
        enriched = look_up(
            new_items,
            self.categories,
            join_keys,
            "left",
            like=batch,
            size=self.catalog_size,
        )
        self.items.append(batch_id, enriched)

    def result(self) -> DataFrame:
        return self.items.read()
