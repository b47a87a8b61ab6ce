"""Deduplicate and join orders and their items.

The exports contain duplicates: rows with the same id are identical. Items can also be heavily
skewed towards one order, such as the one that records all counter sales. Where possible, items are
therefore aggregated per order before the join. Where item-level rows are needed, hot order ids are
salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, col, count

from tillbook.functions.dates import order_day
from tillbook.functions.money import from_cents, sum_cents, sum_or_zero, unchecked_cents
from tillbook.scaling.id_bitmaps import deduplicate_with_counts
from tillbook.scaling.joins import salt_hot_keys

ORDER_LINES_TABLE = "order_lines"


def order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join orders to items without deduplicating, so duplicate rows fan out.

    Each side is salted in turn, because an order can be skewed by many items or many duplicates.
    """
    columns = [*orders.columns, *items.columns]
    items = items.withColumn("order_id", col("order_item_order_id"))
    items, orders, join_keys = salt_hot_keys(
        items, orders, ["order_id"], row_id="order_item_id"
    )
    orders, items, join_keys = salt_hot_keys(orders, items, join_keys)
    # Keep items on the left: a sort-merge join streams its left side and buffers the right.
    joined = items.join(orders, [items[key] == orders[key] for key in join_keys])
    return joined.drop(items["order_id"]).select(columns)


def join_orders(
    lines: DataFrame, orders: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Join item rows to deduplicated orders on ``order_id``.

    If given, ``like`` is used for hot key detection as a cheaper-to-scan proxy for ``lines``.
    """
    lines, orders, join_keys = salt_hot_keys(lines, orders, ["order_id"], like)
    # Deduplicate after salting so that deduplication and the join share one shuffle of the orders.
    return lines.join(orders.dropDuplicates(join_keys), join_keys).drop(*join_keys[1:])


def register_order_lines(
    orders: DataFrame, items: DataFrame, table: str = ORDER_LINES_TABLE
) -> DataFrame:
    """Register the order lines as a temporary view named ``table`` and return it."""
    order_lines(orders, items).createOrReplaceTempView(table)
    return orders.sparkSession.table(table)


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Return one row per order, adding its ``day`` and its input row count as ``copies``.

    Grouping by the id alone leaves the rows partitioned for the join with the items.
    """
    non_key_columns = (
        any_value(name).alias(name) for name in orders.columns if name != "order_id"
    )
    deduplicated = orders.groupBy("order_id").agg(
        *non_key_columns, count("*").alias("copies")
    )
    return deduplicated.withColumn("day", order_day())


def dated_orders(orders: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_orders` to the orders with a non-null date."""
    return deduplicate_orders(orders.where(col("order_date").isNotNull()))


def item_facts(items: DataFrame) -> DataFrame:
    """Select the item columns under short aliases and add ``subtotal`` as unchecked ``cents``."""
    return items.select(
        col("order_item_id").alias("item_id"),
        col("order_item_order_id").alias("order_id"),
        col("order_item_product_id").alias("product_id"),
        col("order_item_quantity").alias("quantity"),
        col("order_item_subtotal").cast("double").alias("subtotal"),
        unchecked_cents(col("order_item_subtotal")).alias("cents"),
    )


def deduplicate_items(items: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``item_id`` with ``columns`` of :func:`item_facts` and ``item_copies``."""
    deduplicated = deduplicate_with_counts(
        item_facts(items).select("item_id", *columns), "item_id"
    )
    return deduplicated.withColumnRenamed("copies", "item_copies")


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each order's item count, units and total amount, all 0 for orders without items."""
    per_order = (
        deduplicate_items(items, "order_id", "quantity", "cents")
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            sum_or_zero("quantity").alias("units"),
            sum_cents("cents"),
        )
    )
    totals = deduplicate_orders(orders).join(per_order, "order_id", "left")
    return totals.fillna(0, ["item_count", "units", "cents"]).select(
        "order_id",
        col("day").alias("order_date"),
        "order_customer_id",
        "order_status",
        "item_count",
        "units",
        from_cents(col("cents")).alias("total_amount"),
    )
