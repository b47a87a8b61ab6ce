"""Export orders with their nested items as JSON Lines for downstream systems."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tillbook import schemas
from tillbook.operators.orders import deduplicate_orders
from tillbook.runtime import materialize, run_concurrently
from tillbook.scaling.joins import look_up
from tillbook.scaling.limits import MAX_GROUP_ROWS, repartition_by_row_count
from tillbook.scaling.ordered import OrderedRows, preceding_sum
from tillbook.sinks.releases import Releases
from tillbook.sources.tables import ShopTables

ITEMS_PER_DOCUMENT = 1000

ITEM_SCHEMA = StructType(
    [field for field in schemas.ITEMS_SCHEMA if field.name != "order_item_order_id"]
)
DOCUMENT_SCHEMA = (
    StructType(list(schemas.ORDERS_SCHEMA))
    .add("part_no", "integer")
    .add("part_count", "integer")
    .add("items", ArrayType(ITEM_SCHEMA))
)


def export_order_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    per_document: int = ITEMS_PER_DOCUMENT,
) -> DataFrame:
    """Publish a new release of ``documents`` and ``quarantine``, and return the documents.

    Items are sorted by ID, and orders with more than ``per_document`` items are split into parts.
    An order with no items produces one document with an empty array. Items with no matching order
    are quarantined. Duplicate rows are dropped.
    """
    if per_document < 1:
        raise ValueError(f"per_document must be at least 1, not {per_document}")
    shop = ShopTables(spark, input_dir)
    items = shop.items.withColumnRenamed("order_item_order_id", "order_id")
    items = items.dropna(subset=["order_id"])
    orders = deduplicate_orders(shop.orders).drop("day")
    item_counts = items.groupBy("order_id").count()
    orders = materialize(orders.join(item_counts, "order_id", "full"), "order-sizes")
    unknown_order_ids = orders.where("copies IS NULL").selectExpr(
        "order_id AS order_item_order_id"
    )
    orphan_items = look_up(
        shop.items, unknown_order_ids, unknown_order_ids.columns, "left_semi"
    )
    orphan_items = (
        shop.items.where("order_item_order_id IS NULL")
        .unionByName(orphan_items)
        .distinct()
    )
    documents = _build_documents(orders, items, per_document)
    with Releases(spark, output_dir).draft() as release_dir:
        run_concurrently(
            spark,
            [
                lambda: documents.write.json(
                    f"{release_dir}/documents", ignoreNullFields=False
                ),
                lambda: orphan_items.write.parquet(f"{release_dir}/quarantine"),
            ],
        )
    return spark.read.json(f"{release_dir}/documents", DOCUMENT_SCHEMA, mode="FAILFAST")


def explode_document_items(documents: DataFrame) -> DataFrame:
    """Return one row per item, numbered from 1. An empty document yields one row numbered 0."""
    exploded = documents.select("*", posexplode_outer("items").alias("at", "item"))
    numbering_exprs = ["part_no", "coalesce(at + 1, 0) AS item_no", "part_count"]
    return exploded.selectExpr(
        "order_id", *numbering_exprs, *schemas.ORDERS_SCHEMA.names[1:], "item.*"
    )


def _build_documents(
    orders: DataFrame, items: DataFrame, per_document: int
) -> DataFrame:
    """Build documents, handling large orders separately so other items are shuffled only once."""
    is_large = coalesce("count", lit(0)) > MAX_GROUP_ROWS.of(items)
    small_item_count_expr = coalesce(F.sum(when(~is_large, col("count"))), lit(0))
    n_large_orders, n_small_order_items = orders.agg(
        count_if(is_large), small_item_count_expr
    ).first()
    known_orders = orders.where("copies IS NOT NULL")
    if not n_large_orders:
        return _build_small_order_documents(
            known_orders, items, n_small_order_items, per_document
        )
    large_order_ids = orders.where(is_large).select("order_id")
    small_order_items = look_up(
        items, large_order_ids, ["order_id"], "left_anti", size=n_large_orders
    )
    large_order_items = look_up(
        items, large_order_ids, ["order_id"], "left_semi", size=n_large_orders
    )
    small_order_docs = _build_small_order_documents(
        known_orders.where(~is_large),
        small_order_items,
        n_small_order_items,
        per_document,
    )
    return small_order_docs.union(
        _build_large_order_documents(
            known_orders.where(is_large),
            large_order_items,
            n_large_orders,
            per_document,
        )
    )


def _build_small_order_documents(
    orders: DataFrame, items: DataFrame, n_items: int, per_document: int
) -> DataFrame:
    """Build documents by collecting each order's items into one array and slicing it into parts."""
    part_size = min(per_document, MAX_GROUP_ROWS.of(items))
    items_by_order = (
        repartition_by_row_count(items, n_items, "order_id")
        .groupBy("order_id")
        .agg(_collect_sorted_items().alias("items"))
    )
    orders_with_items = orders.join(items_by_order, "order_id", "left")
    return (
        orders_with_items.withColumn("items", coalesce("items", array()))
        .withColumn(
            "part_count", _part_number("greatest(size(items), 1) - 1", part_size)
        )
        .withColumn("part_no", explode(sequence(lit(1), "part_count")))
        .withColumn(
            "items", F.slice("items", (col("part_no") - 1) * part_size + 1, part_size)
        )
        .select(DOCUMENT_SCHEMA.names)
    )


def _build_large_order_documents(
    orders: DataFrame, items: DataFrame, n_orders: int, per_document: int
) -> DataFrame:
    """Build documents for large orders, numbering items in slices so no array exceeds one part."""
    item_counts = (
        items.select("order_id", "order_item_id").distinct().groupBy("order_id").count()
    )
    headers = orders.select(schemas.ORDERS_SCHEMA.names).join(item_counts, "order_id")
    headers = headers.withColumn("part_count", _part_number("count - 1", per_document))
    numbered = OrderedRows.per_key(items, "order_id", ["order_item_id"])
    numbered = numbered.with_columns(earlier=preceding_sum(lit(1))).to_frame()
    parts = numbered.groupBy(
        "order_id", _part_number("earlier", per_document).alias("part_no")
    )
    parts = parts.agg(_collect_sorted_items().alias("items"))
    return look_up(parts, headers, ["order_id"], like=items, size=n_orders).select(
        DOCUMENT_SCHEMA.names
    )


def _collect_sorted_items() -> Column:
    """Collect a group's distinct items into an array sorted by ascending ID."""
    return sort_array(collect_set(struct(*ITEM_SCHEMA.names)))


def _part_number(index_expr: str, per_document: int) -> Column:
    """Return the 1-based part number for an item's 0-based index within its order."""
    return expr(f"int(({index_expr}) DIV {per_document:d} + 1)")
