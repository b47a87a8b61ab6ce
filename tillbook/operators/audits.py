"""Data quality checks for export problems that would distort the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from tillbook.functions.dates import format_day
from tillbook.functions.money import is_finite, wide_cents
from tillbook.operators.orders import item_facts, deduplicate_items, deduplicate_orders
from tillbook.runtime import materialize, run_concurrently
from tillbook.scaling.joins import look_up
from tillbook.sources.text import ORDER_LAYOUT, PRODUCT_LAYOUT, parse_lines, rejected

_ITEM_ID_COLUMNS = ("order_item_id", "order_item_order_id", "order_item_product_id")


def bad_lines(order_lines: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Return each distinct malformed line of the two text exports with its reason and count."""
    orders = rejected(parse_lines(order_lines.select("line"), ORDER_LAYOUT))
    products = rejected(parse_lines(product_lines.select("line"), PRODUCT_LAYOUT))
    return orders.select(lit("orders").alias("source"), "*").unionByName(
        products.withColumn("source", lit("products"))
    )


def order_integrity_audit(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return findings for orders and items the revenue report would drop, double-count or misstate.

    Unknown ids are first computed from the distinct ids and materialized. There are usually few,
    so they can be broadcast instead of shuffling all items by order and again by product.
    """
    facts = item_facts(items)
    sold_ids = facts.select("product_id").dropna().distinct()
    order_findings, unknown_products, deduplicated_items = run_concurrently(
        items.sparkSession,
        [
            lambda: materialize(_order_findings(orders, facts), "order-findings"),
            lambda: materialize(
                sold_ids.join(products, "product_id", "left_anti"), "unknown-products"
            ),
            lambda: deduplicate_items(items),
        ],
    )
    is_unknown = col("finding") == "unknown_order"
    unknown_orders = order_findings.where(is_unknown).select("record_id")
    item_flags = items.select(
        *_ITEM_ID_COLUMNS,
        _has_null(items.columns).alias("incomplete"),
        _has_subtotal_mismatch().alias("wrong")
    )
    item_flags = _flag_matching_ids(
        item_flags, "order_item_order_id", unknown_orders, "no_order"
    )
    item_flags = _flag_matching_ids(
        item_flags, "order_item_product_id", unknown_products, "no_product", like=items
    )
    item_findings = _build_findings(
        item_flags,
        "order_item_id",
        incomplete_item=col("incomplete"),
        wrong_subtotal=col("wrong"),
        unknown_order=col("no_order"),
        unknown_product=col("no_product"),
    )
    duplicates = deduplicated_items.where("item_copies > 1").select(
        lit("repeated_item"), "item_id"
    )
    return (
        order_findings.where(~is_unknown)
        .union(item_findings.distinct())
        .union(duplicates)
    )


def _flag_matching_ids(
    items: DataFrame,
    join_key: str,
    ids: DataFrame,
    flag_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``flag_col``, which is true where ``join_key`` is in ``ids`` and null otherwise."""
    return look_up(
        items,
        ids.select("*", lit(True)).toDF(join_key, flag_col),
        [join_key],
        "left",
        like,
    )


def _order_findings(orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Return findings per order id, including ``unknown_order`` for ids found only in items."""
    referenced_ids = (
        facts.select("order_id").dropna().distinct().withColumn("named", lit(True))
    )
    order_stats = orders.groupBy("order_id").agg(
        count("*").alias("copies"), F.max(_has_null(orders.columns)).alias("incomplete")
    )
    return _build_findings(
        order_stats.join(referenced_ids, "order_id", "full"),
        "order_id",
        repeated_order=col("copies") > 1,
        incomplete_order=col("incomplete"),
        order_without_items=col("named").isNull(),
        unknown_order=col("copies").isNull(),
    )


def _build_findings(records: DataFrame, id_col: str, **checks: Column) -> DataFrame:
    labels = array(*(when(condition, finding) for finding, condition in checks.items()))
    findings = records.select(
        explode(labels).alias("finding"), col(id_col).alias("record_id")
    )
    return findings.where(col("finding").isNotNull())


def _has_null(columns: list[str]) -> Column:
    return greatest(*(col(name).isNull() for name in columns))


def _has_subtotal_mismatch() -> Column:
    subtotal = col("order_item_subtotal")
    price = col("order_item_product_price")
    expected_cents = col("order_item_quantity") * wide_cents(price)
    return (
        is_finite(subtotal)
        & is_finite(price)
        & (wide_cents(subtotal) != expected_cents)
    )


def order_export_reconciliation(
    text_orders: DataFrame, avro_orders: DataFrame
) -> DataFrame:
    """Return orders that differ between the two exports, each with its first matching finding."""
    version = struct("order_date", "order_customer_id", "order_status")
    # All of an order's rows are identical if and only if their min equals their max.
    text_versions = text_orders.groupBy("order_id").agg(
        F.min(version).alias("text"),
        (F.min(version) != F.max(version)).alias("conflict"),
    )

    def differs(text_value: Column, avro_value: Column) -> Column:
        return ~text_value.eqNullSafe(avro_value)

    finding = (
        when(col("copies").isNull(), "text_only")
        .when(col("text").isNull(), "avro_only")
        .when(col("conflict"), "text_conflict")
        .when(differs(col("text.order_status"), col("order_status")), "status_differs")
        .when(
            differs(col("text.order_customer_id"), col("order_customer_id")),
            "customer_differs",
        )
        .when(
            differs(format_day(col("text.order_date")), format_day(col("day"))),
            "date_differs",
        )
    )
    joined = text_versions.join(deduplicate_orders(avro_orders), "order_id", "full")
    return joined.select("order_id", finding.alias("finding")).dropna(
        subset=["finding"]
    )
