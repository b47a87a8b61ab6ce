"""Data quality audits of the stored exports."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import audits, double_submissions
from tillbook.operators.column_profile import column_profile
from tillbook.plans.common_sql import (
    PARSED_ORDERS_SQL,
    PARSED_PRODUCTS_SQL,
    UNIQUE_LINES_SQL,
    UNIQUE_ORDERS_SQL,
    VALID_ORDERS_SQL,
    money_sql,
)
from tillbook.runtime import scratch_dir
from tillbook.sinks.files import write_parquet
from tillbook.sources.tables import ShopTables
from tillbook.sources.text import valid_orders

log = logging.getLogger(__name__)

BAD_LINES_SQL = f"""
SELECT source, line, reason, count(*) AS copies
FROM (SELECT 'orders' AS source, line, reason FROM {PARSED_ORDERS_SQL}
      UNION ALL SELECT 'products', line, reason FROM {PARSED_PRODUCTS_SQL})
WHERE reason IS NOT NULL GROUP BY ALL
"""


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed lines from both text exports, overwriting any previous rejects."""
    shop = ShopTables(spark, data_dir)
    output_dir = output_dir or scratch_dir(spark, "bad-lines")
    rejects = audits.bad_lines(shop.orders_text, shop.products_text)
    return write_parquet(rejects, f"{output_dir}/rejects", num_files=None)


ORDER_INTEGRITY_AUDIT_SQL = f"""
SELECT 'repeated_order' AS finding, order_id AS record_id FROM orders_avro
    GROUP BY 2 HAVING count(*) > 1
UNION SELECT 'incomplete_order', order_id FROM orders_avro
    WHERE order_date IS NULL OR order_customer_id IS NULL OR order_status IS NULL
UNION SELECT 'order_without_items', order_id
    FROM orders_avro ANTI JOIN order_items_avro ON order_id = order_item_order_id
UNION SELECT 'repeated_item', order_item_id FROM order_items_avro GROUP BY 2 HAVING count(*) > 1
UNION SELECT 'incomplete_item', order_item_id FROM order_items_avro
    WHERE order_item_order_id IS NULL OR order_item_product_id IS NULL
       OR order_item_quantity IS NULL OR order_item_subtotal IS NULL
       OR order_item_product_price IS NULL
UNION SELECT 'unknown_order', order_item_id
    FROM order_items_avro ANTI JOIN orders_avro ON order_id = order_item_order_id
    WHERE order_item_order_id IS NOT NULL
UNION SELECT 'unknown_product', order_item_id
    FROM order_items_avro ANTI JOIN products ON product_id = order_item_product_id
    WHERE order_item_product_id IS NOT NULL
UNION SELECT 'wrong_subtotal', order_item_id FROM order_items_avro
    WHERE {money_sql("order_item_subtotal")}
          <> order_item_quantity * {money_sql("order_item_product_price")}
"""


def order_integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag orders and items that would distort revenue, write the findings and log their counts."""
    shop = ShopTables(spark, data_dir)
    output_dir = output_dir or scratch_dir(spark, "integrity-audit")
    findings = audits.order_integrity_audit(shop.orders, shop.items, shop.products)
    saved_findings = write_parquet(findings, f"{output_dir}/findings", num_files=None)
    log.info(
        "records per finding: %s",
        dict(saved_findings.groupBy("finding").count().collect()),
    )
    return saved_findings


ORDER_EXPORT_RECONCILIATION_SQL = f"""
WITH text AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS versions
    FROM (SELECT DISTINCT order_id, order_date, order_customer_id, order_status
          FROM {VALID_ORDERS_SQL}))
SELECT DISTINCT coalesce(t.order_id, a.order_id) AS order_id,
       CASE WHEN a.order_id IS NULL THEN 'text_only'
            WHEN t.order_id IS NULL THEN 'avro_only'
            WHEN versions > 1 THEN 'text_conflict'
            WHEN t.order_status IS DISTINCT FROM a.order_status THEN 'status_differs'
            WHEN t.order_customer_id IS DISTINCT FROM a.order_customer_id THEN 'customer_differs'
            WHEN left(t.order_date, 10) IS DISTINCT FROM CAST(a.day AS VARCHAR) THEN 'date_differs'
       END AS finding
FROM text t FULL JOIN {UNIQUE_ORDERS_SQL} a ON t.order_id = a.order_id WHERE finding IS NOT NULL
"""


def order_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the text and Avro exports and return the mismatched orders."""
    shop = ShopTables(spark, data_dir)
    return audits.order_export_reconciliation(
        valid_orders(shop.orders_text), shop.orders
    )


DOUBLE_SUBMITTED_ORDERS_SQL = f"""
SELECT order_id, min(order_id) OVER twins AS original_order_id, count(*) OVER twins AS group_size
FROM (SELECT order_id, order_customer_id, order_date,
             list_sort(list(concat(order_item_product_id, 'x', order_item_quantity))) AS basket
      FROM {UNIQUE_LINES_SQL} WHERE order_customer_id IS NOT NULL AND order_date IS NOT NULL
      GROUP BY ALL)
WINDOW twins AS (PARTITION BY order_customer_id, order_date, basket)
QUALIFY order_id > original_order_id
"""


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders submitted under different ids."""
    shop = ShopTables(spark, data_dir)
    return double_submissions.double_submitted_orders(shop.orders, shop.items)


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each typed column: null count, distinct count, most frequent value and range."""
    shop = ShopTables(spark, data_dir)
    tables = {
        "orders_avro": shop.orders,
        "order_items_avro": shop.items,
        "order_changes": shop.changes,
        "products": shop.products,
    }
    profiles = (
        column_profile(df).selectExpr(f"'{name}' AS table_name", "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, profiles)
