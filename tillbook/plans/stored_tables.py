"""Load, merge and export jobs. Each writes to ``output_dir`` and returns the stored result.

Rerunning a load or merge with the same directory resumes from its existing state.
``output_dir`` defaults to a new scratch directory.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.jobs.change_feed import CurrentOrders, RestatedRevenue
from tillbook.jobs.order_archive import OrderArchive
from tillbook.jobs.stored_catalog import StoredCatalog
from tillbook.plans.common_sql import (
    LATEST_CHANGES_SQL,
    PARSED_ORDERS_SQL,
    UNIQUE_ITEMS_SQL,
    VALID_PRODUCTS_SQL,
    day_sql,
)
from tillbook.runtime import scratch_dir
from tillbook.sinks import files
from tillbook.sources.tables import ShopTables

LOADED_LINE_COUNTS_SQL = f"""
SELECT source_file, CASE WHEN reason IS NULL THEN left(order_date, 7) ELSE 'rejected' END
           AS order_month,
       count(*) AS line_count
FROM {PARSED_ORDERS_SQL} GROUP BY ALL
"""


def load_order_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Load the source order files in batches and return the stored line counts."""
    lines = ShopTables(spark, data_dir).orders_text
    source_files = lines.select("source_file").distinct()
    archive = OrderArchive(spark, f"{output_dir or scratch_dir(spark, 'load')}/orders")
    archive.load(
        lines,
        source_files,
        files_per_batch=max(1, math.ceil(source_files.count() / batches)),
    )
    return archive.line_counts()


CURRENT_ORDERS_SQL = f"""
SELECT order_id, order_date, order_customer_id, order_status, change_id AS last_change_id
FROM {LATEST_CHANGES_SQL} WHERE NOT is_deleted
UNION SELECT *, NULL FROM orders_avro ANTI JOIN order_changes USING (order_id)
"""


def orders_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored orders in batches and return the result."""
    tables = ShopTables(spark, data_dir)
    current_orders = CurrentOrders(
        spark, f"{output_dir or scratch_dir(spark, 'upsert')}/orders"
    )
    current_orders.start_from(tables.orders)
    current_orders.apply_feed(tables.changes)
    return current_orders.read()


RESTATED_DAILY_REVENUE_SQL = f"""
SELECT {day_sql("order_date")} AS order_date, order_status,
       sum(CAST(order_item_subtotal AS DOUBLE)) AS total_amount,
       count(DISTINCT order_id) AS total_orders
FROM ({CURRENT_ORDERS_SQL}) JOIN {UNIQUE_ITEMS_SQL} ON order_id = order_item_order_id GROUP BY 1, 2
"""


def daily_revenue_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate the stored daily revenue for each change feed batch and return the result."""
    tables = ShopTables(spark, data_dir)
    report = RestatedRevenue(spark, output_dir or scratch_dir(spark, "restatement"))
    report.start_from(tables.orders, tables.items)
    report.apply_feed(tables.changes)
    return report.read()


MERGED_CATALOG_SQL = f"""
WITH offers AS (
    SELECT * FROM (
        SELECT DISTINCT * EXCLUDE (line, reason)
        FROM {VALID_PRODUCTS_SQL} WHERE NOT isnan(productPrice))
    QUALIFY count(*) OVER (PARTITION BY productID) = 1),
news AS (SELECT * FROM offers EXCEPT SELECT * FROM products)
SELECT *, 'kept' AS merge_action FROM products ANTI JOIN news ON product_id = productID
UNION ALL SELECT *, 'updated' FROM news SEMI JOIN products ON product_id = productID
UNION ALL SELECT *, 'inserted' FROM news ANTI JOIN products ON product_id = productID
"""


def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest text export into the catalog and return the result."""
    tables = ShopTables(spark, data_dir)
    catalog = StoredCatalog(spark, output_dir or scratch_dir(spark, "catalog"))
    catalog.merge(tables.products_text, first_catalog=tables.products)
    return catalog.read()


EXPORTED_CATALOG_SQL = "SELECT * FROM products"


def write_text_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_files: int | None = 1,
) -> DataFrame:
    """Export the catalog as ``num_files`` headerless CSV files and read it back."""
    output_path = f"{output_dir or scratch_dir(spark, 'catalog-export')}/text"
    files.write_text_csv(
        ShopTables(spark, data_dir).products, output_path, num_files=num_files
    )
    return files.read_text_csv(spark, output_path, schemas.PRODUCTS_SCHEMA)


def write_text_csv_in_parallel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`write_text_csv` with one file per task. Use this for large catalogs."""
    return write_text_csv(spark, data_dir, output_dir, num_files=None)
