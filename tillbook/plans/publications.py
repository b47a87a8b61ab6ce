"""End-to-end jobs that publish datasets for downstream consumers.

Each job reads back and returns its output. ``output_dir`` defaults to a new scratch directory.
"""

import datetime
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.anonymisation import anonymise_customers, get_tables_with_customer_id
from tillbook.jobs.month_end_close import close_months
from tillbook.jobs.order_documents import (
    ITEMS_PER_DOCUMENT,
    explode_document_items,
    export_order_documents,
)
from tillbook.jobs.sales_mart import run_sales_mart
from tillbook.plans.common_sql import (
    AMOUNT_SQL,
    PARSED_ORDERS_SQL,
    UNIQUE_ITEMS_SQL,
    day_sql,
)
from tillbook.plans.stored_tables import CURRENT_ORDERS_SQL
from tillbook.runtime import scratch_dir

log = logging.getLogger(__name__)

CUSTOMER_RETENTION_CUTOFF_DATE = datetime.date(2014, 7, 1)

MART_SALES_SQL = f"""
WITH standing AS (
    SELECT *, {day_sql("order_date")} AS day,
           CASE WHEN order_customer_id IS NOT NULL
                THEN min(day) OVER (PARTITION BY order_customer_id) END AS first_order_date
    FROM ({CURRENT_ORDERS_SQL}))
SELECT order_item_id, order_id, day AS order_date, order_status, order_customer_id,
       first_order_date, order_item_product_id AS product_id, product_cat_id,
       order_item_quantity AS quantity, amount
FROM standing JOIN {UNIQUE_ITEMS_SQL} ON order_id = order_item_order_id
LEFT JOIN products ON products.product_id = order_item_product_id
"""


def sales_mart_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the validated sales mart and return its fact table joined to its dimensions."""
    return run_sales_mart(
        spark, data_dir, output_dir or scratch_dir(spark, "mart")
    ).sales()


MONTH_END_LEDGER_SQL = f"""
WITH versions AS (
    SELECT *, strftime({day_sql("order_date")}, '%Y-%m') AS order_month,
           strftime(epoch_ms(received_at), '%Y-%m') AS known
    FROM (SELECT * FROM order_changes
          UNION BY NAME SELECT *, false AS is_deleted FROM orders_avro)),
closes AS (
    SELECT closing_month, lead(closing_month) OVER (ORDER BY closing_month) AS next_close
    FROM (SELECT DISTINCT unnest([order_month, known]) AS closing_month FROM versions)
    WHERE closing_month IS NOT NULL),
standing AS (
    SELECT * FROM closes JOIN versions ON coalesce(known, '') <= closing_month
    QUALIFY row_number() OVER (PARTITION BY closing_month, order_id
                               ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1),
balances AS (
    SELECT closing_month, next_close, order_month, order_status,
           count(DISTINCT order_id) AS orders, {AMOUNT_SQL} AS total
    FROM standing LEFT JOIN {UNIQUE_ITEMS_SQL} ON order_id = order_item_order_id
    WHERE NOT is_deleted AND order_month <= closing_month GROUP BY ALL)
SELECT closing_month, order_month, order_status, CAST(sum(orders) AS BIGINT) AS posted_orders,
       CAST(sum(total) AS DECIMAL(18, 2)) AS posted_amount
FROM (SELECT * EXCLUDE (next_close) FROM balances
      UNION ALL SELECT next_close, order_month, order_status, -orders, -total FROM balances)
WHERE closing_month IS NOT NULL GROUP BY ALL HAVING posted_orders <> 0 OR posted_amount <> 0
"""


def month_end_close_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Close the open months through ``month`` (all by default) and return the ledger."""
    ledger_dir = f"{output_dir or scratch_dir(spark, 'close')}/ledger"
    return close_months(spark, data_dir, ledger_dir, month)


ANONYMISED_ROWS_SQL = f"""
WITH named AS (
    SELECT source, record_id, order_customer_id, CAST(NULL AS VARCHAR) AS line,
           epoch_ms(order_date) >= DATE '2014-07-01' AS recent
    FROM (SELECT 'orders_avro' AS source, order_id AS record_id, * FROM orders_avro
          UNION ALL BY NAME
          SELECT 'order_changes' AS source, change_id AS record_id, * FROM order_changes)
    UNION ALL SELECT 'orders_text', NULL, order_customer_id, line,
        regexp_extract(order_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') >= '2014-07-01'
    FROM {PARSED_ORDERS_SQL})
SELECT source, record_id, if(expired, 0, order_customer_id) AS order_customer_id,
       if(expired, regexp_replace(line, '^([^,]*,[^,]*),[^,]*', '\\1,0'), line) AS line
FROM (SELECT *, order_customer_id IS NOT NULL
                AND bool_or(recent) OVER (PARTITION BY order_customer_id) IS NOT TRUE AS expired
      FROM named)
"""


def customer_anonymisation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = CUSTOMER_RETENTION_CUTOFF_DATE,
) -> DataFrame:
    """Publish the order tables with expired customer IDs anonymised and return their union."""
    output_dir = output_dir or scratch_dir(spark, "anonymised")
    result = anonymise_customers(spark, data_dir, output_dir, cutoff)
    log.info(
        "%d customers expired; changed rows: %s",
        result.expired_customers,
        result.changed_rows,
    )
    id_columns = {"orders_avro": "order_id", "order_changes": "change_id"}
    table_dfs = (
        df.selectExpr(
            f"'{name}' AS source",
            f"{id_columns.get(name, 'NULL')} AS record_id",
            "order_customer_id",
            "NULL AS line" if name in id_columns else "line",
        )
        for name, df in get_tables_with_customer_id(result.tables).items()
    )
    return reduce(DataFrame.union, table_dfs)


DOCUMENT_LINES_SQL = """
SELECT order_id, CAST(place // 1000 + 1 AS INTEGER) AS part_no,
       CAST(if(order_item_id IS NULL, 0, place % 1000 + 1) AS INTEGER) AS item_no,
       CAST(max(place) OVER (PARTITION BY order_id) // 1000 + 1 AS INTEGER) AS part_count,
       * EXCLUDE (order_id, order_item_order_id, place)
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) - 1 AS place
      FROM (SELECT DISTINCT * FROM orders_avro)
      LEFT JOIN (SELECT DISTINCT * FROM order_items_avro) ON order_id = order_item_order_id)
"""


def order_documents_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_document: int = ITEMS_PER_DOCUMENT,
) -> DataFrame:
    """Publish every order as JSON documents with nested items and return one row per item."""
    output_dir = output_dir or scratch_dir(spark, "documents")
    return explode_document_items(
        export_order_documents(spark, data_dir, output_dir, per_document)
    )
