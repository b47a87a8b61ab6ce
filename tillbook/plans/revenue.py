"""Revenue reports over the stored orders and items."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import orders, revenue
from tillbook.plans.common_sql import (
    ALL_LINES_SQL,
    AMOUNT_SQL,
    UNIQUE_ITEMS_SQL,
    UNIQUE_ORDERS_SQL,
)
from tillbook.sources.tables import ShopTables

# The shop's time zone: UTC-4 all year, with no daylight saving time.
SHOP_ZONE = "Etc/GMT+4"

_BY_DATE_AND_STATUS = "GROUP BY 1, 2 ORDER BY 1 DESC NULLS LAST, 2 NULLS FIRST"

DAILY_REVENUE_SQL = f"""
SELECT day AS order_date, order_status, sum(subtotal) AS total_amount,
       count(DISTINCT order_id) AS total_orders
FROM {ALL_LINES_SQL} {_BY_DATE_AND_STATUS}
"""


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and distinct order counts per date and status."""
    tables = ShopTables(spark, data_dir)
    return revenue.daily_revenue(tables.orders, tables.items)


LOCAL_DAILY_REVENUE_SQL = f"""
SELECT CAST(timezone('{SHOP_ZONE}', to_timestamp(order_date // 1000)) AS DATE) AS order_date,
       order_status, sum(subtotal) AS total_amount, count(DISTINCT order_id) AS total_orders
FROM {ALL_LINES_SQL} {_BY_DATE_AND_STATUS}
"""


def local_daily_revenue(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Return daily revenue in the shop's time zone, so evening orders keep their local date."""
    tables = ShopTables(spark, data_dir)
    return revenue.daily_revenue(tables.orders, tables.items, zone)


DECIMAL_DAILY_REVENUE_SQL = f"""
SELECT day AS order_formatted_date, order_status,
       try_cast(sum(subtotal) AS DECIMAL(10, 2)) AS total_amount,
       count(DISTINCT order_id) AS total_orders
FROM {ALL_LINES_SQL} {_BY_DATE_AND_STATUS}
"""


def daily_revenue_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with Spark SQL, returning amounts as decimals with scale 2."""
    tables = ShopTables(spark, data_dir)
    return revenue.daily_revenue_sql(tables.orders, tables.items)


RAW_KEY_REVENUE_SQL = f"""
SELECT CAST(order_date AS VARCHAR) AS order_date, order_status,
       CAST(sum(subtotal) AS FLOAT) AS order_total,
       CAST(count(DISTINCT order_id) AS INTEGER) AS order_id_total
FROM {ALL_LINES_SQL} {_BY_DATE_AND_STATUS}
"""


def raw_key_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and distinct order counts per raw order timestamp and status."""
    tables = ShopTables(spark, data_dir)
    return revenue.raw_key_revenue(tables.orders, tables.items)


REVENUE_ROLLUP_SQL = f"""
WITH graded AS (
    SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain,
           coalesce(unnest([strftime(day, '%Y-%m-%d'), strftime(day, '%Y-%m'),
                            strftime(day, '%Y'), 'all']), 'unknown') AS period
    FROM {ALL_LINES_SQL})
SELECT *
FROM (SELECT grain, period, order_status, sum(subtotal) AS total_amount,
             count(DISTINCT order_id) AS total_orders FROM graded GROUP BY ALL)
JOIN (SELECT grain, period, sum(subtotal) AS period_amount,
             count(DISTINCT order_id) AS period_orders FROM graded GROUP BY ALL)
    USING (grain, period)
"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue per status by day, month, year and overall, with each period's totals."""
    tables = ShopTables(spark, data_dir)
    return revenue.revenue_rollup(tables.orders, tables.items)


REVENUE_TREND_SQL = f"""
WITH daily AS (
    SELECT day, order_status, coalesce(sum(subtotal), 0) AS amount
    FROM {ALL_LINES_SQL} WHERE day IS NOT NULL GROUP BY ALL)
SELECT d.day AS order_date, d.order_status, d.amount AS total_amount,
       sum(e.amount) FILTER (e.day >= d.day - 6) AS week_amount,
       sum(e.amount) FILTER (e.day >= date_trunc('month', d.day)) AS month_to_date_amount,
       coalesce(sum(e.amount) FILTER (e.day = d.day - 364), 0) AS prior_year_amount
FROM daily d JOIN daily e
    ON d.order_status IS NOT DISTINCT FROM e.order_status AND e.day BETWEEN d.day - 364 AND d.day
GROUP BY ALL
"""


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per status with trailing-week, month-to-date and prior-year amounts."""
    tables = ShopTables(spark, data_dir)
    return revenue.revenue_trend(tables.orders, tables.items)


REVENUE_REPEAT_AUDIT_SQL = f"""
SELECT day AS order_date, order_status, count(*) AS reported_lines,
       count(DISTINCT order_item_id) AS true_lines, sum(subtotal) AS reported_amount,
       sum(subtotal) FILTER (nth = 1) AS true_amount
FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id) AS nth FROM {ALL_LINES_SQL})
GROUP BY 1, 2 HAVING reported_lines <> true_lines
"""


def revenue_repeat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and deduplicated revenue for each date and status with duplicate rows."""
    tables = ShopTables(spark, data_dir)
    return revenue.revenue_repeat_audit(tables.orders, tables.items)


ORDER_TOTALS_SQL = f"""
SELECT order_id, day AS order_date, order_customer_id, order_status,
       count(order_item_id) AS item_count,
       CAST(coalesce(sum(order_item_quantity), 0) AS BIGINT) AS units, {AMOUNT_SQL} AS total_amount
FROM {UNIQUE_ORDERS_SQL} LEFT JOIN {UNIQUE_ITEMS_SQL} ON order_id = order_item_order_id
GROUP BY 1, 2, 3, 4
"""


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its item count, units and total amount."""
    tables = ShopTables(spark, data_dir)
    return orders.order_totals(tables.orders, tables.items)
