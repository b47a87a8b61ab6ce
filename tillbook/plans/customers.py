"""Customer reports over the stored orders and items."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import customers
from tillbook.plans.common_sql import AMOUNT_SQL, UNIQUE_ITEMS_SQL, UNIQUE_ORDERS_SQL
from tillbook.sources.tables import ShopTables


def _score_sql(column: str) -> str:
    return f"CAST(1 + 5 * (rank() OVER (ORDER BY {column}) - 1) // count(*) OVER () AS INTEGER)"


CUSTOMER_VALUE_SCORES_SQL = f"""
SELECT *, {_score_sql("last_order_date")} AS recency_score,
       {_score_sql("order_count")} AS frequency_score, {_score_sql("total_amount")} AS amount_score
FROM (SELECT order_customer_id, max(day) AS last_order_date,
             count(DISTINCT order_id) AS order_count, {AMOUNT_SQL} AS total_amount
      FROM {UNIQUE_ORDERS_SQL} LEFT JOIN {UNIQUE_ITEMS_SQL} ON order_id = order_item_order_id
      WHERE order_customer_id IS NOT NULL AND day IS NOT NULL GROUP BY 1)
"""


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    shop = ShopTables(spark, data_dir)
    return customers.customer_value_scores(shop.orders, shop.items)


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH visits AS (
    SELECT order_customer_id, day, min(day) OVER (PARTITION BY order_customer_id) AS first_day,
           strftime(first_day, '%Y-%m') AS cohort_month
    FROM {UNIQUE_ORDERS_SQL} WHERE order_customer_id IS NOT NULL AND day IS NOT NULL)
SELECT *, active_customers / cohort_size AS retention
FROM (SELECT cohort_month, CAST(date_diff('month', first_day, day) AS INTEGER) AS months_since,
             count(DISTINCT order_customer_id) AS active_customers FROM visits GROUP BY 1, 2)
JOIN (SELECT cohort_month, count(DISTINCT order_customer_id) AS cohort_size FROM visits GROUP BY 1)
    USING (cohort_month)
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.customer_cohort_retention(ShopTables(spark, data_dir).orders)


CUSTOMER_REORDER_GAPS_SQL = f"""
SELECT strftime(day, '%Y-%m') AS order_month, count(*) AS comebacks, avg(gap) AS mean_days,
       list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_days,
       list(gap ORDER BY gap)[(9 * count(*) + 9) // 10] AS p90_days
FROM (SELECT day, day - lag(day) OVER (PARTITION BY order_customer_id ORDER BY day) AS gap
      FROM {UNIQUE_ORDERS_SQL} WHERE order_customer_id IS NOT NULL AND order_date > 0)
WHERE gap > 0 GROUP BY 1
"""


def customer_reorder_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly statistics on the days between a customer's consecutive order dates."""
    return customers.customer_reorder_gaps(ShopTables(spark, data_dir).orders)
