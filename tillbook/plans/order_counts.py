"""Order counts over the valid lines of the stored text export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.operators import order_counts
from tillbook.operators.order_counts import DEFAULT_REPORT_MONTH
from tillbook.plans.common_sql import VALID_ORDERS_SQL
from tillbook.sources.tables import ShopTables
from tillbook.sources.text import valid_orders


def _period_counts_sql(period: str, condition: str = "true") -> str:
    return f"""
    WITH kept AS (SELECT {period} AS period, order_status FROM {VALID_ORDERS_SQL} WHERE {condition})
    SELECT period, period_total, order_status, status_count
    FROM (SELECT period, count(*) AS period_total FROM kept GROUP BY ALL)
    JOIN (SELECT period, order_status, count(*) AS status_count FROM kept GROUP BY ALL)
        USING (period)
    ORDER BY period DESC, order_status
    """


ORDER_STATUS_COUNTS_SQL = f"""
SELECT order_status, count(*) AS order_count FROM {VALID_ORDERS_SQL}
GROUP BY ALL ORDER BY order_count DESC, order_status
"""
DAILY_STATUS_COUNTS_SQL = _period_counts_sql(
    "order_date", f"contains(order_date, '{DEFAULT_REPORT_MONTH}')"
)
MONTHLY_STATUS_COUNTS_SQL = _period_counts_sql("left(order_date, 7)")
YEARLY_STATUS_COUNTS_SQL = _period_counts_sql("left(order_date, 4)")


def order_status_counts(
    spark: SparkSession,
    data_dir: str,
    order_by: str = "count",
    limit: int | None = None,
) -> DataFrame:
    """Count orders per status, sorted by descending count unless ``order_by`` is ``"status"``."""
    orders = valid_orders(ShopTables(spark, data_dir).orders_text)
    return order_counts.order_status_counts(orders, order_by=order_by, limit=limit)


def daily_status_counts(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_REPORT_MONTH
) -> DataFrame:
    """Count orders per date and status within one month, with daily totals."""
    # Pre-filter to avoid needless parsing: a date can contain the month only if its raw line does.
    lines = ShopTables(spark, data_dir).orders_text.where(col("line").contains(month))
    return order_counts.daily_status_counts(valid_orders(lines), month)


def monthly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per month and status, with monthly totals."""
    return order_counts.monthly_status_counts(
        valid_orders(ShopTables(spark, data_dir).orders_text)
    )


def yearly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per year and status, with yearly totals."""
    return order_counts.yearly_status_counts(
        valid_orders(ShopTables(spark, data_dir).orders_text)
    )
