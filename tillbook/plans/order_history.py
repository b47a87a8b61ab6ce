"""Reports over the stored change feed."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import order_history
from tillbook.plans.common_sql import day_sql
from tillbook.runtime import scratch_dir
from tillbook.sinks.files import write_parquet
from tillbook.sources.tables import ShopTables

_CHANGE_WINDOW_SQL = (
    "WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, change_id)"
)

ORDER_STATUS_HISTORY_SQL = f"""
WITH states AS (
    SELECT DISTINCT *, CASE WHEN is_deleted THEN 'deleted'
                            ELSE coalesce('status ' || order_status, 'none') END AS state
    FROM order_changes),
starts AS (SELECT * FROM states {_CHANGE_WINDOW_SQL} QUALIFY state IS DISTINCT FROM lag(state) OVER w),
runs AS (SELECT *, lead(changed_at) OVER w AS valid_to FROM starts {_CHANGE_WINDOW_SQL})
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version_no, order_status,
       changed_at AS valid_from, valid_to
FROM runs WHERE NOT is_deleted {_CHANGE_WINDOW_SQL}
"""


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of order statuses, overwriting any existing table."""
    history = order_history.order_status_history(ShopTables(spark, data_dir).changes)
    output_dir = output_dir or scratch_dir(spark, "status-history")
    return write_parquet(history, f"{output_dir}/history", num_files=None)


STATUS_TRANSITIONS_SQL = f"""
WITH steps AS (
    SELECT order_status AS from_status, lead(order_status) OVER w AS to_status,
           lead(changed_at) OVER w - changed_at AS millis
    FROM (SELECT DISTINCT * FROM order_changes) {_CHANGE_WINDOW_SQL}
    QUALIFY NOT is_deleted AND NOT lead(is_deleted) OVER w)
SELECT from_status, to_status, count(*) AS step_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS step_share,
       avg(millis) AS mean_millis,
       list(millis ORDER BY millis)[(count(*) + 1) // 2] AS median_millis
FROM steps GROUP BY 1, 2
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of each order status transition."""
    return order_history.status_transitions(ShopTables(spark, data_dir).changes)


ORDER_FULFILMENT_TIMES_SQL = f"""
SELECT strftime({day_sql("order_date")}, '%Y-%m') AS order_month, order_status AS milestone,
       count(*) AS order_count, avg(millis) AS mean_millis,
       list(millis ORDER BY millis)[(count(*) + 1) // 2] AS median_millis,
       list(millis ORDER BY millis)[(9 * count(*) + 9) // 10] AS p90_millis
FROM (SELECT DISTINCT ON (order_id, order_status) *, changed_at - order_date AS millis
      FROM order_changes WHERE NOT is_deleted AND order_status IN ('PAID', 'SHIPPED', 'DELIVERED')
      ORDER BY changed_at, change_id)
WHERE order_date > 0 GROUP BY 1, 2
"""


def order_fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time to payment, shipment and delivery by order month."""
    return order_history.order_fulfilment_times(ShopTables(spark, data_dir).changes)


DAILY_STATUS_BACKLOG_SQL = f"""
WITH changes AS (SELECT DISTINCT *, CAST(epoch_ms(changed_at) AS DATE) AS day FROM order_changes),
spans AS (
    SELECT *, coalesce(lead(day) OVER w, max(day) OVER () + 1) AS next_day
    FROM changes {_CHANGE_WINDOW_SQL})
SELECT as_of_date, order_status, count(*) AS order_count
FROM (SELECT day + CAST(unnest(range(next_day - day)) AS INTEGER) AS as_of_date, order_status
      FROM spans WHERE NOT is_deleted)
GROUP BY 1, 2
"""


def daily_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in the change feed by status as of the end of each day."""
    return order_history.daily_status_backlog(ShopTables(spark, data_dir).changes)
