"""Order counts per status, overall and by day, month and year.

These functions expect ``order_date`` as a string, as in the comma-delimited export. Rows are not
deduplicated, and statuses are matched exactly. For pre-aggregated input, ``weight`` names the
column that holds each row's order count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tillbook.functions.dates import year_month_of, year_of

# Default month for the daily report.
DEFAULT_REPORT_MONTH = "2014-07"


def _order_count(weight: str | None) -> Column:
    return count("*") if weight is None else F.sum(weight)


def order_status_counts(
    orders: DataFrame,
    *,
    order_by: str = "count",
    limit: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Count orders per status, sorted by ``"count"`` (descending) or ``"status"``.

    Returns all statuses unless ``limit`` is set.
    """
    sort_keys = {
        "count": [desc("order_count"), "order_status"],
        "status": ["order_status"],
    }
    if order_by not in sort_keys:
        raise ValueError(
            f"order_by must be one of {sorted(sort_keys)}, not {order_by!r}"
        )
    counts = orders.groupBy("order_status").agg(
        _order_count(weight).alias("order_count")
    )
    sorted_counts = counts.orderBy(*sort_keys[order_by])
    return sorted_counts if limit is None else sorted_counts.limit(limit)


def with_period_totals(counts: DataFrame) -> DataFrame:
    """Add the sum of ``status_count`` per period as ``period_total``, latest period first.

    Totals come from a window over the aggregated counts, so the orders are scanned only once.
    """
    total = F.sum("status_count").over(Window.partitionBy("period"))
    report = counts.select(
        "period", total.alias("period_total"), "order_status", "status_count"
    )
    return report.orderBy(desc("period"), "order_status")


def period_status_counts(
    orders: DataFrame, period: Column, weight: str | None = None
) -> DataFrame:
    """Count orders per ``period`` and status, and add each period's total."""
    grouped = orders.groupBy(period.alias("period"), "order_status")
    return with_period_totals(grouped.agg(_order_count(weight).alias("status_count")))


def daily_status_counts(
    orders: DataFrame, month: str = DEFAULT_REPORT_MONTH, *, weight: str | None = None
) -> DataFrame:
    """Count orders per full date string and status, for date strings that contain ``month``."""
    date = col("order_date")
    return period_status_counts(orders.where(date.contains(month)), date, weight)


def monthly_status_counts(orders: DataFrame, *, weight: str | None = None) -> DataFrame:
    """Count orders per ``yyyy-MM`` date prefix and status, without validating the month."""
    return period_status_counts(orders, year_month_of(col("order_date")), weight)


def yearly_status_counts(orders: DataFrame, *, weight: str | None = None) -> DataFrame:
    """Count orders per ``yyyy`` date prefix and status, without validating the year."""
    return period_status_counts(orders, year_of(col("order_date")), weight)
