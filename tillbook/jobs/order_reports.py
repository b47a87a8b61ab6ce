"""Build the four order count reports from the comma-delimited orders export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillbook.functions.dates import year_month_of
from tillbook.operators import order_counts
from tillbook.runtime import materialize
from tillbook.sources import text


def run_order_reports(
    spark: SparkSession,
    input_dir: str,
    month: str = order_counts.DEFAULT_REPORT_MONTH,
    *,
    quarantine_dir: str | None = None,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Return the sorted ``status``, ``day`` (for one month), ``month`` and ``year`` reports.

    The input is scanned once into a small aggregate that feeds all reports and the quarantine.
    If ``strict`` is set, an invalid line fails the job instead of being quarantined.
    """
    parsed = text.parse_lines(
        text.read_lines(spark, input_dir), text.ORDER_LAYOUT, strict=strict
    )
    order_date = col("order_date")
    grouping_date = when(order_date.contains(month), order_date).otherwise(
        year_month_of(order_date)
    )
    line_counts = text.count_lines(
        parsed, order_date=grouping_date, order_status=col("order_status")
    )
    line_counts = materialize(line_counts, "order-tally")
    text.quarantine_or_fail(line_counts, quarantine_dir, strict=strict)

    orders = text.accepted(line_counts)
    daily_counts = order_counts.daily_status_counts(orders, month, weight="copies")
    return {
        "status": order_counts.order_status_counts(orders, weight="copies"),
        "day": daily_counts.drop("period_total"),
        "month": order_counts.monthly_status_counts(orders, weight="copies"),
        "year": order_counts.yearly_status_counts(orders, weight="copies"),
    }


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the four reports, labeled by ``report``. The status report uses the period ``all``."""
    combined = reports["status"].select(
        lit("status").alias("report"),
        lit("all").alias("period"),
        "order_status",
        col("order_count").alias("status_count"),
    )
    for name in ("day", "month", "year"):
        labeled = reports[name].withColumn("report", lit(name))
        combined = combined.unionByName(labeled, allowMissingColumns=True)
    return combined
