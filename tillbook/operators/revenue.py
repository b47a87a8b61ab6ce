"""Revenue by date and order status, and the reports derived from it.

These reports include duplicates in the exports: every order row joins to each of its item rows, so
duplicates fan out. Subtotals are summed in double precision without rounding.
:func:`revenue_repeat_audit` measures the effect of the duplicates. Statuses are compared
exactly, and a null date or status forms its own group.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    trunc,
    unix_date,
)

from tillbook.functions.dates import calendar_periods, explode_periods, order_day
from tillbook.operators.orders import (
    ORDER_LINES_TABLE,
    item_facts,
    deduplicate_items,
    deduplicate_orders,
)

# Fifty-two weeks, so that a day is compared with the same weekday.
PRIOR_YEAR_DAYS = 364

AGGREGATED_LINES_TABLE = "condensed_order_lines"

DAILY_REVENUE_STATEMENT = """
SELECT to_date(convert_timezone(
           'UTC', :zone, timestampadd(SECOND, order_date DIV 1000, TIMESTAMP_NTZ '1970-01-01')
       )) AS order_formatted_date,
       order_status,
       try_cast(sum(order_item_subtotal) AS DECIMAL({precision:d}, 2)) AS total_amount,
       count(DISTINCT order_id) AS total_orders
FROM IDENTIFIER(:order_lines)
GROUP BY ALL
ORDER BY order_formatted_date DESC, order_status
"""


def report_sort_order(date_column: str = "order_date") -> list[Column]:
    """Return sort keys: date descending, then status. The pair is unique, so there are no ties."""
    return [desc_nulls_last(date_column), asc_nulls_first("order_status")]


def condensed_order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate order lines to one row per order, summing their subtotals.

    Both sides are reduced to one row per order before the join. This avoids skew from very large
    or heavily duplicated orders, and makes a downstream row count a distinct order count.
    """
    amounts = (
        item_facts(items).groupBy("order_id").agg(F.sum("subtotal").alias("amount"))
    )
    joined = deduplicate_orders(orders).join(amounts, "order_id")
    subtotal = (col("amount") * col("copies")).alias("order_item_subtotal")
    return joined.select("order_id", "order_date", "order_status", subtotal)


def _aggregate_revenue(order_totals: DataFrame, date: Column) -> DataFrame:
    return order_totals.groupBy(date.alias("order_date"), "order_status").agg(
        F.sum("order_item_subtotal").alias("total_amount"),
        count("*").alias("total_orders"),
    )


def _roll_up_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up to a coarser grain. Counts are additive because an order has one date and status."""
    sum_exprs = (F.sum(name).alias(name) for name in ("total_amount", "total_orders"))
    return totals.groupBy(*keys, "order_status").agg(*sum_exprs)


def revenue_by_day(order_totals: DataFrame, zone: str = "UTC") -> DataFrame:
    """Aggregate per-order totals to ``total_amount`` and ``total_orders`` per day and status."""
    return _aggregate_revenue(order_totals, order_day(zone))


def revenue_by_timestamp(order_totals: DataFrame) -> DataFrame:
    """Aggregate per-order totals by millisecond timestamp and status."""
    return _aggregate_revenue(order_totals, col("order_date"))


def roll_up_to_days(timestamp_totals: DataFrame, zone: str = "UTC") -> DataFrame:
    """Roll up per-millisecond totals by day and status."""
    return _roll_up_totals(timestamp_totals, order_day(zone).alias("order_date"))


def to_decimal_report(daily_totals: DataFrame, precision: int = 10) -> DataFrame:
    """Convert daily totals to the output schema of the SQL query."""
    return daily_totals.select(
        col("order_date").alias("order_formatted_date"),
        "order_status",
        col("total_amount")
        .try_cast(f"decimal({precision:d}, 2)")
        .alias("total_amount"),
        "total_orders",
    )


def to_raw_key_report(timestamp_totals: DataFrame) -> DataFrame:
    """Cast per-millisecond totals to a string timestamp and 32-bit numeric columns."""
    return timestamp_totals.select(
        col("order_date").cast("string"),
        "order_status",
        col("total_amount").cast("float").alias("order_total"),
        col("total_orders").cast("int").alias("order_id_total"),
    )


def query_daily_revenue(
    spark: SparkSession,
    table: str = ORDER_LINES_TABLE,
    precision: int = 10,
    zone: str = "UTC",
) -> DataFrame:
    """Run the daily revenue query on a named table of raw or pre-aggregated order lines.

    Each amount is rounded to cents once, after aggregation, and is null if it needs more than
    ``precision`` digits.
    """
    statement = DAILY_REVENUE_STATEMENT.format(precision=precision)
    return spark.sql(statement, args={"order_lines": table, "zone": zone})


def daily_revenue(orders: DataFrame, items: DataFrame, zone: str = "UTC") -> DataFrame:
    """Compute revenue and distinct order counts per status and date in time zone ``zone``."""
    return revenue_by_day(condensed_order_lines(orders, items), zone).orderBy(
        *report_sort_order()
    )


def daily_revenue_sql(
    orders: DataFrame, items: DataFrame, precision: int = 10, zone: str = "UTC"
) -> DataFrame:
    """Compute daily revenue with Spark SQL, returning amounts as decimals with scale 2."""
    condensed_order_lines(orders, items).createOrReplaceTempView(AGGREGATED_LINES_TABLE)
    return query_daily_revenue(
        orders.sparkSession, AGGREGATED_LINES_TABLE, precision, zone
    )


def raw_key_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute revenue and distinct order counts per millisecond timestamp and status.

    The timestamp is a string and sorts lexicographically. The sum is cast to a 32-bit float only
    after aggregation, because summing in single precision would make it depend on row order.
    """
    timestamp_totals = revenue_by_timestamp(condensed_order_lines(orders, items))
    return to_raw_key_report(timestamp_totals).orderBy(*report_sort_order())


def revenue_rollup(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Roll up revenue and orders per status by day, month, year and overall, with period totals.

    An order has one date and one status, so coarser grains are plain sums of the daily rows.
    Orders with a null date are assigned to the period ``unknown``.
    """
    periods = {
        grain: coalesce(period, lit("unknown"))
        for grain, period in calendar_periods(col("order_date")).items()
    }
    daily_totals = revenue_by_day(condensed_order_lines(orders, items))
    exploded = daily_totals.select("*", explode_periods({**periods, "all": lit("all")}))
    period_window = Window.partitionBy("grain", "period")
    return _roll_up_totals(exploded, "grain", "period").withColumns(
        {
            "period_amount": F.sum("total_amount").over(period_window),
            "period_orders": F.sum("total_orders").over(period_window),
        }
    )


def revenue_trend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute daily revenue per status with rolling 7-day, month-to-date and prior-year amounts.

    The windows run over daily totals, so each partition has at most one row per calendar day.
    """
    orders_with_date = orders.where(col("order_date").isNotNull())
    daily_totals = revenue_by_day(
        condensed_order_lines(orders_with_date, items)
    ).select(
        "order_date",
        "order_status",
        coalesce("total_amount", lit(0.0)).alias("total_amount"),
        unix_date("order_date").alias("day_number"),
    )
    status_window = Window.partitionBy("order_status").orderBy("day_number")
    month_window = Window.partitionBy("order_status", trunc("order_date", "month"))
    windows = {
        "week_amount": status_window.rangeBetween(-6, Window.currentRow),
        "month_to_date_amount": month_window.orderBy("day_number"),
        "prior_year_amount": status_window.rangeBetween(
            -PRIOR_YEAR_DAYS, -PRIOR_YEAR_DAYS
        ),
    }
    amounts = {
        name: coalesce(F.sum("total_amount").over(window), lit(0.0))
        for name, window in windows.items()
    }
    return daily_totals.withColumns(amounts).drop("day_number")


def revenue_repeat_audit(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compare reported and deduplicated totals for each day and status with duplicate rows."""
    order_totals = (
        deduplicate_items(items, "order_id", "subtotal")
        .groupBy("order_id")
        .agg(
            F.sum("item_copies").alias("item_rows"),
            count("*").alias("true_lines"),
            F.sum(col("subtotal") * col("item_copies")).alias("rows_amount"),
            F.sum("subtotal").alias("true_amount"),
        )
    )
    return (
        deduplicate_orders(orders)
        .join(order_totals, "order_id")
        .groupBy(col("day").alias("order_date"), "order_status")
        .agg(
            F.sum(col("item_rows") * col("copies")).alias("reported_lines"),
            F.sum("true_lines").alias("true_lines"),
            F.sum(col("rows_amount") * col("copies")).alias("reported_amount"),
            F.sum("true_amount").alias("true_amount"),
        )
        .where(col("reported_lines") != col("true_lines"))
    )
