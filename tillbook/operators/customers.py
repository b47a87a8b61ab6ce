"""Customer reports, based on deduplicated orders with a non-null customer and date."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    lag,
    lit,
    month,
    trunc,
    unix_date,
    year,
)

from tillbook.functions.dates import has_valid_order_date, order_day, year_month_of
from tillbook.functions.money import (
    from_cents,
    sum_cents,
    sum_or_zero,
    fail_on_overflow,
)
from tillbook.operators.orders import deduplicate_items, deduplicate_orders
from tillbook.runtime import materialize
from tillbook.scaling.quantiles import exact_quantiles

SCORE_LEVELS = 5


def _drop_null_customer_or_date(orders: DataFrame) -> DataFrame:
    return orders.where(
        col("order_customer_id").isNotNull() & col("order_date").isNotNull()
    )


def customer_activity(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each customer's last order date, order count, item count and spend in ``cents``."""
    per_order = (
        deduplicate_items(items, "order_id", "cents")
        .groupBy("order_id")
        .agg(count("*").alias("item_count"), sum_cents("cents"))
    )
    return (
        deduplicate_orders(_drop_null_customer_or_date(orders))
        .join(per_order, "order_id", "left")
        .groupBy("order_customer_id")
        .agg(
            F.max("day").alias("last_order_date"),
            count("*").alias("order_count"),
            sum_or_zero("item_count").alias("item_count"),
            sum_or_zero(fail_on_overflow("cents")).alias("cents"),
        )
    )


def customer_value_scores(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score is 1 + floor(5 * share of customers with a smaller value). This equals 1 plus the
    number of exact quintile cutoffs below the customer's value, so twelve cutoffs replace three
    global rankings.
    """
    activity = materialize(customer_activity(orders, items), "customer-activity")
    measures = {
        "recency_score": unix_date("last_order_date").cast("long"),
        "frequency_score": col("order_count"),
        "amount_score": col("cents"),
    }
    probabilities = {
        f"cut_{level}": Fraction(level, SCORE_LEVELS)
        for level in range(1, SCORE_LEVELS)
    }
    unpivoted = activity.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    quintiles = exact_quantiles(unpivoted, ["measure"], "value", probabilities)
    cutoffs = {
        row.measure: [row[name] for name in probabilities]
        for row in quintiles.collect()
    }

    def compute_score(name: str) -> Column:
        above_cutoffs = (
            (measures[name] > cutoff).cast("int") for cutoff in cutoffs.get(name, [])
        )
        return sum(above_cutoffs, lit(1)).alias(name)

    return activity.select(
        "order_customer_id",
        "last_order_date",
        "order_count",
        from_cents(col("cents")).alias("total_amount"),
        *map(compute_score, measures),
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Return monthly retention for customer cohorts defined by the month of their first order.

    Orders are first deduplicated by customer and month, so even a hot key such as the guest
    account has at most one row per month in its window partition.
    """
    active_counts = (
        _drop_null_customer_or_date(orders)
        .select("order_customer_id", trunc(order_day(), "month").alias("month"))
        .distinct()
        .withColumn(
            "cohort", F.min("month").over(Window.partitionBy("order_customer_id"))
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"))
    )
    years_since = year("month") - year("cohort")
    # Every customer is active in their cohort's first month, so the max count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return active_counts.select(
        year_month_of(col("cohort")).alias("cohort_month"),
        (years_since * 12 + month("month") - month("cohort")).alias("months_since"),
        "active_customers",
        cohort_size.alias("cohort_size"),
    ).withColumn("retention", col("active_customers") / col("cohort_size"))


def customer_reorder_gaps(orders: DataFrame) -> DataFrame:
    """Return monthly reorder counts with the mean and exact quantiles of days between orders.

    A reorder (counted in ``comebacks``) is any day on which a customer orders after their first
    order day, so each customer's window partition has at most one row per calendar day.
    Placeholder dates are treated as missing.
    """
    previous_order_day = lag("day").over(
        Window.partitionBy("order_customer_id").orderBy("day")
    )
    gaps = (
        _drop_null_customer_or_date(orders)
        .where(has_valid_order_date())
        .select("order_customer_id", order_day().alias("day"))
        .distinct()
        .withColumn("days", date_diff("day", previous_order_day))
        .withColumn("order_month", year_month_of(col("day")))
    )
    probabilities = {"median_days": Fraction(1, 2), "p90_days": Fraction(9, 10)}
    monthly = exact_quantiles(gaps, ["order_month"], "days", probabilities)
    return monthly.withColumnsRenamed(
        {"value_count": "comebacks", "value_mean": "mean_days"}
    )
