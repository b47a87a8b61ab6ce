"""Order state and status history derived from the change feed.

Duplicate rows are counted once. Each order's changes are sorted by ``changed_at`` and then by
``change_id``, regardless of arrival time.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
)

from tillbook.functions.dates import (
    has_valid_order_date,
    order_day,
    utc_day,
    year_month_of,
)
from tillbook.scaling.ordered import OrderedRows, next_row, previous_row, preceding_sum
from tillbook.scaling.quantiles import exact_quantiles

CHANGE_SORT_KEYS = ("changed_at", "change_id")

MILESTONES = ("PAID", "SHIPPED", "DELIVERED")


def order_versions(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the changes with the exported orders, whose null ``changed_at`` sorts as oldest."""
    return changes.unionByName(orders.withColumn("is_deleted", lit(False)), True)


def latest_version() -> Column:
    """Aggregate :func:`order_versions` rows to the ``latest``, a struct that sorts by recency."""
    state_columns = ["is_deleted", "order_date", "order_customer_id", "order_status"]
    return F.max(struct(*CHANGE_SORT_KEYS, *state_columns)).alias("latest")


def standing_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes and return the latest version of each order, excluding deleted orders."""
    latest = order_versions(orders, changes).groupBy("order_id").agg(latest_version())
    return (
        latest.select("order_id", "latest.*")
        .where("NOT is_deleted")
        .select(orders.columns)
    )


def ordered_changes(changes: DataFrame) -> OrderedRows:
    """Sort the changes within each order, splitting hot order ids across tasks."""
    projected = changes.select(
        "order_id", *CHANGE_SORT_KEYS, "order_status", "is_deleted"
    )
    return OrderedRows.per_key(projected, "order_id", CHANGE_SORT_KEYS)


def order_status_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per status interval, numbered from 1 per order.

    Changes with the same status extend an interval, and a delete closes it without opening a new
    one. ``valid_to`` is null for an interval that is still open.
    """
    is_deleted = col("is_deleted")
    is_unchanged = (is_deleted == col("before.is_deleted")) & (
        is_deleted | col("order_status").eqNullSafe(col("before.order_status"))
    )
    intervals = (
        ordered_changes(changes)
        .with_columns(before=previous_row("is_deleted", "order_status"))
        .where(col("before").isNull() | ~is_unchanged)
        .with_columns(
            after=next_row("changed_at"),
            earlier=preceding_sum((~is_deleted).cast("int")),
        )
        .to_frame()
    )
    return intervals.where(~is_deleted).select(
        "order_id",
        (col("earlier") + 1).cast("int").alias("version_no"),
        "order_status",
        col("changed_at").alias("valid_from"),
        col("after.changed_at").alias("valid_to"),
    )


def status_transitions(changes: DataFrame) -> DataFrame:
    """Return the frequency and the mean and median duration of each status transition.

    A transition is a pair of consecutive changes to an order, neither of which is a delete.
    """
    transitions = (
        ordered_changes(changes)
        .with_columns(after=next_row("changed_at", "order_status", "is_deleted"))
        .to_frame()
        .where(~col("is_deleted") & ~col("after.is_deleted"))
        .select(
            col("order_status").alias("from_status"),
            col("after.order_status").alias("to_status"),
            (col("after.changed_at") - col("changed_at")).alias("millis"),
        )
    )
    probabilities = {"median_millis": Fraction(1, 2)}
    count = col("value_count")
    return exact_quantiles(
        transitions, ["from_status", "to_status"], "millis", probabilities
    ).select(
        "from_status",
        "to_status",
        count.alias("step_count"),
        (count / F.sum(count).over(Window.partitionBy("from_status"))).alias(
            "step_share"
        ),
        col("value_mean").alias("mean_millis"),
        "median_millis",
    )


def order_fulfilment_times(
    changes: DataFrame, milestones: Sequence[str] = MILESTONES
) -> DataFrame:
    """Summarise the time orders took to first reach each milestone status, by order month.

    Durations start at the ``order_date`` on the first change with that status; the order is
    excluded if that date is null or a placeholder. Deletes do not count as reaching a milestone.
    The median and 90th percentile are exact.
    """
    durations = (
        changes.where(col("order_status").isin(*milestones) & ~col("is_deleted"))
        .groupBy("order_id", col("order_status").alias("milestone"))
        .agg(F.min(struct(*CHANGE_SORT_KEYS, "order_date")).alias("first"))
        .select("milestone", "first.*")
        .where(has_valid_order_date())
        .withColumn("order_month", year_month_of(order_day()))
        .withColumn("millis", col("changed_at") - col("order_date"))
    )
    probabilities = {"median_millis": Fraction(1, 2), "p90_millis": Fraction(9, 10)}
    stats = exact_quantiles(
        durations, ["order_month", "milestone"], "millis", probabilities
    )
    return stats.withColumnsRenamed(
        {"value_count": "order_count", "value_mean": "mean_millis"}
    )


def daily_status_backlog(changes: DataFrame) -> DataFrame:
    """Count the change feed's orders in each status at the end of each UTC day it covers.

    Uses a running sum of deltas, +1 on the day an order enters a status and -1 on the day it
    leaves, to avoid a cross join of orders and days. Every window partition has at most one row
    per calendar day.
    """
    end_of_day_states = changes.groupBy(
        "order_id", utc_day(col("changed_at")).alias("day")
    ).agg(
        F.max(struct(*CHANGE_SORT_KEYS, "is_deleted", "order_status")).alias("entered")
    )
    order_window = Window.partitionBy("order_id").orderBy("day")
    daily_deltas = (
        end_of_day_states.withColumn("left", lag("entered").over(order_window))
        .selectExpr("day", "stack(2, 1, entered, -1, left) AS (step, state)")
        .where(~col("state.is_deleted"))
        .groupBy("state.order_status", "day")
        .agg(F.sum("step").alias("net"))
    )
    status_window = Window.partitionBy("order_status").orderBy("day")
    running_counts = daily_deltas.withColumns(
        {
            "order_count": F.sum("net").over(status_window),
            "until": lead("day").over(status_window) - 1,
        }
    )
    last_day = changes.agg(utc_day(F.max("changed_at"))).scalar()
    return (
        running_counts.where(col("order_count") > 0)
        .withColumn("until", coalesce("until", last_day))
        .select(
            explode(sequence(unix_date("day"), unix_date("until"))).alias("as_of_date"),
            "order_status",
            "order_count",
        )
        .withColumn("as_of_date", date_from_unix_date("as_of_date"))
    )
