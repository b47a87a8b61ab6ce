"""Predict customer churn, defined as no order in the next quarter, with logistic regression.

The model trains on earlier quarters whose outcome is known by the cutoff. Each example is a
customer snapshot at the start of a quarter, labeled by whether the customer churned in it.
"""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_diff,
    exp,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from tillbook.functions.dates import has_valid_order_date, order_day
from tillbook.runtime import materialize

QUARTER_DAYS = 91
TRAINING_QUARTERS = 3
# Scores are rounded so that they do not depend on task completion order.
SCORE_DIGITS = 4

# Features are based on distinct order days: recency, tenure, and total and recent frequency. The
# last two are the expected number of orders since the latest one at the customer's order rate, and
# the probability of no orders in a quarter at that rate.
FEATURES = (
    "ln(idle_days)",
    "ln(age)",
    "ln(visits)",
    "ln(1 + last_quarter)",
    "ln(1 + last_year)",
    "ln(1 + idle_days * visits / (age - idle_days + 91))",
    "exp(-91 * visits / (age + 91))",
)


def customer_churn_scores(orders: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Return ``idle_days``, ``has_lapsed`` and ``churn_score`` per customer.

    Only customers with an order before the cutoff are included. ``has_lapsed`` is the observed
    outcome. Orders on or after the cutoff never affect the scores.
    """
    snapshots = materialize(
        _build_customer_snapshots(orders, cutoff), "customer-standings"
    )
    score = F.round(
        _fit_churn_score(snapshots.where("quarters_back > 0")), SCORE_DIGITS
    )
    current = snapshots.where("quarters_back = 0")
    return current.select(
        "order_customer_id", "idle_days", "has_lapsed", score.alias("churn_score")
    )


def churn_quality(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC for the churn score and an idle-days baseline, plus the model's Brier score.

    Ties count as half. The window runs over distinct values, whose cardinality is bounded by score
    rounding and the date range.
    """
    values = scores.unpivot(
        "has_lapsed", ["churn_score", "idle_days"], "ranking", "value"
    )
    label_counts = values.groupBy("ranking", "value").agg(
        count_if("has_lapsed").cast("double").alias("lapsed"),
        count_if(~col("has_lapsed")).alias("stayed"),
    )
    cumulative_retained = F.sum("stayed").over(
        Window.partitionBy("ranking").orderBy("value")
    )
    concordant = label_counts.withColumn(
        "wins", col("lapsed") * (cumulative_retained - col("stayed") / 2)
    )
    mse_sql = "sum(lapsed * pow(1 - value, 2) + stayed * pow(value, 2)) / sum(lapsed + stayed)"
    return concordant.groupBy("ranking").agg(
        expr("try_divide(sum(wins), sum(lapsed) * sum(stayed)) AS pairs_in_order"),
        expr(f"if(ranking = 'churn_score', {mse_sql}, NULL) AS mean_squared_error"),
    )


def _build_customer_snapshots(orders: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Build customer snapshots as of the cutoff and the start of each training quarter."""
    days_ago = col("days_before") - col("quarters_back") * QUARTER_DAYS
    past_order_age = when(days_ago > 0, days_ago)
    days_before = date_diff(lit(cutoff.isoformat()).cast("date"), order_day())
    return (
        orders.where(has_valid_order_date() & col("order_customer_id").isNotNull())
        .select("order_customer_id", days_before.alias("days_before"))
        .distinct()
        .withColumn("quarters_back", explode(sequence(lit(0), lit(TRAINING_QUARTERS))))
        .groupBy("order_customer_id", "quarters_back")
        .agg(
            F.min(past_order_age).alias("idle_days"),
            F.max(past_order_age).alias("age"),
            count(past_order_age).alias("visits"),
            count_if(past_order_age <= QUARTER_DAYS).alias("last_quarter"),
            count_if(past_order_age <= 4 * QUARTER_DAYS).alias("last_year"),
            (count_if(days_ago.between(1 - QUARTER_DAYS, 0)) == 0).alias("has_lapsed"),
        )
        .where("visits > 0")
    )


def _fit_churn_score(training_data: DataFrame) -> Column:
    """Return the fitted churn probability, or a smoothed constant if there is only one class."""
    total, churned = training_data.agg(count("*"), count_if("has_lapsed")).first()
    if churned in (0, total):
        return lit((churned + 1) / (total + 2))
    features = array_to_vector(array(*map(expr, FEATURES))).alias("features")
    examples = training_data.select(
        col("has_lapsed").cast("double").alias("label"), features
    )
    model = LogisticRegression(regParam=1e-3, maxIter=20, tol=1e-5).fit(examples)
    terms = (
        expr(feature) * float(weight)
        for feature, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
