"""Predict whether an order is flagged for a fraud check, using a logistic regression scorecard.

Features come from an order's time, customer and items; its status is used only as the label. The
model is a small, interpretable table with one weight per feature and value.
"""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    least,
    lit,
    log2,
    pmod,
    when,
)

from tillbook.functions.dates import MILLIS_PER_DAY
from tillbook.operators.orders import dated_orders, deduplicate_items
from tillbook.runtime import materialize, create_small_dataframe
from tillbook.sinks.files import write_parquet

FLAGGED_STATUS = "FRAUD_CHECK"

FEATURES = ("customer", "time_of_day", "item_class", "quantity_class", "amount_class")
# The name of the scorecard row that holds the intercept.
INTERCEPT = "base"
SCORECARD_SCHEMA = "trait string, value long, weight double"

# A value gets a weight only if at least this share of training orders has it. This bounds the
# scorecard size and picks up shared accounts and the usual time of day without hardcoding them.
MIN_VALUE_SHARE = 0.002


def order_traits(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``day``, ``is_flagged`` and features per distinct order with a date and a status."""
    basket_features = (
        deduplicate_items(items, "order_id", "quantity", "subtotal")
        .groupBy("order_id")
        .agg(
            _log_bucket(count("*"), 16).alias("item_class"),
            _log_bucket(F.max("quantity"), 12).alias("quantity_class"),
            _log_bucket(F.sum("subtotal"), 3000).alias("amount_class"),
        )
    )
    labeled_orders = dated_orders(
        orders.where(col("order_status").isNotNull())
    ).withColumns(
        {
            "is_flagged": col("order_status") == FLAGGED_STATUS,
            "customer": col("order_customer_id"),
            "time_of_day": pmod("order_date", lit(MILLIS_PER_DAY)),
        }
    )
    return labeled_orders.join(basket_features, "order_id", "left").select(
        "order_id", "day", "is_flagged", *FEATURES
    )


def _log_bucket(value: Column, cap: int) -> Column:
    """Clip to ``cap`` and bucket on a log scale, two buckets per doubling. Null unless positive."""
    return when(value > 0, floor(2 * log2(least(value, lit(cap)))))


def train_scorecard(training_data: DataFrame) -> DataFrame:
    """Fit a ``weight`` for each frequent ``trait`` and ``value`` in :func:`order_traits` rows.

    Orders with the same encoded features and label are aggregated into one weighted example, so
    training iterates over a few thousand rows regardless of the number of orders.
    """
    total, flagged = training_data.agg(count("*"), count_if("is_flagged")).first()
    if flagged in (0, total):
        return create_small_dataframe(
            training_data.sparkSession, [(INTERCEPT, None, 0.0)], SCORECARD_SCHEMA
        )

    counts = (
        training_data.unpivot([], list(FEATURES), "trait", "value")
        .groupBy("trait", "value")
        .count()
    )
    frequent = (
        counts.where(col("count") >= total * MIN_VALUE_SHARE).dropna().drop("count")
    )
    vocabulary = sorted(frequent.collect())

    def mask_rare_values(feature: str) -> Column:
        values = [row.value for row in vocabulary if row.trait == feature]
        return when(col(feature).isin(values), col(feature)).alias(feature)

    # The constant keeps the vector non-empty when there are no frequent values.
    indicators = [
        *(col(feature).eqNullSafe(value) for feature, value in vocabulary),
        lit(False),
    ]
    examples = (
        training_data.groupBy(
            col("is_flagged").cast("double").alias("label"),
            *map(mask_rare_values, FEATURES)
        )
        .count()
        .withColumn(
            "features", array_to_vector(array(*indicators).cast("array<double>"))
        )
    )
    model = LogisticRegression(
        weightCol="count", regParam=0.002, maxIter=25, tol=1e-4
    ).fit(examples)
    weights = [
        (*row, float(weight))
        for row, weight in zip(vocabulary, model.coefficients.toArray())
    ]
    weights.append((INTERCEPT, None, model.intercept))
    # Round the weights so that scores do not depend on task completion order.
    scorecard = create_small_dataframe(
        training_data.sparkSession, weights, SCORECARD_SCHEMA
    )
    return scorecard.withColumn("weight", F.round("weight", 6))


def score_orders(scorecard: DataFrame, features: DataFrame) -> DataFrame:
    """Compute a ``fraud_score`` between 0 and 1 for each row of :func:`order_traits`."""
    rows = scorecard.collect()
    log_odds = lit(sum(row.weight for row in rows if row.trait == INTERCEPT))
    for feature in FEATURES:
        weights = {row.value: row.weight for row in rows if row.trait == feature}
        cases = (
            when(col(feature) == value, weight) for value, weight in weights.items()
        )
        log_odds += coalesce(*cases, lit(0.0))
    score = 1 / (1 + exp(-log_odds))
    return features.select("order_id", "is_flagged", score.alias("fraud_score"))


def score_with_saved_model(
    orders: DataFrame, items: DataFrame, model_dir: str
) -> DataFrame:
    """Score new orders with the scorecard saved by :func:`order_fraud_scores`."""
    scorecard = orders.sparkSession.read.schema(SCORECARD_SCHEMA).parquet(model_dir)
    return score_orders(scorecard, order_traits(orders, items))


def order_fraud_scores(
    orders: DataFrame, items: DataFrame, cutoff: datetime.date, model_dir: str
) -> DataFrame:
    """Train on orders before ``cutoff``, save the scorecard, and score the remaining orders."""
    features = materialize(order_traits(orders, items), "order-traits")
    is_training = col("day") < cutoff.isoformat()
    scorecard = write_parquet(train_scorecard(features.where(is_training)), model_dir)
    return score_orders(scorecard, features.where(~is_training))
