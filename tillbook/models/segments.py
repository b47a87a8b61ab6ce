"""Segment customers by recency, frequency and purchase volume using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
    unix_date,
)

from tillbook.operators.customers import customer_activity
from tillbook.runtime import materialize

FEATURES = ("idle_days", "order_count", "item_count")


def customer_segments(
    orders: DataFrame, items: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's three features, scaled feature ``point`` and 1-based ``segment``.

    ``idle_days`` runs from the customer's last order to the latest order in the data. Features are
    log-transformed and standardized so that a few very large accounts do not dominate the scale.
    """
    activity = materialize(
        customer_activity(orders, items).drop("cents"), "customer-activity"
    )
    last_order_day = unix_date("last_order_date")
    latest_day = activity.agg(F.max(last_order_day)).first()[0]
    idle_days = (lit(latest_day).cast("int") - last_order_day).alias("idle_days")
    customers = activity.select(
        "order_customer_id", idle_days, "order_count", "item_count"
    )

    log_features = [log1p(name) for name in FEATURES]
    feature_stats = customers.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    point = array(
        *(_z_score(col, *stats) for col, stats in zip(log_features, feature_stats))
    )
    if latest_day is None:
        return customers.withColumns({"point": point, "segment": lit(1)})

    feature_cols = {"point": point, "features": array_to_vector(point)}
    # Aggregate customers with identical features into one weighted point to train on fewer rows.
    points = customers.groupBy(*FEATURES).count().sortWithinPartitions(*FEATURES)
    # Use the row solver because the block solver fails if there are fewer points than segments.
    k_means = KMeans(
        k=num_segments, seed=seed, weightCol="count", solver="row", maxIter=60, tol=0.01
    )
    predictions = k_means.fit(points.withColumns(feature_cols)).transform(
        customers.withColumns(feature_cols)
    )
    return predictions.withColumn("segment", F.col("prediction") + 1).drop(
        "features", "prediction"
    )


def _z_score(value: Column, mean: float | None, stddev: float | None) -> Column:
    return (value - mean) / stddev if stddev else lit(0.0)


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's number of ``customers``, centroid (``centre``) and feature means."""
    centroid = array(*(avg(F.col("point")[index]) for index in range(len(FEATURES))))
    return segmented.groupBy("segment").agg(
        count("*").alias("customers"),
        centroid.alias("centre"),
        *(avg(name).alias(f"mean_{name}") for name in FEATURES),
    )
