"""Models trained on the stored tables. Artifacts go to ``output_dir`` or a scratch directory."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.models import (
    categories,
    churn,
    forecast,
    fraud,
    recommendations,
    segments,
)
from tillbook.runtime import scratch_dir
from tillbook.sinks.files import write_parquet
from tillbook.sources.tables import ShopTables

log = logging.getLogger(__name__)

# Default cutoffs: each model trains on data before its date and predicts from that date onward.
FORECAST_START_DATE = datetime.date(2015, 6, 1)
FRAUD_CUTOFF_DATE = datetime.date(2015, 1, 1)
RECOMMENDATION_CUTOFF_DATE = datetime.date(2015, 4, 1)
CHURN_CUTOFF_DATE = datetime.date(2015, 4, 1)


def _write_summary(summary: DataFrame, path: str) -> None:
    """Write a small summary to Parquet and log its rows."""
    log.info(
        "%s: %s", path, [row.asDict() for row in write_parquet(summary, path).collect()]
    )


def category_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_date: datetime.date = FORECAST_START_DATE,
) -> DataFrame:
    """Return four weeks of forecast and actual daily revenue per category; write error metrics."""
    shop = ShopTables(spark, data_dir)
    output_dir = output_dir or scratch_dir(spark, "forecast")
    daily_forecast = forecast.forecast_category_revenue(
        shop.orders, shop.items, shop.products, start_date
    )
    saved_forecast = write_parquet(
        daily_forecast, f"{output_dir}/forecast", num_files=None
    )
    _write_summary(forecast.forecast_errors(saved_forecast), f"{output_dir}/errors")
    return saved_forecast.drop("last_week_amount")


def order_fraud_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_date: datetime.date = FRAUD_CUTOFF_DATE,
) -> DataFrame:
    """Predict fraud review probability for orders from ``cutoff_date`` on, and save the model."""
    shop = ShopTables(spark, data_dir)
    model_dir = f"{output_dir or scratch_dir(spark, 'fraud')}/model"
    return fraud.order_fraud_scores(shop.orders, shop.items, cutoff_date, model_dir)


def product_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name and description."""
    return categories.product_category_suggestions(ShopTables(spark, data_dir).products)


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, orders and items; write segment profiles."""
    shop = ShopTables(spark, data_dir)
    output_dir = output_dir or scratch_dir(spark, "segments")
    segmented = segments.customer_segments(shop.orders, shop.items)
    _write_summary(segments.segment_profiles(segmented), f"{output_dir}/profiles")
    return segmented.drop("point")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_date: datetime.date = RECOMMENDATION_CUTOFF_DATE,
) -> DataFrame:
    """Recommend ten new products per customer and report hits against a best-seller baseline."""
    shop = ShopTables(spark, data_dir)
    output_dir = output_dir or scratch_dir(spark, "recommendations")
    train, holdout = recommendations.purchases(shop.orders, shop.items, cutoff_date)
    recs = write_parquet(
        recommendations.recommend(train), f"{output_dir}/picks", num_files=None
    )
    _write_summary(
        recommendations.recommendation_hits(recs, holdout), f"{output_dir}/hits"
    )
    return recs.where(col("method") == "bought_together").drop("method")


def customer_churn_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_date: datetime.date = CHURN_CUTOFF_DATE,
) -> DataFrame:
    """Predict each customer's probability of not ordering for a quarter; write quality metrics."""
    scores = churn.customer_churn_scores(
        ShopTables(spark, data_dir).orders, cutoff_date
    )
    _write_summary(
        churn.churn_quality(scores),
        f"{output_dir or scratch_dir(spark, 'churn')}/quality",
    )
    return scores
