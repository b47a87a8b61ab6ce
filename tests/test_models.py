"""Test the models for holdout accuracy, data leakage and agreement with brute-force results."""

import datetime
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.builders import frame, item, millis, order, make_product, settings
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    run_duckdb_query,
    collect_rows,
)
from tillbook import schemas
from tillbook.models import (
    categories,
    churn,
    forecast,
    fraud,
    recommendations,
    segments,
)
from tillbook.operators.price_tiers import category_price_tiers
from tillbook.plans import predictions, prices
from tillbook.plans.common_sql import (
    AMOUNT_SQL,
    UNIQUE_ITEMS_SQL,
    UNIQUE_LINES_SQL,
    UNIQUE_ORDERS_SQL,
    money_sql,
)
from tillbook.sources.tables import ShopTables


def compute_reference_tiers(amounts: list[Decimal]) -> list[tuple]:
    values = [Fraction(amount) for amount in amounts]
    centroids, previous_labels = [
        min(values),
        sum(values) / len(values),
        max(values),
    ], None
    while True:
        labels = [
            min(range(3), key=lambda tier: abs(value - centroids[tier]))
            for value in values
        ]
        clusters = [
            [x for x, label in zip(amounts, labels) if label == tier]
            for tier in range(3)
        ]
        centroids = [
            Fraction(sum(xs)) / len(xs) if xs else old
            for xs, old in zip(clusters, centroids)
        ]
        if labels == previous_labels:
            non_empty = ((tier, xs) for tier, xs in enumerate(clusters) if xs)
            return [
                (t + 1, len(xs), min(xs), max(xs), float(centroids[t]))
                for t, xs in non_empty
            ]
        previous_labels = labels


@pytest.mark.usefixtures("either_route")
def test_price_tiers_match_reference_k_means(spark, data_dir):
    prices_sql = f"""
        SELECT product_cat_id, list({money_sql("product_price")})
        FROM products WHERE isfinite(product_price) GROUP BY 1"""
    expected = [
        (category, *tier)
        for category, amounts in run_duckdb_query(data_dir, prices_sql)
        for tier in compute_reference_tiers(amounts)
    ]
    assert_same_rows(prices.category_price_tiers(spark, data_dir), expected)


def test_price_midway_between_centroids_is_assigned_to_lower_tier(spark):
    products = [
        make_product(n, 1, float(price)) for n, price in enumerate([0, 1, 3, 4])
    ]
    catalog = frame(
        spark,
        schemas.PRODUCTS_SCHEMA,
        [*products, make_product(8, 2), make_product(9, 2)],
    )
    tiers = category_price_tiers(catalog).select(
        "product_cat_id", "tier", "tot_products"
    )
    assert_same_rows(tiers, [(1, 1, 2), (1, 2, 1), (1, 3, 1), (2, 1, 2)])


@pytest.mark.parametrize("shop", ["large_sample_dir", "messy_dir"])
def test_forecast_covers_every_category_and_reports_its_error(
    spark, request, shop, tmp_path
):
    data_dir = request.getfixturevalue(shop)
    start = predictions.FORECAST_START_DATE
    sales_sql = (
        f"{UNIQUE_LINES_SQL} JOIN products ON product_id = order_item_product_id"
    )
    daily_sql = f"SELECT product_cat_id, day, {AMOUNT_SQL} FROM {sales_sql} WHERE day NOTNULL GROUP BY ALL"
    amounts = {
        (category, (day - start).days): x
        for category, day, x in run_duckdb_query(data_dir, daily_sql)
    }
    keys = [(c, day) for c in {c for c, day in amounts if day < 0} for day in range(28)]

    result = collect_rows(
        predictions.category_revenue_forecast(spark, data_dir, str(tmp_path))
    )
    actual = [
        (category, (day - start).days, amount) for category, day, amount, _ in result
    ]
    assert_same_rows(actual, [(*key, amounts.get(key, 0)) for key in keys])
    forecast_sse = sum(
        (float(amount) - predicted) ** 2 for *_, amount, predicted in result
    )
    baseline_sse = sum(
        (amounts.get((c, d), 0) - amounts.get((c, d % 7 - 7), 0)) ** 2 for c, d in keys
    )
    reported = dict(
        row[:2] for row in collect_rows(spark.read.parquet(str(tmp_path / "errors")))
    )
    assert reported == pytest.approx(
        {"forecast": forecast_sse, "last_week": float(baseline_sse)}
    )
    assert shop == "messy_dir" or forecast_sse < baseline_sse


def test_forecast_captures_weekly_seasonality_and_ignores_outlier_and_future_data(
    spark,
):
    start = datetime.date(2015, 6, 1)
    days = [start + datetime.timedelta(offset) for offset in range(-70, 7)]
    orders = [order(n, day.isoformat()) for n, day in enumerate(days)]
    amounts = [
        9999.0 if day >= start else 80.0 if day.weekday() == 5 else 10.0 for day in days
    ]
    amounts[2] = 500.0
    result = forecast.forecast_category_revenue(
        frame(spark, schemas.ORDERS_SCHEMA, orders),
        frame(
            spark,
            schemas.ITEMS_SCHEMA,
            [item(n, n, amount) for n, amount in enumerate(amounts)],
        ),
        frame(spark, schemas.PRODUCTS_SCHEMA, [make_product(1)]),
        start,
        days=7,
    )
    predicted = [
        row.forecast_amount for row in result.orderBy("forecast_date").collect()
    ]
    assert predicted == pytest.approx([10, 10, 10, 10, 10, 80, 10], rel=0.01)


def test_fraud_scores_meet_minimum_auc(spark, large_sample_dir):
    scores = (
        predictions.order_fraud_scores(spark, large_sample_dir).toArrow().to_pandas()
    )
    n_pos = scores.is_flagged.sum()
    n_neg = (~scores.is_flagged).sum()
    u_statistic = (
        scores.fraud_score.rank()[scores.is_flagged].sum() - n_pos * (n_pos + 1) / 2
    )
    assert u_statistic / (n_pos * n_neg) >= 0.72


def test_fraud_scores_have_no_label_leakage_and_match_saved_model(
    spark, messy, tmp_path
):
    cutoff = predictions.FRAUD_CUTOFF_DATE
    model_path = str(tmp_path / "model")
    is_scored = (col("order_date") >= millis(str(cutoff))) & col(
        "order_status"
    ).isNotNull()
    relabelled_status = when(is_scored, fraud.FLAGGED_STATUS).otherwise(
        col("order_status")
    )

    def score_orders(orders) -> list[tuple]:
        scored_df = fraud.order_fraud_scores(orders, messy.items, cutoff, model_path)
        return collect_rows(scored_df.drop("is_flagged"))

    baseline = score_orders(messy.orders)
    assert len(baseline) == messy.orders.where(is_scored).distinct().count()
    assert all(0 <= score <= 1 for _, score in baseline)
    assert_same_rows(
        score_orders(messy.orders.withColumn("order_status", relabelled_status)),
        baseline,
    )
    rescored_df = fraud.score_with_saved_model(
        messy.orders.where(is_scored), messy.items, model_path
    )
    assert_same_rows(rescored_df.drop("is_flagged"), baseline)


def test_category_suggestions_meet_minimum_accuracy(spark, large_sample_dir):
    rows = predictions.product_category_suggestions(spark, large_sample_dir).collect()
    assert np.mean([row.suggested_cat_id == row.product_cat_id for row in rows]) >= 0.6
    assert all(
        0 <= row.confidence <= 1 and row.suggested_cat_id is not None for row in rows
    )


@pytest.mark.usefixtures("either_route")
def test_category_suggestions_have_no_label_leakage(spark):
    training_rows = [make_product(n, 1, name=f"desk lamp {n}") for n in range(10)]
    training_rows += [
        make_product(n, 2, name=f"Garden Chair {n}") for n in range(10, 22)
    ]

    def suggest(
        category: int, name: str, catalog: list[tuple] = training_rows
    ) -> tuple:
        df = frame(
            spark,
            schemas.PRODUCTS_SCHEMA,
            [*catalog, make_product(99, category, name=name)],
        )
        return (
            categories.product_category_suggestions(df)
            .where("product_id = 99")
            .first()[2:]
        )

    assert suggest(1, "lamp") == suggest(2, "LAMP") and suggest(3, "Lamp")[0] == 1
    assert suggest(1, "") == (2, 0.0)
    assert suggest(1, "lamp", catalog=[]) == (None, 0.0)


@pytest.mark.parametrize("shop", ["large_sample_dir", "messy_dir"])
def test_segments_have_correct_features_and_compact_clusters(
    spark, request, shop, tmp_path
):
    data_dir = request.getfixturevalue(shop)
    features_sql = f"""
        SELECT order_customer_id, max(max(day)) OVER () - max(day), count(DISTINCT order_id),
               count(order_item_id)
        FROM {UNIQUE_ORDERS_SQL} LEFT JOIN {UNIQUE_ITEMS_SQL} ON order_id = order_item_order_id
        WHERE order_customer_id IS NOT NULL AND day IS NOT NULL GROUP BY 1"""
    rows = collect_rows(predictions.customer_segments(spark, data_dir, str(tmp_path)))
    assert_same_rows(
        [row[:4] for row in rows], run_duckdb_query(data_dir, features_sql)
    )

    log_features = np.log1p([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, 6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) + 1 == labels) >= 0.95
    assert ((points - centroids[labels - 1]) ** 2).sum() <= 0.4 * (points**2).sum()
    profiles = (
        spark.read.parquet(str(tmp_path / "profiles")).orderBy("segment").collect()
    )
    assert [row.customers for row in profiles] == np.bincount(labels)[1:].tolist()
    assert np.allclose([row.centre for row in profiles], centroids)


@pytest.mark.parametrize("kinds", [1, 3])
def test_one_segment_per_distinct_feature_vector_when_fewer_than_k(spark, kinds):
    orders = [order(n, f"2014-07-0{1 + n % kinds}", customer=n) for n in range(12)]
    tables = frame(spark, schemas.ORDERS_SCHEMA, orders), frame(
        spark, schemas.ITEMS_SCHEMA, []
    )
    sizes = segments.customer_segments(*tables).groupBy("segment").count().collect()
    assert [size for _, size in sizes] == [12 // kinds] * kinds


def purchases(data_dir: str) -> tuple[dict, dict]:
    """Return the products each customer bought before, and on or after, the recommendation cutoff."""
    query = f"""
        SELECT order_date >= {millis(str(predictions.RECOMMENDATION_CUTOFF_DATE))} AS is_later,
               order_customer_id AS customer, order_item_product_id AS product
        FROM {UNIQUE_LINES_SQL} WHERE is_later NOTNULL AND customer NOTNULL AND product NOTNULL"""
    splits = defaultdict(set), defaultdict(set)
    for is_holdout, customer, product in run_duckdb_query(data_dir, query):
        splits[is_holdout][customer].add(product)
    return splits


def validate_recommendations(result, history: dict) -> dict[int, list[int]]:
    """Assert recommendations are complete, unseen, distinct and ranked; return them by customer."""
    sold = set().union(*history.values())
    recs_by_customer = defaultdict(list)
    for customer, *rec in sorted(collect_rows(result)):
        recs_by_customer[customer].append(rec)
    assert recs_by_customer.keys() == {
        customer for customer, purchased in history.items() if purchased != sold
    }
    for customer, recs in recs_by_customer.items():
        ranks, products, scores = map(list, zip(*recs))
        assert ranks == list(range(1, 1 + min(10, len(sold) - len(history[customer]))))
        assert len((set(products) & sold) - history[customer]) == len(products)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    return {
        customer: [rec[1] for rec in recs]
        for customer, recs in recs_by_customer.items()
    }


def test_recommendations_outperform_popularity_baseline(
    spark, large_sample_dir, tmp_path
):
    history, holdout = purchases(large_sample_dir)
    result = predictions.product_recommendations(spark, large_sample_dir, str(tmp_path))
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = Counter()
    for customer, recs in validate_recommendations(result, history).items():
        baseline = islice(
            (product for product in ranking if product not in history[customer]), 10
        )
        hits["bought_together"] += len(holdout[customer].intersection(recs))
        hits["most_bought"] += len(holdout[customer].intersection(baseline))
    assert hits["bought_together"] > hits["most_bought"]
    reported_df = spark.read.parquet(str(tmp_path / "hits")).select("method", "hits")
    assert dict(collect_rows(reported_df)) == hits


@pytest.mark.usefixtures("either_route")
def test_recommendations_are_complete_for_every_customer(spark, data_dir):
    validate_recommendations(
        predictions.product_recommendations(spark, data_dir), purchases(data_dir)[0]
    )


@pytest.mark.parametrize("group_rows", ["20", "100000"])
def test_aggregation_partition_count_scales_with_candidate_count(spark, group_rows):
    # Customer 0 buys ten sets of four products three times, and 200 others buy one product each.
    rows = [(n, 0, n % 10 * 4 + offset) for n in range(30) for offset in range(4)]
    rows += [(100 + n, 1 + n, n % 40) for n in range(200)]
    history = frame(
        spark, "order_id long, order_customer_id long, product_id long", rows
    )
    conf = {
        "spark.tillbook.maxTaskRows": "99",
        "spark.tillbook.maxGroupRows": group_rows,
    }
    with settings(spark, conf):
        result = recommendations.recommend(history)
    repartition_pattern = (
        r"hashpartitioning\(order_customer_id.*, (\d+)\), REPARTITION_BY_NUM"
    )
    assert re.findall(repartition_pattern, get_physical_plan(result)) == [
        str((240 * 4 + 201 * 10) // 99)
    ]
    assert not re.search(
        r"hashpartitioning\(order_customer_id#\w+, product_id",
        get_physical_plan(result),
    )

    expected = []
    for n in range(200):
        candidates = sorted(
            set(range(40)) - {n % 40}, key=lambda p: (p // 4 != n % 40 // 4, p)
        )
        expected += [
            (1 + n, rank, product) for rank, product in enumerate(candidates[:10], 1)
        ]
    assert_same_rows(
        result.where("method = 'bought_together'").drop("method", "score"), expected
    )


def test_churn_scores_outperform_recency_and_constant_baselines(
    spark, large_sample_dir, tmp_path
):
    scores = predictions.customer_churn_scores(
        spark, large_sample_dir, str(tmp_path)
    ).toPandas()
    churned = scores[scores.has_lapsed]
    retained = scores[~scores.has_lapsed]
    auc = {
        name: (
            1
            + np.sign(
                np.subtract.outer(churned[name].values, retained[name].values)
            ).mean()
        )
        / 2
        for name in ("churn_score", "idle_days")
    }
    brier_score = ((scores.churn_score - scores.has_lapsed) ** 2).mean()
    assert auc["churn_score"] >= auc["idle_days"] + 0.01
    assert brier_score <= 0.8 * scores.has_lapsed.var(ddof=0)
    reported_df = spark.read.parquet(str(tmp_path / "quality"))
    assert_same_rows(reported_df, list(zip(auc, auc.values(), [brier_score, None])))


def test_orders_on_or_after_cutoff_affect_churn_labels_but_not_scores(
    spark, sample_dir
):
    orders = ShopTables(spark, sample_dir).orders
    cutoff = predictions.CHURN_CUTOFF_DATE
    order_args = [
        ("2015-03-31", -1),
        ("2015-06-30T23:59", -1),
        ("2015-03-01", -2),
        ("2015-07-01", -2),
    ]
    extra_orders = [order(-n, *args) for n, args in enumerate([*order_args, (0, -3)])]
    orders = orders.union(frame(spark, schemas.ORDERS_SCHEMA, extra_orders))
    scores = churn.customer_churn_scores(orders, cutoff)
    pre_cutoff_scores = churn.customer_churn_scores(
        orders.where(col("order_date") < millis("2015-04-01")), cutoff
    )
    assert_same_rows(scores.drop("has_lapsed"), pre_cutoff_scores.drop("has_lapsed"))
    outcomes = scores.where("order_customer_id < 0").drop("churn_score")
    assert_same_rows(outcomes, [(-1, 1, False), (-2, 31, True)])
