"""Recommend products that a customer has not bought yet, based on basket co-occurrence."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillbook.functions.dates import start_of_day_millis
from tillbook.operators.orders import item_facts, join_orders
from tillbook.runtime import materialize, run_concurrently
from tillbook.scaling.baskets import Baskets
from tillbook.scaling.joins import HotKeys, look_up
from tillbook.scaling.limits import repartition_by_row_count
from tillbook.scaling.ordered import OrderedRows, preceding_sum

MIN_SHARED_BASKETS = 3
# Added to a product's basket count to down-weight rarely purchased products.
SMOOTHING = 10
MIN_AFFINITY = 0.05
# This many top products yield enough unpurchased candidates for nearly every customer.
SHORTLIST_SIZE = 100
# A customer's candidate popularity ranks are distributed across tasks in chunks of this size.
RANKS_PER_CHUNK = 10_000

CUSTOMER_KEY = "order_customer_id"
PURCHASE_KEYS = [CUSTOMER_KEY, "product_id"]


def purchases(
    orders: DataFrame, items: DataFrame, cutoff: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Materialize (order, customer, product) rows, split into before and on/after a UTC date."""
    cutoff_millis = start_of_day_millis(cutoff)
    order_products = item_facts(items).select("order_id", "product_id").dropna()
    buyers = orders.select(
        "order_id", CUSTOMER_KEY, (col("order_date") < cutoff_millis).alias("is_past")
    )
    joined = materialize(join_orders(order_products, buyers.dropna()), "purchases")
    return joined.where("is_past").drop("is_past"), joined.where("NOT is_past").drop(
        "is_past"
    )


def recommend(
    history: DataFrame, top_k: int = 10, shortlist_size: int = SHORTLIST_SIZE
) -> DataFrame:
    """Return the top products that only other customers bought, per customer and ``method``.

    ``most_bought`` scores a product by the share of customers who bought it. ``bought_together``
    adds its affinity (co-occurrence rate above baseline) with each of the customer's products.
    """
    purchased = materialize(history.select(PURCHASE_KEYS).distinct(), "bought")
    customer_count = purchased.select(CUSTOMER_KEY).distinct().count()
    affinities, popularity = run_concurrently(
        history.sparkSession,
        [
            lambda: _compute_affinities(history),
            lambda: _compute_popularity(purchased, customer_count),
        ],
    )
    buyer_shares = popularity.select(col("product_id").alias("partner"), "buyer_share")
    product_pairs = materialize(
        look_up(affinities, buyer_shares, ["partner"]), "partners"
    )
    related = look_up(purchased, product_pairs, ["product_id"]).select(
        CUSTOMER_KEY, col("partner").alias("product_id"), "buyer_share", "affinity"
    )
    popular = _get_popular_candidates(
        purchased, popularity.drop("buyers"), top_k, shortlist_size
    )
    candidate_rows = related.unionByName(popular, allowMissingColumns=True)
    candidate_rows = candidate_rows.unionByName(
        purchased.withColumn("owned", lit(True)), allowMissingColumns=True
    )
    row_count = (
        _count_candidate_rows(popularity, product_pairs) + top_k * customer_count
    )
    # Shuffle before aggregating: rows are generated by product and rarely share a key within a
    # task, so a map-side partial aggregation would have to hold the task's entire join fan-out.
    candidates = (
        repartition_by_row_count(
            _salt_large_customers(candidate_rows, purchased),
            row_count,
            CUSTOMER_KEY,
            "portion",
        )
        .groupBy(*PURCHASE_KEYS, "portion")
        .agg(
            F.sum("affinity").alias("affinity"),
            *(F.max(name).alias(name) for name in ("buyer_share", "place", "owned")),
        )
        .where(col("owned").isNull())
    )
    scores = {
        "bought_together": col("buyer_share") + coalesce("affinity", lit(0.0)),
        "most_bought": when(col("place").isNotNull(), col("buyer_share")),
    }
    rank_window = Window.partitionBy(CUSTOMER_KEY, "method").orderBy(
        desc("score"), "product_id"
    )
    return (
        candidates.withColumns(scores)
        .unpivot(PURCHASE_KEYS, list(scores), "method", "score")
        .where(col("score").isNotNull())
        .withColumn("pick_rank", row_number().over(rank_window))
        .where(col("pick_rank") <= top_k)
        .select("method", CUSTOMER_KEY, "pick_rank", "product_id", "score")
    )


def recommendation_hits(recommendations: DataFrame, holdout: DataFrame) -> DataFrame:
    """Count the recommendations (``picks``) and those later purchased (``hits``) per method."""
    purchased = holdout.select(PURCHASE_KEYS).distinct().withColumn("hit", lit(True))
    by_method = recommendations.join(purchased, PURCHASE_KEYS, "left").groupBy("method")
    return by_method.agg(count("*").alias("picks"), count("hit").alias("hits"))


def _compute_affinities(history: DataFrame) -> DataFrame:
    """Compute each product pair's affinity: smoothed confidence minus the ``partner``'s support."""
    baskets = Baskets(history)

    def build_rule(source: str, target: str) -> Column:
        confidence = col("shared_orders") / (col(f"baskets_{source}") + SMOOTHING)
        return struct(
            col(f"product_{source}").alias("product_id"),
            col(f"product_{target}").alias("partner"),
            (confidence - col(f"baskets_{target}") / max(baskets.count, 1)).alias(
                "affinity"
            ),
        )

    association_rules = inline(array(build_rule("a", "b"), build_rule("b", "a")))
    affinities = baskets.pair_counts(MIN_SHARED_BASKETS).select(association_rules)
    return affinities.where(col("affinity") > MIN_AFFINITY)


def _compute_popularity(purchased: DataFrame, customer_count: int) -> DataFrame:
    """Compute each product's ``buyers``, ``buyer_share`` and rank (``place``, 0 = most popular)."""
    buyer_counts = (
        purchased.groupBy("product_id").count().withColumn("falling", -col("count"))
    )
    ordered = OrderedRows.overall(buyer_counts, ["falling", "product_id"])
    ranked = ordered.with_columns(place=preceding_sum(lit(1))).to_frame()
    popularity = ranked.select("product_id", "place", col("count").alias("buyers"))
    return materialize(
        popularity.withColumn("buyer_share", col("buyers") / customer_count),
        "popularity",
    )


def _count_candidate_rows(popularity: DataFrame, product_pairs: DataFrame) -> int:
    """Count the purchase rows plus their related-product rows, without generating them."""
    products = popularity.join(
        product_pairs.groupBy("product_id").count(), "product_id", "left"
    )
    return products.selectExpr("sum(buyers * (1 + coalesce(count, 0)))").first()[0] or 0


def _salt_large_customers(candidate_rows: DataFrame, purchased: DataFrame) -> DataFrame:
    """Add a ``portion`` salt that splits customers too large for one task by product hash."""
    hot_keys = HotKeys.find(purchased, [CUSTOMER_KEY])
    if hot_keys is None:
        return candidate_rows.withColumn("portion", lit(0))
    salt = pmod(xxhash64("product_id"), "portion")
    return hot_keys.with_salts(candidate_rows, "portion").withColumn("portion", salt)


def _get_popular_candidates(
    purchased: DataFrame, popularity: DataFrame, top_k: int, shortlist_size: int
) -> DataFrame:
    """Return enough popular products per customer to include ``top_k`` unpurchased ones.

    These are usually the top unpurchased products in the shortlist. Only a customer who exhausts
    the shortlist is joined to the full table, for ranks up to n + ``top_k`` given n purchased
    products. The row count therefore never exceeds purchases plus recommendations.
    """
    shortlist = broadcast(popularity.where(col("place") < shortlist_size))
    customers = purchased.join(shortlist, "product_id", "left").groupBy(CUSTOMER_KEY)
    fits_shortlist = count("place") + top_k <= shortlist_size
    max_rank = when(fits_shortlist, count("place")).otherwise(count("*")) + top_k - 1
    customers = customers.agg(
        max_rank.alias("last"), collect_list("place").alias("taken")
    )
    unpurchased_ranks = expr(
        f"array_except(sequence(0L, least(last, {shortlist_size - 1:d})), taken)"
    )
    shortlist_ranks = customers.select(
        CUSTOMER_KEY, explode(unpurchased_ranks).alias("place")
    )

    chunk_start = explode(
        sequence(lit(shortlist_size).cast("long"), "last", lit(RANKS_PER_CHUNK))
    )
    chunk_ranks = sequence("start", least(col("start") + RANKS_PER_CHUNK - 1, "last"))
    overflow_ranks = (
        customers.where(col("last") >= shortlist_size)
        .select(CUSTOMER_KEY, "last", chunk_start.alias("start"))
        .repartition(CUSTOMER_KEY, "start")
        .select(CUSTOMER_KEY, explode(chunk_ranks).alias("place"))
    )
    return shortlist_ranks.join(shortlist, "place").unionByName(
        overflow_ranks.join(popularity, "place")
    )
