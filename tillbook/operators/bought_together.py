"""Market basket analysis: product pairs, product families and frequent itemsets.

A basket is the set of distinct products in one order. Duplicate rows, quantities and amounts are
ignored, order and product ids need not exist in other tables, and there is no basket size limit.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    count,
    greatest,
    size,
    sort_array,
)

from tillbook.operators.orders import item_facts
from tillbook.runtime import materialize
from tillbook.scaling.baskets import PAIR_KEYS, Baskets, orient_pairs_by_support
from tillbook.scaling.components import connected_components
from tillbook.scaling.joins import look_up

_ITEMSET_KEYS = ["prefix", "product_id"]


def product_pairs(items: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_shared`` baskets, with confidence and lift."""
    baskets = Baskets(item_facts(items))
    shared_orders = col("shared_orders")
    confidence_a = shared_orders / col("baskets_a")
    return baskets.pair_counts(min_shared).select(
        *PAIR_KEYS,
        shared_orders,
        confidence_a.alias("confidence_a"),
        (shared_orders / col("baskets_b")).alias("confidence_b"),
        (confidence_a * baskets.count / col("baskets_b")).alias("lift"),
    )


def product_families(
    items: DataFrame, min_shared: int = 3, min_percent: int = 10
) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph.

    Two products have an edge if they share at least ``min_shared`` baskets, making up at least
    ``min_percent`` of each product's baskets. ``family_id`` is the family's lowest product id.
    """
    pairs = Baskets(item_facts(items)).pair_counts(min_shared)
    is_edge = (
        col("shared_orders") * 100 >= greatest("baskets_a", "baskets_b") * min_percent
    )
    members = connected_components(pairs.where(is_edge), *PAIR_KEYS).toDF(
        "product_id", "family_id"
    )
    sizes = members.groupBy("family_id").agg(count("*").alias("family_size"))
    members_with_size = look_up(
        members, materialize(sizes, "family-sizes"), ["family_id"]
    )
    return members_with_size.select("product_id", "family_id", "family_size")


def frequent_product_sets(items: DataFrame, min_orders: int = 10) -> DataFrame:
    """Return itemsets of two or more products in at least ``min_orders`` baskets, with counts.

    Uses an Apriori-style search that adds one product per pass, in ascending order of support. A
    frequent itemset is extended only with a product that forms a frequent pair with its last
    product, and only if substituting it for that last product also gives a frequent itemset.
    Baskets are then joined to these candidates, so their products are never collected into a list
    or expanded into all pairs, regardless of basket size.
    """
    baskets = Baskets(item_facts(items))
    pairs = baskets.pair_counts(min_orders)
    levels = [pairs.select(array(*PAIR_KEYS).alias("products"), "shared_orders")]
    oriented_pairs = materialize(orient_pairs_by_support(pairs), "frequent-pairs")
    partners = oriented_pairs.select("rarer", "product_id")
    n_partners = oriented_pairs.count()
    partners = partners.toDF("product_id", "partner")

    # An itemset is keyed by its `prefix` and last `product_id`. `occurrences` has one row per
    # itemset and basket that contains it.
    frequent = oriented_pairs.select(array("rarer").alias("prefix"), "product_id")
    occurrences = baskets.holding(oriented_pairs).select(
        "order_id", array("rarer").alias("prefix"), "product_id"
    )
    while True:
        candidates = look_up(
            frequent.select(_ITEMSET_KEYS), partners, ["product_id"], size=n_partners
        )
        candidates = materialize(
            _prune_candidates(candidates, frequent.select(_ITEMSET_KEYS)),
            "candidate-sets",
        )
        if not (n_candidates := candidates.count()):
            break
        extended = _prune_candidates(
            look_up(occurrences, candidates, _ITEMSET_KEYS, size=n_candidates),
            occurrences,
        ).select(
            "order_id",
            array_append("prefix", col("product_id")).alias("prefix"),
            col("partner").alias("product_id"),
        )
        occurrences = materialize(extended, "offered-sets")
        counts = occurrences.groupBy(_ITEMSET_KEYS).count()
        frequent = materialize(
            counts.where(col("count") >= min_orders), "frequent-sets"
        )
        levels.append(
            frequent.select(array_append("prefix", col("product_id")), "count")
        )

    return reduce(DataFrame.union, levels).select(
        array_join(sort_array("products").cast("array<string>"), ",").alias(
            "product_ids"
        ),
        size("products").alias("set_size"),
        col("shared_orders").alias("order_count"),
    )


def _prune_candidates(candidates: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Keep candidates that match ``itemsets`` when ``partner`` replaces their last product."""
    renamed_itemsets = itemsets.withColumnRenamed("product_id", "partner")
    return candidates.join(renamed_itemsets, renamed_itemsets.columns, "left_semi")
