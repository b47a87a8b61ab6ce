"""Exact product co-occurrence counts for baskets of any size.

Pair generation is quadratic in basket size, so it only runs on arrays of bounded length.
Larger baskets are handled in two steps that produce the same counts:

* Prefix filtering, as in set-similarity joins: two products that share t baskets still share one
  after each product's t - 1 largest baskets are excluded. Excluded items are never paired, only
  looked up for candidate pairs found elsewhere. A very large order, such as one that records all
  counter sales, therefore generates no pairs.
* Blocking: the remaining items are split into blocks, and each pair of blocks in a basket is
  processed independently.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillbook.runtime import materialize
from tillbook.scaling.joins import look_up, salted_join
from tillbook.scaling.limits import (
    MAX_BASKET_PRODUCTS,
    MAX_TASK_ROWS,
    shuffle_partitions,
    repartition_by_row_count,
)

PAIR_KEYS = ["product_a", "product_b"]
_BASKET_ITEM_KEYS = ["order_id", "product_id"]


def explode_pairs(product_lists: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode each sorted ``products`` array into all its pairs, retaining ``keep_columns``."""
    exploded = product_lists.select(
        *keep_columns, "products", posexplode("products").alias("at", "product_a")
    )
    remaining_products = F.slice("products", col("at") + 2, size("products"))
    return exploded.select(
        *keep_columns, "product_a", explode(remaining_products).alias("product_b")
    )


def collect_product_lists(rows: DataFrame, *keys: str) -> DataFrame:
    """Collect sorted, distinct ``products`` per key. The caller must ensure groups are small."""
    return rows.groupBy(*keys).agg(
        sort_array(collect_set("product_id")).alias("products")
    )


def orient_pairs_by_support(pairs: DataFrame) -> DataFrame:
    """Label each pair's lower-support product as ``rarer`` and the other as ``product_id``."""
    a_is_rarer = col("baskets_a") <= col("baskets_b")
    a, b = col("product_a"), col("product_b")
    rarer = when(a_is_rarer, a).otherwise(b)
    other = when(a_is_rarer, b).otherwise(a)
    return pairs.select(*PAIR_KEYS, rarer.alias("rarer"), other.alias("product_id"))


class Baskets:
    """Market baskets: the distinct ``product_id`` values per ``order_id``, ignoring null IDs.

    ``count`` is the number of baskets, and ``support`` has each product's number of ``baskets``.
    """

    def __init__(self, rows: DataFrame):
        self.max_listed = MAX_BASKET_PRODUCTS.of(rows)
        items = rows.select(_BASKET_ITEM_KEYS).dropna()
        # Row counts are cheap, so only count distinct products for orders with too many rows.
        candidate_items = look_up(
            items, self._oversized(items), ["order_id"], "left_semi"
        ).distinct()
        candidate_items = materialize(candidate_items, "crowded-baskets")
        large_baskets = self._oversized(candidate_items)
        self._large_count = large_baskets.count()
        join_large = partial(
            look_up, table=large_baskets, keys=["order_id"], size=self._large_count
        )

        small_basket_items = (
            join_large(items, how="left_anti") if self._large_count else items
        )
        self._lists = materialize(
            collect_product_lists(small_basket_items, "order_id"), "basket-lists"
        )
        self.count = self._lists.count() + self._large_count

        self._held = self._lists.select(explode("products").alias("product_id"))
        if self._large_count:
            self._large_members = materialize(
                join_large(candidate_items), "large-baskets"
            )
            self._held = self._held.union(self._large_members.select("product_id"))
        support = self._held.groupBy("product_id").agg(count("*").alias("baskets"))
        self.support = materialize(support, "support")

    def pair_counts(self, min_support: int) -> DataFrame:
        """Return product pairs, lower ID first, that share at least ``min_support`` baskets.

        The columns are ``product_a``, ``product_b``, ``shared_orders`` and each product's
        support count, ``baskets_a`` and ``baskets_b``.
        """
        if min_support < 1:
            raise ValueError(f"min_shared must be at least 1, not {min_support}")
        frequent_products = self.support.where(col("baskets") >= min_support)
        if self._large_count:
            counts = self._count_with_large_baskets(frequent_products, min_support)
        else:
            counts = _count_pairs(self._listed_pairs())
        pairs = materialize(counts.where(col("shared_orders") >= min_support), "pairs")
        return _join_pair_lookup(pairs, frequent_products, "baskets")

    def holding(self, wanted: DataFrame) -> DataFrame:
        """Return every ``order_id`` that contains both products of a pair in ``wanted``.

        ``wanted`` is the materialized output of :func:`orient_pairs_by_support`.
        """
        columns = ["order_id", "rarer", "product_id"]
        matches = look_up(
            explode_pairs(self._lists, "order_id"), wanted, PAIR_KEYS
        ).select(columns)
        if not self._large_count:
            return matches
        large_basket_items = self._large_members
        candidates = salted_join(
            large_basket_items.withColumnRenamed("product_id", "rarer"),
            wanted,
            ["rarer"],
        )
        return matches.union(
            candidates.join(large_basket_items, _BASKET_ITEM_KEYS, "left_semi").select(
                columns
            )
        )

    def _listed_pairs(self) -> DataFrame:
        """Generate pairs from small baskets, using enough partitions to count them in memory."""
        ordered_pair_count_df = self._lists.selectExpr(
            "sum(bigint(size(products)) * (size(products) - 1))"
        )
        pair_count = (ordered_pair_count_df.first()[0] or 0) // 2
        product_lists = self._lists
        if pair_count > MAX_TASK_ROWS.of(product_lists):
            product_lists = repartition_by_row_count(
                product_lists, pair_count, "order_id"
            )
        return explode_pairs(product_lists)

    def _oversized(self, items: DataFrame) -> DataFrame:
        sizes = items.groupBy("order_id").agg(count("*").alias("size"))
        return materialize(
            sizes.where(col("size") > self.max_listed), "oversized-orders"
        )

    def _count_with_large_baskets(
        self, frequent_products: DataFrame, min_support: int
    ) -> DataFrame:
        items = self._large_members.join(frequent_products, "product_id", "left_semi")
        # Spark applies the rank limit in every task before it shuffles by product.
        largest_first = Window.partitionBy("product_id").orderBy(
            desc("size"), "order_id"
        )
        ranked = items.withColumn("place", row_number().over(largest_first))
        excluded_items = materialize(
            ranked.where(col("place") < min_support), "set-aside"
        )
        large_basket_pairs = self._pairs_by_blocks(
            items.join(excluded_items, _BASKET_ITEM_KEYS, "left_anti")
        )
        candidates = _count_pairs(self._listed_pairs().unionByName(large_basket_pairs))
        excluded_baskets = excluded_items.groupBy("product_id").agg(
            collect_list("order_id").alias("aside")
        )
        candidates = _join_pair_lookup(
            candidates, excluded_baskets, "aside", like=self._held
        )

        # A basket excluded for both products contains both. A basket excluded for only one can
        # contain the other product only if that product is in over min_support - 1 large baskets.
        excluded_a, excluded_b = (coalesce(f"aside_{side}", array()) for side in "ab")
        needs_verification = self._large_count >= min_support
        unverified_baskets = (
            when(
                (size(other_excluded) == min_support - 1) & needs_verification,
                array_except(excluded, other_excluded),
            )
            for excluded, other_excluded in (
                (excluded_a, excluded_b),
                (excluded_b, excluded_a),
            )
        )
        candidates = candidates.select(
            *PAIR_KEYS,
            (
                col("shared_orders") + size(array_intersect(excluded_a, excluded_b))
            ).alias("shared_orders"),
            flatten(array_compact(array(*unverified_baskets))).alias("doubtful"),
        )
        candidates = candidates.where(
            col("shared_orders") + size("doubtful") >= min_support
        )
        return (
            self._settled(materialize(candidates, "seen"))
            if needs_verification
            else candidates.drop("doubtful")
        )

    def _settled(self, candidates: DataFrame) -> DataFrame:
        """Verify each pair's ``doubtful`` baskets and add those with both products to its count."""
        matches = candidates.select(*PAIR_KEYS, explode("doubtful").alias("order_id"))
        for product_column in PAIR_KEYS:
            items = self._large_members.withColumnRenamed("product_id", product_column)
            matches = matches.join(items, ["order_id", product_column], "left_semi")
        partial_counts = candidates.drop("doubtful").union(
            matches.select(*PAIR_KEYS, lit(1))
        )
        return partial_counts.groupBy(*PAIR_KEYS).agg(
            F.sum("shared_orders").alias("shared_orders")
        )

    def _pairs_by_blocks(self, items: DataFrame) -> DataFrame:
        blocked = items.withColumn(
            "blocks", ceil(col("size") / self.max_listed)
        ).withColumn("block", pmod(xxhash64("product_id"), col("blocks")))
        product_lists = collect_product_lists(blocked, "order_id", "blocks", "block")
        block_indices = explode(sequence(lit(0).cast("long"), col("blocks") - 1))
        replicated = product_lists.select(
            "order_id", "block", block_indices, "products"
        )
        join_keys = ["order_id", "block_a", "block_b"]
        # Block pairs are small but expensive to process, so prevent size-based coalescing.
        num_partitions = shuffle_partitions(items)
        left = replicated.toDF("order_id", "block_a", "block_b", "list_a").repartition(
            num_partitions, *join_keys
        )
        right = replicated.toDF("order_id", "block_b", "block_a", "list_b")
        return (
            left.join(right.hint("merge"), join_keys)
            .select(explode("list_a").alias("product_a"), "list_b")
            .select("product_a", explode("list_b").alias("product_b"))
            .where(col("product_a") < col("product_b"))
        )


def _count_pairs(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*PAIR_KEYS).agg(count("*").alias("shared_orders"))


def _join_pair_lookup(
    pairs: DataFrame,
    product_lookup: DataFrame,
    column: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Look up ``column`` for both products of each pair, adding it with ``_a``/``_b`` suffixes.

    ``like`` is a single-column DataFrame of product IDs, used as a cheaper proxy for ``pairs``
    when detecting hot keys.
    """
    lookup_size = product_lookup.count()
    for side in "ab":
        join_key = f"product_{side}"
        side_lookup = product_lookup.select("product_id", column).toDF(
            join_key, f"{column}_{side}"
        )
        skew_proxy = None if like is None else like.toDF(join_key)
        pairs = look_up(pairs, side_lookup, [join_key], "left", skew_proxy, lookup_size)
    return pairs
