"""Test the skew-handling utilities against naive reference implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, count_if, desc, lit, spark_partition_id, when

from tests.builders import frame, item, settings
from tests.compare import assert_same_rows, get_physical_plan
from tillbook import schemas
from tillbook.operators import bought_together
from tillbook.scaling import baskets, joins, limits, ordered
from tillbook.scaling.baskets import Baskets
from tillbook.scaling.components import connected_components
from tillbook.scaling.id_bitmaps import deduplicate_with_counts
from tillbook.scaling.key_ranges import key_ranges, filter_by_keys
from tillbook.scaling.quantiles import exact_quantiles

EXTREME_IDS = [-(2**63), -1, 0, 63, 64, 2**63 - 1]


@pytest.mark.usefixtures("outgrown")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [1] * 60 + [None] * 30 + [99] * 30 + [2, 3, 4]
    df = frame(
        spark, "key long, value int", [(key, i % 20) for i, key in enumerate(keys)]
    )
    lookup_df = frame(
        spark, "key int, other int", [(1, 10), (1, 11), (2, 20), (None, 0), (5, 50)]
    )
    assert_same_rows(
        joins.look_up(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("outgrown")
def test_salted_join_preserves_unhashable_columns(spark):
    df = spark.range(60).selectExpr(
        "0L AS key",
        "struct(map('a', id) AS meta) AS nested",
        "parse_json(string(id)) AS loose",
    )
    joined_df = joins.look_up(df, spark.range(2).toDF("key"), ["key"])
    values = joined_df.selectExpr("nested.meta['a']", "CAST(loose AS long)")
    assert_same_rows(values, [(number, number) for number in range(60)])


@pytest.mark.parametrize("exact_copies", [False, True])
def test_salting_distributes_hot_key_across_partitions(spark, exact_copies):
    key = when(col("id") % 3 == 0, 1).otherwise(col("id")).alias("key")
    df = spark.range(0, 900_000, 1, 32).select(key, lit(0) if exact_copies else "id")
    salted_df, _, join_keys = joins.salt_hot_keys(
        df, spark.range(5).toDF("key"), ["key"]
    )
    partitioned_df = salted_df.repartition(8, *join_keys).withColumn(
        "task", spark_partition_id()
    )
    hot_key_counts = (
        partitioned_df.groupBy("task")
        .agg(count_if(col("key") == 1).alias("hot"))
        .collect()
    )
    assert max(row.hot for row in hot_key_counts) < 100_000


@pytest.mark.usefixtures("outgrown")
def test_salt_is_deterministic_across_task_retries(spark):
    df = spark.range(0, 200, 1, 4).withColumn("key", lit(1))
    original_df, retry_df = (
        joins.salt_hot_keys(input_df, spark.range(2).toDF("key"), ["key"])[0]
        for input_df in (df, df.sortWithinPartitions(desc("id")))
    )
    assert len(original_df.columns) == 3
    assert_same_rows(retry_df, original_df)


@pytest.mark.usefixtures("outgrown")
@pytest.mark.parametrize("range_bits", [joins.RANGE_BITS, 2])
def test_thousands_of_hot_keys_are_all_salted(spark, monkeypatch, range_bits):
    monkeypatch.setattr(joins, "RANGE_BITS", range_bits)
    df = spark.range(150_000).selectExpr("id % 3000 AS key", "id")
    lookup_df = spark.range(4000)
    salted_df, replicated_df, join_keys = joins.salt_hot_keys(
        df, lookup_df.toDF("key"), ["key"]
    )
    assert (
        salted_df.select(join_keys)
        .distinct()
        .groupBy("key")
        .count()
        .where("count > 1")
        .count()
        == 3000
    )
    assert salted_df.join(replicated_df, join_keys).count() == 150_000


def test_lookup_table_is_broadcast_only_within_row_limit(spark):
    def is_broadcast(size: int) -> bool:
        return "Broadcast" in get_physical_plan(
            joins.look_up(spark.range(100), spark.range(size), ["id"])
        )

    conf = {
        limits.MAX_BROADCAST_ROWS.setting: "10",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        assert [is_broadcast(10), is_broadcast(11)] == [True, False]


def test_limit_must_be_positive(spark):
    with settings(spark, {limits.MAX_GROUP_ROWS.setting: "0"}), pytest.raises(
        ValueError
    ):
        limits.MAX_GROUP_ROWS.of(spark.range(1))


@pytest.mark.usefixtures("either_route")
def test_duplicates_are_counted_exactly(spark):
    rng = random.Random(1)
    id_counts = {
        n: rng.choice([1] * 40 + [2, 3, 4]) for n in [*range(100, 2000), *EXTREME_IDS]
    }
    id_counts |= {63: 2, 2**63 - 1: 3, 5000: 301}
    rows = [
        (n, None if n % 2 else "even")
        for n, count in id_counts.items()
        for _ in range(count)
    ]
    deduplicated_df = deduplicate_with_counts(
        frame(spark, "id long, note string", rows), "id"
    )
    assert_same_rows(
        deduplicated_df, [(*row, count) for row, count in Counter(rows).items()]
    )


@pytest.mark.usefixtures("either_route")
def test_lag_lead_and_running_totals_span_slice_boundaries(spark):
    groups = {1: list(range(-20, 80)), 2: [5], 3: list(range(8))}
    rows = [(key, value) for key, values in groups.items() for value in values]
    result = (
        ordered.OrderedRows.per_key(
            frame(spark, "key long, at long", rows * 2), "key", ["at"]
        )
        .where(~col("at").between(10, 40))
        .with_columns(
            before=ordered.previous_row("at"),
            after=ordered.next_row("at"),
            total=ordered.preceding_sum(col("at")),
        )
    )
    expected = []
    for key, values in groups.items():
        filtered = [value for value in values if not 10 <= value <= 40]
        totals = itertools.accumulate(filtered, initial=0)
        expected += zip(
            itertools.repeat(key),
            filtered,
            [None, *filtered],
            [*filtered[1:], None],
            totals,
        )
    columns = ["key", "at", "before.at", "after.at", "total"]
    assert_same_rows(result.to_frame().select(columns), expected)


def test_exact_quantiles_match_nearest_rank_method(spark):
    rng = random.Random(2)
    groups = {
        "wide": [rng.randint(-500, 500) for _ in range(301)],
        "one": [7],
        None: [1, 1, 1, 90],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {
        "low": Fraction(1, 4),
        "median": Fraction(1, 2),
        "top": Fraction(1),
    }
    df = frame(spark, "key string, value long", rows)
    result = exact_quantiles(df, ["key"], "value", probabilities, band_bits=3)
    expected = [
        (key, len(values), sum(values) / len(values))
        + tuple(
            sorted(values)[math.ceil(p * len(values)) - 1]
            for p in probabilities.values()
        )
        for key, values in groups.items()
    ]
    assert_same_rows(result, expected)


def test_key_ranges_exclude_largest_gaps_and_cover_all_keys(spark):
    keys = frame(
        spark, "id long", [(n,) for n in [None, 5, 6, 1000, 1001, 3_000_000_000]]
    )
    assert key_ranges(keys, "id", 2) == [(5, 1001), (3_000_000_000, 3_000_000_000)]
    extreme_keys = frame(spark, "id long", [(n,) for n in EXTREME_IDS])
    assert_same_rows(
        filter_by_keys(extreme_keys.union(keys), extreme_keys, "id"), extreme_keys
    )
    assert filter_by_keys(keys, keys.limit(0), "id").isEmpty()


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(3).sample(range(100, 160), 60)
    edges = [
        *itertools.pairwise(chain),
        *((900, n) for n in range(500, 520)),
        (-1, 2),
        (2, -1),
    ]
    result = connected_components(
        frame(spark, "a long, b long", [*edges, (7, 7)]), "a", "b"
    )
    components = [chain, [900, *range(500, 520)], [-1, 2]]
    assert_same_rows(
        result, [(node, min(nodes)) for nodes in components for node in nodes]
    )


@pytest.mark.parametrize("min_shared", [1, 2, 4])
def test_pairs_in_oversized_baskets_are_counted_exactly(spark, min_shared):
    rng = random.Random(4)
    sizes = [60, 50, 45, 30, 20, 12, 9, *[3] * 40]
    rows = [
        (basket, rng.randrange(40)) for basket, n in enumerate(sizes) for _ in range(n)
    ]
    basket_ids = defaultdict(set)
    for basket, product in rows:
        basket_ids[product].add(basket)
    expected = [
        (
            a,
            b,
            len(basket_ids[a] & basket_ids[b]),
            len(basket_ids[a]),
            len(basket_ids[b]),
        )
        for a, b in itertools.combinations(sorted(basket_ids), 2)
        if len(basket_ids[a] & basket_ids[b]) >= min_shared
    ]
    basket_items = frame(
        spark, "order_id long, product_id long", [*rows, (None, 1), (1, None)]
    )
    with settings(spark, {limits.MAX_BASKET_PRODUCTS.setting: "5"}):
        pairs = Baskets(basket_items).pair_counts(min_shared)
    columns = ["product_a", "product_b", "shared_orders", "baskets_a", "baskets_b"]
    assert_same_rows(pairs.select(columns), expected)


def test_full_catalog_basket_is_not_expanded_into_pairs(spark):
    catalog = spark.range(200_000).select(col("id").alias("product_id"))
    full_basket = catalog.withColumn("order_id", lit(-1))
    single_item_baskets = catalog.withColumn("order_id", col("product_id") + 10)
    two_item_basket = frame(spark, "product_id long, order_id long", [(5, 1), (6, 1)])
    pairs = Baskets(
        full_basket.union(single_item_baskets).union(two_item_basket)
    ).pair_counts(2)
    assert_same_rows(
        pairs.select("product_a", "product_b", "shared_orders"), [(5, 6, 2)]
    )


def count_materialized_rows(spy, label: str) -> int:
    """Count the rows written to scratch tables with this label, given a spy on ``materialize``."""
    return sum(
        call.args[0].count() for call in spy.call_args_list if call.args[1] == label
    )


def test_pairs_that_cannot_reach_min_support_via_oversized_baskets_are_not_materialized(
    spark,
):
    # Each small basket contains one product from each of the two oversized baskets.
    small_basket_rows = [
        (a * 100 + b, p) for a in range(40) for b in range(40, 80) for p in (a, b)
    ]
    rows = (
        [(-1 - n // 40, n) for n in range(80)] + small_basket_rows + [(-3, 0), (-3, 1)]
    )
    basket_items = frame(spark, "order_id long, product_id long", rows)
    patcher = patch.object(baskets, "materialize", wraps=baskets.materialize)
    with settings(spark, {limits.MAX_BASKET_PRODUCTS.setting: "30"}), patcher as spy:
        assert Baskets(basket_items).pair_counts(3).isEmpty()
    assert count_materialized_rows(spy, "seen") == 0


def test_frequent_itemsets_prune_infrequent_candidates_with_two_oversized_baskets(
    spark,
):
    transactions = [range(60), [*range(4), *range(100, 160)], [1, 2, 3]]
    transactions += itertools.product(range(10, 30), range(30, 60))
    rows = [
        (basket, p) for basket, products in enumerate(transactions) for p in products
    ]
    lines = frame(
        spark,
        schemas.ITEMS_SCHEMA,
        [item(n, b, product=p) for n, (b, p) in enumerate(rows)],
    )
    basket_sets = list(map(set, transactions))
    intersections = {
        tuple(sorted(a & b)) for a, b in itertools.combinations(basket_sets, 2)
    }
    itemsets = {
        itemset
        for intersection in intersections
        for size in range(2, 5)
        for itemset in itertools.combinations(intersection, size)
    }
    expected = [
        (
            ",".join(map(str, itemset)),
            len(itemset),
            sum(basket.issuperset(itemset) for basket in basket_sets),
        )
        for itemset in itemsets
    ]
    patcher = patch.object(
        bought_together, "materialize", wraps=bought_together.materialize
    )
    with settings(spark, {limits.MAX_BASKET_PRODUCTS.setting: "5"}), patcher as spy:
        assert_same_rows(
            bought_together.frequent_product_sets(lines, min_orders=2), expected
        )
    assert count_materialized_rows(spy, "offered-sets") == sum(
        n for _, size, n in expected if size > 2
    )


def test_pair_counting_limits_rows_per_partition(spark, monkeypatch):
    count_pairs = baskets._count_pairs
    partition_sizes = []

    def spy_count_pairs(df):
        partition_sizes.extend(
            n for _, n in df.groupBy(spark_partition_id()).count().collect()
        )
        return count_pairs(df)

    monkeypatch.setattr(baskets, "_count_pairs", spy_count_pairs)
    basket_items = spark.range(6000).selectExpr(
        "id DIV 6 AS order_id", "id % 6 AS product_id"
    )
    with settings(spark, {"spark.tillbook.maxTaskRows": "500"}):
        pairs = (
            Baskets(basket_items)
            .pair_counts(3)
            .select("product_a", "product_b", "shared_orders")
        )
    assert sum(partition_sizes) == 15_000 and max(partition_sizes) <= 2 * 500
    assert_same_rows(pairs, [(a, b, 1000) for b in range(6) for a in range(b)])
