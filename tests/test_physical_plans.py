"""Tests for the physical plan properties that determine performance on a cluster."""

import re

import pytest

from tests.builders import write_lines
from tests.compare import get_physical_plan
from tillbook.jobs.order_archive import OrderArchive
from tillbook.operators.orders import order_lines
from tillbook.plans import order_counts, prices, product_sales, revenue
from tillbook.scaling import id_bitmaps
from tillbook.scaling.key_ranges import filter_by_keys
from tillbook.sinks.batch_table import BatchTable
from tillbook.sources.tables import ShopTables


def get_scan_columns(plan: str) -> list[set[str]]:
    """Return the set of columns read by each scan in the plan."""
    return [
        set(re.findall(r"(\w+):", line))
        for line in re.findall(r"ReadSchema: (.*)", plan)
    ]


def count_plan_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_period_totals_use_single_scan(spark, sample_dir):
    assert get_scan_columns(
        get_physical_plan(order_counts.monthly_status_counts(spark, sample_dir))
    ) == [{"line"}]


def test_each_line_is_split_only_once(spark, sample_dir):
    assert (
        get_physical_plan(prices.category_price_stats(spark, sample_dir)).count(
            "split("
        )
        == 1
    )


def test_filters_are_pushed_down_to_scans(spark, sample_dir):
    daily_plan = get_physical_plan(order_counts.daily_status_counts(spark, sample_dir))
    assert "StringContains(line,2014-07)" in daily_plan
    assert "LessThan(product_price,100.0)" in get_physical_plan(
        prices.top_priced_products(spark, sample_dir)
    )


@pytest.mark.usefixtures("outgrown")
def test_revenue_prunes_columns_and_shuffles_each_table_once(spark, sample_dir):
    plan = get_physical_plan(revenue.daily_revenue(spark, sample_dir))
    assert get_scan_columns(plan) == [
        {"order_id", "order_date", "order_status"},
        {"order_item_order_id", "order_item_subtotal"},
    ]
    assert plan.count("hashpartitioning(order_id") == 2


@pytest.mark.usefixtures("outgrown")
def test_salted_join_preserves_filter_pushdown_and_column_pruning(spark, sample_dir):
    shop = ShopTables(spark, sample_dir)
    lines = order_lines(shop.orders, shop.items).where("order_item_product_id = 7")
    plan = get_physical_plan(lines.groupBy("order_status").sum("order_item_quantity"))
    assert "_salt_1" in plan and "EqualTo(order_item_product_id,7)" in plan
    assert get_scan_columns(plan) == [
        {
            "order_item_id",
            "order_item_order_id",
            "order_item_product_id",
            "order_item_quantity",
        },
        {"order_id", "order_status"},
    ]


@pytest.mark.usefixtures("outgrown")
def test_large_table_duplicates_are_counted_in_single_scan(
    spark, sample_dir, monkeypatch
):
    monkeypatch.delattr(id_bitmaps, "id_bitmaps")
    deduplicated_df = id_bitmaps.deduplicate_with_counts(
        ShopTables(spark, sample_dir).items, "order_item_id"
    )
    assert len(get_scan_columns(get_physical_plan(deduplicated_df))) == 1


def test_price_stats_prune_description_column(spark, sample_dir):
    assert "productDesc" not in get_physical_plan(
        prices.category_price_stats(spark, sample_dir)
    )


def test_top_products_apply_window_group_limit_before_and_after_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(product_sales.top_products_per_day(spark, sample_dir))
    assert count_plan_nodes(plan, "WindowGroupLimit") == 2


def test_batch_key_range_is_pushed_down_to_table_scan(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id long")
    table.append(0, spark.range(2000))
    plan = get_physical_plan(
        filter_by_keys(table.read(), spark.range(1500, 1503), "id")
    )
    assert "GreaterThanOrEqual(id,1500), LessThanOrEqual(id,1502)" in plan


def test_archive_month_filter_prunes_partitions(spark, tmp_path):
    archive = OrderArchive(spark, str(tmp_path / "orders"))
    archive.load_folder(write_lines(tmp_path / "in" / "a.txt", ["1,2014-07-01,1,PAID"]))
    plan = get_physical_plan(archive.orders().where("order_month = '2014-07'"))
    assert re.search(r"PartitionFilters: .*= 2014-07", plan)
