"""Tests for validation, failure handling and reruns of the jobs that publish tables."""

import datetime
import json
import math
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import forall, isnan

from tests.builders import change, item, millis, order, make_product, settings
from tests.compare import assert_same_rows, collect_rows, count_shuffled_rows
from tests.messy_shop import write_table
from tillbook.jobs import anonymisation, month_end_close, sales_mart
from tillbook.jobs.order_documents import export_order_documents
from tillbook.sinks.releases import Releases, ValidationError
from tillbook.sources.tables import TABLES

JULY_1 = datetime.date(2014, 7, 1)


@pytest.fixture
def shop(tmp_path_factory):
    """Provide a factory that writes shop tables from rows by table name and returns the directory."""

    def write_shop(**tables: list[tuple]) -> str:
        shop_dir = tmp_path_factory.mktemp("shop")
        for name, schema in TABLES.items():
            write_table(shop_dir, name, tables.get(name, []), schema)
        return str(shop_dir)

    return write_shop


def test_mart_keeps_unknown_dimensions_and_is_unchanged_by_failed_run(
    spark, shop, tmp_path, monkeypatch
):
    items = [item(1, 1), item(1, 1), item(2, 2, 1e16, None), item(3, 1, product=9)]
    shop_dir = shop(
        orders_avro=[order(1), order(2, None, None), order(3), order(4, "2014-06-01")],
        order_changes=[change(1, 3, 5, deleted=True)],
        order_items_avro=[*items, item(4, 3), item(5, None)],
        products=[make_product(1, category=7)],
    )
    sales_mart.run_sales_mart(spark, shop_dir, str(tmp_path))
    build_dates = sales_mart._dates
    monkeypatch.setattr(
        sales_mart,
        "_dates",
        lambda orders: build_dates(orders).union(build_dates(orders)),
    )
    with pytest.raises(ValidationError, match="exactly one row in dates"):
        sales_mart.run_sales_mart(spark, shop_dir, str(tmp_path))

    mart = sales_mart.SalesMart.published_in(spark, str(tmp_path))
    order_fields = (1, JULY_1, "PAID", 1, datetime.date(2014, 6, 1))
    sale_with_nulls = (2, 2, None, "PAID", None, None, None, None, 1, None)
    assert_same_rows(
        mart.sales(),
        [
            (1, *order_fields, 1, 7, 1, 10),
            (3, *order_fields, 9, None, 1, 10),
            sale_with_nulls,
        ],
    )
    assert_same_rows(mart.quarantine().select("order_item_id"), [(4,), (5,)])
    with pytest.raises(ValidationError, match="6 items gave 3 facts and 2 rejects"):
        mart.validate(spark.range(6).toDF("order_item_id"))


def test_late_arriving_data_is_posted_to_first_open_month(
    spark, shop, tmp_path, monkeypatch
):
    late_change = (
        *change(1, 1, millis("2014-07-20"), "RETURNED")[:-1],
        millis("2014-09-01"),
    )
    tables = {
        "order_items_avro": [item(1, 1), item(2, 2, 3.0)],
        "order_changes": [late_change],
    }
    july_entries = [("2014-07", "2014-07", "PAID", 1, 10)]
    initial_dir = shop(orders_avro=[order(1)], **tables)
    assert (
        collect_rows(
            month_end_close.close_months(spark, initial_dir, str(tmp_path), "2014-08")
        )
        == july_entries
    )

    # Order 2 arrives after its month has been closed.
    updated_dir = shop(orders_avro=[order(1), order(2, status="HELD")], **tables)
    paths_before = sorted(tmp_path.rglob("*"))
    assert (
        collect_rows(
            month_end_close.close_months(spark, updated_dir, str(tmp_path), "2014-08")
        )
        == july_entries
    )
    assert sorted(tmp_path.rglob("*")) == paths_before
    with monkeypatch.context() as patcher, pytest.raises(ValidationError):
        patcher.setattr(
            month_end_close, "standing_orders", lambda orders, changes: orders
        )
        month_end_close.close_months(spark, updated_dir, str(tmp_path))
    adjustments = [("PAID", -1, -10), ("RETURNED", 1, 10), ("HELD", 1, 3)]
    ledger = month_end_close.close_months(spark, updated_dir, str(tmp_path))
    assert_same_rows(
        ledger, july_entries + [("2014-09", "2014-07", *entry) for entry in adjustments]
    )


def test_anonymisation_skips_recently_active_customers_and_is_idempotent(
    spark, shop, tmp_path
):
    # The lines are synthetic, and some are intentionally malformed.
    lines = ["x,2014-07-01,3", "1,2014-06-30,+04,PAID,4", "1,soon, 4,PAID", ""]
    shop_dir = shop(
        orders_avro=[order(n, millis("2014-07-01") - 1, n) for n in (2, 3, 4, 4)]
        + [order(1)],
        order_changes=[(1, *order(2, customer=2), False, 0, 0)],
        orders_text=[(line, "a.txt") for line in lines],
    )
    first_run = anonymisation.anonymise_customers(
        spark, shop_dir, str(tmp_path), JULY_1
    )
    rerun = anonymisation.anonymise_customers(
        spark, first_run.tables.data_dir, str(tmp_path), JULY_1
    )
    assert (first_run.expired_customers, *first_run.changed_rows.values()) == (
        1,
        2,
        0,
        1,
    )
    assert (rerun.expired_customers, *rerun.changed_rows.values()) == (0, 0, 0, 0)
    lines[1] = "1,2014-06-30,0,PAID,4"
    assert_same_rows(rerun.tables.orders_text, [(line, "a.txt") for line in lines])
    assert sorted(row.order_customer_id for row in rerun.tables.orders.collect()) == [
        0,
        0,
        1,
        2,
        3,
    ]


def test_tables_with_remaining_expired_customers_are_not_published(
    spark, shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(anonymisation, "_blanked", lambda df: df)
    shop_dir = shop(orders_avro=[order(1, None)])
    with pytest.raises(ValidationError, match="1 expired customers"):
        anonymisation.anonymise_customers(spark, shop_dir, str(tmp_path), JULY_1)
    with pytest.raises(FileNotFoundError):
        Releases(spark, str(tmp_path)).current()


def test_large_orders_are_split_into_documents(spark, shop, tmp_path):
    items = [item(n, 1, math.nan) for n in (5, 3, 4, 4, 2, 1)] + [
        item(6, 9),
        item(7, None),
    ] * 2
    shop_dir = shop(
        orders_avro=[order(1), order(1), order(2, status=None)], order_items_avro=items
    )
    exported_df = export_order_documents(spark, shop_dir, str(tmp_path), per_document=2)
    assert exported_df.where(forall("items.order_item_subtotal", isnan)).count() == 4

    release = Path(Releases(spark, str(tmp_path)).current())
    lines = "".join(
        part.read_text() for part in release.glob("documents/part-*")
    ).splitlines()
    actual = [
        (
            doc["order_id"],
            doc["part_no"],
            doc["part_count"],
            [i["order_item_id"] for i in doc["items"]],
        )
        for doc in map(json.loads, lines)
    ]
    assert sorted(actual) == [
        (1, 1, 3, [1, 2]),
        (1, 2, 3, [3, 4]),
        (1, 3, 3, [5]),
        (2, 1, 1, []),
    ]
    assert_same_rows(spark.read.parquet(str(release / "quarantine")), items[-2:])


def test_oversized_order_does_not_reshuffle_other_items(
    spark, shop, tmp_path, monkeypatch
):
    write_json, written_dfs = DataFrameWriter.json, []

    def spy_write_json(writer, *args, **options):
        written_dfs.append(writer._df)
        write_json(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "json", spy_write_json)
    items = [item(n, 2 + n % 200) for n in range(4000)] + [
        item(-n, 1) for n in range(1, 61)
    ]
    shop_dir = shop(
        orders_avro=[order(n) for n in range(1, 202)], order_items_avro=items
    )
    conf = {
        "spark.tillbook.maxGroupRows": "50",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        exported_df = export_order_documents(
            spark, shop_dir, str(tmp_path), per_document=7
        )
        assert len(items) <= count_shuffled_rows(*written_dfs) < 1.2 * len(items)

    expected = []
    for order_id in range(1, 202):
        ids = sorted(row[0] for row in items if row[1] == order_id)
        parts = [ids[offset : offset + 7] for offset in range(0, len(ids), 7)]
        expected += [
            (order_id, part_no, len(parts), part)
            for part_no, part in enumerate(parts, 1)
        ]
    actual = exported_df.select(
        "order_id", "part_no", "part_count", "items.order_item_id"
    )
    assert_same_rows(actual, expected)
