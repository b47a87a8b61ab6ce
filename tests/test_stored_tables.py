"""Tests for incrementally updated tables: batch replay, failure recovery and late-arriving data."""

import datetime
import random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import change, frame, item, order, make_product, write_lines
from tests.compare import assert_same_rows, collect_rows
from tests.outage import Outage, outage_at
from tillbook import filesystem, schemas
from tillbook.jobs import order_archive
from tillbook.jobs.change_feed import CurrentOrders, RestatedRevenue
from tillbook.jobs.order_archive import OrderArchive
from tillbook.jobs.stored_catalog import StoredCatalog
from tillbook.sinks.batch_table import BatchTable
from tillbook.sinks.commit_log import CommitLog
from tillbook.sinks.dated_table import (
    DATE_COLUMNS_DDL,
    MONTHS_COLUMN,
    MonthPartitionedTable,
)
from tillbook.sinks.upsert_table import UpsertTable


def ids(df) -> list[int]:
    return sorted(row[0] for row in df.collect())


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id long")
    assert (table.last_batch(), ids(table.read())) == (None, [])
    table.append(0, spark.range(2))
    table.append(0, spark.range(50))
    table.append(1, spark.range(2, 3))
    assert ids(table.read()) == [0, 1, 2]
    table.replace(2, spark.range(7, 8))
    assert (ids(table.read()), ids(table.read(before=1))) == ([7], [0, 1])


def test_batch_directories_are_not_superseded_while_needed_for_replay(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id long")
    assert table.superseded() == []
    table.append(0, spark.range(1))
    table.replace(1, spark.range(1))
    assert table.superseded() == []
    table.append(2, spark.range(1))
    assert table.superseded() == [str(min(tmp_path.glob("batch=*")))]


def test_read_ignores_uncommitted_files(spark, tmp_path):
    BatchTable(spark, str(tmp_path), "id long").append(0, spark.range(5))
    (marker,) = tmp_path.glob("*/_SUCCESS")
    marker.unlink()
    table = BatchTable(spark, str(tmp_path), "id long")
    assert ids(table.read()) == []
    table.append(0, spark.range(2))
    assert ids(table.read()) == [0, 1]


def test_compaction_preserves_results_for_existing_and_new_readers(spark, tmp_path):
    schema = "id long, version int"
    batch_table = BatchTable(spark, str(tmp_path), schema, compact_after=2)
    table = UpsertTable(batch_table, "id", ["version"])
    table.merge(0, frame(spark, schema, [(1, 5), (2, 5), (2, 6)]))
    before_compaction = table.read()
    table.merge(1, frame(spark, schema, [(1, 4), (2, 7), (3, 1)]))
    snapshot, deltas = batch_table.read_parts()
    assert_same_rows(snapshot, [(1, 5), (2, 7), (3, 1)])
    assert deltas.isEmpty()
    assert_same_rows(before_compaction, [(1, 5), (2, 6)])


def test_compaction_does_not_rewrite_large_base_snapshot(spark, tmp_path):
    batch_table = BatchTable(
        spark, str(tmp_path), "id long, version int", compact_after=2
    )
    table = UpsertTable(batch_table, "id", ["version"])
    table.start_from(spark.range(100_000).withColumn("version", lit(0)))
    initial_files = set(batch_table.read().inputFiles())
    for batch_id in range(1, 5):
        table.put(batch_id, frame(spark, batch_table.schema, [(7, batch_id)]))
    snapshot, deltas = batch_table.read_parts()
    assert set(snapshot.inputFiles()) == initial_files
    assert (
        collect_rows(deltas) == collect_rows(table.read().where("id = 7")) == [(7, 4)]
    )


def test_read_does_not_scan_full_commit_history(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for batch_id in range(200):
        log.begin(batch_id, "snapshot", f"old-{batch_id}", None)
        write_lines(tmp_path / f"old-{batch_id}" / "_SUCCESS", [])
    BatchTable(spark, str(tmp_path), "id long").replace(200, spark.range(2))
    with patch.object(filesystem, "_locate", wraps=filesystem._locate) as locate_spy:
        assert ids(BatchTable(spark, str(tmp_path), "id long").read()) == [0, 1]
    assert locate_spy.call_count < 20
    assert str(tmp_path) not in [call.args[1] for call in locate_spy.call_args_list]


def test_read_by_day_reflects_date_changes_across_compactions(spark, tmp_path):
    rng = random.Random(0)
    schema = "id long, version int, day date"
    days = [
        None,
        *(datetime.date(2014, month, day) for month in (6, 7, 8) for day in (1, 2)),
    ]
    batch_table = BatchTable(
        spark,
        str(tmp_path),
        f"id long, version int, {DATE_COLUMNS_DDL}",
        MONTHS_COLUMN,
        3,
    )
    table, latest_by_id = MonthPartitionedTable(batch_table, "id", ["version"]), {}
    table.start_from(
        spark.range(100_000).selectExpr("id", "0 AS version", "DATE'2014-06-01' AS day")
    )
    for version in range(1, 5):
        updates = {
            key: (key, version, rng.choice(days))
            for key in rng.sample(range(-20, 40), 45)
        }
        table.merge(version, frame(spark, schema, list(updates.values())))
        latest_by_id |= updates
    for day in days:
        actual = table.rows_of_days([day and day.isoformat()]).where(
            col("id").isin(*latest_by_id)
        )
        expected = [row for row in latest_by_id.values() if row[2] == day]
        assert_same_rows(actual.select("id", "version", "day"), expected)


def test_restating_a_day_prunes_other_month_partitions(spark, tmp_path):
    order_rows = [order(1), order(2, "2014-08-01"), order(3, None)]
    report = RestatedRevenue(spark, str(tmp_path))
    report.start_from(
        frame(spark, schemas.ORDERS_SCHEMA, order_rows),
        frame(spark, schemas.ITEMS_SCHEMA, [item(n, n) for n in (1, 2, 3)]),
    )
    with outage_at("report", 1), pytest.raises(Outage):
        report.merge(
            frame(
                spark,
                schemas.CHANGES_SCHEMA,
                [change(1, 1, 5, "HELD"), change(2, 4, 5)],
            )
        )
    # Corrupt the files in the other month partitions so that reading any of them fails.
    other_month_files = [
        path
        for path in tmp_path.glob("ledger/*-snapshot-*/*/part-*")
        if "2014-07" not in str(path)
    ]
    for path in other_month_files:
        path.write_text("not Parquet")
    report.apply_feed(frame(spark, schemas.CHANGES_SCHEMA, []))
    assert len(other_month_files) == 2
    assert sorted(row.order_status for row in report.read().collect()) == [
        "HELD",
        "PAID",
        "PAID",
    ]


def test_late_change_does_not_overwrite_newer_update_or_delete(spark, tmp_path):
    current_orders = CurrentOrders(spark, str(tmp_path))
    current_orders.start_from(
        frame(spark, schemas.ORDERS_SCHEMA, [order(1), order(1), order(2), order(3)])
    )
    newer = [
        change(11, 1, 200, None),
        change(12, 2, 200, deleted=True),
        change(13, 4, 200),
    ]
    older = [change(21, 1, 100, "HELD"), change(10, 2, 200, "HELD")]
    for batch in (newer, older, newer):
        current_orders.merge(frame(spark, schemas.CHANGES_SCHEMA, batch))
    expected = [(*order(1, status=None), 11), (*order(3), None), (*order(4), 13)]
    assert_same_rows(current_orders.read(), expected)


def test_apply_feed_resumes_after_failure_and_is_noop_once_complete(spark, tmp_path):
    feed = frame(
        spark, schemas.CHANGES_SCHEMA, [change(n, n % 3, n, f"S{n}") for n in range(9)]
    )
    current_orders = CurrentOrders(spark, str(tmp_path))
    current_orders.start_from(frame(spark, schemas.ORDERS_SCHEMA, []))
    with outage_at(tmp_path.name, 2), pytest.raises(Outage):
        current_orders.apply_feed(feed)
    assert ids(current_orders.read().select("last_change_id")) == [0, 1, 2]

    resumed = CurrentOrders(spark, str(tmp_path))
    resumed.apply_feed(feed, batches=1)
    paths_before_replay = sorted(tmp_path.iterdir())
    resumed.apply_feed(feed)
    assert ids(resumed.read().select("last_change_id")) == [6, 7, 8]
    assert sorted(tmp_path.iterdir()) == paths_before_replay


def test_order_date_change_restates_revenue_after_restart(spark, tmp_path):
    july_1 = datetime.date(2014, 7, 1)
    july_2 = datetime.date(2014, 7, 2)
    orders = frame(spark, schemas.ORDERS_SCHEMA, [order(1), order(2, "2014-07-02")])
    items = frame(
        spark,
        schemas.ITEMS_SCHEMA,
        [item(1, 1), item(1, 1), item(2, 2, 1.0), item(3, 3, 0.5)],
    )
    feed = [change(1, 1, 5, placed="2014-07-02"), change(2, 3, 5, placed=None)]
    feed = frame(spark, schemas.CHANGES_SCHEMA, feed)

    report = RestatedRevenue(spark, str(tmp_path))
    report.start_from(orders, items)
    with outage_at("report", 1), pytest.raises(Outage):
        report.merge(feed)
    assert_same_rows(
        report.read(), [(july_1, "PAID", 10.0, 1), (july_2, "PAID", 1.0, 1)]
    )

    resumed = RestatedRevenue(spark, str(tmp_path))
    resumed.apply_feed(feed)
    assert_same_rows(
        resumed.read(), [(july_2, "PAID", 11.0, 2), (None, "PAID", 0.5, 1)]
    )


def test_order_files_are_loaded_exactly_once(spark, tmp_path):
    # The input is synthetic; one line is deliberately truncated.
    input_dir = write_lines(
        tmp_path / "in" / "a june.txt", ["1,2014-06-30,1,PAID"] * 2 + ["2,2014-"]
    )
    write_lines(
        tmp_path / "in" / "b+july.txt", ["3,2014-07-01,1,PAID", "4,2014-06-01,1,HELD"]
    )
    with outage_at("orders", 1), pytest.raises(Outage):
        OrderArchive(spark, str(tmp_path / "orders")).load_folder(
            input_dir, files_per_batch=1
        )

    archive = OrderArchive(spark, str(tmp_path / "orders"))
    assert [archive.load_folder(input_dir), archive.load_folder(input_dir)] == [1, 0]
    assert ids(archive.orders().where(col("order_month") == "2014-06")) == [1, 1, 4]
    assert ids(archive.orders()) == [1, 1, 3, 4]
    assert collect_rows(archive.quarantine()) == [
        ("a june.txt", "2,2014-", "too_few_fields")
    ]


def test_file_arriving_mid_load_is_ingested_by_next_run(spark, tmp_path):
    input_dir = write_lines(
        tmp_path / "in" / "a[1]{x}*%41.txt", ["1,2014-06-30,1,PAID"]
    )
    archive = OrderArchive(spark, str(tmp_path / "orders"))
    read_lines = order_archive.read_lines

    def read_lines_then_add_file(*args):
        lines = read_lines(*args)
        write_lines(
            tmp_path / "in" / "b.txt", ["2,2014-07-01,1,PAID", "3,2014-07-01,1,PAID"]
        )
        return lines

    with patch.object(order_archive, "read_lines", read_lines_then_add_file):
        assert archive.load_folder(input_dir) == 1
    assert [archive.load_folder(input_dir), archive.load_folder(input_dir)] == [1, 0]
    assert ids(archive.orders()) == [1, 2, 3]


def test_catalog_merge_quarantines_conflicts_and_is_idempotent(spark, tmp_path):
    # The input is synthetic; the last line is deliberately truncated.
    source_lines = [
        "1|1|name||10|",
        "2|1|new||10|",
        "2|1|new||1e1|",
        "3|1|x||1|",
        "3|1|x||2|",
    ]
    source_lines += ["4|1|name||NaN|", "5|1|name||10|", "6|1"]
    source_df = frame(
        spark, schemas.PRODUCTS_TEXT_SCHEMA, [(line,) for line in source_lines]
    )
    catalog = StoredCatalog(spark, str(tmp_path))
    catalog.merge(
        source_df,
        frame(spark, schemas.PRODUCTS_SCHEMA, [make_product(n) for n in (1, 2, 3, 4)]),
    )

    merged = [
        make_product(1),
        make_product(2, name="new"),
        make_product(3),
        make_product(4),
        make_product(5),
    ]
    actions = ["kept", "updated", "kept", "kept", "inserted"]
    assert_same_rows(
        catalog.read(), [(*row, action) for row, action in zip(merged, actions)]
    )
    reasons = sorted(row.reason for row in catalog.quarantine().collect())
    assert reasons == ["conflict", "conflict", "nan_price", "too_few_fields"]

    with outage_at("products", 1), pytest.raises(Outage):
        catalog.merge(frame(spark, schemas.PRODUCTS_TEXT_SCHEMA, [("1|9|other||1|",)]))
    assert_same_rows(catalog.read().drop("merge_action"), merged)
    catalog.merge(source_df)
    assert_same_rows(catalog.read(), [(*row, "kept") for row in merged])
