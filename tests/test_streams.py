"""Tests that each streaming job recovers from a mid-batch failure and matches the batch result."""

import random
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import groupby, pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.builders import DAY, HOUR, change, item, order, write_lines
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
)
from tests.messy_shop import write_table
from tests.outage import outage_at
from tillbook import schemas
from tillbook.plans import audits, order_counts, prices, revenue
from tillbook.streaming.base import StreamJob, stream_lines, stream_records
from tillbook.streaming.order_changes import (
    LiveStatusCounts,
    StalledOrders,
    StatusChangeWindows,
)
from tillbook.streaming.sales import DailyRevenue, ItemLanding
from tillbook.streaming.text_reports import CategoryPriceStats, MonthlyStatusCounts

NUM_BATCHES = 3


def make_input_stream(df: DataFrame, input_dir: Path) -> DataFrame:
    """Randomly split the rows into NUM_BATCHES files and stream one file per micro-batch."""
    table = df.toArrow()
    shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
    input_dir.mkdir()
    for batch_index in range(NUM_BATCHES):
        batch = table.take(shuffled_indices[batch_index::NUM_BATCHES])
        if "line" in df.columns:
            write_lines(input_dir / f"{batch_index}.txt", batch["line"].to_pylist())
        else:
            pq.write_table(batch, input_dir / f"{batch_index}.parquet")
    if "line" in df.columns:
        return stream_lines(df.sparkSession, str(input_dir), files_per_batch=1)
    return stream_records(df.sparkSession, str(input_dir), df.schema, files_per_batch=1)


def crash_and_resume(
    job_factory: Callable[[], StreamJob], table: str, *streams: DataFrame
) -> StreamJob:
    """Fail a job just before it writes its second batch to `table`, then resume in a new instance."""
    with outage_at(table, 1), pytest.raises(StreamingQueryException, match="Outage"):
        job_factory().catch_up(*streams)
    job = job_factory()
    job.catch_up(*streams)
    return job


def assert_quarantined(job, source: str, data_dir: str) -> None:
    expected_sql = (
        f"SELECT line, copies FROM ({audits.BAD_LINES_SQL}) WHERE source = '{source}'"
    )
    actual = job.quarantine.read().groupBy("line").sum("copies")
    assert_same_rows(actual, run_duckdb_query(data_dir, expected_sql))


@pytest.fixture
def store(tmp_path: Path, monkeypatch: pytest.MonkeyPatch) -> str:
    """Return a job storage path and configure compaction to trigger within three batches."""
    monkeypatch.setattr(StreamJob, "compact_after", 2)
    return str(tmp_path / "store")


@pytest.fixture(scope="module")
def histories(messy) -> list[list]:
    """Return each order's deduplicated changes, sorted by event time and change ID."""
    changes = sorted(
        set(messy.changes.collect()), key=lambda c: (c.order_id, c.changed_at, c[0])
    )
    return [list(group) for _, group in groupby(changes, key=lambda c: c.order_id)]


def test_monthly_status_counts(spark, messy, messy_dir, tmp_path, store):
    lines = make_input_stream(messy.orders_text, tmp_path / "in")
    job = crash_and_resume(lambda: MonthlyStatusCounts(spark, store), "counts", lines)
    assert_matches_sql(job.result(), order_counts.MONTHLY_STATUS_COUNTS_SQL, messy_dir)
    assert_quarantined(job, "orders", messy_dir)


def test_category_price_stats(spark, messy, messy_dir, tmp_path, store):
    lines = make_input_stream(messy.products_text, tmp_path / "in")
    job = crash_and_resume(lambda: CategoryPriceStats(spark, store), "stats", lines)
    assert_matches_sql(job.result(), prices.CATEGORY_PRICE_STATS_SQL, messy_dir)
    assert_quarantined(job, "products", messy_dir)


def test_daily_revenue(spark, messy, messy_dir, tmp_path, store):
    streams = make_input_stream(messy.orders, tmp_path / "orders"), make_input_stream(
        messy.items, tmp_path / "items"
    )
    job = crash_and_resume(lambda: DailyRevenue(spark, store), "report", *streams)
    assert_matches_sql(job.result(), revenue.DAILY_REVENUE_SQL, messy_dir)


def test_unmatched_items_join_order_arriving_in_later_run(spark, tmp_path, store):
    source_schemas = {"orders": schemas.ORDERS_SCHEMA, "items": schemas.ITEMS_SCHEMA}
    for name in source_schemas:
        (tmp_path / name).mkdir()
    streams = [
        stream_records(spark, str(tmp_path / name), source_schemas[name])
        for name in source_schemas
    ]

    def ingest_batch(name: str, rows: list[tuple]) -> list[tuple]:
        write_table(tmp_path / name, "delivery", rows, source_schemas[name])
        return [
            row[2:]
            for row in collect_rows(DailyRevenue(spark, store).catch_up(*streams))
        ]

    assert ingest_batch("items", [item(1, 7), item(2, 7)]) == []
    assert ingest_batch("orders", [order(7)]) == [(20.0, 1)]


@pytest.mark.usefixtures("either_route")
def test_order_item_sink(spark, messy, tmp_path, store):
    items = make_input_stream(messy.items, tmp_path / "in")
    job = crash_and_resume(
        lambda: ItemLanding(spark, store, messy.products), "items", items
    )
    categories = {
        row.product_id: row.product_cat_id for row in messy.products.collect()
    }
    unique_items = {row.order_item_id: row for row in messy.items.collect()}.values()
    expected = [
        (*row, categories.get(row.order_item_product_id)) for row in unique_items
    ]
    assert_same_rows(job.result(), expected)


def test_live_status_counts(spark, messy, histories, tmp_path, store):
    changes = make_input_stream(messy.changes, tmp_path / "in")
    job = crash_and_resume(lambda: LiveStatusCounts(spark, store), "counts", changes)
    change_times_by_status = defaultdict(list)
    for *_, latest in histories:
        if not latest.is_deleted:
            change_times_by_status[latest.order_status].append(latest.changed_at)
    expected = [
        (status, len(times), min(times))
        for status, times in change_times_by_status.items()
    ]
    assert_same_rows(job.result(), expected)


def test_status_change_windows(spark, messy, histories, tmp_path, store):
    changes = make_input_stream(messy.changes, tmp_path / "in")
    job = crash_and_resume(
        lambda: StatusChangeWindows(spark, store), "windows", changes
    )
    counts, late_counts = Counter(), Counter()
    for row in sum(histories, []):
        for slide_offset in range(4):
            window = (
                (row.changed_at // (6 * HOUR) - slide_offset) * 6 * HOUR,
                row.order_status,
            )
            counts[window] += 1
            late_counts[window] += row.received_at - row.changed_at > HOUR
    assert_same_rows(
        job.result(),
        [(*window, counts[window], late_counts[window]) for window in counts],
    )


@pytest.mark.usefixtures("either_route")
def test_stalled_orders(spark, messy, histories, tmp_path, store):
    changes = make_input_stream(messy.changes, tmp_path / "in")
    job = crash_and_resume(lambda: StalledOrders(spark, store), "alerts", changes)
    max_event_time = max(history[-1].changed_at for history in histories)
    expected = [
        (
            row.change_id,
            row.order_id,
            row.order_status,
            row.changed_at,
            next_row and next_row.changed_at,
        )
        for history in histories
        for row, next_row in pairwise([*history, None])
        if row.order_status in ("AWAITING_PAYMENT", "HELD") and not row.is_deleted
        if (next_row.changed_at if next_row else max_event_time) - row.changed_at
        > 3 * DAY
    ]
    assert expected
    assert_same_rows(job.result(), expected)


def test_alert_is_raised_on_event_time_timeout_then_updated_then_retracted(
    spark, tmp_path, store
):
    (tmp_path / "in").mkdir()
    feed = stream_records(spark, str(tmp_path / "in"), schemas.CHANGES_SCHEMA)

    def ingest_batch(*changes: tuple) -> list[tuple]:
        name = "-".join(["changes", *(str(row[0]) for row in changes)])
        write_table(tmp_path / "in", name, list(changes), schemas.CHANGES_SCHEMA)
        return collect_rows(StalledOrders(spark, store).catch_up(feed))

    assert ingest_batch() == []
    assert ingest_batch(change(1, 7, 0, "HELD"), change(2, 8, 3 * DAY)) == []
    assert ingest_batch(change(3, 9, 3 * DAY + 1)) == [(1, 7, "HELD", 0, None)]
    assert ingest_batch(change(4, 7, 5 * DAY)) == [(1, 7, "HELD", 0, 5 * DAY)]
    assert ingest_batch(change(5, 7, 3 * DAY)) == []
