"""End-to-end tests for the jobs that read export files and write reports."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tillbook.jobs.convert_items import convert_items
from tillbook.jobs.daily_revenue import run_daily_revenue
from tillbook.jobs.order_reports import run_order_reports, union_reports
from tillbook.plans import order_counts, revenue
from tillbook.sources.text import MalformedLineError


def test_order_reports_account_for_every_line(
    spark, exports, messy, messy_dir, tmp_path
):
    reports = run_order_reports(
        spark, f"{exports}/orders_text", quarantine_dir=str(tmp_path)
    )
    daily_sql = (
        f"SELECT * EXCLUDE (period_total) FROM ({order_counts.DAILY_STATUS_COUNTS_SQL})"
    )
    reference_queries = {
        "status": order_counts.ORDER_STATUS_COUNTS_SQL,
        "day": f"{daily_sql} ORDER BY period DESC, order_status",
        "month": order_counts.MONTHLY_STATUS_COUNTS_SQL,
        "year": order_counts.YEARLY_STATUS_COUNTS_SQL,
    }
    for name, query in reference_queries.items():
        assert_matches_sql(reports[name], query, messy_dir, ordered=True)

    totals = dict(
        collect_rows(union_reports(reports).groupBy("report").sum("status_count"))
    )
    quarantined_count = sum(
        row.copies for row in spark.read.parquet(str(tmp_path)).collect()
    )
    assert totals["status"] == totals["month"] == totals["year"]
    assert totals["status"] + quarantined_count == messy.orders_text.count()


def test_revenue_job_writes_nine_sorted_files(
    spark, exports, messy, messy_dir, tmp_path
):
    result = run_daily_revenue(spark, exports, str(tmp_path))
    reference_queries = {
        "double": revenue.DAILY_REVENUE_SQL,
        "decimal": revenue.DECIMAL_DAILY_REVENUE_SQL,
        "raw_key": revenue.RAW_KEY_REVENUE_SQL,
    }
    suffixes = {"text": ".csv", "gzip": ".gz.parquet", "snappy": ".snappy.parquet"}
    for variant, query in reference_queries.items():
        for target, suffix in suffixes.items():
            assert_matches_sql(
                result.outputs[variant][target], query, messy_dir, ordered=True
            )
            (part_file,) = (tmp_path / variant / target).glob("part-*")
            assert part_file.name.endswith(suffix)
    assert result.order_rows == messy.orders.count()
    assert result.stacked().select("form", "target").distinct().count() == 9


def test_revenue_job_writes_nothing_if_text_target_exists(spark, exports, tmp_path):
    (tmp_path / "raw_key" / "text").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        run_daily_revenue(spark, exports, str(tmp_path))
    assert [path.name for path in tmp_path.rglob("*")] == ["raw_key", "text"]


def test_convert_items_is_idempotent(spark, exports, messy, tmp_path: Path):
    convert_items(spark, f"{exports}/order_items", str(tmp_path))
    for codec, df in convert_items(
        spark, f"{exports}/order_items", str(tmp_path)
    ).items():
        assert_same_rows(df, messy.items)
        (part_file,) = (tmp_path / codec).glob("part-*")
        assert (
            pq.read_metadata(part_file).row_group(0).column(0).compression
            == codec.upper()
        )
