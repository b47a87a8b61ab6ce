"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from tillbook.cli import main


@pytest.fixture
def run(spark, tmp_path: Path):
    """Provide a runner that executes a command with output to tmp_path and returns its exit code."""
    return lambda *args, options=(): main([*args, str(tmp_path), *options], spark)


def written(folder: Path) -> set[str]:
    return {path.name for path in folder.iterdir()}


def test_order_reports_are_written_and_printed(run, spark, exports, tmp_path, capsys):
    assert (
        run("order-reports", f"{exports}/orders_text", options=["--month", "2014-06"])
        == 0
    )
    assert written(tmp_path) == {"status", "day", "month", "year", "quarantine"}
    daily_rows = spark.read.parquet(str(tmp_path / "day")).collect()
    assert {row.period[:7] for row in daily_rows} == {"2014-06"}
    assert "AWAITING_PAYMENT" in capsys.readouterr().out


def test_strict_mode_failure_prints_error_and_exits_nonzero(run, exports, capsys):
    assert run("category-prices", f"{exports}/products_text", options=["--strict"]) == 1
    assert capsys.readouterr().err.startswith("tillbook: ")


def test_missing_input_prints_error_and_exits_nonzero(run, exports, capsys):
    assert run("convert-items", f"{exports}/nowhere") == 1
    assert "nowhere" in capsys.readouterr().err


def test_merge_catalog_initializes_missing_catalog(run, exports, capsys):
    for expected_action, unexpected_action in [
        ("inserted", "kept"),
        ("kept", "inserted"),
    ]:
        assert run("merge-catalog", f"{exports}/products_text") == 0
        stdout = capsys.readouterr().out
        assert expected_action in stdout and unexpected_action not in stdout


def test_stream_reads_avro_files(run, exports, tmp_path, capsys):
    input_dirs = [f"{exports}/orders", f"{exports}/order_items"]
    assert (
        run("stream", "daily-revenue", *input_dirs, options=["--format", "avro"]) == 0
    )
    assert (
        "checkpoint" in written(tmp_path) and "total_amount" in capsys.readouterr().out
    )


def test_report_accepts_only_supported_options(run, spark, messy, messy_dir, tmp_path):
    early_date_options = ["--report-date", "1899-01-01"]
    assert run("report", "daily_revenue", messy_dir, options=early_date_options) == 1
    assert run("report", "dormant_products", messy_dir, options=early_date_options) == 0
    assert (
        spark.read.parquet(str(tmp_path / "result")).count() == messy.products.count()
    )


@pytest.mark.parametrize("job", ["daily-revenue", "item-landing"])
def test_stream_with_missing_inputs_is_rejected(run, exports, tmp_path, job):
    assert run("stream", job, f"{exports}/order_items") == 1
    assert written(tmp_path) == set()
