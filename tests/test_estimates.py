"""Tests that approximate aggregates stay within their documented error bounds."""

import datetime
import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from tests.compare import run_duckdb_query, collect_rows
from tillbook.operators import estimates
from tillbook.plans import estimates as plans
from tillbook.plans.common_sql import AMOUNT_SQL, UNIQUE_LINES_SQL

DATED_LINES_SQL = f"(SELECT * FROM {UNIQUE_LINES_SQL} WHERE day IS NOT NULL)"
DISTINCT_COUNTS_SQL = "count(DISTINCT order_id), count(DISTINCT order_customer_id)"


@pytest.fixture(params=["large_sample_dir", "messy_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide a dataset large enough to make the sketches inexact, then the messy dataset."""
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_by_period_and_date_range(spark, data_dir, tmp_path):
    result = plans.approx_period_distincts(spark, data_dir, str(tmp_path))
    estimated = {row[:2]: row[2:] for row in collect_rows(result)}
    exact = {
        (grain, period): counts
        for grain, length in {"day": 10, "month": 7, "year": 4}.items()
        for period, *counts in run_duckdb_query(
            data_dir,
            f"SELECT left(day::TEXT, {length}), {DISTINCT_COUNTS_SQL} FROM {DATED_LINES_SQL} GROUP BY 1",
        )
    }
    assert estimated.keys() == exact.keys()
    for period, counts in exact.items():
        assert list(estimated[period]) == pytest.approx(counts, rel=0.05, abs=2)

    start_date = datetime.date(2014, 6, 26)
    end_date = datetime.date(2015, 1, 1)
    sketches = spark.read.parquet(str(tmp_path / "daily_sketches"))
    range_sql = f"SELECT {DISTINCT_COUNTS_SQL} FROM {DATED_LINES_SQL} WHERE day BETWEEN '{start_date}' AND '{end_date}'"
    (range_estimates,) = collect_rows(
        estimates.approx_range_distincts(sketches, start_date, end_date)
    )
    assert range_estimates == pytest.approx(
        run_duckdb_query(data_dir, range_sql)[0], rel=0.05, abs=2
    )


def test_order_value_quantiles_are_within_rank_error(spark, data_dir):
    order_values_sql = f"SELECT day, {AMOUNT_SQL} AS value FROM {DATED_LINES_SQL} GROUP BY day, order_id"
    monthly_sql = f"SELECT left(day::TEXT, 7), list(value ORDER BY value) FROM ({order_values_sql}) GROUP BY 1"
    exact = dict(run_duckdb_query(data_dir, monthly_sql))
    result = collect_rows(plans.approx_order_value_quantiles(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(exact)
    for month, count, *quantiles in result:
        assert count == len(exact[month]) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(exact[month], value) + 1
            max_rank = bisect_right(exact[month], value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def assert_best_sellers(estimated: dict[int, int], exact: dict[int, int]) -> None:
    total = sum(exact.values())
    assert {
        product_id for product_id, count in exact.items() if count >= 0.002 * total
    } <= estimated.keys()
    for product_id, estimate in estimated.items():
        assert exact[product_id] >= 0.001 * total
        assert abs(estimate - exact[product_id]) <= math.ceil(0.0005 * total)


def test_best_sellers_are_within_error_bounds(spark, data_dir):
    counts_sql = (
        "SELECT order_item_product_id, count(*) FROM order_items_avro GROUP BY 1"
    )
    exact = {
        product_id: count
        for product_id, count in run_duckdb_query(data_dir, counts_sql)
        if product_id is not None
    }
    assert_best_sellers(
        dict(collect_rows(plans.approx_best_sellers(spark, data_dir))), exact
    )


def test_best_sellers_detects_heavy_hitter_in_long_tail_data(spark):
    row_id = col("id")
    product_id = (
        when(row_id % 500 == 0, -1).when(row_id % 1250 == 1, -2).otherwise(row_id)
    )
    items = spark.range(0, 1_000_000, 1, 5).select(
        product_id.alias("order_item_product_id")
    )
    ((best_seller_id, estimate),) = collect_rows(estimates.approx_best_sellers(items))
    assert (best_seller_id, estimate) == (-1, pytest.approx(2000, abs=500))
