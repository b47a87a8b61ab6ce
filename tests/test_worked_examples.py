"""Edge-case tests for reports, using small inputs and hand-calculated expected results."""

import math
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import PySparkException

from tests.builders import DAY, change, frame, item, millis, order, make_product
from tests.compare import assert_same_rows
from tillbook import schemas
from tillbook.operators import (
    audits,
    catalog,
    customers,
    order_history,
    product_sales,
    revenue,
)
from tillbook.operators.bought_together import frequent_product_sets
from tillbook.operators.column_profile import column_profile
from tillbook.operators.double_submissions import double_submitted_orders
from tillbook.operators.orders import order_totals
from tillbook.operators.price_effects import (
    category_price_elasticity,
    revenue_change_drivers,
)
from tillbook.sources.text import valid_orders

JULY_1 = date(2014, 7, 1)


@pytest.fixture
def orders(spark):
    return partial(frame, spark, schemas.ORDERS_SCHEMA)


@pytest.fixture
def items(spark):
    return partial(frame, spark, schemas.ITEMS_SCHEMA)


@pytest.fixture
def changes(spark):
    return partial(frame, spark, schemas.CHANGES_SCHEMA)


@pytest.fixture
def products(spark):
    return partial(frame, spark, schemas.PRODUCTS_SCHEMA)


def test_order_totals_round_each_subtotal_and_keep_empty_orders(orders, items):
    item_rows = [
        item(1, 1, 0.125),
        item(1, 1, 0.125),
        item(2, 1, 0.125),
        item(3, 1, -0.375, quantity=-3),
    ]
    item_rows += [item(4, 1, math.nan, quantity=None), item(5, 9)]
    totals = order_totals(
        orders([order(1), order(1), order(2, None)]), items(item_rows)
    )
    expected = [
        (1, JULY_1, 1, "PAID", 4, -1, Decimal("-0.12")),
        (2, None, 1, "PAID", 0, 0, 0),
    ]
    assert_same_rows(totals, expected)


def test_amount_overflow_fails_only_reports_that_include_the_amount(
    orders, items, products
):
    oversized_items = [
        item(2, 9, 1e20),
        item(3, 9, -2e20),
        item(4, 8, 8e16),
        item(5, 8, 8e16),
    ]
    items_df = items([item(1, 1), *oversized_items])
    for report in (
        order_totals,
        customers.customer_value_scores,
        partial(product_sales.category_monthly_revenue, products=products([])),
    ):
        assert report(orders([order(1)]), items_df).first().total_amount == 10
        with pytest.raises(PySparkException, match="too large|OUT_OF_RANGE"):
            report(orders([order(9)]), items_df).collect()


def test_integrity_audit_lists_each_finding_once(orders, items, products):
    orders_df = orders([order(1), order(1), order(2, status=None)])
    item_rows = [
        item(10, 1),
        item(10, 1),
        item(11, 7, product=8),
        item(12, None, product=None),
    ]
    # The unit price 0.125 is rounded before multiplying, so the subtotal is 3 * 0.13 = 0.39.
    item_rows += [
        (13, 1, 1, 3, 0.39, 0.125),
        (14, 1, 1, 3, 0.375, 0.125),
        (15, 1, 1, 3, math.inf, 1.0),
    ]
    expected = [
        ("repeated_order", 1),
        ("incomplete_order", 2),
        ("order_without_items", 2),
    ]
    expected += [("repeated_item", 10), ("unknown_order", 11), ("unknown_product", 11)]
    expected += [("incomplete_item", 12), ("wrong_subtotal", 14)]
    findings = audits.order_integrity_audit(
        orders_df, items(item_rows), products([make_product(1)])
    )
    assert_same_rows(findings, expected)


def test_reconciliation_reports_first_applicable_finding(spark, orders):
    lines = ["+01,2014-07-01 09:00,1,PAID"] * 2 + [
        "2,2014-07-01,1,PAID",
        "3,2014-07-01,x,PAID",
    ]
    lines += ["4,2014-07-01,1,PAID", "4,2014-07-01 00:00,1,PAID", "5,2014-07-02,2,paid"]
    lines += ["6,2014-07-02,2,PAID", "7,2014-07-02,1,PAID", "8,2014-07-01,1,"]
    text_df = valid_orders(frame(spark, "line string", [(line,) for line in lines]))
    avro_df = orders([*map(order, (1, 3, 4, 5, 6, 7)), order(8, status=None)])
    findings = (
        "text_only avro_only text_conflict status_differs customer_differs date_differs"
    )
    expected = [*enumerate(findings.split(), 2), (8, "status_differs")]
    assert_same_rows(audits.order_export_reconciliation(text_df, avro_df), expected)


def test_duplicate_orders_match_on_customer_exact_timestamp_and_item_multiset(
    orders, items
):
    order_rows = [
        order(1),
        order(2, status="HELD"),
        order(3),
        order(4),
        order(5, millis("2014-07-01") + 1),
    ]
    order_rows += [order(6, customer=None), order(7, customer=None), order(8), order(9)]
    item_rows = [
        item(n * 10 + k, n, float(n), [1, None][k]) for n in range(1, 8) for k in (0, 1)
    ]
    duplicates = double_submitted_orders(
        orders(order_rows), items([*item_rows, item_rows[0], item(99, 4)])
    )
    assert_same_rows(duplicates, [(2, 1, 3), (3, 1, 3)])


def test_value_scores_count_customers_with_strictly_lower_values(orders, items):
    order_rows = [order(n, f"2014-07-0{n}", customer=min(n, 4)) for n in range(1, 6)]
    order_rows += [order(6, None, customer=1), order(7, customer=None)]
    items_df = items(
        [item(1, 1, 9.0), item(2, 2, 5.0), item(3, 3, 5.0), item(4, 6, 99.0)]
    )
    assert_same_rows(
        customers.customer_value_scores(orders(order_rows), items_df),
        [
            (1, date(2014, 7, 1), 1, 9, 1, 1, 4),
            (2, date(2014, 7, 2), 1, 5, 2, 1, 2),
            (3, date(2014, 7, 3), 1, 5, 3, 1, 2),
            (4, date(2014, 7, 5), 2, 0, 4, 4, 1),
        ],
    )


def test_cohort_retention_uses_calendar_months(orders):
    purchases = [
        (1, "2013-12-31"),
        (1, "2014-01-01"),
        (1, "2014-01-31"),
        (2, "2013-12-01"),
    ]
    purchases += [(2, "2015-02-01"), (3, "2014-01-05"), (None, "2013-01-01"), (3, None)]
    orders_df = orders(
        [order(n, day, customer) for n, (customer, day) in enumerate(purchases)]
    )
    expected = [
        ("2013-12", 0, 2, 2, 1.0),
        ("2013-12", 1, 1, 2, 0.5),
        ("2013-12", 14, 1, 2, 0.5),
    ]
    expected.append(("2014-01", 0, 1, 1, 1.0))
    assert_same_rows(customers.customer_cohort_retention(orders_df), expected)


def test_reorder_gaps_ignore_placeholder_dates(orders):
    purchases = [(1, 0), (1, "2013-01-02"), (1, "2013-01-04"), (1, "2013-01-04T09:00")]
    purchases += [
        (2, -500),
        (2, "2013-01-10"),
        (2, "2013-01-20"),
        (3, 0),
        (3, "2013-01-05"),
    ]
    orders_df = orders(
        [order(n, day, customer) for n, (customer, day) in enumerate(purchases)]
    )
    assert_same_rows(
        customers.customer_reorder_gaps(orders_df), [("2013-01", 2, 6.0, 2, 10)]
    )


def test_fulfilment_times_use_first_status_event_and_ignore_placeholder_dates(changes):
    start = millis("2014-07-01")
    feed = [
        change(1, 1, start + 10),
        change(2, 1, start + 99),
        change(3, 2, start, deleted=True),
    ]
    feed += [
        change(4, 2, start + 30),
        change(5, 3, start, placed=0),
        change(6, 4, start, placed=-500),
    ]
    times = order_history.order_fulfilment_times(changes(feed))
    assert_same_rows(times, [("2014-07", "PAID", 2, 20.0, 10, 30)])


def test_status_history_keeps_zero_length_intervals_and_closes_interval_on_delete(
    changes,
):
    feed = [change(2, 1, 10, "B"), change(1, 1, 10, "A"), change(3, 1, 20, "B")]
    feed += [change(4, 1, 30, "B", deleted=True), change(5, 1, 40, "B")]
    feed += [change(6, 1, 50, None), change(7, 1, 60, None)]
    intervals = [("A", 10, 10), ("B", 10, 30), ("B", 40, 50), (None, 50, None)]
    history = order_history.order_status_history(changes(feed * 2))
    assert_same_rows(
        history,
        [(1, version, *interval) for version, interval in enumerate(intervals, 1)],
    )


def test_status_transitions_do_not_span_deletes_and_use_lower_median(changes):
    feed = [change(1, 1, 0, "A"), change(2, 1, 0, "A"), change(3, 1, 10, "B")]
    feed += [change(4, 2, 0, "A"), change(5, 2, 30, "B")] * 2
    feed += [
        change(6, 3, 0, "A"),
        change(7, 3, 5, "A", deleted=True),
        change(8, 3, 9, "B"),
    ]
    transitions = order_history.status_transitions(changes(feed))
    assert_same_rows(
        transitions, [("A", "A", 1, 1 / 3, 0.0, 0), ("A", "B", 2, 2 / 3, 20.0, 10)]
    )


def test_backlog_uses_end_of_day_status_and_includes_days_without_changes(changes):
    feed = [change(1, 1, 0, "A"), change(2, 1, DAY - 1, "B"), change(3, 2, DAY, "B")]
    backlog = order_history.daily_status_backlog(
        changes([*feed, change(4, 1, 3 * DAY, deleted=True)])
    )
    assert_same_rows(
        backlog, [(date(1970, 1, d), "B", n) for d, n in enumerate([1, 2, 2, 1], 1)]
    )


def test_top_priced_products_use_dense_rank(products):
    prices = [100.0, math.nan, -math.inf, 99.99, 99.99, 4.0, 3.0, 2.0, 1.0, 1.0, 0.5]
    top_products = catalog.top_priced_products(
        products([make_product(n, 1, x) for n, x in enumerate(prices)])
    )
    assert_same_rows(
        top_products.select("product_id", "price_rank"),
        [*enumerate([1, 1, 2, 3, 4, 5, 5], 3)],
    )


def test_price_on_iqr_fence_is_not_an_outlier(products):
    inlier_prices = [10.0, 12.0, 14.0, 16.0, 20.0]
    rows = [
        make_product(n, 1, x)
        for n, x in enumerate([-5.0, *inlier_prices, 35.0, 35.01, math.inf])
    ]
    rows += [
        make_product(n, 2, x)
        for n, x in enumerate([-5.01, *inlier_prices, 20.0, 20.0], 10)
    ]
    expected = [
        (7, 1, Decimal("35.01"), 10, 20, "high"),
        (10, 2, Decimal("-5.01"), 10, 20, "low"),
    ]
    assert_same_rows(catalog.category_price_outliers(products(rows)), expected)


def test_category_monthly_revenue_shares_including_zero_total_month(
    orders, items, products
):
    orders_df = orders(
        [order(1), order(1), order(2), order(3, "2014-08-01"), order(4, None)]
    )
    item_rows = [
        item(1, 1),
        item(1, 1),
        item(2, 1),
        item(3, 2),
        item(4, 1, 4.0, None),
        item(5, 1, 6.0, 9),
    ]
    item_rows += [
        item(6, 3, 5.0, quantity=None),
        item(7, 3, -5.0, quantity=None),
        item(8, 4),
    ]
    monthly_revenue = product_sales.category_monthly_revenue(
        orders_df, items(item_rows), products([make_product(1)])
    )
    expected = [("2014-07", 1, 3, 2, 30, 0.75), ("2014-07", None, 2, 1, 10, 0.25)]
    assert_same_rows(monthly_revenue, [*expected, ("2014-08", 1, 0, 1, 0, None)])


def test_top_products_per_day_break_ties_by_lowest_product_id(orders, items, products):
    item_rows = [item(n, 1, 7.0 if n == 6 else 5.0, n) for n in range(1, 7)] + [
        item(9, 1, 99.0, None)
    ]
    top_products = product_sales.top_products_per_day(
        orders([order(1)]), items(item_rows), products([make_product(1)])
    )
    expected = [
        (1, 6, None, 7),
        (2, 1, "name", 5),
        (3, 2, None, 5),
        (4, 3, None, 5),
        (5, 4, None, 5),
    ]
    assert_same_rows(top_products, [(JULY_1, *row) for row in expected])


def test_product_is_dormant_at_90_days_without_sales(orders, items, products):
    days = ["2015-04-01T23:59", "2015-04-02", "2015-07-01", None]
    dormant = product_sales.dormant_products(
        orders([order(n, day) for n, day in enumerate(days)]),
        items([item(n, n, product=n) for n in range(4)]),
        products([make_product(n) for n in range(4)]),
        date(2015, 6, 30),
    )
    assert_same_rows(
        dormant, [(0, 1, date(2015, 4, 1), 90), (2, 1, None, None), (3, 1, None, None)]
    )


def test_price_realization_includes_refunds_and_splits_at_price_threshold(
    items, products
):
    item_rows = [item(1, None, 24.0, quantity=3), item(2, 1, -8.0, quantity=-1)] * 2
    item_rows += [item(3, 1, 9.0, 2, None), item(4, 1, math.nan, 2)]
    products_df = products(
        [make_product(1), make_product(2, price=99.99), make_product(3, price=100.0)]
    )
    expected = [(1, True, 2, 1, 16, 20, 0.8), (1, False, 1, 0, 0, 0, None)]
    assert_same_rows(
        product_sales.category_price_realization(items(item_rows), products_df),
        expected,
    )


def test_refunds_are_identified_by_negative_quantity(items, products):
    item_rows = [item(1, 1, 40.0, quantity=4), item(2, 1, -10.0, quantity=-1)] * 2
    item_rows += [item(3, 1, -7.0, quantity=0), item(4, 1, -2.0, 9, -2)]
    rates = product_sales.category_refund_rates(
        items(item_rows), products([make_product(1)])
    )
    assert_same_rows(rates, [(1, 4, 1, 40, 10, 0.25), (None, 0, 2, 0, 2, None)])


def test_abc_revenue_class_upper_bounds_are_inclusive(items):
    amounts = [40.0, 40.0, 15.0, 5.0, 0.0, -9.0]
    classes = product_sales.product_revenue_classes(
        items([item(n, 1, x, n) for n, x in enumerate(amounts)])
    )
    expected = [
        (0, 40, 1, 40, "A"),
        (1, 40, 2, 80, "A"),
        (2, 15, 3, 95, "B"),
        (3, 5, 4, 100, "C"),
    ]
    assert_same_rows(classes, expected)


def test_frequent_product_sets_require_min_support_of_ten_baskets(items):
    baskets = [[2, 9, 10, 10]] * 10 + [[2, 9]] + [[2, 5]] * 9
    rows = [
        (order_id, product_id)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    rows += [(None, 2), (None, 5)]
    items_df = items(
        [
            item(n, order_id, product=product_id)
            for n, (order_id, product_id) in enumerate(rows)
        ]
    )
    expected = [("2,9", 2, 11), ("2,10", 2, 10), ("9,10", 2, 10), ("2,9,10", 3, 10)]
    assert_same_rows(frequent_product_sets(items_df), expected)


def test_revenue_rollup_fans_out_duplicates_and_keeps_null_dates(orders, items):
    order_rows = [
        order(1),
        order(1),
        order(2, "2014-08-01", status=None),
        order(3, None),
        order(4),
    ]
    rollup = revenue.revenue_rollup(
        orders(order_rows), items([item(1, 1), item(2, 2, 5.0), item(3, 3, None)])
    )
    paid = ("PAID", 20.0, 1)
    null_status = (None, 5.0, 1)
    expected = [
        (grain, "unknown", "PAID", None, 1, None, 1)
        for grain in ("day", "month", "year")
    ]
    expected += [
        ("day", "2014-07-01", *paid, 20.0, 1),
        ("day", "2014-08-01", *null_status, 5.0, 1),
    ]
    expected += [
        ("month", "2014-07", *paid, 20.0, 1),
        ("month", "2014-08", *null_status, 5.0, 1),
    ]
    expected += [
        ("year", "2014", *paid, 25.0, 2),
        ("year", "2014", *null_status, 25.0, 2),
    ]
    expected += [
        ("all", "all", "PAID", 20.0, 2, 25.0, 3),
        ("all", "all", *null_status, 25.0, 3),
    ]
    assert_same_rows(rollup, expected)


def test_revenue_trend_computes_rolling_7_day_month_to_date_and_364_day_lag(
    orders, items
):
    amounts = {
        "2013-07-07": 1.0,
        "2013-07-08": 2.0,
        "2014-06-30": 4.0,
        "2014-07-01": 8.0,
    }
    amounts["2014-07-07"] = 16.0
    order_rows = [order(n, day) for n, day in enumerate(amounts)] + [
        order(9, status="HELD")
    ]
    item_rows = [item(n, n, amount) for n, amount in enumerate(amounts.values())] + [
        item(9, 9)
    ]
    trend = revenue.revenue_trend(orders(order_rows), items(item_rows)).where(
        "order_date = '2014-07-07'"
    )
    assert_same_rows(trend, [(date(2014, 7, 7), "PAID", 16.0, 24.0, 24.0, 2.0)])


def test_revenue_change_drivers_sum_to_total_change(orders, items, products):
    orders_df = orders(
        [order(1, "2013-12-31"), order(2, "2014-01-01"), order(3, "2014-04-01")]
    )
    # Selling one unit fewer gives a volume effect of -5.005; the half cent rounds away from zero.
    item_rows = [
        item(1, 1, 10.01, 1, 2),
        item(2, 2, 6.0),
        item(3, 1, 4.0, 2),
        item(4, 3),
        item(5, 3, 1.0, 9),
    ]
    drivers = revenue_change_drivers(
        orders_df, items(item_rows * 2), products([make_product(1), make_product(2)])
    )
    expected = {
        "2013-12": "14.01 0 0 14.01",
        "2014-01": "-8.01 -5.01 1 -4",
        "2014-02": "-6 0 0 -6",
        "2014-04": "10 0 0 10",
    }
    assert_same_rows(
        drivers, [(m, 1, *map(Decimal, row.split())) for m, row in expected.items()]
    )


def test_price_elasticity_uses_only_within_product_variation(items, products):
    sales = [
        (1, 4, 1.0),
        (1, 1, 2.0),
        (2, 400, 50.0),
        (2, 100, 100.0),
        (2, -1, 7.0),
        (2, 1, 0.0),
    ]
    sales += [(3, 1, 5.0), (3, 2, 5.0), (4, 1, 1.0), (4, 3, 3.0)]
    item_rows = [
        (n, None, product_id, quantity, None, price)
        for n, (product_id, quantity, price) in enumerate(sales)
    ]
    products_df = products(
        [make_product(1), make_product(2), make_product(3, 2), make_product(4, 3)]
    )
    expected = [
        (1, 4, 2, 2, -2.0, 0.0),
        (2, 2, 1, 0, None, None),
        (3, 2, 1, 1, 1.0, None),
    ]
    assert_same_rows(
        category_price_elasticity(items(item_rows * 2), products_df), expected
    )


def test_column_profile_computes_exact_distinct_counts(spark):
    columns = [
        [2**62, 2**62 + 1, None, None, None],
        [0.0, -0.0, math.nan, math.nan, 3.0],
        ["", "a", "A", "\U0001f4e6", "a"],
        [True, True, True, False, None],
    ]
    df = frame(
        spark, "id long, price float, name string, flag boolean", list(zip(*columns))
    )
    expected = [
        ("id", 5, 3, 2, 1, *[2.0**62] * 3),
        ("price", 5, 0, 3, 2, 0.0, 1.0, 3.0),
    ]
    expected += [
        ("name", 5, 0, 4, 2, 0.0, 0.8, 1.0),
        ("flag", 5, 1, 2, 3, 0.0, 0.75, 1.0),
    ]
    assert_same_rows(column_profile(df), expected)
