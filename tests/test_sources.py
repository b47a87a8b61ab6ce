"""Tests for the text and Avro readers. All input lines, including malformed ones, are synthetic."""

import datetime
import math

import pytest

from tests.builders import frame, write_avro, write_lines
from tests.compare import assert_same_rows
from tests.messy_shop import (
    MALFORMED_ORDER_LINES,
    MALFORMED_PRODUCT_LINES,
    EDGE_CASE_PRODUCT_LINES,
)
from tillbook.sources import avro, text

VALID_ORDER_LINE = "1,2013-07-25 00:00:00.0,11599,CLOSED"


def test_order_reader_parses_valid_lines_and_quarantines_malformed_lines(
    spark, tmp_path
):
    valid_lines = [
        VALID_ORDER_LINE,
        VALID_ORDER_LINE,
        '+7,2014-99-99,007,"A, B"',
        "-3,2013-07-26,3000000000,",
    ]
    input_dir = write_lines(
        tmp_path / "in" / "july 1+2.txt", valid_lines + MALFORMED_ORDER_LINES * 2
    )
    orders = text.read_orders_text(spark, input_dir, str(tmp_path / "bad"))
    first_row = (1, "2013-07-25 00:00:00.0", 11599, "CLOSED")
    assert_same_rows(
        orders,
        [
            first_row,
            first_row,
            (7, "2014-99-99", 7, '"A'),
            (-3, "2013-07-26", 3_000_000_000, ""),
        ],
    )
    quarantine = spark.read.parquet(str(tmp_path / "bad")).drop("reason")
    assert_same_rows(
        quarantine, [("july 1+2.txt", line, 2) for line in MALFORMED_ORDER_LINES]
    )


def test_product_reader_preserves_text_fields_verbatim(spark, tmp_path):
    long_text = "word " * 20_000
    lines = [f'3000000001|-2| "a\\ |{long_text}|9.5|', *MALFORMED_PRODUCT_LINES]
    input_dir = write_lines(
        tmp_path / "in" / "catalog", lines + EDGE_CASE_PRODUCT_LINES
    )
    products = text.read_products_text(spark, input_dir, str(tmp_path / "bad"))
    prices = [0.5, 5.0, 20.0, 7.25, math.nan, -0.009999999776482582, math.inf]
    edge_case_rows = [
        (60 + index, 7, "name", "", price, "") for index, price in enumerate(prices)
    ]
    assert_same_rows(
        products, [(3_000_000_001, -2, ' "a\\ ', long_text, 9.5, ""), *edge_case_rows]
    )
    assert spark.read.parquet(str(tmp_path / "bad")).count() == len(
        MALFORMED_PRODUCT_LINES
    )


@pytest.mark.parametrize(
    "line, reason",
    [
        ("1,2013-07-25 00:00:00.0,11599", "too_few_fields"),
        ("5x,never,x,PAID", "bad_id"),
        ("5,never,x,PAID", "bad_date"),
        ("5,2013-07-25,x,PAID", "bad_customer"),
        ("5,2013-07-25,7,", "empty_last_field"),
    ],
)
def test_strict_mode_reports_first_error_and_source_file(spark, tmp_path, line, reason):
    input_dir = write_lines(tmp_path / "orders.txt", [VALID_ORDER_LINE, line])
    with pytest.raises(text.MalformedLineError, match=f"{reason} in orders.txt"):
        text.read_orders_text(spark, input_dir, strict=True)


def test_strict_mode_rejects_truncated_lines(spark, tmp_path):
    complete_dir = write_lines(
        tmp_path / "whole" / "catalog", ["1|2|name||9.5|image.jpg"]
    )
    truncated_dir = write_lines(tmp_path / "cut" / "catalog", ["1|2|name||9.5|"])
    assert text.read_products_text(spark, complete_dir, strict=True).count() == 1
    with pytest.raises(text.MalformedLineError):
        text.read_products_text(spark, truncated_dir, strict=True)


def test_non_strict_mode_requires_quarantine_path(spark, tmp_path):
    with pytest.raises(ValueError, match="quarantine"):
        text.read_orders_text(
            spark, write_lines(tmp_path / "orders.txt", [VALID_ORDER_LINE])
        )


def test_avro_order_reader_preserves_source_schema_and_adds_date_columns(
    spark, tmp_path
):
    schema = "order_id int, order_date long, order_customer_id int, order_status string"
    rows = [
        (1, 1374724800000, 5, " paid "),
        (1, 1374724800000, 5, " paid "),
        (2, None, None, None),
    ]
    input_dir = write_avro(frame(spark, schema, rows), tmp_path / "orders")
    orders, count = avro.read_orders_avro(spark, input_dir, "America/Los_Angeles")
    row_with_dates = (*rows[0], datetime.date(2013, 7, 25), datetime.date(2013, 7, 24))
    assert_same_rows(orders, [row_with_dates, row_with_dates, (*rows[2], None, None)])
    assert (count, orders.dtypes[0]) == (3, ("order_id", "int"))


def test_avro_items_round_trip(spark, tmp_path, messy):
    items, count = avro.read_items_avro(
        spark, write_avro(messy.items, tmp_path / "items")
    )
    assert_same_rows(items, messy.items)
    assert count == messy.items.count()
