"""Tests for the date, money and field-parsing functions."""

import datetime
import itertools
import math
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.builders import frame, millis
from tests.compare import collect_rows
from tillbook.functions import dates, fields, money


def evaluate(spark, function, sql_type: str, values: list) -> list:
    df = frame(spark, f"value {sql_type}", [(value,) for value in values])
    return [result for (result,) in df.select(function(col("value"))).collect()]


def evaluate_parser(spark, parse, texts: list[str]) -> list:
    return evaluate(spark, lambda _: expr(parse("value")), "string", texts)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_epoch_millis_to_date_uses_given_time_zone(spark, zone):
    dst_edge_cases = ["2014-03-09T07:59:59", "2014-03-10T07:00", "2014-11-03T07:30"]
    times = [
        1374724800000,
        0,
        *map(millis, [*dst_edge_cases, "1900-01-02", "9999-12-30"]),
    ]
    expected = [
        datetime.datetime.fromtimestamp(t // 1000, ZoneInfo(zone)).date() for t in times
    ]
    assert (
        evaluate(spark, lambda t: dates.epoch_millis_to_date(t, zone), "long", times)
        == expected
    )


def test_epoch_millis_to_date_truncates_toward_zero_and_utc_day_floors(spark):
    dec_31 = datetime.date(1969, 12, 31)
    jan_1 = datetime.date(1970, 1, 1)
    times = [-1000, -500, 86_399_999, None]
    assert evaluate(spark, dates.epoch_millis_to_date, "long", times) == [
        dec_31,
        jan_1,
        jan_1,
        None,
    ]
    assert evaluate(spark, dates.utc_day, "long", times) == [
        dec_31,
        dec_31,
        jan_1,
        None,
    ]


def test_year_and_month_extraction_does_not_require_valid_date(spark):
    texts = ["2014-07-25 00:00:00.0", "0000-00-00"]
    assert evaluate(spark, dates.year_month_of, "string", texts) == [
        "2014-07",
        "0000-00",
    ]
    assert evaluate(spark, dates.year_of, "string", texts) == ["2014", "0000"]


def generate_strings(alphabet: str, longest: int) -> list[str]:
    words = (itertools.product(alphabet, repeat=size) for size in range(longest + 1))
    return ["".join(word) for word in itertools.chain(*words)]


def parse_number_or_none(convert, text: str):
    try:
        return convert(text)
    except ValueError:
        return None


@pytest.mark.parametrize(
    "parse, bits", [(fields.parse_int, 31), (fields.parse_bigint, 63)]
)
def test_integer_parsers_accept_only_optional_sign_and_ascii_digits_in_range(
    spark, parse, bits
):
    texts = generate_strings("+-07.x", 4) + [
        f"{sign}00{2**bits + n}" for sign in "+-" for n in (-1, 0, 1)
    ]
    numbers = [parse_number_or_none(int, text) for text in texts]
    expected = [
        n if n is not None and -(2**bits) <= n < 2**bits else None for n in numbers
    ]
    assert evaluate_parser(spark, parse, texts) == expected
    assert set(
        evaluate_parser(spark, parse, [" 7", "7 ", "7\x7f", "1_0", "\uff17"])
    ) == {None}


def test_parse_price_accepts_decimals_with_optional_surrounding_spaces(spark):
    texts = generate_strings("+-5.e f", 5)
    numbers = [parse_number_or_none(float, text) for text in texts]
    with np.errstate(over="ignore"):
        expected = [n if n is None else float(np.float32(n)) for n in numbers]
    assert evaluate_parser(spark, fields.parse_price, texts) == expected


def test_cents_rounds_exact_float_value(spark):
    half_cents = np.arange(-2000, 2000) / 200
    amounts = [
        float(np.float32(x)) for x in [*half_cents, 99.99, 1234567.9, -6e12, 1e-30]
    ]
    expected = [Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP) for x in amounts]
    assert (
        evaluate(spark, lambda x: money.from_cents(money.cents(x)), "float", amounts)
        == expected
    )
    assert evaluate(spark, money.wide_cents, "float", amounts) == [
        x * 100 for x in expected
    ]


def test_cents_returns_null_for_null_and_non_finite_amounts(spark):
    invalid_amounts = [None, math.nan, math.inf, -math.inf]
    assert evaluate(spark, money.cents, "float", invalid_amounts) == [None] * 4


def test_mean_amount_rounds_half_away_from_zero(spark):
    prices = frame(
        spark, "sign int, price float", [(1, 0.25), (1, 0.5), (-1, -0.25), (-1, -0.5)]
    )
    means = prices.groupBy("sign").agg(money.rounded_mean_amount(col("price")))
    assert dict(collect_rows(means)) == {1: 0.38, -1: -0.38}
