"""Tests that empty input tables produce empty reports instead of errors."""

import pytest

from tests.messy_shop import write_empty_shop
from tillbook.cli import get_available_reports


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty-shop")
    write_empty_shop(data_dir)
    return str(data_dir)


@pytest.mark.parametrize(
    "name", sorted(get_available_reports().keys() - {"export_column_profile"})
)
def test_report_is_empty(spark, empty_dir, name):
    assert get_available_reports()[name](spark, empty_dir).collect() == []


def test_column_profile_lists_all_columns_of_empty_tables(spark, empty_dir):
    profile = get_available_reports()["export_column_profile"](
        spark, empty_dir
    ).collect()
    assert [row[2:] for row in profile] == [(0, 0, 0, 0, None, None, None)] * 24
