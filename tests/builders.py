"""Helpers for building small test datasets."""

import datetime
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.sources.avro import AVRO_FORMAT

HOUR = 3_600_000
DAY = 24 * HOUR

_EPOCH = datetime.datetime(1970, 1, 1)


def millis(utc_time: str) -> int:
    """Convert an ISO date or timestamp to epoch milliseconds."""
    elapsed = datetime.datetime.fromisoformat(utc_time) - _EPOCH
    return elapsed // datetime.timedelta(milliseconds=1)


def format_timestamp(epoch_millis: int) -> str:
    """Format epoch milliseconds in the timestamp format of the comma-delimited export."""
    return (
        f"{_EPOCH + datetime.timedelta(milliseconds=epoch_millis):%Y-%m-%d %H:%M:%S}.0"
    )


def frame(
    spark: SparkSession, schema: StructType | str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that no Python worker is needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def order(order_id, placed="2014-07-01", customer=1, status="PAID") -> tuple:
    """Build an order row. ``placed`` is an ISO timestamp, epoch milliseconds or None."""
    return (
        order_id,
        millis(placed) if isinstance(placed, str) else placed,
        customer,
        status,
    )


def item(item_id, order_id, subtotal=10.0, product=1, quantity=1) -> tuple:
    """Build an order item row, using the subtotal as its unit price."""
    return item_id, order_id, product, quantity, subtotal, subtotal


def change(
    change_id, order_id, changed_at, status="PAID", placed="2014-07-01", deleted=False
) -> tuple:
    """Build a change feed row whose arrival time equals its event time."""
    return (
        change_id,
        *order(order_id, placed, status=status),
        deleted,
        changed_at,
        changed_at,
    )


def make_product(
    product_id, category=1, price=10.0, name="name", description=""
) -> tuple:
    """Build a product catalog row."""
    return product_id, category, name, description, price, ""


def write_lines(path: Path, lines: list[str]) -> str:
    """Write a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path.parent)


def write_avro(rows: DataFrame, folder: Path) -> str:
    """Write an Avro export and return its directory."""
    rows.write.format(AVRO_FORMAT).save(str(folder))
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session configs, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
