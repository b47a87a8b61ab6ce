"""Readers for Avro exports, using the schema embedded in the files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.dates import epoch_millis_to_date

log = logging.getLogger(__name__)

# Spark 4 ships this class, but the "avro" short name requires the optional connector.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read an Avro file, or all Avro files in a directory."""
    return spark.read.format(AVRO_FORMAT).load(path)


def count_rows(df: DataFrame, label: str) -> int:
    """Log and return the row count of an export."""
    row_count = df.count()
    log.info("read %d %s rows", row_count, label)
    return row_count


def read_orders_avro(
    spark: SparkSession, path: str, zone: str = "UTC"
) -> tuple[DataFrame, int]:
    """Read the exported orders and return them with their row count.

    Adds two date columns derived from ``order_date``: ``utc_date`` in UTC and ``local_date`` in the
    time zone given by ``zone``.
    """
    orders = read_avro(spark, path)
    millis = col("order_date")
    orders_with_dates = orders.withColumns(
        {
            "utc_date": epoch_millis_to_date(millis),
            "local_date": epoch_millis_to_date(millis, zone),
        }
    )
    return orders_with_dates, count_rows(orders, "order")


def read_items_avro(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Read the exported order items and return them with their row count."""
    items = read_avro(spark, path)
    return items, count_rows(items, "order item")
