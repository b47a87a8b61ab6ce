"""Anonymise the IDs of customers with no orders since a cutoff date, preserving every row.

A customer is expired if they have no order dated on or after the cutoff in either order export or
the change feed. Customer IDs are read from text lines even if the other fields are malformed.
"""

import datetime
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    length,
    lit,
    substr,
    substring_index,
    when,
)

from tillbook.functions.dates import start_of_day_millis
from tillbook.functions.fields import parse_bigint, parse_date_text
from tillbook.functions.money import sum_or_zero
from tillbook.runtime import materialize, run_concurrently
from tillbook.scaling.joins import look_up
from tillbook.sinks.releases import Releases, ValidationError
from tillbook.sources.tables import TABLES, ShopTables

ANONYMOUS_CUSTOMER_ID = 0
CUSTOMER_ID_COLUMN = "order_customer_id"


@dataclass(frozen=True)
class AnonymisationResult:
    """The published tables and change counts. Does not identify the anonymised customers."""

    tables: ShopTables
    expired_customers: int
    changed_rows: dict[str, int]


def anonymise_customers(
    spark: SparkSession, input_dir: str, output_dir: str, cutoff: datetime.date
) -> AnonymisationResult:
    """Publish the three tables as one release, with expired IDs set to ``ANONYMOUS_CUSTOMER_ID``.

    The input and earlier releases are not modified, so their owner must delete them separately.
    """
    tables = get_tables_with_customer_id(ShopTables(spark, input_dir))
    activity_dfs = (
        df.select(
            CUSTOMER_ID_COLUMN,
            _is_recent(df, cutoff).alias("recent"),
            lit(name).alias("source"),
        )
        for name, df in tables.items()
    )
    table_counts = (count_if(col("source") == name).alias(name) for name in tables)
    by_customer = (
        reduce(DataFrame.union, activity_dfs)
        .dropna(subset=[CUSTOMER_ID_COLUMN])
        .groupBy(CUSTOMER_ID_COLUMN)
    )
    expired = by_customer.agg(F.max("recent").alias("recent"), *table_counts).where(
        "recent IS NOT TRUE"
    )
    expired = materialize(expired, "expired-customers")
    expired_lookup = expired.select(CUSTOMER_ID_COLUMN, lit(True).alias("expired"))
    lookup_size = expired.count()

    def write_anonymised_table(name: str, target: ShopTables) -> None:
        df = _blanked(
            look_up(
                tables[name],
                expired_lookup,
                [CUSTOMER_ID_COLUMN],
                "left",
                size=lookup_size,
            )
        )
        df.select(TABLES[name].names).write.parquet(target.path(name))

    to_anonymise = expired.where(col(CUSTOMER_ID_COLUMN) != ANONYMOUS_CUSTOMER_ID)
    with Releases(spark, output_dir).draft() as draft_dir:
        output_tables = ShopTables(spark, draft_dir)
        run_concurrently(
            spark,
            [partial(write_anonymised_table, name, output_tables) for name in tables],
        )
        id_dfs = (
            df.select(CUSTOMER_ID_COLUMN)
            for df in get_tables_with_customer_id(output_tables).values()
        )
        output_ids = reduce(DataFrame.union, id_dfs)
        if (
            num_remaining := output_ids.distinct()
            .join(to_anonymise, CUSTOMER_ID_COLUMN, "left_semi")
            .count()
        ):
            raise ValidationError(f"{num_remaining} expired customers are still named")
    num_expired, *changed_counts = to_anonymise.agg(
        count("*"), *map(sum_or_zero, tables)
    ).first()
    return AnonymisationResult(
        output_tables, num_expired, dict(zip(tables, changed_counts))
    )


def get_tables_with_customer_id(shop: ShopTables) -> dict[str, DataFrame]:
    """Return the tables that contain customer IDs, each with an ``order_customer_id`` column."""
    lines = shop.orders_text.selectExpr(
        "*", f"{parse_bigint(_csv_field_sql(2))} AS {CUSTOMER_ID_COLUMN}"
    )
    return {
        "orders_avro": shop.orders,
        "order_changes": shop.changes,
        "orders_text": lines,
    }


def _csv_field_sql(index: int) -> str:
    return f"split_part(line, ',', {index + 1})"


def _is_recent(rows: DataFrame, cutoff: datetime.date) -> Column:
    if "line" in rows.columns:
        return expr(parse_date_text(_csv_field_sql(1))) >= cutoff.isoformat()
    return col("order_date") >= start_of_day_millis(cutoff)


def _blanked(rows: DataFrame) -> DataFrame:
    column = CUSTOMER_ID_COLUMN
    replacement = lit(ANONYMOUS_CUSTOMER_ID)
    if "line" in rows.columns:
        suffix = substr("line", length(substring_index("line", ",", 3)) + 1)
        prefix = substring_index("line", ",", 2)
        column = "line"
        replacement = concat(prefix, lit(f",{ANONYMOUS_CUSTOMER_ID}"), suffix)
    return rows.withColumn(
        column, when(col("expired"), replacement).otherwise(col(column))
    )
