"""Export daily revenue from Avro orders and items, in three variants and three formats."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.operators import revenue
from tillbook.runtime import cached, materialize, run_concurrently
from tillbook.sinks.files import FORMATS, export, raise_if_exists
from tillbook.sources.avro import count_rows, read_avro

EXPORT_VARIANTS = ("double", "decimal", "raw_key")


@dataclass(frozen=True)
class RevenueExports:
    """A run's outputs, read back and keyed by variant and format, and its input order row count."""

    outputs: dict[str, dict[str, DataFrame]]
    order_rows: int

    def stacked(self) -> DataFrame:
        """Union all outputs under a common schema, tagged with ``form`` and ``target`` columns."""
        tagged_dfs = (
            df.toDF(
                "order_date", "order_status", "total_amount", "total_orders"
            ).select(
                lit(variant).alias("form"),
                lit(file_format).alias("target"),
                col("order_date").cast("string"),
                "order_status",
                col("total_amount").cast("double"),
                col("total_orders").cast("long"),
            )
            for variant, outputs_by_format in self.outputs.items()
            for file_format, df in outputs_by_format.items()
        )
        return reduce(DataFrame.union, tagged_dfs)


def run_daily_revenue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    zone: str = "UTC",
    num_files: int | None = 1,
) -> RevenueExports:
    """Compute daily revenue from ``orders`` and ``order_items`` in ``input_dir`` and export it.

    Outputs are written to ``<output_dir>/<variant>/<format>``. The variants are ``double``,
    ``decimal`` and ``raw_key``; the formats are ``text``, ``gzip`` and ``snappy``. Existing Parquet
    output is overwritten. If any text output exists, the job fails before writing anything. All
    nine outputs are derived from the materialized totals of a single join.
    """
    for variant in EXPORT_VARIANTS:
        raise_if_exists(spark, f"{output_dir}/{variant}/text")
    orders = read_avro(spark, f"{input_dir}/orders")
    items = read_avro(spark, f"{input_dir}/order_items")

    def export_variant(variant: str, report: DataFrame) -> dict[str, DataFrame]:
        sort_order = revenue.report_sort_order(report.columns[0])
        with cached(report):
            return export(
                report, f"{output_dir}/{variant}", FORMATS, num_files, sort_order
            )

    totals = revenue.revenue_by_timestamp(revenue.condensed_order_lines(orders, items))
    by_timestamp, order_row_count = run_concurrently(
        spark,
        [lambda: materialize(totals, "revenue"), lambda: count_rows(orders, "order")],
    )
    by_day = revenue.roll_up_to_days(by_timestamp, zone)
    reports = (
        by_day,
        revenue.to_decimal_report(by_day),
        revenue.to_raw_key_report(by_timestamp),
    )
    outputs = run_concurrently(
        spark,
        [partial(export_variant, *pair) for pair in zip(EXPORT_VARIANTS, reports)],
    )
    return RevenueExports(dict(zip(EXPORT_VARIANTS, outputs)), order_row_count)
