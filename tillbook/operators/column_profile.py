"""Exact column profiling, for checking a table's data quality before reporting on it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import FractionalType, StringType, StructField

from tillbook.functions.money import is_finite, sum_or_zero
from tillbook.runtime import create_small_dataframe

# Each value is stored in the struct field whose type can represent it exactly.
_VALUE_FIELD_TYPES = {"whole": "long", "fraction": "double", "text": "string"}


def _to_profile_struct(field: StructField) -> Column:
    target_field = "fraction" if isinstance(field.dataType, FractionalType) else "whole"
    target_field = "text" if isinstance(field.dataType, StringType) else target_field
    value_fields = (
        (col(field.name) if name == target_field else lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in _VALUE_FIELD_TYPES.items()
    )
    return struct(lit(field.name).alias("column_name"), *value_fields)


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, top value frequency, min, mean and max.

    Min, mean and max use finite values for numbers, lengths for strings, and 0 or 1 for booleans.
    All columns are profiled in a single pass. An empty input still yields one row per column.
    """
    value_counts = df.select(inline(array(*map(_to_profile_struct, df.schema))))
    value_counts = value_counts.groupBy("column_name", *_VALUE_FIELD_TYPES).count()
    zero_rows = [(name, 0) for name in df.columns]
    zero_counts = create_small_dataframe(
        df.sparkSession, zero_rows, "column_name string, count long"
    )

    measure = coalesce("fraction", "whole", length("text"))
    count = col("count")
    finite = when(is_finite(measure), measure)
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            sum_or_zero(when(measure.isNull(), count)).alias("null_count"),
            F.count(measure).alias("distinct_count"),
            F.max(when(measure.isNull(), 0).otherwise(count)).alias("top_count"),
            F.min(finite).alias("min_value"),
            (F.sum(finite * count) / F.sum(when(is_finite(measure), count))).alias(
                "mean_value"
            ),
            F.max(finite).alias("max_value"),
        )
    )
