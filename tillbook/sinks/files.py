"""File exports in headerless CSV and compressed Parquet formats.

An export is a single file unless ``num_files`` specifies more. For large datasets, use
``num_files=None`` so that each task writes its own file without a shuffle. With ``order_by``, rows
are sorted within each file and across files in file name order.
"""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook import filesystem
from tillbook.runtime import run_concurrently

PARQUET_CODECS = ("gzip", "snappy")
FORMATS = ("text", *PARQUET_CODECS)

# Escape quotes by doubling them rather than with a backslash, and preserve whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    # This would default to NUL, stripping NUL characters from values that contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _repartition_for_write(
    df: DataFrame, num_files: int | None, order_by: Sequence[Column | str]
) -> DataFrame:
    if num_files is None:
        return df.orderBy(*order_by) if order_by else df
    if num_files < 1:
        raise ValueError(f"num_files must be at least 1, not {num_files}")
    # Repartition rather than coalesce, which would also reduce upstream parallelism.
    if order_by:
        return df.repartitionByRange(num_files, *order_by).sortWithinPartitions(
            *order_by
        )
    return df.repartition(num_files)


def raise_if_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` already exists."""
    if filesystem.exists(spark, path):
        raise FileExistsError(f"{path} already exists and is left as it is")


def write_text_csv(
    df: DataFrame,
    path: str,
    *,
    num_files: int | None = 1,
    order_by: Sequence[Column | str] = (),
) -> None:
    """Write headerless CSV to a directory that must not already exist.

    Values containing a comma, quote or line break are quoted. Nulls are written as empty fields and
    empty strings as ``""``, so all values round-trip through :func:`read_text_csv`.
    """
    raise_if_exists(df.sparkSession, path)
    writer = _repartition_for_write(df, num_files, order_by).write.options(
        **_CSV_OPTIONS
    )
    writer.csv(path, mode="errorifexists", header=False, nullValue="", emptyValue='""')


def read_text_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files written by :func:`write_text_csv`."""
    # Spark reads "" as null by default, so set nullValue to a sentinel that matches no real value.
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex)


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    codec: str = "snappy",
    num_files: int | None = 1,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Write Parquet with the given codec, overwriting any existing output, and read it back."""
    _repartition_for_write(df, num_files, order_by).write.parquet(
        path, mode="overwrite", compression=codec
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export(
    df: DataFrame,
    folder: str,
    formats: Sequence[str] = FORMATS,
    num_files: int | None = 1,
    order_by: Sequence[Column | str] = (),
) -> dict[str, DataFrame]:
    """Write ``df`` concurrently to one subdirectory per format, and read each output back.

    Each format is ``text`` or a Parquet codec. Cache ``df`` first if it is expensive to compute.
    """

    def write_format(fmt: str) -> DataFrame:
        path = f"{folder}/{fmt}"
        if fmt != "text":
            return write_parquet(
                df, path, codec=fmt, num_files=num_files, order_by=order_by
            )
        write_text_csv(df, path, num_files=num_files, order_by=order_by)
        return read_text_csv(df.sparkSession, path, df.schema)

    outputs = run_concurrently(
        df.sparkSession, [partial(write_format, fmt) for fmt in formats]
    )
    return dict(zip(formats, outputs))
