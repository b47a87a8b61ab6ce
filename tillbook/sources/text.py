"""Readers for the headerless, unquoted text exports of orders and the product catalog.

Spark's CSV reader converts empty strings to nulls, treats extra fields as malformed, and cannot
report why a line is invalid. Lines are therefore split and validated with column expressions, so
each one becomes either a typed row or a rejected record with a reason.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, replace, url_decode, when

from tillbook.functions.fields import (
    parse_bigint,
    parse_date_text,
    parse_int,
    parse_price,
)
from tillbook.sinks.files import write_parquet


class MalformedLineError(ValueError):
    """Raised when an invalid line is read in strict mode."""


@dataclass(frozen=True)
class Field:
    """A delimited field: free text, or typed with a ``parse`` function and rejection ``reason``."""

    name: str
    parse: Callable[[str], str] | None = None
    reason: str | None = None

    def read(self, raw_expr: str) -> str:
        """Return a SQL expression for the field's value, null if the text is missing or invalid."""
        return (
            f"{raw_expr if self.parse is None else self.parse(raw_expr)} AS {self.name}"
        )


@dataclass(frozen=True)
class LineLayout:
    """The ordered fields of an export. The last one is free text, and extra fields are ignored."""

    delimiter: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        """The column names of the typed rows."""
        return [field.name for field in self.fields]


ORDER_LAYOUT = LineLayout(
    ",",
    (
        Field("order_id", parse_bigint, "bad_id"),
        Field("order_date", parse_date_text, "bad_date"),
        Field("order_customer_id", parse_bigint, "bad_customer"),
        Field("order_status"),
    ),
)

PRODUCT_LAYOUT = LineLayout(
    "|",
    (
        Field("productID", parse_bigint, "bad_id"),
        Field("productCatID", parse_int, "bad_category"),
        Field("productName"),
        Field("productDesc"),
        Field("productPrice", parse_price, "bad_price"),
        Field("productImage"),
    ),
)


def _file_name() -> Column:
    # Spark percent-encodes the file name. Escape "+" so URL decoding does not turn it into a space.
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return url_decode(encoded_name).alias("source_file")


def with_file_names(text_df: DataFrame) -> DataFrame:
    """Select ``line`` and ``source_file`` from the output of Spark's text source."""
    return text_df.select(col("value").alias("line"), _file_name())


def list_source_files(lines: DataFrame) -> DataFrame:
    """List each non-empty ``source_file`` found by :func:`read_lines` without opening it."""
    spark = lines.sparkSession
    # Spark treats paths as glob patterns, so escape any glob metacharacters.
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in lines.inputFiles()
    ]
    if not paths:
        return lines.select("source_file")
    return spark.read.format("binaryFile").load(paths).select(_file_name())


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into ``line`` and ``source_file`` columns."""
    return with_file_names(spark.read.text(path))


def parse_lines(
    lines: DataFrame,
    layout: LineLayout,
    *,
    strict: bool = False,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Add the typed fields of each ``line`` and a rejection ``reason``, null for valid lines.

    With ``strict``, an empty last field is also rejected, since the line may be truncated. If
    ``wanted`` is given, free-text fields not in it are omitted, but must still be in the line.
    """
    field_exprs = [
        field.read(f"get(parts, {index})")
        for index, field in enumerate(layout.fields)
        if field.parse or wanted is None or field.name in wanted
    ]
    field_exprs.append(
        f"octet_length(get(parts, {len(layout.fields) - 1})) AS last_bytes"
    )
    reasons = {"last_bytes IS NULL": "too_few_fields"}
    reasons |= {
        f"{field.name} IS NULL": field.reason for field in layout.fields if field.reason
    }
    if strict:
        reasons["last_bytes = 0"] = "empty_last_field"
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for condition, reason in reasons.items()
    )

    split_expr = f"split(line, r'{re.escape(layout.delimiter)}', {len(layout.fields) + 1}) AS parts"
    # Filters are not pushed down through a generator, so they reuse the parsed fields instead of
    # each splitting and validating the line again.
    generator_expr = f"inline(array(struct({', '.join(field_exprs)})))"
    parsed = lines.selectExpr("*", split_expr).selectExpr("*", generator_expr)
    return parsed.selectExpr(
        "* EXCEPT (parts, last_bytes)", f"CASE {cases} END AS reason"
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed.where("reason IS NULL")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines of parsed or pre-aggregated input in quarantine format.

    The result has one row per raw ``line`` and ``source_file`` (if present), with its ``reason``
    and its occurrence count in ``copies``.
    """
    source_columns = ["source_file"] if "source_file" in parsed.columns else []
    line_count = F.sum("copies") if "copies" in parsed.columns else count("*")
    invalid_lines = parsed.where(col("reason").isNotNull())
    return invalid_lines.groupBy(*source_columns, "line", "reason").agg(
        line_count.alias("copies")
    )


def prune_for_cache(parsed: DataFrame, *fields: str) -> DataFrame:
    """Prune columns before caching, keeping ``fields`` and the raw text of invalid lines only."""
    invalid_line = when(col("reason").isNotNull(), col("line")).alias("line")
    return parsed.select("source_file", invalid_line, "reason", *fields)


def count_lines(parsed: DataFrame, **keys: Column) -> DataFrame:
    """Count valid lines by ``keys`` and invalid lines by text and source file, as ``copies``.

    This lets a single scan feed both the count reports and the quarantine.
    """
    is_valid = col("reason").isNull()
    return parsed.groupBy(
        "reason",
        *(when(~is_valid, col(name)).alias(name) for name in ("source_file", "line")),
        *(when(is_valid, key).alias(name) for name, key in keys.items()),
    ).agg(count("*").alias("copies"))


def quarantine_or_fail(
    parsed: DataFrame, quarantine_dir: str | None, *, strict: bool = False
) -> None:
    """Raise on any invalid line if ``strict``; otherwise overwrite the quarantine with rejects."""
    if strict:
        bad_row = parsed.where(col("reason").isNotNull()).first()
        if bad_row is not None:
            raise MalformedLineError(
                f"{bad_row.reason} in {bad_row.source_file}: {bad_row.line!r}"
            )
    elif quarantine_dir is None:
        raise ValueError("give a quarantine folder for invalid lines, or read strictly")
    else:
        write_parquet(rejected(parsed), quarantine_dir, num_files=None)


def valid_orders(lines: DataFrame) -> DataFrame:
    """Return one typed row per valid order line, keeping date and status verbatim."""
    return accepted(parse_lines(lines, ORDER_LAYOUT)).selectExpr(*ORDER_LAYOUT.names)


def valid_products(lines: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Return the typed ``fields`` (default: all) of valid catalog lines, keeping text verbatim."""
    parsed = parse_lines(lines, PRODUCT_LAYOUT, wanted=fields)
    return accepted(parsed).selectExpr(*(fields or PRODUCT_LAYOUT.names))


def read_orders_text(
    spark: SparkSession,
    path: str,
    quarantine_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Read comma-delimited orders. Quarantine invalid lines, or raise if ``strict``."""
    lines = read_lines(spark, path)
    quarantine_or_fail(
        parse_lines(lines, ORDER_LAYOUT, strict=strict), quarantine_dir, strict=strict
    )
    return valid_orders(lines)


def read_products_text(
    spark: SparkSession,
    path: str,
    quarantine_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Read pipe-delimited products. Quarantine invalid lines, or raise if ``strict``."""
    lines = read_lines(spark, path)
    quarantine_or_fail(
        parse_lines(lines, PRODUCT_LAYOUT, strict=strict), quarantine_dir, strict=strict
    )
    return valid_products(lines)
