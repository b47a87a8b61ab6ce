"""Upsert pipe-delimited product exports into the stored catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, struct, when
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.runtime import materialize
from tillbook.scaling.joins import look_up
from tillbook.sinks.batch_table import BatchTable
from tillbook.sources.text import PRODUCT_LAYOUT, accepted, parse_lines, rejected

_VALUE_COLUMNS = schemas.PRODUCTS_SCHEMA.names[1:]


class StoredCatalog:
    """Versioned catalog. Each merge writes a new version that becomes current once complete."""

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType(list(schemas.PRODUCTS_SCHEMA)).add("merge_action", "string")
        self.versions = BatchTable(spark, f"{path}/products", schema)
        self.rejects = BatchTable(
            spark, f"{path}/quarantine", "line string, reason string, copies long"
        )

    def read(self) -> DataFrame:
        """Return the products with their latest merge action: inserted, updated or kept."""
        return self.versions.read()

    def quarantine(self) -> DataFrame:
        """Return the lines rejected by the latest merge, with the rejection reason."""
        return self.rejects.read()

    def merge(self, lines: DataFrame, first_catalog: DataFrame | None = None) -> None:
        """Upsert the products in an export, leaving other products unchanged.

        Invalid lines and lines with NaN prices are rejected. If a product's remaining lines
        conflict, all are quarantined because the correct one cannot be determined.
        ``first_catalog`` is the merge target when no version has been stored yet.
        """
        parsed = _parse_product_lines(lines)
        values = struct(*_VALUE_COLUMNS)
        # A product's rows are identical if and only if their min and max structs are equal.
        updates = accepted(parsed).groupBy("product_id")
        updates = updates.agg(
            F.min(values).alias("new"),
            (F.min(values) != F.max(values)).alias("conflict"),
        )
        updates = materialize(updates, "catalog-offers")
        self.rejects.replace(
            self.rejects.next_batch(), _get_quarantined_lines(parsed, updates)
        )

        version = self.versions.next_batch()
        catalog = (
            first_catalog if version == 0 and first_catalog is not None else self.read()
        )
        existing = catalog.select("product_id", values.alias("old"))
        merged = existing.join(updates.where(~col("conflict")), "product_id", "full")
        action = (
            when(col("old").isNull(), "inserted")
            .when(col("new") != col("old"), "updated")
            .otherwise("kept")
        )
        merged = merged.withColumns(
            {"values": coalesce("new", "old"), "merge_action": action}
        )
        self.versions.replace(
            version, merged.select("product_id", "values.*", "merge_action")
        )


def _parse_product_lines(lines: DataFrame) -> DataFrame:
    parsed = parse_lines(lines.select("line"), PRODUCT_LAYOUT)
    nan_price_reason = when(isnan("productPrice"), "nan_price")
    parsed = parsed.withColumn("reason", coalesce("reason", nan_price_reason))
    return parsed.withColumnsRenamed(
        dict(zip(PRODUCT_LAYOUT.names, schemas.PRODUCTS_SCHEMA.names))
    )


def _get_quarantined_lines(parsed: DataFrame, updates: DataFrame) -> DataFrame:
    conflicts = updates.where("conflict").select("product_id", "conflict")
    reason = coalesce("reason", when(col("conflict"), "conflict"))
    lines = parsed.select("product_id", "line", "reason")
    return rejected(
        look_up(lines, conflicts, ["product_id"], "left").withColumn("reason", reason)
    )
