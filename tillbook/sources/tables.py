"""Readers for the shop's six Parquet source tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas

TABLES = {
    "orders_avro": schemas.ORDERS_SCHEMA,
    "order_items_avro": schemas.ITEMS_SCHEMA,
    "order_changes": schemas.CHANGES_SCHEMA,
    "products": schemas.PRODUCTS_SCHEMA,
    "orders_text": schemas.ORDERS_TEXT_SCHEMA,
    "products_text": schemas.PRODUCTS_TEXT_SCHEMA,
}


@dataclass(frozen=True)
class ShopTables:
    """The source tables in ``data_dir``, each a file or directory named ``<name>.parquet``."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{str(self.data_dir).rstrip('/')}/{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    @property
    def orders(self) -> DataFrame:
        """The initial snapshot of orders. Rows with the same ``order_id`` are duplicates."""
        return self._read("orders_avro")

    @property
    def items(self) -> DataFrame:
        """Order items. Rows with the same ``order_item_id`` are duplicates."""
        return self._read("order_items_avro")

    @property
    def changes(self) -> DataFrame:
        """Order changes since the snapshot. Rows with the same ``change_id`` are duplicates."""
        return self._read("order_changes")

    @property
    def products(self) -> DataFrame:
        """The product catalog, with one row per product and no nulls."""
        return self._read("products")

    @property
    def orders_text(self) -> DataFrame:
        """Raw lines from the comma-delimited orders export, each with its source file."""
        return self._read("orders_text")

    @property
    def products_text(self) -> DataFrame:
        """Raw lines from the latest pipe-delimited catalog export."""
        return self._read("products_text")
