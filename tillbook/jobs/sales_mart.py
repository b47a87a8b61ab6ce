"""Sales star schema with one fact row per item of an active order, and three dimensions.

Every dimension has an unknown member, and sold products missing from the catalog get their own
dimension rows, so an inner join with a dimension never drops a fact row.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, lit, when

from tillbook.functions.dates import order_day
from tillbook.functions.money import from_cents, sum_or_zero
from tillbook.operators.order_history import standing_orders
from tillbook.operators.orders import item_facts, deduplicate_items
from tillbook.runtime import materialize, run_concurrently
from tillbook.scaling.id_bitmaps import id_bitmaps
from tillbook.scaling.joins import look_up, salted_join
from tillbook.sinks.releases import Releases, ValidationError
from tillbook.sources.tables import ShopTables

DIMENSION_KEYS = {
    "customers": "customer_key",
    "products": "product_key",
    "dates": "date_key",
}
UNKNOWN_KEY = "unknown"

_ITEMS_SCHEMA = (
    "order_item_id long, order_id long, order_status string, customer_key string, "
    "product_key string, date_key string, quantity int, amount decimal(18,2), kind string"
)


@dataclass(frozen=True)
class SalesMart:
    """The tables of one release. Facts and quarantine are the two partitions of ``items``."""

    spark: SparkSession
    folder: str

    @classmethod
    def published_in(cls, spark: SparkSession, output_dir: str) -> "SalesMart":
        """Return the most recently published mart."""
        return cls(spark, Releases(spark, output_dir).current())

    def facts(self) -> DataFrame:
        """Return one row per item of an active order, with its dimension keys."""
        return self._items("fact")

    def quarantine(self) -> DataFrame:
        """Return one row per item that has no active order."""
        return self._items("quarantine").drop(
            "order_status", "customer_key", "date_key"
        )

    def dimension(self, name: str) -> DataFrame:
        """Read the ``customers``, ``products`` or ``dates`` dimension."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def sales(self) -> DataFrame:
        """Return denormalized facts, with dimension attributes in place of the keys."""
        joined = facts = self.facts()
        for name, key in DIMENSION_KEYS.items():
            joined = look_up(
                joined, self.dimension(name).drop("product_name"), [key], like=facts
            )
        order_columns = [
            "order_id",
            "order_date",
            "order_status",
            "order_customer_id",
            "first_order_date",
        ]
        item_columns = ["product_id", "product_cat_id", "quantity", "amount"]
        return joined.select("order_item_id", *order_columns, *item_columns)

    def validate(self, items: DataFrame) -> None:
        """Raise unless item counts reconcile and each fact matches one row in each dimension."""
        distinct_id_count = id_bitmaps(items, "order_item_id").agg(
            sum_or_zero(bit_count("present"))
        )
        count_actions = [
            lambda: distinct_id_count.first()[0],
            self.facts().count,
            self.quarantine().count,
        ]
        count_actions += [partial(self._stray_keys, name) for name in DIMENSION_KEYS]
        n_items, n_facts, n_quarantined, *invalid_key_counts = run_concurrently(
            self.spark, count_actions
        )
        if n_facts + n_quarantined != n_items:
            raise ValidationError(
                f"{n_items} items gave {n_facts} facts and {n_quarantined} rejects"
            )
        for name, count in zip(DIMENSION_KEYS, invalid_key_counts):
            if count:
                raise ValidationError(
                    f"{count} keys do not find exactly one row in {name}"
                )

    def _stray_keys(self, name: str) -> int:
        key = DIMENSION_KEYS[name]
        rows_per_key = self.dimension(name).groupBy(key).count()
        fact_keys = self.facts().select(key).distinct()
        return fact_keys.join(rows_per_key.where("count = 1"), key, "left_anti").count()

    def _items(self, kind: str) -> DataFrame:
        items = self.spark.read.schema(_ITEMS_SCHEMA).parquet(f"{self.folder}/items")
        return items.where(col("kind") == kind).drop("kind")


def run_sales_mart(spark: SparkSession, input_dir: str, output_dir: str) -> SalesMart:
    """Build, validate and publish the mart. The previous release is replaced only on success."""
    shop = ShopTables(spark, input_dir)
    orders = standing_orders(shop.orders, shop.changes).withColumn(
        "order_date", order_day()
    )
    orders = materialize(orders, "standing-orders")
    with Releases(spark, output_dir).draft() as release_dir:
        writers = {
            "items": _items(orders, shop.items).write.partitionBy("kind"),
            "customers": _build_customer_dimension(orders).write,
            "products": _build_product_dimension(shop.products, shop.items).write,
            "dates": _dates(orders).write,
        }
        write_actions = [
            partial(writer.parquet, f"{release_dir}/{name}")
            for name, writer in writers.items()
        ]
        run_concurrently(spark, write_actions)
        mart = SalesMart(spark, release_dir)
        mart.validate(shop.items)
    return mart


def _dimension_key(column: str, name: str) -> Column:
    """Build a string key, since any number could be a real ID and none can represent unknown."""
    return coalesce(col(column).cast("string"), lit(UNKNOWN_KEY)).alias(name)


def _items(orders: DataFrame, items: DataFrame) -> DataFrame:
    unique_items = deduplicate_items(
        items, "order_id", "product_id", "quantity", "cents"
    )
    active_orders = orders.withColumn("kind", lit("fact"))
    return salted_join(
        unique_items, active_orders, ["order_id"], "left", like=item_facts(items)
    ).select(
        col("item_id").alias("order_item_id"),
        "order_id",
        "order_status",
        _dimension_key("order_customer_id", "customer_key"),
        _dimension_key("product_id", "product_key"),
        _dimension_key("order_date", "date_key"),
        "quantity",
        when(F.abs("cents") < 10**18, from_cents(col("cents"))).alias("amount"),
        coalesce("kind", lit("quarantine")).alias("kind"),
    )


def _build_customer_dimension(orders: DataFrame) -> DataFrame:
    customers = orders.groupBy("order_customer_id").agg(
        F.min("order_date").alias("first_order_date")
    )
    has_customer_id = col("order_customer_id").isNotNull()
    customers = customers.withColumn(
        "first_order_date", when(has_customer_id, col("first_order_date"))
    )
    return customers.select(_dimension_key("order_customer_id", "customer_key"), "*")


def _build_product_dimension(products: DataFrame, items: DataFrame) -> DataFrame:
    sold_product_ids = item_facts(items).select("product_id").distinct()
    catalog = products.select(
        "product_id", "product_cat_id", "product_name", "product_price"
    )
    return catalog.join(sold_product_ids, "product_id", "full").select(
        _dimension_key("product_id", "product_key"), "*"
    )


def _dates(orders: DataFrame) -> DataFrame:
    date_parts = (
        f"{part}(order_date) AS {part}"
        for part in ("year", "quarter", "month", "weekday")
    )
    dates = orders.select("order_date").distinct().selectExpr("*", *date_parts)
    return dates.select(_dimension_key("order_date", "date_key"), "*")
