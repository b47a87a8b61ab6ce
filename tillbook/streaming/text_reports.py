"""Reports updated incrementally as text exports arrive. Invalid lines are quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook.functions.dates import year_month_of
from tillbook.functions.money import wide_cents
from tillbook.operators.category_prices import (
    DEFAULT_PRICE_LIMIT,
    PRICE_FIELDS,
    cheap_products,
)
from tillbook.operators.order_counts import with_period_totals
from tillbook.runtime import cached
from tillbook.scaling.key_ranges import filter_by_keys
from tillbook.sources import text
from tillbook.streaming.base import QUARANTINE_SCHEMA, StreamJob, add_to_totals


class MonthlyStatusCounts(StreamJob):
    """Count orders per month and status from a stream of order lines."""

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        self.quarantine = self.table("quarantine", QUARANTINE_SCHEMA)
        self.counts = self.table(
            "counts", "period string, order_status string, status_count long"
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return text.parse_lines(lines, text.ORDER_LAYOUT)

    def is_applied(self, batch_id: int) -> bool:
        return self.counts.has(batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        keys = {
            "period": year_month_of(col("order_date")),
            "order_status": col("order_status"),
        }
        with cached(text.count_lines(batch, **keys)) as line_counts:
            self.quarantine.append(batch_id, text.rejected(line_counts))
            counts = text.accepted(line_counts).select(
                *keys, col("copies").alias("status_count")
            )
            add_to_totals(self.counts, batch_id, counts, *keys)

    def result(self) -> DataFrame:
        return with_period_totals(self.counts.read())


class CategoryPriceStats(StreamJob):
    """Maintain per-category price statistics for streamed catalog lines within ``price_limit``.

    Every such line contributes to the min, max and mean; later lines do not overwrite earlier ones.
    Previously seen products are stored, so each batch adds only new products to the distinct count.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        price_limit: float = DEFAULT_PRICE_LIMIT,
    ):
        super().__init__(spark, store_dir)
        self.price_limit = price_limit
        self.quarantine = self.table("quarantine", QUARANTINE_SCHEMA)
        self.seen = self.table("seen", "productID long, productCatID int")
        self.stats = self.table(
            "stats",
            "productCatID int, max_price float, min_price float, cents double, lines long, "
            "tot_products long",
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return text.prune_for_cache(
            text.parse_lines(lines, text.PRODUCT_LAYOUT), *PRICE_FIELDS
        )

    def is_applied(self, batch_id: int) -> bool:
        return self.stats.has(batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.quarantine.append(batch_id, text.rejected(batch))
            eligible_products = cheap_products(text.accepted(batch), self.price_limit)
            batch_keys = eligible_products.select(self.seen.schema.names).distinct()
            seen_keys = filter_by_keys(
                self.seen.read(before=batch_id), batch_keys, "productID"
            )
            new_keys = batch_keys.join(seen_keys, batch_keys.columns, "left_anti")
            self.seen.append(batch_id, new_keys.sortWithinPartitions("productID"))
            self.stats.replace(
                batch_id, self._updated_stats(eligible_products, batch_id)
            )
        self.seen.compact_if_due("productID")

    def _updated_stats(self, eligible_products: DataFrame, batch_id: int) -> DataFrame:
        price = col("productPrice")
        line_stats = eligible_products.select(
            "productCatID",
            price.alias("max_price"),
            price.alias("min_price"),
            wide_cents(price).alias("cents"),
            lit(1).alias("lines"),
        )
        new_products = self.seen.appended_after(batch_id - 1).select(
            "productCatID", lit(1).alias("tot_products")
        )
        return (
            self.stats.read(before=batch_id)
            .unionByName(line_stats, allowMissingColumns=True)
            .unionByName(new_products, allowMissingColumns=True)
            .groupBy("productCatID")
            .agg(
                F.max("max_price").alias("max_price"),
                F.min("min_price").alias("min_price"),
                *(
                    F.sum(name).alias(name)
                    for name in ("cents", "lines", "tot_products")
                ),
            )
        )

    def result(self) -> DataFrame:
        avg_price = (F.round(col("cents") / col("lines")) / 100).alias("avg_price")
        return self.stats.read().select(
            "productCatID", "max_price", "tot_products", avg_price, "min_price"
        )
