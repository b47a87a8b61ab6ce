"""Price reports over the catalog export and the stored catalog."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import catalog, category_prices, price_tiers
from tillbook.operators.category_prices import DEFAULT_PRICE_LIMIT, PRICE_FIELDS
from tillbook.plans.common_sql import VALID_PRODUCTS_SQL, money_sql
from tillbook.sources.tables import ShopTables
from tillbook.sources.text import valid_products

_CHEAP_PRODUCTS_SQL = f"""(
    SELECT *, CAST(round(CAST(productPrice AS DOUBLE) * 100) AS HUGEINT) AS cents
    FROM {VALID_PRODUCTS_SQL} WHERE productPrice < 100)"""
_MEAN_SQL = (
    "sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))) / 100"
)


def _read_exported_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_products(ShopTables(spark, data_dir).products_text, PRICE_FIELDS)


CATEGORY_PRICE_STATS_SQL = f"""
SELECT productCatID, max(productPrice) AS max_price, count(DISTINCT productID) AS tot_products,
       {_MEAN_SQL} AS avg_price, min(productPrice) AS min_price
FROM {_CHEAP_PRODUCTS_SQL} GROUP BY 1 ORDER BY 1
"""


def category_price_stats(
    spark: SparkSession, data_dir: str, price_limit: float = DEFAULT_PRICE_LIMIT
) -> DataFrame:
    """Compute each category's price range, mean and distinct products below ``price_limit``."""
    return category_prices.category_price_stats(
        _read_exported_products(spark, data_dir), price_limit
    )


DECIMAL_CATEGORY_PRICE_STATS_SQL = f"""
SELECT productCatID, max(productPrice) AS maximum_price,
       count(DISTINCT productID) AS total_products,
       try_cast({_MEAN_SQL} AS DECIMAL(10, 2)) AS average_price, min(productPrice) AS minimum_price
FROM {_CHEAP_PRODUCTS_SQL} GROUP BY 1 ORDER BY 1
"""


def category_price_stats_sql(
    spark: SparkSession, data_dir: str, price_limit: float = DEFAULT_PRICE_LIMIT
) -> DataFrame:
    """Compute price statistics with Spark SQL, returning the mean as a decimal with scale 2."""
    return category_prices.category_price_stats_sql(
        _read_exported_products(spark, data_dir), price_limit
    )


CATEGORY_PRICE_FOLD_SQL = f"""
SELECT productCatID, CAST(greatest(max(productPrice), 0) AS FLOAT) AS max_price,
       CAST(count(*) AS INTEGER) AS tot_products,
       CAST(sum(CAST(productPrice AS DOUBLE)) / count(*) AS FLOAT) AS avg_price,
       CAST(least(min(productPrice), 9999999) AS FLOAT) AS min_price
FROM {_CHEAP_PRODUCTS_SQL} GROUP BY 1 ORDER BY 1
"""


def category_price_fold(
    spark: SparkSession, data_dir: str, price_limit: float = DEFAULT_PRICE_LIMIT
) -> DataFrame:
    """Compute price statistics with an unrounded mean and row counts instead of distinct counts."""
    return category_prices.category_price_fold(
        _read_exported_products(spark, data_dir), price_limit
    )


TOP_PRICED_PRODUCTS_SQL = """
SELECT product_id, product_cat_id, product_name, product_price,
       CAST(dense_rank() OVER (PARTITION BY product_cat_id ORDER BY product_price DESC) AS INTEGER)
           AS price_rank
FROM products WHERE isfinite(product_price) AND product_price < 100 QUALIFY price_rank <= 5
"""


def top_priced_products(
    spark: SparkSession, data_dir: str, price_limit: float = DEFAULT_PRICE_LIMIT
) -> DataFrame:
    """Return products at the five highest distinct prices below ``price_limit`` per category."""
    return catalog.top_priced_products(
        ShopTables(spark, data_dir).products, price_limit
    )


CATEGORY_PRICE_OUTLIERS_SQL = f"""
WITH priced AS (
    SELECT product_id, product_cat_id, {money_sql("product_price")} AS price
    FROM products WHERE isfinite(product_price)),
quartiles AS (
    SELECT product_cat_id, list(price ORDER BY price)[(count(*) + 3) // 4] AS lower_quartile,
           list(price ORDER BY price)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM priced GROUP BY 1)
SELECT *, CASE WHEN price < lower_quartile - 1.5 * (upper_quartile - lower_quartile) THEN 'low'
               WHEN price > upper_quartile + 1.5 * (upper_quartile - lower_quartile) THEN 'high'
          END AS side
FROM priced JOIN quartiles USING (product_cat_id) WHERE side IS NOT NULL
"""


def category_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each category using the 1.5 * IQR rule."""
    return catalog.category_price_outliers(ShopTables(spark, data_dir).products)


def category_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive budget, middle and premium tiers from each category's price distribution."""
    return price_tiers.category_price_tiers(ShopTables(spark, data_dir).products)
