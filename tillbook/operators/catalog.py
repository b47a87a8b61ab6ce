"""List price rankings and outliers within each category. Only finite prices are included."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, greatest, lit, row_number, when

from tillbook.functions.money import cents, from_cents, is_finite
from tillbook.operators.category_prices import DEFAULT_PRICE_LIMIT
from tillbook.runtime import materialize
from tillbook.scaling.joins import look_up
from tillbook.scaling.quantiles import exact_quantiles


def priced_products(products: DataFrame) -> DataFrame:
    """Filter to products with a finite price and add that price as integer ``cents``."""
    price = col("product_price")
    return products.where(is_finite(price)).withColumn("cents", cents(price))


def top_priced_products(
    products: DataFrame, price_limit: float = DEFAULT_PRICE_LIMIT, top_n: int = 5
) -> DataFrame:
    """Return all products at the ``top_n`` highest prices below ``price_limit`` per category.

    Ranks distinct prices rather than products to avoid skew: a common price such as 99.99 can be
    shared by too many products to rank in a single task.
    """
    price_keys = ["product_cat_id", "product_price"]
    below_limit = col("product_price") < lit(price_limit).cast("float")
    eligible_products = priced_products(products).where(below_limit)
    rank_window = Window.partitionBy("product_cat_id").orderBy(desc("product_price"))
    top_prices = (
        eligible_products.select(*price_keys)
        .distinct()
        .withColumn("price_rank", row_number().over(rank_window))
        .where(col("price_rank") <= top_n)
    )
    product_details = eligible_products.select(
        "product_id", "product_name", *price_keys
    )
    return look_up(
        product_details, materialize(top_prices, "top-prices"), price_keys
    ).select(
        "product_id", "product_cat_id", "product_name", "product_price", "price_rank"
    )


def category_price_outliers(products: DataFrame) -> DataFrame:
    """Return products priced more than 1.5 * IQR outside their category's exact quartiles."""
    group_keys = ["product_cat_id"]
    prices = priced_products(products).select("product_id", *group_keys, "cents")
    probabilities = {"lower": Fraction(1, 4), "upper": Fraction(3, 4)}
    quartiles = materialize(
        exact_quantiles(prices, group_keys, "cents", probabilities), "quartiles"
    )
    price = col("cents")
    q1 = col("lower")
    q3 = col("upper")
    distance = greatest(q1 - price, price - q3)
    return (
        look_up(prices, quartiles, group_keys)
        .where(2 * distance > 3 * (q3 - q1))
        .select(
            "product_id",
            "product_cat_id",
            from_cents(price).alias("price"),
            from_cents(q1).alias("lower_quartile"),
            from_cents(q3).alias("upper_quartile"),
            when(price < q1, "low").otherwise("high").alias("side"),
        )
    )
