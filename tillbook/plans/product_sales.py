"""Product sales and market basket analysis reports."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import bought_together, price_effects, product_sales
from tillbook.operators.category_prices import DEFAULT_PRICE_LIMIT
from tillbook.plans.common_sql import (
    AMOUNT_SQL,
    UNIQUE_ITEMS_SQL,
    UNIQUE_LINES_SQL,
    money_sql,
)
from tillbook.sources.tables import ShopTables

REPORT_DATE = datetime.date(2015, 6, 30)

CATEGORY_MONTHLY_REVENUE_SQL = f"""
SELECT *, total_amount / nullif(sum(total_amount) OVER (PARTITION BY order_month), 0)::DOUBLE
              AS month_share
FROM (SELECT strftime(day, '%Y-%m') AS order_month, product_cat_id,
             CAST(coalesce(sum(order_item_quantity), 0) AS BIGINT) AS units,
             count(DISTINCT order_id) AS total_orders, {AMOUNT_SQL} AS total_amount
      FROM {UNIQUE_LINES_SQL} LEFT JOIN products ON product_id = order_item_product_id
      WHERE day IS NOT NULL GROUP BY 1, 2)
"""


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units, orders and share of monthly revenue per category and month."""
    tables = ShopTables(spark, data_dir)
    return product_sales.category_monthly_revenue(
        tables.orders, tables.items, tables.products
    )


TOP_PRODUCTS_PER_DAY_SQL = f"""
SELECT day AS order_date,
       CAST(row_number() OVER (PARTITION BY day ORDER BY total_amount DESC, product_id) AS INTEGER)
           AS sales_rank,
       product_id, product_name, total_amount
FROM (SELECT day, order_item_product_id AS product_id, {AMOUNT_SQL} AS total_amount
      FROM {UNIQUE_LINES_SQL} WHERE day IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)
LEFT JOIN products USING (product_id) QUALIFY sales_rank <= 5
"""


def top_products_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each day."""
    tables = ShopTables(spark, data_dir)
    return product_sales.top_products_per_day(
        tables.orders, tables.items, tables.products
    )


DORMANT_PRODUCTS_SQL = f"""
SELECT product_id, product_cat_id, max(day) AS last_sold_date,
       CAST(DATE '{REPORT_DATE}' - max(day) AS INTEGER) AS idle_days
FROM products LEFT JOIN (SELECT * FROM {UNIQUE_LINES_SQL} WHERE day <= DATE '{REPORT_DATE}')
    ON product_id = order_item_product_id
GROUP BY 1, 2 HAVING idle_days IS NULL OR idle_days >= 90
"""


def dormant_products(
    spark: SparkSession, data_dir: str, report_date: datetime.date = REPORT_DATE
) -> DataFrame:
    """Return catalog products that have never sold or have not sold for at least 90 days."""
    tables = ShopTables(spark, data_dir)
    return product_sales.dormant_products(
        tables.orders, tables.items, tables.products, report_date
    )


CATEGORY_PRICE_REALIZATION_SQL = f"""
SELECT product_cat_id, product_price < 100 AS is_cheap, count(DISTINCT product_id) AS tot_products,
       count(DISTINCT order_item_product_id) AS sold_products, {AMOUNT_SQL} AS charged_amount,
       CAST(coalesce(sum(order_item_quantity * {money_sql("product_price")}), 0) AS DECIMAL(18, 2))
           AS list_amount,
       charged_amount / nullif(list_amount, 0)::DOUBLE AS realization
FROM products LEFT JOIN (SELECT * FROM {UNIQUE_ITEMS_SQL}
                         WHERE order_item_quantity IS NOT NULL AND amount IS NOT NULL)
    ON product_id = order_item_product_id
WHERE isfinite(product_price) GROUP BY 1, 2
"""


def category_price_realization(
    spark: SparkSession, data_dir: str, price_limit: float = DEFAULT_PRICE_LIMIT
) -> DataFrame:
    """Compare charged amounts with list prices per category, split at ``price_limit``."""
    tables = ShopTables(spark, data_dir)
    return product_sales.category_price_realization(
        tables.items, tables.products, price_limit
    )


CATEGORY_REFUND_RATES_SQL = f"""
SELECT product_cat_id, coalesce(sum(units) FILTER (units > 0), 0)::BIGINT AS sold_units,
       coalesce(-sum(units) FILTER (units < 0), 0)::BIGINT AS refunded_units,
       coalesce(sum(amount) FILTER (units > 0), 0)::DECIMAL(18, 2) AS sold_amount,
       coalesce(-sum(amount) FILTER (units < 0), 0)::DECIMAL(18, 2) AS refunded_amount,
       refunded_amount / nullif(sold_amount, 0)::DOUBLE AS refund_rate
FROM (SELECT *, order_item_quantity AS units FROM {UNIQUE_ITEMS_SQL})
LEFT JOIN products ON product_id = order_item_product_id GROUP BY 1
"""


def category_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sold and refunded units and amounts per category, with the refund rate."""
    tables = ShopTables(spark, data_dir)
    return product_sales.category_refund_rates(tables.items, tables.products)


PRODUCT_REVENUE_CLASSES_SQL = f"""
SELECT *, CASE WHEN running_amount - total_amount < 0.80 * sum(total_amount) OVER () THEN 'A'
               WHEN running_amount - total_amount < 0.95 * sum(total_amount) OVER () THEN 'B'
               ELSE 'C' END AS revenue_class
FROM (SELECT *, row_number() OVER best AS sales_rank,
             CAST(sum(total_amount) OVER best AS DECIMAL(18, 2)) AS running_amount
      FROM (SELECT order_item_product_id AS product_id, {AMOUNT_SQL} AS total_amount
            FROM {UNIQUE_ITEMS_SQL} WHERE product_id IS NOT NULL GROUP BY 1 HAVING total_amount > 0)
      WINDOW best AS (ORDER BY total_amount DESC, product_id))
"""


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products into ABC classes: the first 80% of revenue, the next 15% and the rest."""
    return product_sales.product_revenue_classes(ShopTables(spark, data_dir).items)


_BASKETS_SQL = """
members AS (
    SELECT DISTINCT order_item_order_id AS basket, order_item_product_id AS product
    FROM order_items_avro WHERE basket IS NOT NULL AND product IS NOT NULL),
support AS (SELECT product, count(*) AS baskets FROM members GROUP BY 1),
pairs AS (
    SELECT product_a, product_b, shared_orders, sa.baskets AS baskets_a, sb.baskets AS baskets_b
    FROM (SELECT a.product AS product_a, b.product AS product_b, count(*) AS shared_orders
          FROM members a JOIN members b ON a.basket = b.basket AND a.product < b.product
          GROUP BY 1, 2)
    JOIN support sa ON sa.product = product_a JOIN support sb ON sb.product = product_b)"""

PRODUCT_PAIRS_SQL = f"""
WITH {_BASKETS_SQL}
SELECT product_a, product_b, shared_orders, shared_orders / baskets_a AS confidence_a,
       shared_orders / baskets_b AS confidence_b,
       shared_orders * (SELECT count(DISTINCT basket) FROM members) / (baskets_a * baskets_b)
           AS lift
FROM pairs WHERE shared_orders >= 3
"""


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought in the same order, with confidence and lift."""
    return bought_together.product_pairs(ShopTables(spark, data_dir).items)


PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE {_BASKETS_SQL},
links AS (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM pairs WHERE shared_orders >= 3 AND shared_orders * 10 >= greatest(baskets_a, baskets_b)),
reach AS (
    SELECT here, here AS there FROM links
    UNION SELECT reach.here, links.there FROM reach JOIN links ON links.here = reach.there)
SELECT here AS product_id, min(there) AS family_id,
       count(*) OVER (PARTITION BY min(there)) AS family_size
FROM reach GROUP BY here
"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph."""
    return bought_together.product_families(ShopTables(spark, data_dir).items)


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE {_BASKETS_SQL},
held AS (
    SELECT basket, [product] AS products FROM members
    UNION ALL
    SELECT * FROM (SELECT basket, list_append(products, product) AS grown
                   FROM held JOIN members USING (basket) WHERE product > products[-1])
    QUALIFY count(*) OVER (PARTITION BY grown) >= 10)
SELECT array_to_string(products, ',') AS product_ids, CAST(len(products) AS INTEGER) AS set_size,
       count(*) AS order_count
FROM held WHERE len(products) > 1 GROUP BY products
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets: all sets of products bought together in at least ten orders."""
    return bought_together.frequent_product_sets(ShopTables(spark, data_dir).items)


REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH monthly AS (
    SELECT product_id, product_cat_id, date_trunc('month', day) AS month,
           coalesce(sum(order_item_quantity), 0) AS units,
           CAST(coalesce(sum(amount), 0) * 100 AS HUGEINT) AS cents
    FROM {UNIQUE_LINES_SQL} JOIN products ON product_id = order_item_product_id
    WHERE day IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT product_cat_id, month, coalesce(now.cents, 0) - coalesce(old.cents, 0) AS change,
           (now.units - old.units) * old.cents AS worth,
           CASE WHEN now.units > 0 AND old.units > 0
                THEN sign(worth) * ((2 * abs(worth) + old.units) // (2 * old.units)) END AS volume
    FROM monthly AS now
    FULL JOIN (SELECT * REPLACE (month + INTERVAL 1 MONTH AS month) FROM monthly) AS old
        USING (product_id, product_cat_id, month))
SELECT order_month, product_cat_id,
       CAST(CAST(coalesce(COLUMNS('_change|_effect'), 0) AS BIGINT) * 0.01 AS DECIMAL(18, 2))
FROM (SELECT strftime(month, '%Y-%m') AS order_month, product_cat_id, sum(change) AS amount_change,
             sum(volume) AS volume_effect, sum(change - volume) AS price_effect,
             sum(change) FILTER (volume IS NULL) AS assortment_effect
      FROM compared WHERE month <= (SELECT max(month) FROM monthly) GROUP BY ALL)
"""


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's monthly revenue change into volume, price and assortment effects."""
    tables = ShopTables(spark, data_dir)
    return price_effects.revenue_change_drivers(
        tables.orders, tables.items, tables.products
    )


CATEGORY_PRICE_ELASTICITY_SQL = f"""
WITH sales AS (
    SELECT product_id, product_cat_id, ln(CAST(order_item_product_price AS DOUBLE)) AS ln_price,
           ln(order_item_quantity) AS ln_quantity
    FROM {UNIQUE_ITEMS_SQL} JOIN products ON product_id = order_item_product_id
    WHERE order_item_quantity > 0 AND order_item_product_price > 0
          AND isfinite(order_item_product_price)),
centred AS (
    SELECT *, ln_price - avg(ln_price) OVER w AS x, ln_quantity - avg(ln_quantity) OVER w AS y,
           min(ln_price) OVER w < max(ln_price) OVER w AS varied
    FROM sales WINDOW w AS (PARTITION BY product_id))
SELECT * REPLACE (if(abs(elasticity) < 1e-5, 0, elasticity) AS elasticity,
                  if(standard_error < 1e-5, 0, standard_error) AS standard_error)
FROM (SELECT product_cat_id, count(*) AS sale_count, count(DISTINCT product_id) AS sold_products,
             count(DISTINCT product_id) FILTER (varied) AS varied_products,
             sum(x * y) / sum(x * x) FILTER (varied) AS elasticity,
             sqrt(abs(sum(y * y) - elasticity * sum(x * y)) / sum(x * x)
                  / nullif(sale_count - sold_products - 1, 0)) AS standard_error
      FROM centred GROUP BY 1)
"""


def category_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand per category from the prices charged."""
    tables = ShopTables(spark, data_dir)
    return price_effects.category_price_elasticity(tables.items, tables.products)
