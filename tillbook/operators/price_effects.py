"""Within-product effects of price on sales. Duplicate rows are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    ln,
    regr_sxx,
    regr_sxy,
    regr_syy,
    when,
)

from tillbook.functions.dates import format_month_index, to_month_index, order_day
from tillbook.functions.money import (
    from_cents,
    is_finite,
    sum_cents,
    sum_or_zero,
    fail_on_overflow,
)
from tillbook.operators.orders import item_facts, join_orders, deduplicate_items
from tillbook.runtime import materialize
from tillbook.scaling.id_bitmaps import deduplicate_with_counts

# Estimates below this magnitude are treated as rounding error and reported as 0.
ZERO_TOLERANCE = 1e-5

# Change in units at the previous month's price, rounded half away from zero in integer arithmetic.
_VOLUME_CENTS = """
    CAST(sign(units - units_before) * sign(cents_before) AS BIGINT) * (
        (abs(CAST(units - units_before AS DECIMAL(18, 0)) * 2 * cents_before) + units_before)
        DIV (2 * units_before))"""


def revenue_change_drivers(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Decompose each category's month-over-month revenue change into three effects.

    For a product with units sold in both months, the volume effect is the change in units at the
    previous month's price, and the price effect is the remainder. For any other product, the whole
    change is attributed to the assortment effect.
    """
    sales = deduplicate_items(items, "order_id", "product_id", "quantity", "cents")
    order_months = orders.select(
        "order_id", to_month_index(order_day()).alias("month")
    ).dropna()
    measures = ["units", "cents", "units_before", "cents_before"]
    stack_expr = "stack(2, month, true, units, cents, 0L, 0L, month + 1, false, 0L, 0L, units, cents)"
    product_months = (
        join_orders(sales, order_months, like=item_facts(items))
        .groupBy("product_id", "month")
        .agg(sum_or_zero("quantity").alias("units"), sum_cents("cents"))
        .join(products, "product_id")
        .withColumn("cents", fail_on_overflow("cents"))
        .selectExpr(
            "product_id",
            "product_cat_id",
            f"{stack_expr} AS (month, sold, {', '.join(measures)})",
        )
        .groupBy("product_id", "product_cat_id", "month")
        .agg(
            F.max("sold").alias("sold"), *(F.sum(name).alias(name) for name in measures)
        )
    )
    sold_in_both = F.expr("units > 0 AND units_before > 0")
    change = F.expr("cents - cents_before")
    effects = {
        "amount_change": change,
        "volume_effect": when(sold_in_both, F.expr(_VOLUME_CENTS)),
        "price_effect": when(sold_in_both, change - F.expr(_VOLUME_CENTS)),
        "assortment_effect": when(~sold_in_both, change),
    }
    totals = (
        from_cents(sum_or_zero(effect)).alias(name) for name, effect in effects.items()
    )
    monthly = product_months.groupBy("month", "product_cat_id").agg(
        F.max("sold").alias("sold"), *totals
    )
    monthly = materialize(monthly, "monthly-changes")
    last_sales_month = monthly.where("sold").agg(F.max("month")).scalar()
    return monthly.where(col("month") <= last_sales_month).select(
        format_month_index(col("month")).alias("order_month"),
        "product_cat_id",
        *effects,
    )


def category_price_elasticity(items: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate each category's price elasticity by log-log regression with product fixed effects.

    The slope of log quantity on log price is computed in closed form from each product's centred
    sums of squares, so no model fitting is needed.
    """
    quantity = col("order_item_quantity")
    price = col("order_item_product_price")
    sales = items.where((quantity > 0) & (price > 0) & is_finite(price)).select(
        "order_item_id",
        col("order_item_product_id").alias("product_id"),
        quantity,
        price,
    )
    x = ln(price)
    y = ln(quantity)
    price_varies = F.min(price) < F.max(price)
    aggregates = {
        "sale_count": count("*"),
        "sold_products": lit(1),
        "varied_products": price_varies.cast("int"),
        "xx": when(price_varies, regr_sxx(y, x)),
        "xy": when(price_varies, regr_sxy(y, x)),
        "yy": regr_syy(y, x),
    }
    category_stats = (
        deduplicate_with_counts(sales, "order_item_id")
        .groupBy("product_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .join(products, "product_id")
        .groupBy("product_cat_id")
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )
    degrees_of_freedom = "nullif(sale_count - sold_products - 1, 0)"
    estimates = {
        "elasticity": _zero_if_negligible(F.expr("xy / xx")),
        "standard_error": _zero_if_negligible(
            F.expr(f"sqrt(greatest(yy - xy * xy / xx, 0) / {degrees_of_freedom} / xx)")
        ),
    }
    return category_stats.withColumns(estimates).drop("xx", "xy", "yy")


def _zero_if_negligible(estimate: Column) -> Column:
    return when(F.abs(estimate) < ZERO_TOLERANCE, 0.0).otherwise(estimate)
