"""Sales reports by product and category.

Duplicate rows are counted once, and each subtotal is rounded to cents before it is summed.
The catalog grows with the business, so it is broadcast only when it is small enough.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_diff,
    desc,
    lit,
    row_number,
    signum,
    trunc,
    try_divide,
    when,
)

from tillbook.functions.dates import order_day, year_month_of
from tillbook.functions.money import (
    cents,
    from_cents,
    is_finite,
    sum_cents,
    sum_or_zero,
    fail_on_overflow,
)
from tillbook.operators.category_prices import DEFAULT_PRICE_LIMIT
from tillbook.operators.orders import (
    dated_orders,
    item_facts,
    join_orders,
    deduplicate_items,
)
from tillbook.scaling.joins import look_up
from tillbook.scaling.ordered import OrderedRows, preceding_sum

# A product gets the first class whose threshold exceeds the cumulative revenue % ranked above it.
REVENUE_CLASSES = {"A": 80, "B": 95}
LAST_REVENUE_CLASS = "C"


def _order_days(orders: DataFrame) -> DataFrame:
    orders_with_date = orders.where(col("order_date").isNotNull())
    return orders_with_date.select("order_id", order_day().alias("day"))


def category_sales(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum ``units`` and ``cents`` per dated order and category, and add the order's ``day``.

    Null and unknown products are grouped under a null category. Items are pre-aggregated by
    category before the join to orders, so even a very large order adds only a few rows to it.
    """
    unique_items = deduplicate_items(
        items, "order_id", "product_id", "quantity", "cents"
    )
    categories = products.select("product_id", "product_cat_id")
    return (
        look_up(
            unique_items, categories, ["product_id"], "left", like=item_facts(items)
        )
        .groupBy("order_id", "product_cat_id")
        .agg(sum_or_zero("quantity").alias("units"), sum_cents("cents"))
        .join(dated_orders(orders), "order_id")
        .withColumn("cents", fail_on_overflow("cents"))
    )


def category_monthly_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute units, orders, revenue and share of monthly revenue per month and category."""
    monthly_sales = (
        category_sales(orders, items, products)
        .groupBy(trunc("day", "month").alias("month"), "product_cat_id")
        .agg(
            F.sum("units").alias("units"),
            count("*").alias("total_orders"),
            F.sum("cents").alias("cents"),
        )
    )
    month_cents = F.sum("cents").over(Window.partitionBy("month"))
    return monthly_sales.select(
        year_month_of(col("month")).alias("order_month"),
        "product_cat_id",
        "units",
        "total_orders",
        from_cents(col("cents")).alias("total_amount"),
        try_divide("cents", month_cents).alias("month_share"),
    )


def top_products_per_day(
    orders: DataFrame, items: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each day's ``top_n`` products by revenue, breaking ties by lowest product id.

    Spark applies the rank limit in every task before the shuffle by day, so even a peak day
    shuffles at most ``top_n`` rows per task. Product names are joined after the rank filter.
    """
    rank_window = Window.partitionBy("day").orderBy(desc("cents"), "product_id")
    sales = deduplicate_items(items, "order_id", "product_id", "cents").dropna(
        subset=["product_id"]
    )
    top_products = (
        join_orders(sales, _order_days(orders), like=item_facts(items))
        .groupBy("day", "product_id")
        .agg(sum_cents("cents"))
        .withColumn("sales_rank", row_number().over(rank_window))
        .where(col("sales_rank") <= top_n)
    )
    return top_products.join(products, "product_id", "left").select(
        col("day").alias("order_date"),
        "sales_rank",
        "product_id",
        "product_name",
        from_cents(col("cents")).alias("total_amount"),
    )


def dormant_products(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    report_date: datetime.date,
    min_idle_days: int = 90,
) -> DataFrame:
    """Return products never sold, or unsold for at least ``min_idle_days``, at ``report_date``."""
    as_of_date = lit(report_date.isoformat()).cast("date")
    sales = item_facts(items).select("order_id", "product_id").dropna()
    last_sales = (
        join_orders(sales, _order_days(orders).where(col("day") <= as_of_date))
        .groupBy("product_id")
        .agg(F.max("day").alias("last_sold_date"))
    )
    idle_days = date_diff(as_of_date, "last_sold_date")
    return (
        products.join(last_sales, "product_id", "left")
        .where(idle_days.isNull() | (idle_days >= min_idle_days))
        .select(
            "product_id",
            "product_cat_id",
            "last_sold_date",
            idle_days.alias("idle_days"),
        )
    )


def category_price_realization(
    items: DataFrame, products: DataFrame, price_limit: float = DEFAULT_PRICE_LIMIT
) -> DataFrame:
    """Compare charged revenue with list-price revenue per category, split at ``price_limit``.

    A sale is an item with a non-null quantity and a finite subtotal. Refunds and items with no
    matching order are included.
    """
    sales = (
        deduplicate_items(items, "product_id", "quantity", "cents")
        .dropna()
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), sum_cents("cents"))
    )
    price = col("product_price")
    charged_cents = sum_or_zero(fail_on_overflow("cents"))
    list_cents = sum_or_zero(col("units") * cents(price))
    return (
        products.where(is_finite(price))
        .join(sales, "product_id", "left")
        .groupBy(
            "product_cat_id", (price < lit(price_limit).cast("float")).alias("is_cheap")
        )
        .agg(
            count("*").alias("tot_products"),
            count("units").alias("sold_products"),
            from_cents(charged_cents).alias("charged_amount"),
            from_cents(list_cents).alias("list_amount"),
            try_divide(charged_cents, list_cents).alias("realization"),
        )
    )


def category_refund_rates(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute gross sales and refunds per category; the revenue reports show only the net.

    A refund is an item with a negative quantity; its units and amount are negated in the
    output. Null and unknown products are grouped under a null category.
    """
    quantity_signs = {"sold": 1, "refunded": -1}
    measures = {
        f"{prefix}_{name}": when(signum("quantity") == sign, column.cast("long") * sign)
        for name, column in {
            "units": col("quantity"),
            "cents": fail_on_overflow("cents"),
        }.items()
        for prefix, sign in quantity_signs.items()
    }
    sum_exprs = [sum_or_zero(name).alias(name) for name in measures]
    return (
        deduplicate_items(items, "product_id", "quantity", "cents")
        .withColumns(measures)
        .groupBy("product_id")
        .agg(*sum_exprs)
        .join(products, "product_id", "left")
        .groupBy("product_cat_id")
        .agg(*sum_exprs)
        .select(
            "product_cat_id",
            *(f"{prefix}_units" for prefix in quantity_signs),
            *(
                from_cents(col(f"{prefix}_cents")).alias(f"{prefix}_amount")
                for prefix in quantity_signs
            ),
            try_divide("refunded_cents", "sold_cents").alias("refund_rate"),
        )
    )


def _revenue_class(preceding: Column, total: Column) -> Column:
    preceding, total = preceding.cast("decimal(20,0)"), total.cast("decimal(20,0)")
    cases = (
        when(preceding * 100 < total * pct, name)
        for name, pct in REVENUE_CLASSES.items()
    )
    return coalesce(*cases, lit(LAST_REVENUE_CLASS))


def product_revenue_classes(items: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue."""
    product_revenue = (
        deduplicate_items(items, "product_id", "cents")
        .where(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(sum_cents("cents"))
        .where(col("cents") > 0)
        .withColumn("falling", -col("cents"))
    )
    by_revenue_desc = OrderedRows.overall(product_revenue, ["falling", "product_id"])
    total_cents = by_revenue_desc.to_frame().agg(F.sum("cents")).scalar()
    ranked = by_revenue_desc.with_columns(
        rows_before=preceding_sum(lit(1)), cents_before=preceding_sum(col("cents"))
    )
    return ranked.to_frame().select(
        "product_id",
        from_cents(col("cents")).alias("total_amount"),
        (col("rows_before") + 1).alias("sales_rank"),
        from_cents(col("cents_before") + col("cents")).alias("running_amount"),
        _revenue_class(col("cents_before"), total_cents).alias("revenue_class"),
    )
