"""Run the month-end revenue close and post the entries to an append-only ledger.

Each close includes the changes received before the end of its month. Entries are deltas from the
previous close, so a late-arriving change is an adjustment in the month it was received. All months
are closed in one pass: each order state is posted when it takes effect and reversed when it is
superseded. Months are indexed as ``year * 12 + month - 1``.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lead, lit

from tillbook.functions.dates import (
    format_month_index,
    to_month_index,
    order_day,
    utc_day,
)
from tillbook.functions.money import (
    from_cents,
    sum_cents,
    sum_or_zero,
    fail_on_overflow,
)
from tillbook.operators.order_history import (
    latest_version,
    order_versions,
    standing_orders,
)
from tillbook.operators.orders import deduplicate_items
from tillbook.runtime import materialize
from tillbook.sinks.batch_table import BatchTable
from tillbook.sinks.releases import ValidationError
from tillbook.sources.tables import ShopTables

_LEDGER_SCHEMA = (
    "closing_month string, order_month string, order_status string, posted_orders long, "
    "posted_amount decimal(18,2)"
)
_ACCOUNT_KEYS = ["order_month", "order_status"]


def close_months(
    spark: SparkSession, input_dir: str, ledger_dir: str, last_month: str | None = None
) -> DataFrame:
    """Close every open month through ``last_month`` (``yyyy-MM``) and return the full ledger.

    ``last_month`` defaults to the latest month with postings. Closed months are immutable: if
    their source data has changed, the difference is posted to the first open month.
    """
    shop = ShopTables(spark, input_dir)
    ledger = BatchTable(spark, ledger_dir, _LEDGER_SCHEMA)
    items = deduplicate_items(shop.items, "order_id", "cents")
    amounts = materialize(
        items.groupBy("order_id").agg(sum_cents("cents")), "order-amounts"
    )
    postings = _postings(shop, amounts)
    if last_month is None:
        postings = materialize(_net_postings(postings, "closing"), "postings")
        last_index = postings.agg(F.max("closing")).first()[0]
    else:
        month_start = datetime.date.fromisoformat(f"{last_month}-01")
        last_index = month_start.year * 12 + month_start.month - 1
    first_open_index = ledger.next_batch()
    if last_index is None or last_index < first_open_index:
        return ledger.read()

    posted = ledger.read().selectExpr(
        *_ACCOUNT_KEYS,
        "posted_orders AS orders",
        "CAST(posted_amount * 100 AS BIGINT) AS cents",
    )
    pending = postings.where(col("closing") <= last_index).unionByName(
        _negate_postings(posted), True
    )
    pending = pending.withColumn("closing", greatest("closing", lit(first_open_index)))
    entries = materialize(_net_postings(pending, "closing"), "entries")
    discrepancies = entries.unionByName(posted, True)
    discrepancies = _net_postings(
        discrepancies.unionByName(
            _negate_postings(_compute_closing_balance(shop, amounts, last_index)), True
        )
    )
    if (discrepancy := discrepancies.first()) is not None:
        raise ValidationError(
            f"the entries do not add up to the balance: {discrepancy}"
        )
    ledger.append(
        last_index,
        entries.select(
            format_month_index(col("closing")).alias("closing_month"),
            *_ACCOUNT_KEYS,
            col("orders").alias("posted_orders"),
            from_cents(col("cents")).alias("posted_amount"),
        ),
    )
    return ledger.read()


def _month_received() -> Column:
    return to_month_index(utc_day(col("received_at")))


def _with_order_amounts(orders: DataFrame, amounts: DataFrame) -> DataFrame:
    return orders.join(amounts, "order_id", "left").withColumns(
        {
            "order_month": format_month_index(to_month_index(order_day())),
            "orders": lit(1),
            "cents": fail_on_overflow("cents"),
        }
    )


def _postings(shop: ShopTables, amounts: DataFrame) -> DataFrame:
    """Build a posting for each order state and a reversal for each superseded state.

    Versions are pre-aggregated, so each order's window partition has at most one row per month.
    """
    order_window = Window.partitionBy("order_id").orderBy("known")
    states = (
        order_versions(shop.orders, shop.changes)
        .groupBy("order_id", _month_received().alias("known"))
        .agg(latest_version())
        .withColumn("latest", F.max("latest").over(order_window))
        .select(
            "order_id",
            "latest.*",
            "known",
            lead("known").over(order_window).alias("until"),
        )
        .where("NOT is_deleted AND order_date IS NOT NULL")
        .withColumn("since", greatest("known", to_month_index(order_day())))
        .where("until IS NULL OR since < until")
    )
    postings_sql = "stack(2, since, orders, cents, until, -orders, -cents) AS (closing, orders, cents)"
    return (
        _with_order_amounts(states, amounts)
        .selectExpr(*_ACCOUNT_KEYS, postings_sql)
        .where("closing IS NOT NULL")
    )


def _compute_closing_balance(
    shop: ShopTables, amounts: DataFrame, month: int
) -> DataFrame:
    """Compute per-order balances as of the close of ``month``, independently of the postings."""
    snapshot = standing_orders(
        shop.orders, shop.changes.where(_month_received() <= month)
    )
    balances = _with_order_amounts(
        snapshot.where(to_month_index(order_day()) <= month), amounts
    )
    return balances.select(*_ACCOUNT_KEYS, "orders", "cents")


def _negate_postings(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"orders": -col("orders"), "cents": -col("cents")})


def _net_postings(rows: DataFrame, *keys: str) -> DataFrame:
    sums = (sum_or_zero(name).alias(name) for name in ("orders", "cents"))
    return (
        rows.groupBy(*keys, *_ACCOUNT_KEYS)
        .agg(*sums)
        .where("orders != 0 OR cents != 0")
    )
