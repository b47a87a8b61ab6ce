"""Schemas for the shop's tables. All timestamps are in epoch milliseconds."""

from pyspark.sql.types import (
    BooleanType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

ORDERS_SCHEMA = (
    StructType()
    .add("order_id", LongType())
    .add("order_date", LongType())
    .add("order_customer_id", LongType())
    .add("order_status", StringType())
)

ITEMS_SCHEMA = (
    StructType()
    .add("order_item_id", LongType())
    .add("order_item_order_id", LongType())
    .add("order_item_product_id", LongType())
    .add("order_item_quantity", IntegerType())
    .add("order_item_subtotal", FloatType())
    .add("order_item_product_price", FloatType())
)

CHANGES_SCHEMA = (
    StructType()
    .add("change_id", LongType())
    .add("order_id", LongType())
    .add("order_date", LongType())
    .add("order_customer_id", LongType())
    .add("order_status", StringType())
    .add("is_deleted", BooleanType())
    .add("changed_at", LongType())
    .add("received_at", LongType())
)

PRODUCTS_SCHEMA = (
    StructType()
    .add("product_id", LongType())
    .add("product_cat_id", IntegerType())
    .add("product_name", StringType())
    .add("product_desc", StringType())
    .add("product_price", FloatType())
    .add("product_image", StringType())
)

ORDERS_TEXT_SCHEMA = (
    StructType().add("line", StringType()).add("source_file", StringType())
)

PRODUCTS_TEXT_SCHEMA = StructType().add("line", StringType())
