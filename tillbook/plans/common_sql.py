"""DuckDB subqueries shared by the reports' reference queries."""


def _parse_integer_sql(expr: str, sql_type: str) -> str:
    is_integer = f"regexp_full_match({expr}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN try_cast({expr} AS {sql_type}) END"


def day_sql(millis: str) -> str:
    """Build SQL converting epoch milliseconds to a UTC date, truncating toward zero to seconds."""
    return f"CAST(make_timestamp(({millis} // 1000) * 1000000) AS DATE)"


def money_sql(amount: str) -> str:
    """Build SQL rounding a float to cents as a decimal; non-finite values become null."""
    rounded_cents = f"CAST(round(CAST({amount} AS DOUBLE) * 100) AS DECIMAL(18, 0))"
    return f"CASE WHEN isfinite({amount}) THEN CAST({rounded_cents} * 0.01 AS DECIMAL(18, 2)) END"


AMOUNT_SQL = "CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2))"

PARSED_ORDERS_SQL = f"""(
    SELECT *, CASE WHEN order_status IS NULL THEN 'too_few_fields'
                   WHEN order_id IS NULL THEN 'bad_id'
                   WHEN NOT regexp_matches(order_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN 'bad_date'
                   WHEN order_customer_id IS NULL THEN 'bad_customer' END AS reason
    FROM (SELECT line, source_file, {_parse_integer_sql("f[1]", "BIGINT")} AS order_id, f[2] AS order_date,
                 {_parse_integer_sql("f[3]", "BIGINT")} AS order_customer_id, f[4] AS order_status
          FROM (SELECT *, string_split(line, ',') AS f FROM orders_text)))"""

PARSED_PRODUCTS_SQL = f"""(
    SELECT *, CASE WHEN productImage IS NULL THEN 'too_few_fields'
                   WHEN productID IS NULL THEN 'bad_id'
                   WHEN productCatID IS NULL THEN 'bad_category'
                   WHEN productPrice IS NULL THEN 'bad_price' END AS reason
    FROM (SELECT line, {_parse_integer_sql("f[1]", "BIGINT")} AS productID,
                 {_parse_integer_sql("f[2]", "INTEGER")} AS productCatID,
                 f[3] AS productName, f[4] AS productDesc,
                 CASE WHEN regexp_full_match(
                         f[5], ' *(NaN|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?) *')
                      THEN try_cast(trim(f[5]) AS FLOAT) END AS productPrice,
                 f[6] AS productImage
          FROM (SELECT line, string_split(line, '|') AS f FROM products_text)))"""

VALID_ORDERS_SQL = f"(SELECT * FROM {PARSED_ORDERS_SQL} WHERE reason IS NULL)"

VALID_PRODUCTS_SQL = f"(SELECT * FROM {PARSED_PRODUCTS_SQL} WHERE reason IS NULL)"

UNIQUE_ORDERS_SQL = (
    f"(SELECT DISTINCT *, {day_sql('order_date')} AS day FROM orders_avro)"
)

UNIQUE_ITEMS_SQL = f"""(
    SELECT DISTINCT *, {money_sql("order_item_subtotal")} AS amount FROM order_items_avro)"""

ALL_LINES_SQL = f"""(
    SELECT *, {day_sql("order_date")} AS day, CAST(order_item_subtotal AS DOUBLE) AS subtotal
    FROM orders_avro JOIN order_items_avro ON order_id = order_item_order_id)"""

UNIQUE_LINES_SQL = f"""(
    SELECT * FROM {UNIQUE_ORDERS_SQL} JOIN {UNIQUE_ITEMS_SQL} ON order_id = order_item_order_id)"""

LATEST_CHANGES_SQL = """(
    SELECT DISTINCT ON (order_id) * FROM order_changes ORDER BY changed_at DESC, change_id DESC)"""
