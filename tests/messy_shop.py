"""Generate a small synthetic shop dataset with frequent data quality issues of every kind."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.builders import DAY, HOUR, format_timestamp, millis
from tillbook.sources.tables import TABLES

FIRST_DAY = millis("2014-06-25")
MAX_ID = 2**63 - 1

ORDER_IDS = [*range(-3, 200), 3_000_000_001, MAX_ID, -MAX_ID - 1]
PRODUCT_IDS = [*range(-1, 40), 3_000_000_002]
CUSTOMER_IDS = [None, 1, 1, 1, 1, *range(2, 25), 3_000_000_003]
DAY_OFFSETS = [0, 1, 5, 6, 6, 7, 12, 36, 37, 190, 280, 281, 364, 370, 371]
TIMES_OF_DAY = [4 * HOUR, 4 * HOUR, 4 * HOUR, 0, DAY - 1]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -500,
    -1000,
    millis("1900-01-01"),
    millis("9999-12-31"),
]
STATUSES = [
    "PAID",
    "PAID",
    "HELD",
    "HELD",
    "AWAITING_PAYMENT",
    "FRAUD_CHECK",
    "CANCELLED",
]
EDGE_CASE_STATUSES = [
    None,
    "",
    " PAID",
    "paid",
    "PAID, LATE",
    '"PAID"',
    "保留",
    "\U0001f4e6",
    "Ａ",
]
PRICES = [
    0.125,
    0.25,
    0.5,
    4.99,
    19.99,
    19.99,
    45.5,
    99.99,
    100.0,
    250.0,
    0.0,
    -0.0,
    -5.0,
]
EDGE_CASE_AMOUNTS = [None, math.nan, math.inf, -math.inf, 6e7, -0.375]
PRODUCT_NAMES = [
    "Lamp",
    "lamp, red",
    'a "b"',
    "back\\",
    " pad ",
    "",
    "café",
    "café",
    "null",
]

MALFORMED_ORDER_LINES = [
    "",
    "order_id,order_date,order_customer_id,order_status",
    "5,2014-07-01 00:00:00.0,7",
    "5x,2014-07-01 00:00:00.0,7,PAID",
    " 5,2014-07-01 00:00:00.0,7,PAID",
    "5\t,2014-07-01 00:00:00.0,7,PAID",
    "٥,2014-07-01 00:00:00.0,7,PAID",
    "-,2014-07-01 00:00:00.0,7,PAID",
    "9223372036854775808,2014-07-01 00:00:00.0,7,PAID",
    "5,01/07/2014,7,PAID",
    "5,2014-07-1,7,PAID",
    "5,2014-07-01 00:00:00.0,7.0,PAID",
    "5,2014-07-01 00:00:00.0,,PAID",
]
EDGE_CASE_ORDER_LINES = [
    "+7,2014-07-01,007,PAID,surplus,fields",
    "0000000000000000000000008,0000-00-00 00:00:00.0,-1,",
    "900,2014-99-99,3,2014-07",
    "901,2013-01-01 booked 2014-07,3,PAID",
]
MALFORMED_PRODUCT_LINES = [
    "",
    "1|2|name|text|9.99",
    "x|2|name|text|9.99|",
    "1|2147483648|name|text|9.99|",
    "1|2|na|me|text|9.99|",
    *(
        f"1|2|name|text|{price}|"
        for price in ("", "3,49", "nan", "Infinity", "1f", "0x1p3", ".")
    ),
    *(f"1|2|name|text|{price}|" for price in ("-NaN", "1e", "\t5", "1 2")),
]
EDGE_CASE_PRODUCT_LINES = [
    f"{60 + index}|+07|name||{price}||surplus"
    for index, price in enumerate((".5", "5.", "2e1", " 7.25 ", "NaN", "-1E-2", "1e99"))
]


def write_table(folder: Path, name: str, rows: list[tuple], schema: StructType) -> None:
    """Write rows to the named Parquet table of the shop dataset."""
    records = [dict(zip(schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    pq.write_table(table, folder / f"{name}.parquet")


def write_empty_shop(folder: Path) -> None:
    """Write all six tables with no rows."""
    for name, schema in TABLES.items():
        write_table(folder, name, [], schema)


def write_messy_shop(folder: Path, seed: int = 1) -> None:
    """Write all six tables, skewed so one order and one product each have about 1/3 of items."""
    rng = random.Random(seed)
    orders = [_make_order(rng, order_id) for order_id in ORDER_IDS]
    products = _make_products(rng)
    items = [
        _make_item(rng, item_id) for item_id in [*range(-70, 830), MAX_ID, -MAX_ID - 1]
    ]
    resubmitted_orders, resubmitted_items = _make_resubmitted_orders(
        orders[10:30], items
    )
    rows_by_table = {
        "orders_avro": orders[2:] + resubmitted_orders,
        "order_items_avro": items + resubmitted_items,
        "order_changes": [_make_change(rng, change_id) for change_id in range(-5, 400)],
        "orders_text": _make_order_lines(rng, orders),
        "products_text": _make_product_lines(rng, products),
    }
    for name, rows in rows_by_table.items():
        rows = rows + rng.choices(rows, k=len(rows) // 8) + [rng.choice(rows)] * 20
        rng.shuffle(rows)
        write_table(folder, name, rows, TABLES[name])
    write_table(folder, "products", products, TABLES["products"])


def _sample_with_edge_cases(rng: random.Random, typical_values: list, edge_cases: list):
    return rng.choice(edge_cases if rng.random() < 0.1 else typical_values)


def _make_order(rng: random.Random, order_id: int) -> tuple:
    placed_at = FIRST_DAY + rng.choice(DAY_OFFSETS) * DAY + rng.choice(TIMES_OF_DAY)
    status = rng.choice(STATUSES * 4 + EDGE_CASE_STATUSES)
    return (
        order_id,
        _sample_with_edge_cases(rng, [placed_at], EDGE_CASE_TIMESTAMPS),
        rng.choice(CUSTOMER_IDS),
        status,
    )


def _make_item(rng: random.Random, item_id: int) -> tuple:
    order_id = (
        1
        if rng.random() < 0.3
        else _sample_with_edge_cases(rng, ORDER_IDS, [None, 555, 556])
    )
    product_id = _sample_with_edge_cases(
        rng, rng.choice([[1], [2, 3, 4], PRODUCT_IDS]), [None, 777]
    )
    quantity = rng.choice([1, 1, 2, 5, 0, -1])
    price = rng.choice(PRICES)
    subtotal = _sample_with_edge_cases(
        rng, [quantity * price], EDGE_CASE_AMOUNTS + [1.0] * 12
    )
    quantity = _sample_with_edge_cases(rng, [quantity], [None])
    price = _sample_with_edge_cases(rng, [price], EDGE_CASE_AMOUNTS)
    return item_id, order_id, product_id, quantity, subtotal, price


def _make_resubmitted_orders(
    orders: list[tuple], items: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    order_ids = {order[0] for order in orders}
    order_items = [item for item in items if item[1] in order_ids]
    return (
        [(order_id + 1000, *rest) for order_id, *rest in orders],
        [
            (5000 + index, item[1] + 1000, *item[2:])
            for index, item in enumerate(order_items[3:])
        ],
    )


def _make_change(rng: random.Random, change_id: int) -> tuple:
    order_id = 1 if rng.random() < 0.3 else rng.choice([*ORDER_IDS[::2], 555, 600])
    changed_at = FIRST_DAY + rng.randrange(160) * 6 * HOUR + rng.choice([0, 0, 1, -1])
    received_at = changed_at + rng.choice([0, 60_000, HOUR, HOUR + 1, 20 * DAY])
    return (
        change_id,
        *_make_order(rng, order_id),
        rng.random() < 0.15,
        changed_at,
        received_at,
    )


def _make_products(rng: random.Random) -> list[tuple]:
    prices = [*PRICES * 2, math.nan, math.inf, -math.inf, 9000.0, -900.0]
    descriptions = [*PRODUCT_NAMES, "two\nlines", "cr\r\nlf\r", "long " * 5000]
    return [
        (
            product_id,
            rng.choice([1, 1, 2, 3, -4]),
            rng.choice(PRODUCT_NAMES),
            rng.choice(descriptions),
            rng.choice(prices),
            rng.choice(["", "image.jpg"]),
        )
        for product_id in [*PRODUCT_IDS, *range(100, 140)]
    ]


def _make_order_lines(rng: random.Random, orders: list[tuple]) -> list[tuple]:
    def format_with_noise(order: tuple) -> str:
        fields = [
            _sample_with_edge_cases(rng, [original], [replacement])
            for original, replacement in zip(order, _make_order(rng, order[0]))
        ]
        order_id, placed_at, customer_id, status = fields
        return f"{order_id},{format_timestamp(placed_at or 0)},{customer_id},{status}"

    lines = [
        format_with_noise(order) for order in orders[:-20] + orders[:30] + orders[-3:]
    ]
    files = ["a.txt", "a.txt", "A.txt", "b c+%20.txt", "d/e.txt", ""]
    return [
        (line, rng.choice(files))
        for line in lines + MALFORMED_ORDER_LINES + EDGE_CASE_ORDER_LINES
    ]


def _make_product_lines(rng: random.Random, products: list[tuple]) -> list[tuple]:
    feed_products = products[:50] + _make_products(rng)[40:70]
    lines = ["|".join(map(str, product)) for product in feed_products]
    lines = [line for line in lines if "\n" not in line]
    return [
        (line,) for line in lines + MALFORMED_PRODUCT_LINES + EDGE_CASE_PRODUCT_LINES
    ]
