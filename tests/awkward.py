"""Synthetic edge-case rows: ties, boundary values, nulls, duplicates, hot keys and deliberately invalid values.

Values are sampled from short lists to force collisions. The ids do not overlap with those in the sample tables.
"""

from datetime import timedelta
from random import Random

from tests.support import parse_utc, day, money, product

CUSTOMER_IDS = list(range(700_001, 700_016))
STORE_IDS = [3, 701, 702]
PRODUCT_IDS = [7, 70_001, 70_002, 70_003]
ORDER_IDS = list(range(7_000_001, 7_000_151))
LINE_IDS = list(range(7_000_001, 7_000_401))
VERSION_KEYS = list(range(700_001, 700_101))
UNKNOWN = -9

SPECIAL_CHARS_STORE_NAME = 'Odd, "shop" | east\n'
NAMES = [
    "Ada",
    " ADA ",
    "",
    'Bo "the|pipe", Jr.\\',
    "Two\r\nlines",
    "Zoë",
    "Buying club 7",
    "ÅSA",
    "åsa",
]
EMAILS = [
    None,
    "",
    " ",
    "none@till.example",
    "ada@postbox.example",
    "ADA@POSTBOX.EXAMPLE",
    "bo@postbox.example ",
]
CITIES = ["Ashmere", "ashmere", "Ashmere ", "Dunholt"]
SEGMENTS = ["Standard", "Loyalty", "Premium", "premium"]
STATUSES = ["completed"] * 6 + ["returned", "cancelled", "Completed", "completed "]
AMOUNTS = ["0.00", "0.01", "0.05", "2.50", "2.50", "7.35", "-0.35", "9999999999.99"]
DAYS = [
    "2022-12-31",
    "2023-01-01",
    "2023-01-31",
    "2023-02-01",
    "2023-07-04",
    "2024-02-29",
    "2024-05-31",
    "2025-07-01",
]
DATE_KEYS = [int(text.replace("-", "")) for text in DAYS] + [
    0,
    -1,
    20230230,
    20231301,
    20251202,
    20321231,
    20330101,
]
TIMESTAMPS = [
    "2024-06-01 00:00:00",
    "2024-12-24 23:59:59.999999",
    "2024-12-31 23:59:59.999999",
    "2025-01-01 00:00:00",
    "2025-01-31 23:59:59.999999",
    "2025-02-01 00:00:00",
    "2025-03-09 05:30:00",
    "2025-06-30 23:59:59.999999",
    "2025-07-01 00:00:00",
    "2025-09-01 00:00:00",
    "2025-11-01 00:00:00",
    "2025-11-01 18:00:00",
]
DELAYS = [timedelta(hours=hours) for hours in (0, 0, 0, 26, 168, 720, 5000, -24)]


def generate_edge_case_rows(seed=1):
    """Return lists of edge-case row tuples, keyed by table name."""
    pick = Random(seed).choice
    hot_customer_id = CUSTOMER_IDS[0]

    def make_profile():
        return (
            pick(NAMES),
            pick(EMAILS),
            pick(CITIES),
            pick(SEGMENTS),
            day(pick([*DAYS, "2031-01-01"])),
        )

    def pick_customer_id():
        return pick(
            [hot_customer_id, pick(CUSTOMER_IDS), pick([*CUSTOMER_IDS, UNKNOWN, 42])]
        )

    def make_order(key):
        ts = parse_utc(pick(TIMESTAMPS))
        return (
            key,
            pick_customer_id(),
            pick([*STORE_IDS * 3, UNKNOWN]),
            ts,
            pick(STATUSES),
            ts + pick(DELAYS),
        )

    def make_order_line(key):
        order_id = pick([ORDER_IDS[0], pick(ORDER_IDS), pick([*ORDER_IDS, UNKNOWN])])
        return (
            key,
            order_id,
            pick([*PRODUCT_IDS * 3, UNKNOWN]),
            pick([1, 1, 2, 3, 0, -1]),
            money(pick(AMOUNTS)),
        )

    def make_staged_sale():
        key, order_id, product_id, quantity, amount = pick(
            [order_lines[0], pick(order_lines), pick(order_lines)]
        )
        values = (
            pick_customer_id(),
            product_id,
            pick([*STORE_IDS, UNKNOWN]),
            quantity,
            money(pick(AMOUNTS[:-1])),
            amount,
        )
        sale_ts = parse_utc(pick([*TIMESTAMPS, "1969-12-31 23:59:59.5", "2099-01-01"]))
        return (
            order_id,
            key,
            sale_ts,
            *(pick([value] * 9 + [None]) for value in values),
            parse_utc(pick(TIMESTAMPS)),
        )

    def make_customer_version(key):
        validity_range = day(pick(DAYS)), day(pick([*DAYS, *["9999-12-31"] * 9]))
        return (
            key,
            pick_customer_id(),
            *make_profile()[:4],
            *validity_range,
            pick([True, False]),
        )

    def make_sales_fact(key):
        dim_keys = (
            pick([*VERSION_KEYS, UNKNOWN]),
            pick([*PRODUCT_IDS, UNKNOWN]),
            pick([*STORE_IDS, UNKNOWN]),
        )
        measures = pick([1, 2, 0]), money(pick(AMOUNTS[:-1])), money(pick(AMOUNTS))
        return (
            key,
            pick(DATE_KEYS),
            *dim_keys,
            pick([None, -1, 1, UNKNOWN]),
            ORDER_IDS[0],
            pick(LINE_IDS[:60]),
            *measures,
        )

    def make_order_update(key):
        order_id, _, _, order_ts, *_ = pick([orders[0], pick(orders[5:])])
        delay = pick(
            [*DELAYS, timedelta(hours=720, microseconds=1), timedelta(microseconds=-1)]
        )
        return (
            key,
            pick([order_id] * 9 + [UNKNOWN]),
            order_ts + delay,
            pick(["returned", "returned", *STATUSES[5:]]),
        )

    orders = [
        (
            ORDER_IDS[0],
            hot_customer_id,
            3,
            parse_utc("2025-09-01"),
            "completed",
            parse_utc("2025-09-01"),
        ),
        (
            ORDER_IDS[1],
            hot_customer_id,
            3,
            parse_utc("1969-12-31 23:59:59.5"),
            "completed",
            parse_utc("2024-06-01"),
        ),
        (
            ORDER_IDS[2],
            hot_customer_id,
            3,
            parse_utc("2033-01-01"),
            "completed",
            parse_utc("2025-11-30"),
        ),
        (
            ORDER_IDS[3],
            hot_customer_id,
            3,
            parse_utc("0002-06-01"),
            "pending",
            parse_utc("2025-11-30"),
        ),
        (
            ORDER_IDS[4],
            hot_customer_id,
            3,
            parse_utc("9999-12-31 23:59:59"),
            "pending",
            parse_utc("2025-11-30"),
        ),
        *map(make_order, ORDER_IDS[5:]),
    ]
    order_lines = [
        (key, order_id, 7, 1, money("2.50"))
        for key, order_id in zip(LINE_IDS, ORDER_IDS[:3])
    ]
    order_lines += map(make_order_line, LINE_IDS[3:])
    customer_updates = [
        (key, pick_customer_id(), parse_utc(pick(TIMESTAMPS)), *make_profile())
        for key in range(700_001, 700_061)
    ]
    customer_updates += [
        (
            710_000 + n,
            hot_customer_id,
            parse_utc("2025-01-02") + timedelta(days=4 * n),
            *make_profile(),
        )
        for n in range(60)
    ]
    order_updates = [make_order_update(key) for key in range(700_001, 700_101)]
    order_updates += [
        (key, key, parse_utc("2025-11-30"), "completed") for key in ORDER_IDS[3:5]
    ]
    staged_sales = [make_staged_sale() for _ in range(300)]
    return {
        "customers": [(key, *make_profile()) for key in CUSTOMER_IDS[:-3]],
        "customer_updates": customer_updates + customer_updates[:10],
        "stores": [
            (701, SPECIAL_CHARS_STORE_NAME, "east"),
            (702, SPECIAL_CHARS_STORE_NAME, "East"),
            (703, "Shut", "Nowhere"),
        ],
        "products": [
            product(key, price)
            for key, price in zip(PRODUCT_IDS[1:], ["0.00", "2.50", "-1.00"])
        ],
        "promotions": [(-1, "Impostor", "None", None, None, None, True)],
        "store_orders": orders,
        "order_lines": order_lines,
        "order_updates": order_updates + order_updates[:10],
        "staged_sales": staged_sales + staged_sales[:40],
        "archive_dim_customer": [make_customer_version(key) for key in VERSION_KEYS],
        "archive_fact_sales": [
            make_sales_fact(key) for key in range(7_000_001, 7_000_301)
        ],
    }
