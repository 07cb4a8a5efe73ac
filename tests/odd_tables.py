"""Small input tables that satisfy their key constraints and otherwise cover the edge cases their types allow.

All customer IDs, names and messages are synthetic, and the malformed payloads are intentional.
Values are drawn from small pools so that ties, duplicates and boundary values are common. In skewed draws,
the first value of a pool is a hot key with about a third of the rows.
"""

import datetime as dt
import json
import random
from decimal import Decimal
from pathlib import Path

from tests.support import append_parquet_file, utc_datetime

STORES = [
    (1, "Harbour", "Alba", "North"),
    (2, "Harbour", "Alba", "North"),
    (3, "Harbour", "Brig", "South"),
    (4, "harbour ", "Brig", "North"),
    (5, "", "", ""),
    (6, None, None, None),
    (-7, "Dock:7 🧺", "Čité", "South"),
    (2**40, "n" * 256, "Alba", None),
    (9, "🧺" * 255, "Brig", "g" * 101),
    (10, "Never open", "Alba", "North"),
]
PRODUCTS = [
    (10, "Tea", "Drinks"),
    (11, "Tea", "drinks"),
    (12, 'Jam, "extra"\nlarge', "Drinks "),
    (13, None, None),
    (14, "", ""),
    (-15, "Salt", "Pantry"),
    (2**41, "p" * 256, "Pantry"),
    (17, "Never sold", "c" * 101),
    *[(product_id, f"Item {product_id}", "Pantry") for product_id in range(100, 130)],
]
STORE_IDS = [*(row[0] for row in STORES[:-1]), 404, None]
PRODUCT_IDS = [*(row[0] for row in PRODUCTS if row[0] != 17), 909]
CUSTOMER_IDS = [
    "house",
    "",
    "a",
    "a ",
    "A",
    "é",
    "é",
    "￮",
    "🧺" * 255,
    "x" * 256,
    None,
    *map(str, range(30)),
]
QUANTITIES = [1, 1, 2, 2, 3, 5, 0, -1, None]
PRICES = [
    *map(Decimal, ["2.50", "2.50", "3.00", "0.01", "19.99", "0.00", "-1.00"]),
    None,
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[]",
    b"12",
    b"\xff\xfe{}",
    b'{"transaction_id": "cut',
    b'{"store_id": 1} tail',
]

_FIRST_DAY = dt.date(2023, 12, 25)


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    """Write all input tables under ``data_dir`` in random row order, splitting large tables into two files."""
    chance = _EdgeCaseRandom(seed)
    date_rows = _dates(chance)
    silver_rows = _generate_silver_rows(chance)
    tables = {
        "dim_stores": STORES,
        "dim_products": PRODUCTS,
        "dim_date": date_rows,
        "dim_customers": [
            (customer_id, chance.choice([_FIRST_DAY, None]))
            for customer_id in [*CUSTOMER_IDS[:3], "idle", *CUSTOMER_IDS[11:30]]
        ],
        "silver_sales": silver_rows,
        "fact_sales": _generate_facts(
            chance, [row[0] for row in date_rows], silver_rows
        ),
        "till_messages": _generate_messages(chance),
        "product_changes": _generate_product_changes(chance),
        "live_metrics": _generate_live_metrics(chance),
    }
    for table_name, rows in tables.items():
        shuffled = chance.sample(rows, len(rows))
        for part in (shuffled[::2], shuffled[1::2]) if len(rows) > 300 else (shuffled,):
            append_parquet_file(data_dir, table_name, part)


class _EdgeCaseRandom(random.Random):
    def skewed(self, pool):
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def rarely(self, edge_cases, default):
        return self.choice(edge_cases) if self.random() < 0.08 else default


def _date_key(day) -> int:
    return int(day.strftime("%Y%m%d"))


def _dates(chance):
    days = [
        _FIRST_DAY + dt.timedelta(days=n) for n in range(425) if n % 7 < 2 or n > 410
    ]
    rows = [
        (
            _date_key(day),
            chance.rarely([None], day),
            "Someday",
            chance.rarely([None], day.strftime("%B")),
            day.year,
        )
        for day in days
    ]
    return [*rows, (7, days[3], None, None, None)]


def _generate_silver_rows(chance):
    days = [
        "2025-02-14",
        "2025-01-31",
        "2025-02-01",
        "2025-02-28",
        "2025-03-01",
        "2000-01-01",
        "1969-12-31",
    ]
    days += ["0001-01-03", "1582-10-10", "9999-12-30"]
    rows = []
    for _ in range(500):
        sale_time = utc_datetime(
            chance.choice(["00:00:00", "12:30:00", "23:59:59.999999"]),
            chance.skewed(days),
        )
        boundary_amounts = [
            *map(
                Decimal,
                ["99999999.99", "100000000.00", "-100000000.00", "9999999999999999.99"],
            )
        ]
        row = (
            chance.rarely(
                [None, "", "s1 ", "t" * 256, "🧺" * 255], f"s{chance.skewed(range(60))}"
            ),
            chance.rarely([None], sale_time),
            chance.skewed(STORE_IDS),
            chance.skewed(["Harbour", "Old name", "", " ", None]),
            chance.skewed(["Alba", "", None]),
            chance.skewed(CUSTOMER_IDS),
            chance.rarely([None], chance.skewed(PRODUCT_IDS[:10] + [909])),
            chance.skewed(["Tea", "", None]),
            chance.skewed(["Drinks", "", None]),
            chance.choice(QUANTITIES),
            chance.choice(PRICES),
            chance.rarely(boundary_amounts, chance.choice(PRICES)),
        )
        rows += [row] * chance.rarely([2, 3], 1)
    return rows


def _generate_facts(chance, date_keys, silver_rows):
    facts = {}
    for index in range(700):
        dimension_keys = (
            chance.rarely([None, 19990101], chance.choice(date_keys)),
            chance.skewed(STORE_IDS),
            chance.skewed(CUSTOMER_IDS),
        )
        for _ in range(60 if index < 2 else chance.randint(1, 5)):
            date_key, store_id, customer_id = chance.rarely(
                [(7, 2, "a")], dimension_keys
            )
            key = f"f{index}", chance.skewed(PRODUCT_IDS)
            amount = chance.rarely(
                [None, Decimal("-40.00"), Decimal("999.99")], chance.choice(PRICES)
            )
            quantity = chance.choice(QUANTITIES)
            price = chance.choice(PRICES)
            facts[key] = (
                key[0],
                date_key,
                store_id,
                key[1],
                customer_id,
                quantity,
                price,
                amount,
            )
    for (
        sale_id,
        sale_time,
        store_id,
        _,
        _,
        customer_id,
        product_id,
        _,
        _,
        quantity,
        price,
        amount,
    ) in chance.sample(silver_rows, 150):
        if None not in (sale_id, product_id) and abs(amount or 0) < 10**8:
            date_key = chance.rarely(
                [None, 20250131], sale_time and _date_key(sale_time)
            )
            facts[sale_id, product_id] = (
                sale_id,
                date_key,
                store_id,
                product_id,
                customer_id,
                quantity,
                price,
                amount,
            )
    return list(facts.values())


def _generate_messages(chance):
    rows, arrival_time = [], utc_datetime("09:00:00")
    for index in range(450):
        arrival_time += dt.timedelta(
            seconds=chance.choice([0, 0, 30, 60, 60, 300, 600])
        )
        arrival_time = arrival_time.replace(
            microsecond=(
                max(arrival_time.microsecond, chance.rarely([1], 0)) if index % 9 else 0
            )
        )
        arrival_time = max(arrival_time, rows[-1][1]) if rows else arrival_time
        recent_payloads = [row[2] for row in rows[-40:]]
        payload = chance.rarely(
            MALFORMED_PAYLOADS,
            chance.rarely(
                recent_payloads or [None],
                _generate_payload(chance, index, arrival_time),
            ),
        )
        rows.append((index * 7 - 100, arrival_time, payload))
    return rows


def _generate_payload(chance, index, arrival_time):
    sale_time = arrival_time.replace(tzinfo=None) - dt.timedelta(
        minutes=chance.skewed([0, 0, 1, 2, 10, 11, 30, 61, 400, -3])
    )
    time_with_offset = (sale_time + dt.timedelta(hours=2)).isoformat() + "+02:00"
    edge_case_times = [
        None,
        "",
        "2025",
        "10:30:00",
        "2025-02-30T10:00:00",
        "2025-03-31",
        "1969-12-31T22:00:30Z",
        20250331,
    ]
    edge_case_prices = ["free", "4.505", 99999999.99, 1e12, None, [1]]
    edge_case_products = [None, [], {"product_id": 10}, "none"]

    def generate_line_item():
        fields = {
            "product_id": chance.rarely(
                [None, "10", 10.5, 2**70], chance.skewed(PRODUCT_IDS)
            ),
            "quantity": chance.rarely(
                ["two", 0.5, 2**31 - 1, 2**31, True], chance.choice(QUANTITIES)
            ),
            "unit_price": chance.rarely(
                edge_case_prices, chance.choice([2.5, 1.005, 0])
            ),
        }
        return chance.rarely([None, 5, [fields], {"coupon": True}], fields)

    payload = {
        "transaction_id": chance.rarely(
            [None, "", 17, "t" * 256, f"m{index // 2}", "f5"], f"m{index}"
        ),
        "timestamp_utc": chance.rarely(
            edge_case_times,
            chance.skewed([sale_time.isoformat(), str(sale_time), time_with_offset]),
        ),
        "store_id": chance.rarely(["1", 1.5, {"id": 1}], chance.skewed(STORE_IDS)),
        "customer_id": chance.rarely([42, False], chance.skewed(CUSTOMER_IDS[:12])),
        "products": chance.rarely(
            edge_case_products,
            [generate_line_item() for _ in range(chance.randint(1, 6))],
        ),
        "total_amount": chance.choice([2.5, 5, "2.50", None, "void", 1e9]),
        chance.skewed(["payment_method", "Store_ID", "note"]): chance.choice(
            ["cash", "Cash", 'a "b": 1\\', 3, None]
        ),
    }
    fields = [field for field in payload.items() if chance.random() > 0.02]
    return json.dumps(
        dict(chance.sample(fields, len(fields))), ensure_ascii=index % 2 == 0
    ).encode()


def _generate_product_changes(chance):
    timestamps = [utc_datetime(f"{hour:02}:00:00") for hour in (2, 9, 12, 15, 18, 23)]
    return [
        (
            change_id,
            chance.rarely([None], chance.skewed([10, 11, 12, 13, 909, 910])),
            chance.rarely(
                ["p" * 256, "🧺" * 255], chance.choice(["Tea", "Green tea", "", None])
            ),
            chance.rarely(
                ["c" * 101, "c" * 100], chance.choice(["Drinks", "drinks", None])
            ),
            chance.rarely([None], chance.choice(timestamps)),
        )
        for change_id in range(50)
    ]


def _generate_live_metrics(chance):
    store_names = [
        "Harbour",
        "harbour ",
        "harbour",
        "",
        "Dock:7 🧺",
        "n" * 256,
        "🧺" * 255,
        "Never open",
        "Closed",
    ]
    timestamps = [
        "2025-03-30 23:59:00",
        "2030-01-01 00:00:00",
        "2030-02-30 00:00:00",
        "2031-1-1 0:00:00",
        "soon",
        None,
    ]
    totals = [
        "1204.50",
        "1204.50",
        "-0.75",
        "0.00",
        "999999999999999999.99",
        "1.5",
        " 2.00",
        "3.00\n",
        "nan",
        None,
    ]
    keys = [*(f"live_metrics:store:{name}" for name in store_names), "Harbour"]
    return [(key, chance.choice(timestamps), chance.skewed(totals)) for key in keys]
