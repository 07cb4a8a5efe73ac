"""Test sale message parsing. All payloads are synthetic, and the malformed ones are intentional."""

import json
import random
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from tests.support import utc_datetime, collect_sorted_rows
from tillhouse.functions.json_text import object_layout, parse_json_object
from tillhouse.functions.times import (
    date_key,
    parse_iso_time,
    utc_date,
    utc_hour,
    format_utc_timestamp,
)
from tillhouse.plans.sales import message_lines
from tillhouse.schemas import SALE_SCHEMA

NON_OBJECT_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"null",
    b'"text"',
    b'[{"store_id": 1}]',
    b'{"store_id": 1',
    b'{"store_id": 1,}',
    b'{"store_id": 01}',
    b'{"store_id": NaN}',
    b"{'store_id': 1}",
    b'{"store_id": 1} tail',
    b'{"store_id": 1}],"closed":true} garbage',
    b'{"store_id": 1}],"x":[1',
    b'{"store_id": 1}{"store_id": 2}',
    b'{"store_id": 1}, {"store_id": 2}',
    b'{"note": "line\nbreak"}',
    b'{"note": "\xff"}',
    b'\xef\xbb\xbf{"store_id": 1}',
]

JSON_VALUES = [
    *[
        "null",
        "true",
        "0",
        "-0",
        "7",
        "-7",
        "2147483647",
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
    ],
    *[
        "2.0",
        "0.005",
        "-0.005",
        "1.004999",
        "1874e-2",
        "1E3",
        "99999999.994",
        "99999999.995",
        "1e99999999",
    ],
    *["1e-1000", '"-5E-99999999"', "0.0e1000"],
    *[
        '""',
        '"7"',
        '"4.505"',
        '"12,50"',
        '"1e2"',
        '"free"',
        r'"a \"b\": 1\\"',
        '"[{}]"',
        "[]",
        "[1]",
        '{"a":1}',
    ],
]


def evaluate(spark, values, data_type, expression):
    """Evaluate a column expression on each value and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"number int, value {data_type}"
    )
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("number", expression(F.col("value")))
        )
    ]


def expected_sale(payload: bytes) -> dict:
    """Build the expected sale by applying the parsing rules with Python's JSON parser."""

    def parse_integer(value, bits):
        return value if type(value) is int and -(2**bits) <= value < 2**bits else None

    def parse_money(value):
        try:
            amount = Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return amount if abs(amount) < 10**8 else None

    def parse_line_item(item):
        item = item if isinstance(item, dict) else {}
        return (
            parse_integer(item.get("product_id"), 63),
            parse_integer(item.get("quantity"), 31),
            parse_money(item.get("unit_price")),
        )

    sale = json.loads(payload, parse_float=Decimal)
    return {
        "store_id": parse_integer(sale.get("store_id"), 63),
        "products": (
            list(map(parse_line_item, sale["products"]))
            if isinstance(sale.get("products"), list)
            else None
        ),
        "total_amount": parse_money(sale.get("total_amount")),
    }


def test_malformed_and_non_object_payloads_parse_to_null(spark):
    assert set(
        evaluate(
            spark,
            NON_OBJECT_PAYLOADS,
            "binary",
            lambda value: parse_json_object(value, SALE_SCHEMA).isNull(),
        )
    ) == {True}
    assert set(evaluate(spark, NON_OBJECT_PAYLOADS, "binary", object_layout)) == {None}


def test_validation_of_fuzzed_json_matches_strict_parser(spark):
    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng = random.Random(1)
    fragments = [*']}[{,:" \n1\\', '"x"', "true", '],"x":[', "]}", ',{"x":true}', "{}"]
    texts = [
        rng.choice(['{"store_id":1}', '{"store_id":1', '{"x":[{}', ""])
        + "".join(rng.choices(fragments, k=n % 5))
        for n in range(20_000)
    ]
    parsed_flags = evaluate(
        spark,
        [text.encode() for text in texts],
        "binary",
        lambda v: parse_json_object(v, SALE_SCHEMA).isNotNull(),
    )
    assert [
        text
        for text, is_parsed in zip(texts, parsed_flags)
        if is_parsed != is_object(text)
    ] == []


def test_random_message_fields_match_reference_parser(spark):
    rng = random.Random(3)

    def random_object(names, make_value):
        members = [
            f'"{name}"{rng.choice([":", " : "])}{make_value(name)}'
            for name in rng.choices(names, k=5)
        ]
        return "{" + ",".join(members) + "}"

    def random_value(name):
        if name == "products" and rng.random() < 0.9:
            return (
                "["
                + ",".join(random_line_item() for _ in range(rng.randint(0, 3)))
                + "]"
            )
        return rng.choice(JSON_VALUES) if rng.random() < 0.2 else "3"

    def random_line_item():
        names = ["product_id", "quantity", "unit_price", r"unit_price", "Quantity"]
        return (
            random_object(names, random_value)
            if rng.random() < 0.9
            else rng.choice(JSON_VALUES)
        )

    payloads = [
        random_object(
            ["store_id", "products", "total_amount", "note"], random_value
        ).encode()
        for _ in range(3000)
    ]
    for payload, sale in zip(
        payloads,
        evaluate(
            spark,
            payloads,
            "binary",
            lambda value: parse_json_object(value, SALE_SCHEMA),
        ),
    ):
        lines = sale["products"] and [
            tuple(line.values()) if line else (None,) * 3 for line in sale["products"]
        ]
        actual = {
            "store_id": sale["store_id"],
            "products": lines,
            "total_amount": sale["total_amount"],
        }
        assert actual == expected_sale(payload), payload


def test_string_field_accepts_any_json_value(spark):
    cases = {
        '" a\\u00e9\\n"': " aé\n",
        '""': "",
        "17": "17",
        "true": "true",
        "[1,2]": "[1,2]",
        "null": None,
    }
    verbatim_values = [
        "1.50",
        "12345678901234567890.5",
        "-0",
        "1E5",
        "1e999",
        """{"a":[1.50,"'b",null],"1":"2"}""",
    ]
    cases |= {value: value for value in verbatim_values} | {
        '"1.50"': "1.50",
        '''"'[1]"''': "'[1]",
    }
    payloads = [
        f'{{"customer_id": {value}{suffix}}}'.encode()
        for suffix in ("", ', "store_id": "x"')
        for value in cases
    ]
    actual = evaluate(
        spark,
        payloads,
        "binary",
        lambda value: parse_json_object(value, SALE_SCHEMA)["customer_id"],
    )
    assert actual == [*cases.values()] * 2


def test_large_message_is_parsed_without_truncation(spark):
    products = [
        {"product_id": n, "quantity": 1, "unit_price": "0.50"} for n in range(5000)
    ]
    payload = json.dumps(
        {"note": 'a "quoted" word\n' * 50_000, "products": products, "store_id": 4}
    ).encode()
    lines = message_lines(spark.createDataFrame([(payload,)], "value binary"))
    assert collect_sorted_rows(
        lines.groupBy("store_id").agg(F.sum("line_item_total"))
    ) == [(4, Decimal("2500.00"))]


def test_object_layout_keeps_only_field_names_and_types(spark):
    payload = rb'{"a1": "x\": 5", "b": [-1.5e3, true, null, {"c": "2"}]}'
    assert evaluate(spark, [payload], "binary", object_layout) == [
        '{"a1": "", "b": [0, true, null, {"c": ""}]}'
    ]


def test_parse_iso_time_accepts_only_valid_iso_formats(spark):
    cases = {
        "2025-03-31T10:20:30": utc_datetime("10:20:30"),
        "2025-03-31 10:20:30.1234567": utc_datetime("10:20:30.123456"),
        "2025-03-31T10:20:30Z": utc_datetime("10:20:30"),
        "2025-03-31T10:20:30-05:30": utc_datetime("15:50:30"),
        "2025-03-31T10:20+0200": utc_datetime("08:20:00"),
        "2025-03-31": utc_datetime("00:00:00"),
        **dict.fromkeys(
            [
                None,
                "",
                "2025",
                "10:20:30",
                "now",
                "31/03/2025 18:40",
                " 2025-03-31",
                "2025-03-31\n",
            ]
        ),
        **dict.fromkeys(
            [
                "2025-02-30T10:00:00",
                "2025-03-31T25:00:00",
                "2025-03-31T10:20:30 Africa/Cairo",
            ]
        ),
    }
    assert dict(zip(cases, evaluate(spark, cases, "string", parse_iso_time))) == cases


def test_date_functions_use_utc_before_and_after_epoch(spark):
    def extract_time_fields(timestamp):
        return F.struct(
            date_key(utc_date(timestamp)),
            utc_hour(timestamp),
            format_utc_timestamp(timestamp),
        )

    timestamps = [
        utc_datetime("00:00:00"),
        utc_datetime("23:59:59.999999", "1969-12-31"),
    ]
    assert [
        tuple(result.values())
        for result in evaluate(spark, timestamps, "timestamp", extract_time_fields)
    ] == [
        (20250331, 0, "2025-03-31 00:00:00"),
        (19691231, 23, "1969-12-31 23:59:59"),
    ]
