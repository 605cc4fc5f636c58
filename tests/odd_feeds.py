"""Small feeds covering edge cases: hot keys, duplicates, nulls, boundary IDs and malformed values.

All values, including the deliberately corrupted ones, are synthetic test data.
"""

from __future__ import annotations

import math
from random import Random

from tests.support import format_export_lines, line, make_received_at
from waybill.functions.delimited import BYTE_ORDER_MARK
from waybill.model import EXPORT_HEADERS

BAD_TIMES = [
    None,
    "",
    "soon",
    "2/30/2018 1:00",
    "1/5/2018 24:00",
    " 1/5/2018 9:00",
    "001/5/2018 9:00",
    "2018-1-5",
]
BAD_NUMBERS = [
    None,
    "",
    "12,5",
    "3d",
    "NaN",
    "Infinity",
    "1e999",
    "0x10",
    "1 2",
    ".",
    "٣",
]
NAMES = [
    "Kites",
    "kites",
    "Kites ",
    "",
    "NA",
    'Planks 12"',
    "Inks; Nibs",
    "a,b",
    "Crème",
    "Cre\u0300me",
    "🎏" * 255,
]
NAMES += ["x" * 256, "back\\slash", "#1", None]


def _random_timestamp(rng: Random) -> str | None:
    if rng.random() < 0.04:
        return rng.choice(BAD_TIMES)
    year = rng.choice([2015, 2016, 2017, 2018])
    month = rng.choice([1, 3, 4, 12])
    day = rng.choice([1, 2, 9, 28])
    hour = rng.choice([0, 23])
    iso_date = f"{year}-{month:02}-{day:02}"
    return rng.choice(
        [f"{month}/{day}/{year} {hour}:00", f"{iso_date} {hour:02}:00:00", iso_date]
    )


def _random_number(rng: Random, low: int, high: int, scale: int) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(BAD_NUMBERS)
    number_format = rng.choice(["{}", "{:g}", " {} ", "{:+}", "{:e}"])
    return number_format.format(rng.randint(low * scale, high * scale) / scale)


def _random_order_line(rng: Random, line_no: int) -> dict:
    def random_name() -> str | None:
        return rng.choice(NAMES) if rng.random() < 0.3 else NAMES[0]

    def random_id(n_values: int) -> int | None:
        return rng.choice(
            [
                7,
                rng.randint(-3, n_values),
                rng.choice([None, 2**63 - 1, *range(n_values)]),
            ]
        )

    name_columns = ["segment", "cust_city", "order_state", "cust_country"]
    name_columns += ["category_name", "department", "shipping_mode", "order_region"]
    return line(
        line_no,
        order_date=_random_timestamp(rng),
        shipping_date=_random_timestamp(rng),
        days_real=_random_number(rng, 0, 6, 2),
        days_scheduled=_random_number(rng, 0, 4, 1),
        sales_amount=(
            "90000" if rng.random() < 0.01 else _random_number(rng, -20, 300, 100)
        ),
        order_profit=_random_number(rng, -40, 60, 100),
        customer_id=random_id(25),
        product_id=random_id(30),
        order_item_id=random_id(400),
        price=rng.choice([9.95, 9.95, 19.5, 0.0, -0.0, None, math.nan, math.inf]),
        **{column: random_name() for column in name_columns},
    )


def _random_order_lines(rng: Random, count: int) -> list[dict]:
    sparse_line_nos = {
        rng.randint(-(2**63), 2**63 - 1) for _ in range(count // 4)
    } | {-(2**63), 2**63 - 1}
    line_nos = sorted(
        sparse_line_nos
        | set(rng.sample(range(-100_000, 200_000), count - len(sparse_line_nos)))
    )
    rng.shuffle(line_nos)
    lines = [_random_order_line(rng, line_no) for line_no in line_nos]
    hot_key_row = line(0, customer_id=7, order_item_id=7, order_date="2016-03-01")
    return [
        {**hot_key_row, "line_no": row["line_no"]} if rng.random() < 0.15 else row
        for row in lines
    ]


def _random_export_lines(rng: Random) -> list[tuple]:
    headers = list(EXPORT_HEADERS)
    numeric_edge_cases = [
        line(0, customer_id=text, price=text)
        for text in (" +5 ", "5.0", "1e3", "9" * 19, "-0")
    ]
    base_lines = format_export_lines(_random_order_lines(rng, 60) + numeric_edge_cases)
    extra_column_rows = [
        {**row, "Gift; Note": "7"} for row in _random_order_lines(rng, 40)
    ]
    reordered_lines = format_export_lines(
        extra_column_rows, ["Gift; Note", *headers[::-1], ""]
    )
    malformed_lines = [
        base_lines[0],
        base_lines[1] + ";",
        "1/1/2016 1:00;1/2/2016 1:00;3",
        " ",
        "",
    ]
    files = {
        "b.csv": [
            "",
            BYTE_ORDER_MARK + base_lines[0],
            *base_lines[1:],
            *malformed_lines,
        ],
        "a.csv": reordered_lines,
        "B.csv": [
            base_lines[0] + ";Sales;segment",
            *(text + ';1;"NULL"' for text in base_lines[1:9]),
        ],
        "header only.csv": base_lines[:1],
        "blank.csv": ["", ""],
        "mark only.csv": [BYTE_ORDER_MARK, "x"],
        "misspelled.csv": [
            base_lines[0].replace("Email", "E-mail").replace("Sales", "sales"),
            *base_lines[1:5],
        ],
    }
    lines = [(file_name, text) for file_name, texts in files.items() for text in texts]
    return [
        (40_000 * index - 1_000_000, file_name, text)
        for index, (file_name, text) in enumerate(lines)
    ][::-1]


def _random_fact_rows(rng: Random, scale: int, n_lookups: int) -> list[tuple]:
    facts = []
    for fact_id in rng.sample([-(2**63), *range(300), 2**63 - 1], 280):
        date_id = (
            rng.choice([None, 999, 1, 2])
            if rng.random() < 0.1
            else 5 if fact_id % 3 == 0 else fact_id % 50
        )
        edge_case_value = rng.choice(
            [None, math.nan, -math.inf, 0.0, -0.0, -0.00004, 0.03125, -1234567.5]
        )
        value = (
            edge_case_value
            if rng.random() < 0.1
            else rng.randint(-2 * scale, 6 * scale) / 4
        )
        facts.append(
            (
                fact_id,
                date_id,
                value,
                *(rng.choice([1, 2, 2, 3, 4, 77, None]) for _ in range(n_lookups)),
            )
        )
    return facts + rng.choices(facts, k=20) + facts[:1] * 100


def build(seed: int = 0) -> dict[str, list]:
    rng = Random(seed)
    months = ["3", "04", "12"]
    days = ["1", "01", "15"]
    dates = [
        (n, f"{2015 + n % 4}-{rng.choice(months)}-{rng.choice(days)}")
        for n in range(42)
    ]
    dates += enumerate(
        [
            None,
            "",
            "2017-02-30",
            "2017/01/05",
            "2017-01-05 00:00:00",
            "9" * 101,
            "17-1-5",
        ],
        start=42,
    )
    lookup = [
        (1, "Kites"),
        (2, None),
        (3, "Kites "),
        (4, "x" * 256),
        (9, "Kites"),
        (-1, ""),
        (12, "🎏" * 255),
    ]
    order_lines = _random_order_lines(rng, 600)
    order_lines[0] = line(
        order_lines[0]["line_no"], cust_city="two\r\nlines\n", segment=" "
    )
    updates = [
        {**row, "received_at": make_received_at(rng.randint(1, 4))}
        for row in _random_order_lines(rng, 150)
    ]
    return {
        "order_lines": order_lines,
        "order_line_updates": updates,
        "export_lines": _random_export_lines(rng),
        "date_file": dates + dates[5:6] * 20,
        "sales_file": _random_fact_rows(rng, 100, 3),
        "profit_file": _random_fact_rows(rng, 20, 3),
        "shipping_file": _random_fact_rows(rng, 2, 2),
        "category_lookup": lookup,
        "region_lookup": lookup[:4],
        "mode_lookup": lookup[1:],
    }
