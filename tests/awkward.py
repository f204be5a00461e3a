"""Edge-case raw tables that conform to their schemas but have no other data quality guarantees.

Values are sampled at random from small pools, so that ties, duplicates, orphaned foreign keys, zeros, invalid
date keys and special characters are common. The CSV extract lines are deliberately corrupted.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql.types import DecimalType, StringType, StructField

from fundkeel.sources.schemas import DELIVERED_TABLES, RAW_SCHEMAS
from tests.books import format_csv_field, parse_date_key, to_date_key

ROWS = {
    "funds": 12,
    "investors": 8,
    "commitments": 90,
    "cashflows": 320,
    "fund_navs": 170,
    "date_dim": 400,
    "asset_master": 25,
    "asset_snapshots": 160,
    "fx_rates": 150,
    "investor_cashflows": 500,
}
TABLES_WITH_DUPLICATES = (
    "cashflows",
    "asset_snapshots",
    "fx_rates",
    "investor_cashflows",
)
ID_RANGES = {"fund_id": 14, "investor_id": 9, "asset_id": 28, "cashflow_id": 330}

COMMON_DATE_KEYS = [
    year * 10_000 + month_day
    for year in range(2018, 2026)
    for month_day in (101, 331, 401, 630, 815, 930, 1231)
]
RARE_DATE_KEYS = [20200229, 19991231, 20310101]
INVALID_DATE_KEYS = [
    0,
    -20200101,
    201906,
    20190631,
    20210229,
    20192806,
    28062019,
    201906280,
    9991231,
    2**63 - 1,
]
AMOUNTS = [
    "0",
    "0.01",
    "0.05",
    "1",
    "3",
    "100",
    "333.33",
    "1000000",
    "12345678901234.56",
]
RATES = ["0", "0.000001", "0.08", "0.5", "1", "1.234567", "-1", "0.015"]
TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    'say "no", twice',
    "back\\slash\\",
    "Zürich",
    "\U0001f600",
    "～",
    "it's",
]
TEXT_POOLS = {
    "currency": ["CHF", "CHF", "chf ", "USD", "USD", " usd", "EUR", "XXX", ""],
    "cashflow_type": ["CALL", "DISTRIBUTION", "FEE", " fee", "Expense ", "other"],
    "flag": ["Yes", " y", "TRUE", "1", "No", "0", ""],
    "batch_id": [
        "B202312",
        "B202401",
        "B202412",
        "B202501",
        "B202509",
        "B202510",
        "b1",
        "",
    ],
    "strategy": ["Buyout", "Buyout", "Buyout", "buyout", "Credit "],
}


def _random_value(rng: random.Random, field: StructField):
    name, data_type = field.name, field.dataType
    if field.nullable and rng.random() < 0.25:
        return None
    if isinstance(data_type, StringType):
        return rng.choice(
            next(
                (pool for suffix, pool in TEXT_POOLS.items() if name.endswith(suffix)),
                TEXTS,
            )
        )
    if isinstance(data_type, DecimalType):
        if data_type.scale > 2:
            return Decimal(rng.choice(RATES))
        magnitude = (
            Decimal(rng.choice(AMOUNTS))
            if rng.random() < 0.5
            else Decimal(rng.randrange(1_000_000)) / 100
        )
        return (
            -magnitude
            if rng.random() < (0.55 if name.startswith("amount") else 0.15)
            else magnitude
        )
    if name.endswith("date_key"):
        return rng.choice(
            rng.choices(
                [COMMON_DATE_KEYS, INVALID_DATE_KEYS, RARE_DATE_KEYS], [85, 12, 3]
            )[0]
        )
    if name in ID_RANGES:
        return 1 if rng.random() < 0.3 else rng.randrange(-1, ID_RANGES[name])
    if name.endswith("_year"):
        return rng.choice([2018, 2018, 2020, 2025])
    return rng.choice([-1, 0, 1, 2, 3, 5, 10, 10])


def _random_row(rng: random.Random, table: str) -> dict:
    row = {field.name: _random_value(rng, field) for field in RAW_SCHEMAS[table]}
    for name in row:
        date = (
            parse_date_key(row[name.replace("_serial", "_key")])
            if name.endswith("_serial")
            else None
        )
        if date is not None and rng.random() < 0.9:
            row[name] = (date - dt.date(1899, 12, 30)).days
    return row


def _table(rng: random.Random, table: str) -> list[dict]:
    primary_keys = range(ROWS[table])
    if table == "date_dim":
        date_keys = {
            to_date_key(dt.date(2019, 6, 1) + dt.timedelta(rng.randrange(2_000)))
            for _ in primary_keys
        }
        primary_keys = sorted(
            date_keys
            | set(rng.sample(COMMON_DATE_KEYS, 40))
            | set(INVALID_DATE_KEYS[3:])
        )
    rows = [
        _random_row(rng, table) | {RAW_SCHEMAS[table].names[0]: key}
        for key in primary_keys
    ]
    if table in TABLES_WITH_DUPLICATES:
        rows += rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_csv_line(rng: random.Random, table: str) -> str:
    fields = [format_csv_field(value) for value in _random_row(rng, table).values()]
    fields = [
        "t" if field == '""' and rng.random() < 0.9 else field for field in fields
    ]
    if rng.random() < 0.45:
        fields[rng.randrange(len(fields))] = rng.choice(
            [
                '"7"',
                "007",
                "-0",
                "1.500000000000",
                "1.239",
                "1.",
                ".5",
                "+1",
                " 1",
                "1e3",
                "١",
                "1\n",
                "n/a",
                "",
            ]
            + [
                '""',
                '""""',
                '"',
                'a"b',
                '"a"b',
                '"a" ',
                "a,b",
                '"1,000"',
                "2147483648",
                "9" * 19,
                "1" + "0" * 17,
            ]
        )
    return ",".join(fields) if rng.random() < 0.97 else ""


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all raw tables and a set of extract deliveries, as lists of rows keyed by table name."""
    rng = random.Random(seed)
    tables = {table: _table(rng, table) for table in RAW_SCHEMAS}
    files, lines = [], []
    for file_id in range(1, 41):
        table = DELIVERED_TABLES[file_id % len(DELIVERED_TABLES)]
        texts = ["﻿header"] + [
            _random_csv_line(rng, table) for _ in range(rng.choice([0, 3, 30, 60]))
        ]
        lines += [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(texts, 1)
        ]
        source_table = (
            table if rng.random() < 0.85 else rng.choice([table.upper(), "fx_rates"])
        )
        file_metadata = {
            "source_table": source_table,
            "file_name": f"{rng.randrange(45)}.csv",
        }
        files.append(
            {"file_id": file_id, "expected_rows": rng.choice([None, 0, 2, 3, 30])}
            | file_metadata
        )
    return tables | {"extract_files": files[1:], "extract_lines": lines}
