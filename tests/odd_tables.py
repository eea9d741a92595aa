"""Small edge-case input tables that are far dirtier than any real export.

All names, emails and corrupted strings are synthetic. Each column is sampled from a small pool
of edge-case values, so that nulls, ties and duplicates occur in all combinations.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from tallymark.sources import tables
from tests.support import create_dataframe

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "e\u0301",
    "～",
    "😀",
    'q"u,o\\',
    "x\ny",
    "x\r\ny",
]
PLACEHOLDERS = ["UNKNOWN", "XX_CITY", "N/A", "NULL", "unknown", " N/A"]
IDS = [None, -(2**63), -1, 0, 2**63 - 1, *range(1, 12)]
EMAILS = [
    None,
    "",
    "nobody",
    "@",
    " A@example.com",
    *(f"{c}@example.com" for c in "abcdefghijkl"),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2023",
        "2023-2",
        "2023-2-3",
        "\t2023-03-04 ",
        "2023-03-04T",
        "2023-03-04 x\ny",
    ),
    *(
        "2023-02-30",
        "05/01/2023",
        "+2023-01-05",
        "12023-01-05",
        "2023-01-05x",
        "2023-01 10",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        "0",
        "-0.0",
        "+5",
        "5.",
        ".5",
        "1e2",
        "1.5E+01",
        " 7.25\t",
        "0.005",
        "1.005",
    ),
    *(
        "NaN",
        "Infinity",
        "12d",
        "0x10",
        "$12.50",
        "12,50",
        "1 2",
        "1e999",
        "٣",
        "90000",
    ),
]
DAYS = [None, date(2023, 1, 31), date(2023, 2, 1), date(2023, 4, 9), date(2024, 1, 1)]
MONEY = [
    None,
    *map(Decimal, ["0", "-0.01", "0.01", "10", "10", "20", "-10", "99999999.99"]),
]
DOUBLES = [None, float("nan"), 0.0, -1.5, 2.25, 100.0, 1999.0]


def write_edge_case_tables(
    spark: SparkSession, data_dir: Path, size: int = 60, seed: int = 0
) -> str:
    """Write all input tables with about ``size`` rows each, a third of them duplicates of one row."""
    rng = random.Random(seed)
    random_dates = [date(2023, 1, 1) + timedelta(rng.randrange(400)) for _ in range(40)]
    date_strings = [*EDGE_CASE_DATES, *map(str, random_dates)]
    numbers = [
        *EDGE_CASE_NUMBERS,
        *(f"{rng.lognormvariate(3, 1):.2f}" for _ in range(40)),
    ]
    customer_pools = [
        IDS,
        TEXTS,
        EMAILS + PLACEHOLDERS,
        EDGE_CASE_DATES,
        TEXTS + PLACEHOLDERS,
    ]
    statuses = [None, "Completed", "completed ", "failed", *["completed"] * 8]
    counts = [None, "", "1", " 2", "+3", "4", "5", "N/A"]

    def sample_rows(pools: list[list], count: int = size) -> list[tuple]:
        return [tuple(map(rng.choice, pools)) for _ in range(count)]

    timestamps = [datetime(2025, 1, day) for day in (1, 2, 3)]
    changes = sample_rows(
        [[1, 2, 4, 7], timestamps, [None, 1, 2, 3, 4, 50, 51], *customer_pools[1:]],
        size // 3,
    )
    billing_pools = [
        [None, *range(3 * size)],
        [*IDS, 77],
        numbers,
        date_strings,
        statuses,
        random_dates[:6],
    ]
    table_rows = [
        (tables.CRM_CUSTOMERS, sample_rows(customer_pools, size // 2)),
        (tables.BILLING_CUSTOMERS, sample_rows(customer_pools, size // 2)),
        (tables.CRM_UPDATES, [(i, *change) for i, change in enumerate(changes)]),
        (tables.BILLING_TRANSACTIONS, sample_rows(billing_pools, 8 * size)),
        (tables.ANALYTICS_DAILY, sample_rows([date_strings, counts, numbers, numbers])),
        (tables.STORE_LINES, sample_rows(_store_lines_value_pools(), 2 * size)),
        (
            tables.SHOP_ORDERS,
            sample_rows([IDS[:3], TEXTS, TEXTS[:5], DAYS, [None, 0, -1, 3], MONEY]),
        ),
        (tables.PRODUCT_LISTINGS, sample_rows(_listing_value_pools())),
        (tables.PRICE_LIST, sample_rows([TEXTS, TEXTS[:6], DOUBLES])),
        (
            tables.EMPLOYEES,
            sample_rows([IDS, TEXTS, [None, -1, 25, 26, 999], DOUBLES, TEXTS, DAYS]),
        ),
    ]
    for table, rows in table_rows:
        rows = rows + rows[:1] * (len(rows) // 2) + rows[1:4]
        create_dataframe(spark, rows, table.schema).coalesce(2).write.parquet(
            table.path(str(data_dir))
        )
    files = [_random_delivered_file(rng, f"{i}.csv") for i in range(size)]
    landing_table = tables.LANDING_FILES
    create_dataframe(spark, files, landing_table.schema).coalesce(2).write.parquet(
        landing_table.path(str(data_dir))
    )
    return str(data_dir)


def _store_lines_value_pools() -> list[list]:
    pools = {
        "row_id": IDS,
        "order_id": [None, "", "o1", "o1", "o2"],
        "customer_id": [*TEXTS, *(f"c{i}" for i in range(25))],
        "customer_name": TEXTS,
        "postal_code": [*["00123"] * 8, "😀" * 10, "12345678901"],
        "region": [
            None,
            "West",
            "West",
            "west",
            "East",
            "Central",
            "South",
            "other_regions",
        ],
        "product_id": TEXTS,
        "category": [None, "", "Furniture", "Technology", "furniture"],
        "product_name": [*TEXTS, "p" * 255, "p" * 256],
        "quantity": [None, 0, -1, 2],
        "discount": MONEY[:3],
    }
    pools_by_type = {
        "string": [None, "", "x", "x"],
        "date": DAYS,
        "decimal(10,2)": MONEY,
    }
    return [
        pools.get(name) or pools_by_type[dtype]
        for name, dtype in tables.STORE_LINES.types.items()
    ]


def _listing_value_pools() -> list[list]:
    pools = {
        "product_id": [None, 1, 2],
        "title": TEXTS,
        "rating": DOUBLES,
        "initial_price": DOUBLES,
        "discount": [None, float("nan"), 0.0, 50.0, 150.0],
        "final_price": [
            None,
            "",
            '"₹1,999.00"',
            "₹ 1,999",
            '"₹100"',
            "50",
            "Sold out",
            '"₹"',
        ],
        "sizes": [None, "", '[{"size":"M \\"wide\\""}]'],
        "category": [None, "bags"],
    }
    return [pools.get(name, [None]) for name in tables.PRODUCT_LISTINGS.columns]


def _random_delivered_file(rng: random.Random, file_name: str) -> tuple:
    valid_values = {
        "transaction_id": "7",
        "customer_id": " -8 ",
        "amount": '"1.5"',
        "transaction_date": "2023-01-02",
        "status": '"a,""b"" "',
    }
    edge_cases = [
        "",
        '""',
        '"',
        'a"b',
        '"a"b',
        "1e3",
        "2023-02-30",
        "2023-1-2",
        "9" * 20,
        "N/A",
        "\r",
    ]
    column_names = [
        *valid_values,
        *valid_values,
        "_no",
        "Amount",
        " status",
        "",
        "note",
    ]
    header = rng.choices(column_names, k=rng.randrange(6))
    lines = [",".join(header)]
    for _ in range(rng.randrange(5)):
        fields = [
            (
                valid_values.get(name, "1")
                if rng.random() < 0.8
                else rng.choice(edge_cases)
            )
            for name in header
        ]
        lines.append(
            ",".join(rng.choice([fields] * 6 + [fields[1:], [*fields, "x"], []]))
        )
    content = rng.choice(["", "\ufeff"]) + rng.choice(["\n", "\r\n"]).join(lines)
    dataset = rng.choice(["billing", "billing", "crm", "analytics", "other"])
    return file_name, dataset, datetime(2024, 1, 1), content + rng.choice(["", "\n"])
