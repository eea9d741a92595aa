"""Tests for parsing numbers, dates and prices from strings. Malformed inputs are synthetic."""

import re
from datetime import date
from itertools import product

import pytest

from tallymark.functions import parsing
from tests.support import create_dataframe


def apply_parser(spark, parser, texts):
    df = create_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).repartition(2)
    return dict(df.select("text", parser("text")).collect())


def generate_strings(alphabet, max_len):
    return [
        "".join(chars)
        for n in range(max_len + 1)
        for chars in product(alphabet, repeat=n)
    ]


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def either_mode(request, setting):
    setting("spark.sql.ansi.enabled", request.param)


def test_parse_double(spark, either_mode):
    valid = {
        "12.50": 12.5,
        " -3\t": -3.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1.25E+02": 125.0,
        "007": 7.0,
    }
    invalid = [
        None,
        "",
        ".",
        "N/A",
        "NaN",
        "Infinity",
        "$12.50",
        "12,50",
        "12d",
        "0x1p3",
        "1e999",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply_parser(spark, parsing.parse_double, expected) == expected


def test_parse_int(spark, either_mode):
    valid = {"12": 12, " +7 ": 7, "-2147483648": -(2**31)}
    expected = valid | dict.fromkeys(
        [None, "", "12.7", "12.0", "1e2", "2147483648", "9" * 30]
    )
    assert apply_parser(spark, parsing.parse_int, expected) == expected


def test_parse_date(spark, either_mode):
    jan_5_variants = [
        "2023-01-05",
        " 2023-1-5\n",
        "2023-01-05T09:30:00",
        "2023-01-05 at\nnoon",
    ]
    invalid = [
        None,
        "",
        "05/01/2023",
        "2023-02-29",
        "0000-01-01",
        "+2023-01-05",
        "12023-01-05",
    ]
    expected = {"2023": date(2023, 1, 1), "2024-2": date(2024, 2, 1)}
    expected |= dict.fromkeys(jan_5_variants, date(2023, 1, 5)) | dict.fromkeys(invalid)
    assert apply_parser(spark, parsing.parse_date, expected) == expected


def test_parse_double_fast_path_matches_reference_regex(spark):
    pattern = re.compile(r" *-?(\d+\.?\d*|\.\d+)(e-?\d+)? *")
    texts = generate_strings("10.-edx \x01", 5)
    expected = {
        text: float(text) if pattern.fullmatch(text) else None for text in texts
    }
    assert apply_parser(spark, parsing.parse_double, texts) == expected


def test_parse_date_fast_path_matches_reference_regex(spark):
    def parse(text):
        match = re.fullmatch(r"(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)? *", text)
        try:
            return match and date(*(int(part or 1) for part in match.groups()))
        except ValueError:
            return None

    texts = [
        prefix + rest
        for prefix in ("20", "2023-")
        for rest in generate_strings("10- T\x01", 5)
    ]
    assert apply_parser(spark, parsing.parse_date, texts) == {
        text: parse(text) for text in texts
    }


def test_parse_price(spark):
    expected = {'"₹3,995.00"': 3995.0, "₹ 12": 12.0, '"₹"': None, '"₹499 - ₹799"': None}
    assert apply_parser(spark, parsing.parse_price, expected) == expected


def test_only_exact_placeholders_become_null(spark):
    expected = dict.fromkeys(parsing.PLACEHOLDERS) | {
        "unknown": "unknown",
        " N/A": " N/A",
    }
    assert apply_parser(spark, parsing.without_placeholders, expected) == expected
