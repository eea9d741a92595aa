"""Parse numbers and dates from strings. Invalid input returns null, even in ANSI mode.

Spark's casts accept values that are invalid in an export (``NaN``, ``12d``, ``0x1p3``, seven-digit
years), so each cast is guarded by a validation regex. Regexes are slow, so common formats that the
cast validates correctly on its own take a fast path that skips the regex.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnan, lit, nanvl, substring, translate, when

from tallymark.functions.columns import ColumnOrName, column

# Sentinel strings that source systems use for missing values.
PLACEHOLDERS = ("UNKNOWN", "XX_CITY", "N/A", "NULL", "")

# Characters to strip from formatted prices: rupee sign, thousands separator and quote.
PRICE_FORMATTING_CHARS = '₹,"'

INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_ISO_DATE_PATTERN = r"(?!0000)\d{4}(?:-\d{1,2}(?:-\d{1,2}(?:[ T](?s:.*+))?)?)?"


def _matches_with_padding(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*+{pattern}\s*+\z")


def _has_digit_boundaries(text: Column) -> Column:
    """Check if the text starts with a nonzero digit and ends with a digit."""
    return text.between("1", "99999") & substring(text, -1, 1).between("0", "9")


def parse_double(text: ColumnOrName) -> Column:
    """Parse a double with optional sign, decimal point and exponent; null on overflow."""
    text = column(text).cast("string")
    use_fast_path = _has_digit_boundaries(text) & (substring(text, -3, 1) == ".")
    # x % inf is x for finite values, and NaN if the cast overflowed.
    finite_value = nanvl(text.try_cast("double") % math.inf, lit(None))
    return when(
        use_fast_path | _matches_with_padding(text, DECIMAL_PATTERN), finite_value
    )


def parse_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer with an optional sign; null on overflow."""
    return parse_bigint(text).try_cast("int")


def parse_bigint(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer with an optional sign; null on overflow."""
    text = column(text)
    return when(
        _has_digit_boundaries(text) | _matches_with_padding(text, INTEGER_PATTERN),
        text.try_cast("bigint"),
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in ``yyyy[-M[-d]]`` format, dropping any time component."""
    text = column(text).cast("string")
    use_fast_path = _has_digit_boundaries(text) & (substring(text, 5, 1) == "-")
    return when(
        use_fast_path | _matches_with_padding(text, _ISO_DATE_PATTERN),
        text.try_cast("date"),
    )


def parse_price(text: ColumnOrName, decoration: str = PRICE_FORMATTING_CHARS) -> Column:
    """Parse a formatted price such as ``"₹2,149.00"`` as a double."""
    return parse_double(translate(column(text), decoration, ""))


def without_placeholders(
    text: ColumnOrName, placeholders: Sequence[str] = PLACEHOLDERS
) -> Column:
    """Replace placeholder values with null. Matching is case- and whitespace-sensitive."""
    text = column(text)
    return when(~text.isin(*placeholders), text)


def null_if_blank(value: ColumnOrName, data_type: str) -> Column:
    """Replace empty strings and NaN with null."""
    value = column(value)
    if data_type == "string":
        return when(value != "", value)
    if data_type in ("float", "double"):
        return when(~isnan(value), value)
    return value
