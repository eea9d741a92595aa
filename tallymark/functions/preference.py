"""Sort keys for selecting one row per group with ``min_by``.

Unlike a window function, ``min_by`` uses partial aggregation, so even a very large group shuffles
only one candidate per task. Every key prefers non-null values over nulls.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, min_by, struct, unix_date

from tallymark.functions.columns import ColumnOrName, column


def smallest(value: ColumnOrName) -> Column:
    """Build an ascending, nulls-last sort key; strings compare by code point."""
    value = column(value)
    return struct(value.isNull(), value)


def prefer_latest(date: ColumnOrName) -> Column:
    """Build a sort key that puts the latest date first."""
    return smallest(-unix_date(column(date)))


def recency_key(date: ColumnOrName, sequence_number: ColumnOrName) -> Column:
    """Build a single numeric key that increases with date, then with a 64-bit sequence number.

    Spark can use hash aggregation for the max of a number, but needs sort aggregation for a struct.
    """
    epoch_days = coalesce(unix_date(column(date)), lit(-(2**32))).cast("decimal(10,0)")
    multiplier = lit(Decimal(10**20))
    return epoch_days * multiplier + coalesce(
        column(sequence_number), lit(Decimal(-(2**64)))
    )


def preferred_row(columns: Sequence[str], *sort_keys: Column) -> Column:
    """Aggregate to a struct of ``columns`` from the first row when ordered by ``sort_keys``."""
    return min_by(struct(*columns), struct(*sort_keys))
