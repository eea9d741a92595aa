"""Sums, means and ratios whose results are independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

from tallymark.functions.columns import ColumnOrName, column

MONEY_TYPE = "decimal(20,2)"

_MILLION = 1e6

# Doubles of this magnitude or greater have no fractional part.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52


def money_sum(amount: ColumnOrName) -> Column:
    """Sum decimal amounts, returning null if there are no non-null values."""
    return F.sum(column(amount)).cast(MONEY_TYPE)


def money_mean(amount: ColumnOrName) -> Column:
    """Average decimal amounts to 20 decimal places; ``avg`` would round to six."""
    return try_divide(money_sum(amount), F.count(column(amount)))


def money_multiply(amount: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Multiply a decimal amount by an integer quantity."""
    return (column(amount) * column(quantity)).cast(MONEY_TYPE)


def exact_sum(amount: ColumnOrName, frequency: Column | None = None) -> Column:
    """Sum double amounts, optionally weighted by ``frequency``; null if there are no values.

    Floating-point addition is order-dependent, which can change a rounded total by a cent between
    runs. Doubles add integers exactly, so each amount is split into integer units and integer
    millionths. Only digits beyond the sixth decimal place are subject to rounding error.
    """
    amount = column(amount)
    has_fraction = F.abs(amount) < _DOUBLE_INTEGER_THRESHOLD
    units = rint(amount)
    millionths = when(has_fraction, rint((amount - units) * _MILLION)).otherwise(0)
    residual = when(
        has_fraction, amount - rint(amount * _MILLION) / _MILLION
    ).otherwise(0)
    units, millionths, residual = (
        F.sum(part if frequency is None else part * frequency)
        for part in (units, millionths, residual)
    )
    return (units * _MILLION + millionths) / _MILLION + residual


def exact_mean(amount: ColumnOrName) -> Column:
    """Compute the mean using :func:`exact_sum`."""
    return try_divide(exact_sum(amount), F.count(column(amount)))


def total(count: ColumnOrName) -> Column:
    """Sum counts, returning 0 if there are no non-null values."""
    return coalesce(F.sum(column(count)), lit(0))


def relative_difference(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return ``|value - baseline| / |baseline|``; null if either is null or the baseline is 0."""
    return try_divide(F.abs(column(value) - column(baseline)), F.abs(column(baseline)))


def exceeds_tolerance(
    value: ColumnOrName, baseline: ColumnOrName, tolerance: float
) -> Column:
    """Check if the deviation from the baseline, which may be 0, exceeds a relative tolerance."""
    return F.abs(column(value) - column(baseline)) > tolerance * F.abs(column(baseline))


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a percentage rounded half up to two decimals; null if the denominator is 0."""
    return F.round(try_divide(column(numerator) * 100, column(denominator)), 2).cast(
        "double"
    )


def weighted_mean(*terms: tuple[Column, float]) -> Column:
    """Compute the row-wise weighted mean of (value, weight) pairs, ignoring null values."""
    weighted_sum = sum(coalesce(value * weight, lit(0.0)) for value, weight in terms)
    total_weight = sum(
        when(value.isNotNull(), weight).otherwise(0.0) for value, weight in terms
    )
    return try_divide(weighted_sum, total_weight)


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false, for non-nullable flags."""
    return coalesce(condition, lit(False))
