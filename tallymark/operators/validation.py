"""Schema validation and data quality checks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, length, lit, when

from tallymark.functions.arithmetic import total
from tallymark.functions.columns import explode_records, column
from tallymark.operators.cleaning import with_absent_columns
from tallymark.operators.duplicates import (
    count_by_key,
    find_duplicate_candidates,
    sum_duplicates,
)

_ALL_COLUMNS = "*"


@dataclass(frozen=True)
class ColumnDrift:
    """Differences between expected and actual column names. Case-sensitive; ignores order."""

    expected: Sequence[str]
    actual: Sequence[str]

    @property
    def missing(self) -> list[str]:
        return _find_missing_columns(self.actual, self.expected)

    @property
    def extra(self) -> list[str]:
        return _find_missing_columns(self.expected, self.actual)

    @property
    def detected(self) -> bool:
        return set(self.expected) != set(self.actual)


def _find_missing_columns(
    available: Sequence[str], required: Sequence[str]
) -> list[str]:
    return [name for name in required if name not in available]


def first_overlong_column(
    columns: Sequence[str], max_lengths: Mapping[str, int]
) -> Column:
    """Return the name of each row's first column over its character limit, or null if all fit."""
    constrained_cols = (name for name in columns if name in max_lengths)
    return coalesce(
        *(
            when(length(column(name)) > max_lengths[name], name)
            for name in constrained_cols
        )
    )


def validate(df: DataFrame, expected: Sequence[str], key: str) -> DataFrame:
    """Run schema, row count, null and duplicate checks, returning one row per check.

    All checks run even if some fail. A missing expected column is treated as all null.
    """
    drift = ColumnDrift(expected, df.columns)
    df = with_absent_columns(df, dict.fromkeys(expected, "string"))

    counts = df.agg(
        count("*").alias("rows"),
        array(*(count(column(name)) for name in expected)).alias("filled"),
    )
    basic_checks = [
        _build_check("schema", _ALL_COLUMNS, lit(len(drift.missing + drift.extra))),
        _build_check("row_count", _ALL_COLUMNS, counts.rows, passed=counts.rows > 0),
        *(
            _build_check("nulls", name, counts.rows - counts.filled[i])
            for i, name in enumerate(expected)
        ),
    ]

    duplicate_counts = (
        count_by_key(find_duplicate_candidates(df, key), *map(column, df.columns))
        .groupBy(column(key))
        .agg(F.sum("row_count").alias("key_rows"), sum_duplicates().alias("copies"))
        .agg(
            total("copies").alias("of_rows"),
            sum_duplicates("key_rows").alias("of_keys"),
        )
    )
    duplicate_checks = [
        _build_check("duplicate_rows", _ALL_COLUMNS, duplicate_counts.of_rows),
        _build_check("duplicate_keys", key, duplicate_counts.of_keys),
    ]
    return counts.select(explode_records(basic_checks)).unionByName(
        duplicate_counts.select(explode_records(duplicate_checks))
    )


def _build_check(
    check_name: str, column_name: str, observed: Column, passed: Column | None = None
) -> dict:
    return {
        "check_name": check_name,
        "column_name": column_name,
        "observed": observed.cast("bigint"),
        "passed": observed == 0 if passed is None else passed,
    }
