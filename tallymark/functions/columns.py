"""Helpers for referencing columns and building report rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct, trunc

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Return a Column, quoting names so that dots (common in CSV headers) are taken literally."""
    if isinstance(value, Column):
        return value
    return col("`" + value.replace("`", "``") + "`")


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode records into one row each; values may be columns or literals."""
    return inline(
        array(
            *(
                struct(*(lit(value).alias(name) for name, value in record.items()))
                for record in records
            )
        )
    )


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(column(date), "month")
