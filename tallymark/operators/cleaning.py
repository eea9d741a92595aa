"""DataFrame-wide handling of missing values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallymark.functions.parsing import null_if_blank


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null so missing values have a single representation."""
    return df.select(
        *(null_if_blank(name, dtype).alias(name) for name, dtype in df.dtypes)
    )


def with_absent_columns(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Add missing ``schema`` columns as typed nulls. Names are case-insensitive, as in Spark."""
    existing = {name.lower() for name in df.columns}
    missing = {
        name: dtype for name, dtype in schema.items() if name.lower() not in existing
    }
    return df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing.items()}
    )
