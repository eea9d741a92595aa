"""Source system definitions: expected schemas and cleaning rules."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession

from tallymark.functions.parsing import (
    parse_bigint,
    parse_date,
    parse_double,
    parse_int,
    without_placeholders,
)
from tallymark.operators.cleaning import with_absent_columns
from tallymark.operators.validation import ColumnDrift
from tallymark.sources.tables import (
    ANALYTICS_DAILY,
    BILLING_TRANSACTIONS,
    CRM_CUSTOMERS,
    Table,
)

# Prefix for ingestion metadata columns, such as lineage, that are not part of the source schema.
METADATA_PREFIX = "_"

_PARSERS = {"bigint": parse_bigint, "date": parse_date}


@dataclass(frozen=True)
class System:
    """Configuration for a source system. Adding a source only requires a new instance."""

    name: str
    export: Table
    expected: tuple[str, ...]
    rules: Mapping[str, Callable[[str], Column]]

    def with_text_ids(self) -> "System":
        """Return a copy with string id columns, for non-numeric ids such as ``C-0042``."""
        id_types = {
            name: "string" for name in self.export.columns if name.endswith("_id")
        }
        return replace(
            self, export=replace(self.export, types={**self.export.types, **id_types})
        )

    def drift(self, df: DataFrame) -> ColumnDrift:
        """Return the schema drift between ``df`` and the expected columns."""
        actual_cols = [
            name for name in df.columns if not name.startswith(METADATA_PREFIX)
        ]
        return ColumnDrift(self.expected, actual_cols)

    def typed(self, df: DataFrame) -> DataFrame:
        """Cast string ids and dates to their declared types; unparseable values become null.

        Extra columns are kept, and missing ones are added as nulls so downstream steps can run.
        """
        string_cols = {name.lower() for name, dtype in df.dtypes if dtype == "string"}
        schema = self.export.types
        parsed = {
            n: _PARSERS[t](n)
            for n, t in schema.items()
            if n in string_cols and t in _PARSERS
        }
        return with_absent_columns(df, schema).withColumns(parsed)

    def clean(self, df: DataFrame) -> DataFrame:
        """Apply types and cleaning rules to a batch or streaming DataFrame, keeping all rows."""
        return self.typed(df).withColumns(
            {name: rule(name) for name, rule in self.rules.items()}
        )

    def read_clean(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the system's export from ``data_dir`` and clean it."""
        return self.clean(self.export.read(spark, data_dir))


# Expected columns and cleaning rules for each source system.
CRM = System(
    "crm",
    CRM_CUSTOMERS,
    expected=("customer_id", "name", "email", "signup_date", "city"),
    rules={
        "email": without_placeholders,
        "signup_date": parse_date,
        "city": without_placeholders,
    },
)

BILLING = System(
    "billing",
    BILLING_TRANSACTIONS,
    expected=("transaction_id", "customer_id", "amount", "transaction_date", "status"),
    rules={"amount": parse_double, "transaction_date": parse_date},
)

ANALYTICS = System(
    "analytics",
    ANALYTICS_DAILY,
    expected=("date", "total_customers", "total_revenue", "avg_transaction"),
    rules={
        "date": parse_date,
        "total_customers": parse_int,
        "total_revenue": parse_double,
        "avg_transaction": parse_double,
    },
)

SYSTEMS = (CRM, BILLING, ANALYTICS)
