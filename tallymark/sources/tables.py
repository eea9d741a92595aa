"""Input tables and their source schemas.

The tables are exports without constraints: every column is nullable and rows may be duplicated.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallymark.sources.filesystem import exists

# Process a backlog in micro-batches of this size to limit reprocessing after a failure.
BYTES_PER_BATCH = 64 * 2**30


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named ``<name>.parquet`` in a data directory."""

    name: str
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return to_ddl(self.types)

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with the schema stored in its files, for schema validation."""
        return spark.read.parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table's existing and new files as a stream."""
        if not exists(spark, self.path(data_dir)):
            raise FileNotFoundError(self.path(data_dir))
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", BYTES_PER_BATCH
        )
        # File streams need a directory or glob; the braces form a glob that also matches one file.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in column_types.items()
    )


def _text(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_CUSTOMER_TYPES = {
    "customer_id": "bigint",
    **_text("name", "email", "signup_date", "city"),
}

CRM_CUSTOMERS = Table("crm_customers", _CUSTOMER_TYPES)

BILLING_CUSTOMERS = Table("billing_customers", _CUSTOMER_TYPES)

CRM_UPDATES = Table(
    "crm_updates",
    {
        "change_id": "bigint",
        "batch_no": "int",
        "changed_at": "timestamp_ntz",
        **_CUSTOMER_TYPES,
    },
)

BILLING_TRANSACTIONS = Table(
    "billing_transactions",
    {
        "transaction_id": "bigint",
        "customer_id": "bigint",
        **_text("amount", "transaction_date", "status"),
        "received_on": "date",
    },
)

ANALYTICS_DAILY = Table(
    "analytics_daily",
    _text("date", "total_customers", "total_revenue", "avg_transaction"),
)

LANDING_FILES = Table(
    "landing_files",
    {
        **_text("file_name", "dataset"),
        "arrived_at": "timestamp_ntz",
        "content": "string",
    },
)

STORE_LINES = Table(
    "store_lines",
    {
        "row_id": "bigint",
        "order_id": "string",
        "order_date": "date",
        "ship_date": "date",
        **_text("ship_mode", "customer_id", "customer_name", "segment"),
        **_text("country", "city", "state", "postal_code", "region"),
        **_text("product_id", "category", "sub_category", "product_name"),
        "sales": "decimal(10,2)",
        "quantity": "int",
        "discount": "decimal(5,2)",
        "profit": "decimal(10,2)",
    },
)

SHOP_ORDERS = Table(
    "shop_orders",
    {
        "order_id": "bigint",
        **_text("customer", "product"),
        "order_date": "date",
        "quantity": "int",
        "price": "decimal(10,2)",
    },
)

PRODUCT_LISTINGS = Table(
    "product_listings",
    {
        "product_id": "bigint",
        **_text("title", "product_description"),
        "rating": "double",
        "ratings_count": "bigint",
        "initial_price": "double",
        "discount": "double",
        **_text(
            "final_price", "currency", "images", "delivery_options", "product_details"
        ),
        **_text(
            "breadcrumbs",
            "product_specifications",
            "amount_of_stars",
            "what_customers_said",
        ),
        **_text("seller_name", "sizes", "videos", "seller_information", "variations"),
        **_text("best_offer", "more_offers", "category"),
    },
)

PRICE_LIST = Table("price_list", {**_text("item", "category"), "price": "double"})

EMPLOYEES = Table(
    "employees",
    {
        "id": "bigint",
        "name": "string",
        "age": "int",
        "salary": "double",
        "department": "string",
        "hired_on": "date",
    },
)
