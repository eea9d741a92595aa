"""Normalize the retail export into a star schema of customers, products and order lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from tallymark.functions.arithmetic import money_sum, money_multiply, total
from tallymark.operators.duplicates import count_by_key, find_duplicate_keys
from tallymark.operators.reports import union_with_label
from tallymark.sources.lake import Lake
from tallymark.sources.versions import validate_label

# Columns of each table, with the key column first.
TABLE_COLUMNS = {
    "customers": (
        "customer_id",
        "customer_name",
        "segment",
        "city",
        "state",
        "region",
        "country",
    ),
    "products": ("product_id", "product_name", "category", "sub_category"),
    "orders": (
        "order_id",
        "order_date",
        "ship_date",
        "ship_mode",
        "customer_id",
        "product_id",
        "sales",
        "quantity",
        "discount",
        "profit",
    ),
}


@dataclass(frozen=True)
class Star:
    """A star schema with two dimensions and one fact table, each containing distinct rows.

    The grain of ``orders`` is the order line, not the order. Dimensions have one row per distinct
    combination of key and attributes, so joining to one can fan out and double-count sales.
    Use :func:`tallymark.plans.retail.dimensions.build_deduplicated_star` for unique dimension keys.
    """

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    export: DataFrame | None = None

    @classmethod
    def split(cls, export: DataFrame) -> "Star":
        """Build the three tables as distinct projections of the export."""
        tables = {
            name: export.select(*columns).distinct()
            for name, columns in TABLE_COLUMNS.items()
        }
        return cls(**tables, export=export)

    @classmethod
    def read(cls, lake: Lake) -> "Star":
        """Read the three tables from the lake."""
        return cls(**{name: lake.read(f"retail/{name}") for name in TABLE_COLUMNS})

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "products": self.products,
            "orders": self.orders,
        }

    def store(self, lake: Lake) -> "Star":
        """Overwrite the three tables in the lake and return them."""
        return Star(
            *lake.replace_all(
                {f"retail/{name}": df for name, df in self.tables.items()}
            )
        )

    def publish(self, lake: Lake, database: str) -> None:
        """Write the three tables to the lake and register them under ``database`` in the catalog.

        Republishing overwrites them in place. If a write fails, the previous table is preserved.
        """
        spark = lake.spark
        location = lake.path(validate_label(database))
        lake.replace_all({f"{database}/{name}": df for name, df in self.tables.items()})
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{at}}", at=location
        )
        for name, df in self.tables.items():
            table = f"`{database}`.{name}"
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.catalog.createTable(
                table, f"{location}/{name}", lake.table_format, df.schema
            )

    def attach(
        self, dimension: DataFrame, metrics: DataFrame, join_key: str
    ) -> DataFrame:
        """Inner join ``metrics`` to ``dimension`` on ``join_key``.

        Both sides are already aggregated, so keys with many order lines do not skew the join.
        """
        return dimension.join(metrics, join_key).select(
            *dimension.columns, *metrics.drop(join_key).columns
        )

    def describe(self) -> DataFrame:
        """Count rows, distinct keys, duplicate keys and null-key rows in each table."""
        key_profiles = {
            name: _profile_key(df, TABLE_COLUMNS[name][0])
            for name, df in self.tables.items()
        }
        return union_with_label("table_name", key_profiles)

    def fanout(self) -> DataFrame:
        """Return duplicate dimension keys and the amount by which join fan-out overstates sales."""
        audits = {name: self._fanout(name) for name in ("customers", "products")}
        return union_with_label("dimension", audits)

    def _fanout(self, dimension_name: str) -> DataFrame:
        join_key = TABLE_COLUMNS[dimension_name][0]
        sales_by_key = self.orders.groupBy(join_key).agg(
            count("*").alias("line_count"), money_sum("sales").alias("true_sales")
        )
        return (
            find_duplicate_keys(self.tables[dimension_name], join_key)
            .join(sales_by_key, join_key)
            .withColumn(
                "overstated_by", money_multiply("true_sales", col("row_count") - 1)
            )
            .withColumnsRenamed({join_key: "id", "row_count": "dimension_rows"})
        )


def _profile_key(df: DataFrame, key: str) -> DataFrame:
    has_id = col(key).isNotNull()
    row_count = col("row_count")
    return count_by_key(df, key).agg(
        total(row_count).alias("row_count"),
        count_if(has_id).alias("distinct_ids"),
        count_if(has_id & (row_count > 1)).alias("repeated_ids"),
        total(when(~has_id, row_count)).alias("null_id_rows"),
    )
