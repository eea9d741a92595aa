"""Data lake tables, addressed by name under one base path."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from tallymark.session import run_in_parallel
from tallymark.sources.filesystem import (
    recover_interrupted_replace,
    escape_glob,
    replacing,
)
from tallymark.sources.scratch import create_scratch_folder
from tallymark.sources.tables import BYTES_PER_BATCH
from tallymark.sources.versions import VersionedTable, validate_label


def batch_table_name(name: str, label: str) -> str:
    """Return the name of one batch partition of an append-only table."""
    return f"{name}/batch={validate_label(label)}"


@dataclass(frozen=True)
class Lake:
    """The tables of a job, with names such as ``bronze/crm`` or ``gold/daily_reconciliation``.

    ``table_format`` is a file format with typed columns, such as ``parquet`` or ``orc``.
    """

    spark: SparkSession
    base: str
    table_format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create a temporary lake that is deleted on application exit."""
        return cls(spark, create_scratch_folder(spark))

    @classmethod
    def at(cls, spark: SparkSession, base: str | None) -> "Lake":
        """Return the lake at ``base``, or a scratch lake if no path is given."""
        return cls(spark, base) if base else cls.scratch(spark)

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}"

    def has(self, name: str) -> bool:
        return recover_interrupted_replace(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. Passing ``schema`` avoids a schema inference job."""
        recover_interrupted_replace(self.spark, self.path(name))
        return self.spark.read.load(self.path(name), self.table_format, schema)

    def stream(self, name: str, schema: StructType | str) -> DataFrame:
        """Stream existing and new rows from a table written by a streaming query."""
        return self._stream(self.path(name), schema)

    def stream_batches(self, name: str, schema: StructType | str) -> DataFrame:
        """Stream existing and new rows from a table written by :meth:`append_batch`."""
        return self._stream(f"{escape_glob(self.path(name))}/batch=*", schema)

    def _stream(self, path: str, schema: StructType | str) -> DataFrame:
        reader = self.spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        return reader.load(path, self.table_format, schema)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        check: Callable[[], None] | None = None,
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads it back.

        The data is written to a staging path first. If the write fails, or ``check`` raises
        afterwards, the existing table is left unchanged.
        """
        with replacing(self.spark, self.path(name)) as staging_path:
            df.write.save(staging_path, self.table_format, partitionBy=partition_by)
            if check:
                check()
        return self.spark.read.load(self.path(name), self.table_format, df.schema)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently and return the stored tables in input order."""
        return run_in_parallel(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def replace_pair(
        self, folder: str, df: DataFrame, condition: Column, names: tuple[str, str]
    ) -> list[DataFrame]:
        """Overwrite and return two tables: the rows that match ``condition``, and the rest.

        Each is stored at ``<folder>/table=<name>``. A single partitioned write produces both, so
        ``df`` is computed once and the two tables always come from the same run.
        """
        routed_df = df.withColumn(
            "table", when(condition, names[0]).otherwise(names[1])
        )
        with replacing(self.spark, self.path(folder)) as staging_path:
            routed_df.write.save(staging_path, self.table_format, partitionBy="table")
            for name in names:
                df.limit(0).write.save(
                    f"{staging_path}/table={name}", self.table_format, "ignore"
                )
        return [self.read(f"{folder}/table={name}", df.schema) for name in names]

    def append_batch(self, name: str, label: str, df: DataFrame) -> DataFrame:
        """Append a batch unless its label already exists, and return the stored batch."""
        batch_table = batch_table_name(name, label)
        return (
            self.read(batch_table, df.schema)
            if self.has(batch_table)
            else self.replace(batch_table, df)
        )

    def versioned(self, name: str, schema: str | None = None) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), schema)
