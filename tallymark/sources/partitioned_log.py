"""An append-only table, partitioned so that each batch only has to read a few partitions."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, replace, xxhash64
from pyspark.sql.types import StructType

from tallymark.operators.skew import salt_hash, estimate_num_partitions
from tallymark.sources.filesystem import escape_glob, glob_paths
from tallymark.sources.lake import Lake

_PARTITIONS_PER_LISTING = 500


def date_partition(date_col: Column) -> Column:
    """Format a date as a ``yyyyMMdd`` partition value."""
    return replace(date_col.cast("string"), lit("-"))


@dataclass(frozen=True)
class PartitionedLog:
    """A table laid out as ``part=<part>/batch=<label>``, so that lookups can prune partitions."""

    lake: Lake
    name: str

    def append(self, df: DataFrame, distinct: bool = False) -> None:
        """Write rows partitioned by ``part`` and ``batch``. A retry overwrites those partitions.

        Salted range partitioning splits a large partition across tasks. It also spreads out small
        partitions, whose cost is mostly opening files, so that no single task gets them all.
        The task count scales with the input size, which keeps per-task memory bounded.

        With ``distinct``, duplicates are shuffled to the same write task and deduplicated there.
        """
        num_tasks = estimate_num_partitions(df)
        if distinct:
            salted_df = df.withColumn("_salt", xxhash64("*"))
            repartitioned_df = salted_df.repartitionByRange(
                num_tasks, "part", "_salt"
            ).distinct()
        else:
            salted_df = df.withColumn("_salt", salt_hash(df))
            repartitioned_df = salted_df.repartitionByRange(
                num_tasks, "part", "batch", "_salt"
            )
        repartitioned_df.drop("_salt").write.save(
            self.lake.path(self.name),
            self.lake.table_format,
            mode="overwrite",
            partitionBy=["part", "batch"],
            partitionOverwriteMode="dynamic",
        )

    def read(
        self,
        partitions: Iterable[str],
        batch_filter: Callable[[str], bool],
        schema: StructType,
    ) -> DataFrame | None:
        """Read the batches in ``partitions`` whose labels pass ``batch_filter``, if any exist."""
        spark, root, partitions = (
            self.lake.spark,
            escape_glob(self.lake.path(self.name)),
            list(partitions),
        )
        offsets = range(0, len(partitions), _PARTITIONS_PER_LISTING)
        chunks = (
            partitions[offset : offset + _PARTITIONS_PER_LISTING] for offset in offsets
        )
        paths = [
            escape_glob(path)
            for chunk in chunks
            for path in glob_paths(spark, f"{root}/part={{{','.join(chunk)}}}/batch=*")
            if batch_filter(path.rpartition("=")[2])
        ]
        return spark.read.load(paths, self.lake.table_format, schema) if paths else None
