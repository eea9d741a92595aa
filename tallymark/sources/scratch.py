"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallymark.sources.filesystem import make_temporary_folder, remove_temporary_folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a directory that all executors can access and that is deleted on application exit."""
    shared_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = Path(tempfile.gettempdir()).as_uri()
    return make_temporary_folder(spark, shared_dir)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and return a DataFrame that reads it back.

    Like a checkpoint, this truncates the lineage and survives executor loss. Using Parquet also
    gives downstream steps column pruning and accurate size statistics for join planning.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_folder(spark)
    df.write.parquet(f"{scratch_dir}/rows", partitionBy=partition_by)
    materialized_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    _MATERIALIZED_PATHS[materialized_df] = scratch_dir
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files behind DataFrames returned by :func:`materialize`.

    Call this only once nothing will read them again. Other DataFrames are ignored.
    """
    for df in dfs:
        if scratch_dir := _MATERIALIZED_PATHS.pop(df, None):
            remove_temporary_folder(df.sparkSession, scratch_dir)
