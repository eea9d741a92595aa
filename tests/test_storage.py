"""Tests for lake tables, table versioning and scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from tallymark.sources import filesystem
from tallymark.sources.csv_files import write_csv
from tallymark.sources.lake import Lake
from tallymark.sources.scratch import materialize, release, create_scratch_folder
from tallymark.sources.tables import CRM_UPDATES
from tallymark.sources.versions import Version
from tests.support import assert_rows


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_replace_overwrites_existing_rows(spark, tmp_path, table_format):
    lake = Lake(spark, str(tmp_path), table_format)
    lake.replace("gold/numbers", spark.range(5))
    lake.replace("gold/numbers", spark.range(7, 8))
    assert_rows(lake.read("gold/numbers"), [(7,)])


def test_replace_pair_overwrites_both_tables(spark, lake, setting):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    is_small = col("id") < 2
    names = ("small", "large")
    lake.replace_pair("numbers", spark.range(3), is_small, names)
    assert_rows(lake.read("numbers/table=large"), [(2,)])

    small_df, large_df = lake.replace_pair("numbers", spark.range(1), is_small, names)
    assert_rows(small_df, [(0,)])
    assert_rows(large_df, [])
    assert_rows(lake.read("numbers/table=large"), [])


@pytest.mark.parametrize("kind", ["table", "pair", "csv"])
def test_failed_write_preserves_existing_rows(spark, lake, kind):
    replace = {
        "table": lambda df: lake.replace("numbers", df),
        "pair": lambda df: lake.replace_pair("numbers", df, lit(True), ("in", "out"))[
            0
        ],
        "csv": lambda df: write_csv(df, lake.path("numbers")),
    }[kind]
    existing_df = replace(spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        replace(spark.range(0, 1000, 1, 4).selectExpr("1 div (900 - id) AS id"))
    assert_rows(existing_df, [(0,), (1,)])


def test_interrupted_table_swap_is_completed_on_next_read(spark, lake, monkeypatch):
    def rename_and_fail(*args, rename=filesystem.rename):
        rename(*args)
        raise InterruptedError

    lake.replace("numbers", spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "rename", rename_and_fail)
        lake.replace("numbers", lake.read("numbers").selectExpr("id + 5 AS id"))
    assert_rows(lake.read("numbers"), [(5,)])


def test_append_batch_is_idempotent(spark, lake):
    for label in ("a", "b", "b"):
        lake.append_batch("log", label, spark.range(1))
    assert_rows(lake.read("log"), [(0, "a"), (0, "b")])


def test_versions_are_immutable(spark, lake):
    table = lake.versioned("numbers", "id bigint")
    assert_rows(table.read(), [])
    table.add(spark.range(1), "first")
    table.add(table.read().union(spark.range(5, 6)), "second")
    table.add(spark.range(9), "first")

    assert table.versions() == [Version(0, "first"), Version(1, "second")]
    assert_rows(table.read(0), [(0,)])
    assert_rows(table.read(), [(0,), (5,)])
    with pytest.raises(LookupError):
        table.read(2)


def test_uncommitted_version_is_ignored_and_overwritten(spark, lake):
    table = lake.versioned("numbers")
    table.add(spark.range(1), "first")
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    spark.range(9).write.options(**no_success_marker).parquet(
        f"{table.path}/00000001_second"
    )
    assert_rows(table.read(), [(0,)])

    table.add(spark.range(3, 4), "second")
    assert_rows(table.read(1), [(3,)])


@pytest.mark.parametrize("label", ["", "../up", "a/b", "*"])
def test_path_unsafe_labels_are_rejected(spark, lake, label):
    with pytest.raises(ValueError):
        lake.versioned("numbers").add(spark.range(1), label)
    with pytest.raises(ValueError):
        lake.append_batch("log", label, spark.range(1))


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    df = materialize(session.range(2))
    assert_rows(df, [(0,), (1,)])
    assert all(
        tmp_path in Path(f.removeprefix("file://")).parents for f in df.inputFiles()
    )


def test_release_deletes_only_intermediate_tables(spark, lake):
    scratch_df = materialize(spark.range(2))
    lake_df = lake.replace("numbers", spark.range(2))
    files = [
        Path(df.inputFiles()[0].removeprefix("file://")) for df in (scratch_df, lake_df)
    ]
    release(scratch_df)
    release(lake_df)
    assert [file.exists() for file in files] == [False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session)


def test_streaming_missing_table_fails_fast(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        CRM_UPDATES.stream(spark, str(tmp_path))
