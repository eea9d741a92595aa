"""List, create and replace directories on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def uri_to_path(uri: str) -> str:
    """Convert a ``_metadata.file_path`` URI to a decoded, glob-escaped path for a Spark reader."""
    return escape_glob(unquote(uri))


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of directories that match a glob and contain a ``_SUCCESS`` marker."""
    return [
        marker.split("/")[-2] for marker in glob_paths(spark, f"{pattern}/_SUCCESS")
    ]


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a subdirectory of ``parent``. Only the subdirectory is deleted on application exit."""
    path = f"{parent.rstrip('/')}/tallymark-{uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory before exit, but only if :func:`make_temporary_folder` created it."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` only if the ``with`` block succeeds.

    The previous contents are kept in a sibling backup named ``.<name>.<time>.old``. Restoring or
    expiring backups is left to the data's owner.
    """
    recover_interrupted_replace(spark, path)
    swap_prefix = _hidden_path(
        path, f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    )
    try:
        yield f"{swap_prefix}.new"
    except Exception:
        fs, staging_path = _resolve_path(spark, f"{swap_prefix}.new")
        fs.delete(staging_path, True)
        raise
    if exists(spark, path):
        rename(spark, path, f"{swap_prefix}.old")
    rename(spark, f"{swap_prefix}.new", path)


def recover_interrupted_replace(spark: SparkSession, path: str) -> bool:
    """Complete a swap interrupted between its two renames and return whether ``path`` exists."""
    if exists(spark, path):
        return True
    for staging_path in glob_paths(spark, _hidden_path(escape_glob(path), "*.new")):
        if exists(spark, f"{staging_path.removesuffix('.new')}.old"):
            rename(spark, staging_path, path)
            return True
    return False


def _hidden_path(path: str, suffix: str) -> str:
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}.{name}.{suffix}"


def change_suffixes(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the suffix of the Spark part files in ``folder`` from ``old`` to ``new``."""
    for path in glob_paths(spark, f"{escape_glob(folder)}/part-*{old}"):
        rename(spark, path, path.removesuffix(old) + new)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory without overwriting. Retrying a completed move is a no-op."""
    fs, source_path = _resolve_path(spark, source)
    if not exists(spark, target):
        fs.rename(source_path, _resolve_path(spark, target)[1])
    if fs.exists(source_path):
        raise OSError(f"could not rename {source} to {target}")
