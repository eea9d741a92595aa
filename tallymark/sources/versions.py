"""Versioned tables: each write commits a new version, so readers never see a partial write."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallymark.sources.filesystem import list_committed_folders

_VERSION_DIGITS = 8


def validate_label(label: str) -> str:
    """Validate and return a label for use in a directory name, preventing path traversal."""
    if not re.fullmatch(r"[\w-]+", label):
        raise ValueError(f"a label may hold only letters, digits, - and _: {label!r}")
    return label


class Version(NamedTuple):
    """A zero-based version number and the label of the input that produced the version."""

    number: int
    label: str


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table with one Parquet directory per version, named ``<number>_<label>``.

    A version is committed once Spark writes its ``_SUCCESS`` marker, and is then immutable.
    The labels let a restarted job detect which inputs it has already processed.
    """

    spark: SparkSession
    path: str
    schema: str | None = None

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        name_parts = (name.split("_", 1) for name in self._finished("*"))
        return sorted(Version(int(number), label) for number, label in name_parts)

    def has(self, label: str) -> bool:
        """Return whether a committed version has this label."""
        return bool(self._finished(validate_label(label)))

    def read(self, number: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default. A new table with a schema is empty."""
        versions = [v for v in self.versions() if number in (None, v.number)]
        if versions:
            return self.spark.read.load(
                self._folder(versions[-1]), "parquet", self.schema
            )
        if number is None and self.schema:
            return self._empty()
        error_suffix = "yet" if number is None else number
        raise LookupError(f"{self.path} has no finished version {error_suffix}")

    def read_all(self, versions: Sequence[Version]) -> DataFrame:
        """Read several versions in a single scan. The table must have a declared schema."""
        if not versions:
            return self._empty()
        return self.spark.read.load(
            list(map(self._folder, versions)), "parquet", self.schema
        )

    def add(self, df: DataFrame, label: str) -> None:
        """Write ``df`` as the next version, unless this label is already committed."""
        versions = self.versions()
        if all(version.label != label for version in versions):
            next_number = versions[-1].number + 1 if versions else 0
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.mode("overwrite").parquet(self._folder(Version(next_number, label)))

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _finished(self, label_pattern: str) -> list[str]:
        return list_committed_folders(
            self.spark, f"{self.path}/{'[0-9]' * _VERSION_DIGITS}_{label_pattern}"
        )

    def _folder(self, version: Version) -> str:
        return f"{self.path}/{version.number:0{_VERSION_DIGITS}d}_{validate_label(version.label)}"
