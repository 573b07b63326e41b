"""A versioned table that supports crash-safe read-modify-write of its partitions.

Each partition is double-buffered: it has two folders, and a marker file whose name identifies the
active one. A write goes to the inactive folder and is committed by renaming the marker. A crash
therefore leaves each partition in either its old or new state, and at most two copies are stored.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace

from brontide.sinks.table import Table
from brontide.sources.files import (
    create_file,
    list_names_with_prefix,
    read_parquet,
    rename_file,
)

log = logging.getLogger(__name__)

_VERSION_MARKER = "_version_"


class Version(NamedTuple):
    """A partition's version number, last committed batch ID, and whether it has rows."""

    number: int
    last_batch: int
    has_rows: int

    def marker(self) -> str:
        """Return the marker file name for this version."""
        return _VERSION_MARKER + "_".join(map(str, self))


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer Parquet table, partitioned on the date or timestamp column ``by``."""

    spark: SparkSession
    path: str
    schema: str
    by: str

    def partition(self) -> Column:
        """Return each row's partition value as a path-safe string."""
        sanitized = regexp_replace(col(self.by).cast("string"), r"\W", "-")
        return coalesce(sanitized, lit("unknown"))

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partitions present in ``rows``."""
        partition_values = rows.select(self.by).distinct()
        return {row[0] for row in partition_values.select(self.partition()).collect()}

    def versions(self, partitions: Collection[str] | None = None) -> dict[str, Version]:
        """Return each stored partition's current version, listing only ``partitions`` if given."""
        if partitions is None:
            partitions = list_names_with_prefix(self.spark, self.path, "part=")
        latest = {}
        for partition in partitions:
            # Where rename is a non-atomic copy and delete, a crash can leave both markers behind.
            if markers := list_names_with_prefix(
                self.spark, self._folder(partition), _VERSION_MARKER
            ):
                latest[partition] = max(
                    Version(*map(int, name.split("_"))) for name in markers
                )
        return latest

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version of every partition, or only of ``partitions``."""
        versions = self.versions(partitions).items()
        paths = [
            self._copy(name, version.number)
            for name, version in versions
            if version.has_rows
        ]
        if not paths:
            return Table(self.spark, self.path, self.schema).empty()
        return read_parquet(self.spark, paths, self.schema)

    def replace(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        last_batch: int = -1,
        rebalance: bool = True,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, which may be derived from those partitions."""
        if not partitions:
            return
        current = self.versions(partitions)
        next_numbers = {
            name: current[name].number + 1 if name in current else 0
            for name in partitions
        }
        stale_files = {
            name: self._files(name, number) for name, number in next_numbers.items()
        }

        odd_partitions = [name for name, number in next_numbers.items() if number % 2]
        partition_cols = {
            "part": self.partition(),
            "copy": self.partition().isin(odd_partitions).cast("int"),
        }
        copies = Table(
            self.spark,
            self.path,
            f"{self.schema}, part string, copy int",
            (*partition_cols,),
        )
        copies.replace_partitions(rows.withColumns(partition_cols), rebalance=rebalance)

        for name, number in next_numbers.items():
            # Each write uses unique file names and skips folders it has no rows for, so an
            # unchanged listing means the new version is empty.
            new_version = Version(
                number, last_batch, int(self._files(name, number) != stale_files[name])
            )
            self._switch(name, current.get(name), new_version)
        log.info("Switched %d partitions of %s", len(next_numbers), self.path)

    def _switch(self, partition: str, old: Version | None, new: Version) -> None:
        folder = self._folder(partition)
        if old is None:
            create_file(self.spark, f"{folder}/{new.marker()}")
        else:
            rename_file(
                self.spark, f"{folder}/{old.marker()}", f"{folder}/{new.marker()}"
            )

    def _folder(self, partition: str) -> str:
        return f"{self.path}/part={partition}"

    def _copy(self, partition: str, version_number: int) -> str:
        return f"{self._folder(partition)}/copy={version_number % 2}"

    def _files(self, partition: str, version_number: int) -> set[str]:
        return list_names_with_prefix(
            self.spark, self._copy(partition, version_number), "part-"
        )
