"""Parquet tables with write modes that support idempotent jobs."""

import json
import logging
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, to_json
from pyspark.sql.types import StructType

from brontide.intermediates import broadcast_if_small, checkpoint, materialized
from brontide.session import configure, single_row_df
from brontide.sources.files import make_folder, path_exists, read_parquet

log = logging.getLogger(__name__)

_CATALOG_UTILITIES = "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
_TABLE_IDENTIFIER = "org.apache.spark.sql.catalyst.TableIdentifier"


def invalidate_file_cache(spark: SparkSession, table_name: str) -> None:
    """Invalidate a table's cached file listing so that the next read rebuilds it.

    ``catalog.refreshTable`` would list all files eagerly, which is too costly after every append.
    """
    session_state = spark._jsparkSession.sessionState()
    parts = session_state.sqlParser().parseMultipartIdentifier(table_name)
    identifier = getattr(spark._jvm, _TABLE_IDENTIFIER)(
        parts.last(), parts.init().lastOption()
    )
    session_state.catalog().invalidateCachedTable(identifier)


@dataclass(frozen=True)
class Table:
    """A path-based Parquet table that assumes a single writer at a time.

    Writes target the path rather than a table name: if the catalog entry were lost, an append
    would recreate the table and overwrite the existing rows.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return path_exists(self.spark, self.path)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        nulls = {field.name: lit(None).cast(field.dataType) for field in self._fields()}
        return single_row_df(self.spark, **nulls).limit(0)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only ``partitions``. The result is empty before the first write."""
        if not self.exists():
            return self.empty()
        if partitions is None:
            return read_parquet(self.spark, self.path, self.schema)
        return self._read_below(json.loads(partition) for partition in partitions)

    def read_folders(self, values: Collection[str]) -> DataFrame:
        """Read the rows whose first partition column is in ``values``."""
        return self._read_below([value] for value in values)

    def read_alongside(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of only the partitions present in ``df``."""
        return self.read(self.partitions_of(df) if self.exists() else None)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partitions in ``df``, each as a JSON array of partition values."""
        partition_values = df.select(*self.partition_by).distinct()
        return {row[0] for row in partition_values.select(self._partition()).collect()}

    def new_files(self, files: DataFrame, name_col: str) -> DataFrame:
        """Return the files whose ``name_col`` value is not yet in the table.

        Names are compared first, to avoid shuffling all file contents when only a few are new.
        """
        if not self.exists():
            return files
        new_names = self._unknown(checkpoint(files.select(name_col)), [name_col])
        return files.join(broadcast_if_small(new_names), name_col, "left_semi")

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append rows, creating the table if needed."""
        self._writer(df, rebalance).mode("append").parquet(self.path)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose key is not yet in the table. Key columns must be non-null.

        If ``df`` is empty and the table exists, the table is not read and no file is written.
        """
        if not self.exists():
            self.append(df)
            return
        with materialized(df.to(self._fields())) as incoming_df:
            if not incoming_df.isEmpty():
                self.append(self._unknown(incoming_df, keys))

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to a table partitioned by ``batch_id``. A replay overwrites it."""
        batch_df = df.withColumn("batch_id", lit(batch_id))
        self.replace_partitions(batch_df, rebalance=len(self.partition_by) > 1)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        writer = self._writer(df).option("partitionOverwriteMode", "static")
        writer.mode("overwrite").parquet(self.path)

    def replace_partitions(
        self, df: DataFrame, scope: DataFrame | None = None, rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving the others untouched.

        Partitions present in ``scope`` but not in ``df`` are truncated, since a dynamic overwrite
        alone would leave their stale rows in place. If all rows belong to one partition,
        ``rebalance`` can be disabled to avoid a shuffle.
        """
        partitions_to_truncate: set[str] = set()
        if scope is not None and self.exists():
            scope_only_df = scope.select(*self.partition_by).subtract(
                df.select(*self.partition_by)
            )
            if candidates := self.partitions_of(scope_only_df):
                partitions_to_truncate = self.partitions_of(self.read(candidates))
        writer = self._writer(df, rebalance).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)
        if partitions_to_truncate:
            self._overwrite_with_nothing(partitions_to_truncate)

    def register(self, table_name: str) -> None:
        """Register the table in the catalog, exposing only its non-partition columns.

        Recursive file lookup makes new partitions visible without ``MSCK REPAIR TABLE``.
        """
        catalog = self.spark.catalog
        comment = f"Kept at {self.path}"
        if not catalog.tableExists(table_name):
            make_folder(self.spark, self.path)
            fields = self._data_fields()
            catalog.createTable(
                table_name,
                self.path,
                "parquet",
                fields,
                description=comment,
                recursiveFileLookup="true",
            )
        elif catalog.getTable(table_name).description != comment:
            raise ValueError(f"The name {table_name} already belongs to another table.")
        else:
            catalog.refreshTable(table_name)

    def _read_below(self, partitions: Iterable[list[str | None]]) -> DataFrame:
        """Read the folders matching these leading partition values, without listing any others."""
        to_path_segment = getattr(
            self.spark._jvm, _CATALOG_UTILITIES
        ).getPartitionPathString
        path_segments = (
            map(to_path_segment, self.partition_by, values) for values in partitions
        )
        paths = ("/".join([self.path, *segments]) for segments in path_segments)
        if existing_paths := [path for path in paths if path_exists(self.spark, path)]:
            reader = (
                configure(self.spark)
                .read.schema(self.schema)
                .option("basePath", self.path)
            )
            return reader.parquet(*existing_paths)
        return self.empty()

    def _unknown(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Anti-join an already materialized ``df`` against the table on ``keys``.

        File names contain a timestamp, so a key range filter lets Parquet skip most of the table's
        history. A small key set is broadcast, which avoids shuffling the remaining table rows.
        """
        count, min_key, max_key = df.agg(
            F.count("*"), F.min(keys[0]), F.max(keys[0])
        ).first()
        in_range = (
            self.read().select(*keys).filter(col(keys[0]).between(min_key, max_key))
        )
        existing = in_range.join(
            broadcast_if_small(df.select(*keys), count), list(keys), "left_semi"
        )
        return df.join(
            broadcast_if_small(existing.distinct(), count), list(keys), "left_anti"
        )

    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _data_fields(self) -> StructType:
        return StructType(
            [field for field in self._fields() if field.name not in self.partition_by]
        )

    def _partition(self) -> Column:
        return to_json(array(*(col(name).cast("string") for name in self.partition_by)))

    def _writer(self, df: DataFrame, rebalance: bool = True) -> DataFrameWriter:
        log.info("Writing to %s", self.path)
        df = df.to(self._fields())
        if not self.partition_by:
            return df.write
        if rebalance:
            # Write one file per small partition and split skewed partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        return df.write.partitionBy(*self.partition_by)

    def _overwrite_with_nothing(self, partitions: Collection[str]) -> None:
        """Truncate partitions with a static overwrite, the only mode that works on empty input."""
        view_name = f"table_{uuid.uuid4().hex}"
        self.read().createTempView(view_name)
        spec = ", ".join(f"{name} = :{name}" for name in self.partition_by)
        nulls = ", ".join(["NULL"] * len(self._data_fields()))
        statement = (
            f"INSERT OVERWRITE {view_name} PARTITION ({spec}) SELECT {nulls} LIMIT 0"
        )
        try:
            for partition in partitions:
                self.spark.sql(
                    statement, dict(zip(self.partition_by, json.loads(partition)))
                )
        finally:
            self.spark.catalog.dropTempView(view_name)
