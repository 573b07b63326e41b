"""Readers for the stored input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from brontide.schemas import INPUT_TABLES, MEASURES
from brontide.sources.files import read_parquet, get_size_bytes, stream_parquet


@dataclass(frozen=True)
class DataFolder:
    """A folder that holds each table as ``<name>.parquet``, either a file or a folder of files."""

    spark: SparkSession
    path: str

    def path_of(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.path}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a whole table."""
        return read_parquet(self.spark, self.path_of(name), INPUT_TABLES[name])

    def largest_table_bytes(self) -> int:
        """Return the size of the largest input table, used to scale shuffle partitions."""
        return max(
            get_size_bytes(self.spark, self.path_of(name)) for name in INPUT_TABLES
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's existing and newly arriving files."""
        return stream_parquet(
            self.spark, self.path_of(name), INPUT_TABLES[name], files_per_batch
        )

    def series(self, *measures: str) -> dict[str, DataFrame]:
        """Read the series tables, keyed by measure. Defaults to all three measures."""
        return {
            measure: self.read(f"{measure}_series") for measure in measures or MEASURES
        }
