"""Export time series as CSV with a header row, for tools that cannot read Parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from brontide.functions.times import CSV_TIME_FORMAT
from brontide.sources.files import read_series_csv


@dataclass(frozen=True)
class SeriesExport:
    """A CSV export with one ``ts_date,<measure>`` folder per measure. Nulls are empty fields."""

    spark: SparkSession
    path: str

    def write(self, flashes: DataFrame, measure: str) -> None:
        """Overwrite the export for one measure."""
        flashes.select("ts_date", measure).write.csv(
            f"{self.path}/{measure}",
            mode="overwrite",
            header=True,
            timestampFormat=CSV_TIME_FORMAT,
        )

    def read(self, measure: str) -> DataFrame:
        """Read the export for one measure."""
        return read_series_csv(self.spark, f"{self.path}/{measure}", measure)
