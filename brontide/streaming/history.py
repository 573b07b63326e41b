"""A stream's memory of its source files, kept in tables rather than in the state store."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, regexp_extract, when

from brontide.intermediates import broadcast_if_small, checkpoint_with_totals
from brontide.sinks.table import Table


class BatchStateStore:
    """What one batch can recall and remember, in tables partitioned by ``file_day, batch_id``."""

    def __init__(self, batch: DataFrame, batch_id: int):
        self._batch, self._batch_id = batch, batch_id

    def recall(self, table: Table) -> DataFrame:
        """Earlier batches' rows of the same files. A failed try at this batch does not count."""
        if not self._batch_id:
            return table.empty()
        files, days = self._files
        earlier = table.read_folders(days).filter(col("batch_id") < self._batch_id)
        return earlier.join(files, "source_file", "left_semi")

    def remember(self, table: Table, rows: DataFrame) -> None:
        """Store rows with a ``source_file`` for later batches."""
        table.append_batch(rows.withColumn("file_day", file_day()), self._batch_id)

    @cached_property
    def _files(self) -> tuple[DataFrame, list[str]]:
        files, (count, days) = checkpoint_with_totals(
            self._batch.select("source_file").distinct(),
            F.count("*"),
            collect_set(file_day()),
        )
        return broadcast_if_small(files, count), days


def file_day() -> Column:
    """The start day in the file's name, which no redelivery can change."""
    day = regexp_extract("source_file", "_s([0-9]{7})", 1)
    return when(day == "", "unknown").otherwise(day)
