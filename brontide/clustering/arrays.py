"""Run NumPy code on rows that each hold a bounded batch of points in array columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 256

RowFunction = Callable[[Iterator[dict]], Iterable[dict]]


def map_array_rows(df: DataFrame, func: RowFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each partition's rows, passed as dicts with arrays as NumPy views."""
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(func(_iter_array_rows(batches)), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(results), output_schema)

    return df.mapInArrow(map_batches, schema)


def map_array_groups(
    df: DataFrame, key_cols: Sequence[str], func: RowFunction, schema: str
) -> DataFrame:
    """Like :func:`map_array_rows`, but call ``func`` once per group of ``key_cols``."""

    def map_groups(partition: Iterator[dict]) -> Iterator[dict]:
        for _, group in groupby(partition, itemgetter(*key_cols)):
            yield from func(group)

    return map_array_rows(
        df.repartition(*key_cols).sortWithinPartitions(*key_cols), map_groups, schema
    )


def map_fits(
    groups: DataFrame,
    fits: DataFrame,
    func: Callable[[dict, list[dict]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Cogroup by ``group_id`` and apply ``func`` to each group's single row and its fits."""

    def map_cogroup(rows: Iterator[dict]) -> Iterator[dict]:
        group, *group_fits = sorted(rows, key=lambda row: row["fit_id"] is not None)
        if group_fits:
            yield from func(group, group_fits)

    combined = groups.unionByName(fits, allowMissingColumns=True)
    return map_array_groups(combined, ["group_id"], map_cogroup, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def _iter_array_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        names = batch.schema.names
        for cells in zip(*batch.columns):
            yield dict(zip(names, map(_convert_arrow_scalar, cells)))


def _convert_arrow_scalar(cell: pa.Scalar) -> object:
    if isinstance(cell, pa.ListScalar) and cell.is_valid:
        return cell.values.to_numpy(zero_copy_only=False)
    return cell.as_py()
