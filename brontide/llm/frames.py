"""DataFrame helpers shared by the text operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, transform

from brontide.intermediates import materialize, materialized
from brontide.session import configure

type Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, inferring its schema."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Test whether ``doc_id``, as a string, hashes to ``fold`` by CRC-32. Null ids never match."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``rows`` as columns, replacing any with the same name."""
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, struct)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if array functions reuse it."""
    return transform(array(value), lambda x: func(x))[0]


def keep(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage for the lifetime of the application."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


def fetch(rows: DataFrame) -> pa.Table:
    """Collect a DataFrame of bounded size as an Arrow table and clean up its shuffle files."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        # The setting only applies to DataFrames created while it is enabled, hence the select.
        return rows.select("*").toArrow()


@contextmanager
def working_tables() -> Iterator[Store]:
    """Yield a function that materializes tables to shared storage; they are deleted on exit."""
    with ExitStack() as stack:

        def store(rows: DataFrame) -> DataFrame:
            with _shuffle_cleanup_enabled(rows.sparkSession):
                return stack.enter_context(materialized(rows))

        yield store


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files, which aren't needed once a table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
