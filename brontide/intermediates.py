"""Persist intermediate results so they survive executor loss, and broadcast within size limits."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from brontide.session import configure, is_single_machine
from brontide.sources.files import resolve_path

# Lookup rows are a few hundred bytes at most, so a broadcast stays within tens of megabytes.
BROADCAST_ROWS = 200_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset and fall back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="brontide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as a new Parquet table in the checkpoint directory.

    With one row per flash, this is twice as fast to write and read as a checkpoint, and supports
    cheap counts and pruning. The table is deleted when the application exits.
    """
    materialized_df, file_system, path = _write_new_table(rows)
    file_system.deleteOnExit(path)
    return materialized_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on context exit so streams don't accumulate tables."""
    materialized_df, file_system, path = _write_new_table(rows)
    try:
        yield materialized_df
    finally:
        file_system.delete(path, True)


def _write_new_table(rows: DataFrame) -> tuple[DataFrame, JavaObject, JavaObject]:
    """Write ``rows`` to a new directory, so deleting it later cannot remove existing data."""
    spark = configure(rows.sparkSession)
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path, mode="errorifexists")
    return spark.read.schema(rows.schema).parquet(path), *resolve_path(spark, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, preserving row order and truncating lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_totals(rows: DataFrame, *totals: Column) -> tuple[DataFrame, list]:
    """Checkpoint ``rows`` and compute global aggregates over the result."""
    checkpointed_df = checkpoint(rows)
    return checkpointed_df, list(checkpointed_df.agg(*totals).first())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(lookup_df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if it is small; else allow a shuffle join.

    If ``row_count`` is not given, the table is checkpointed and counted. The checkpoint also gives
    it a separate shuffle, which adaptive query execution (AQE) needs to split a skewed join.
    """
    if row_count is None:
        lookup_df = checkpoint(lookup_df)
        row_count = lookup_df.count()
    return broadcast(lookup_df) if row_count <= BROADCAST_ROWS else lookup_df
