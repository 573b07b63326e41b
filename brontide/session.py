"""Spark session configuration and helpers for sharing a session between jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

# All timestamps are UTC. Storing them as 64-bit microseconds enables pruning on Parquet statistics.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# About two million series rows, which take a few hundred megabytes to sort or aggregate.
PARQUET_BYTES_PER_PARTITION = 16 * 2**20
_MAX_PARTITIONS = 200_000
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# With a single tenant, streams and batch queries can share generated code and Python workers.
_APPLICATION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings, plus tuning defaults for options the cluster has not set.

    Granules and their CSV series are a few kilobytes each. Spark's defaults would run one listing
    task per file and pack only 32 files into a scan task. Its large default Arrow batches would
    also be buffered several times off-heap when sent to a Python worker.
    """
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    tuning_defaults = {
        "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            task_slots(spark)
        ),
    }
    for key, value in tuning_defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the shuffle partition count to fit the Parquet input size. Never decrease it.

    Adaptive query execution coalesces small partitions but cannot split those of an aggregation.
    """
    target_partitions = min(input_bytes // PARQUET_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    if target_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS)):
        spark.conf.set(_SHUFFLE_PARTITIONS, target_partitions)


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def single_row_df(spark: SparkSession, **columns: Column) -> DataFrame:
    """Return a single-row DataFrame with the given columns, used to seed a query."""
    return configure(spark).range(0, 1, numPartitions=1).withColumns(columns).drop("id")


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently to make use of idle task slots.

    Waits for all actions to finish, then returns their results or raises the first error.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def session_builder(app_name: str = "brontide") -> SparkSession.Builder:
    """Return a session builder for an application dedicated to these jobs.

    Master, memory and ``spark.checkpoint.dir`` are left to spark-submit.
    """
    return SparkSession.builder.appName(app_name).config(
        map=REQUIRED_SETTINGS | _APPLICATION_SETTINGS
    )


def start_session(app_name: str) -> SparkSession:
    """Start a session for a CLI command. Local mode defaults to one shuffle partition per core."""
    spark = configure(session_builder(app_name).getOrCreate())
    if is_single_machine(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, task_slots(spark))
    return spark
