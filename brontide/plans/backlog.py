"""Drain a backlog of energy files in bounded micro-batches and compact the stream's output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    input_file_name,
    lit,
    pmod,
    to_date,
    when,
    xxhash64,
)

from brontide.functions.values import is_finite
from brontide.intermediates import broadcast_if_small
from brontide.sinks.table import Table
from brontide.sinks.versioned import VersionedTable
from brontide.sinks.warehouse import Warehouse
from brontide.sources.landing import LandingFolder
from brontide.streaming.control import run_to_end
from brontide.streaming.energy_files import ENERGY_FILES_PER_BATCH, start_energy_load

# About 100 MB of Parquet.
ROWS_PER_FILE = 8_000_000


def backlog_area(warehouse: Warehouse) -> Warehouse:
    """Return the staging area for the stream's checkpoint, ledger, rejects and uncompacted rows."""
    return Warehouse(warehouse.spark, f"{warehouse.path}/backlog")


def drain_backlog(
    landing: LandingFolder,
    warehouse: Warehouse,
    files_per_batch: int = ENERGY_FILES_PER_BATCH,
    load_run: int = 1,
) -> None:
    """Stream all unprocessed energy files and compact their rows into ``daily_energy``."""
    staging = backlog_area(warehouse)
    run_to_end(
        start_energy_load(landing, staging, None, files_per_batch, load_run=load_run)
    )
    compact(staging.energy, warehouse.daily_energy)


def compact(source: Table, target: VersionedTable) -> None:
    """Merge the batches in ``source`` into the daily partitions of ``target``, then truncate it.

    The stream writing to ``source`` must be stopped. Each partition records its last batch ID as
    a high-water mark, so a retry after an interruption merges only the missing batches.
    """
    staged = source.read().withColumn("day", to_date("timestamp"))
    latest_batches = dict(
        staged.groupBy(target.partition()).agg(F.max("batch_id")).collect()
    )
    if not latest_batches:
        return
    committed = {
        day: version.last_batch
        for day, version in target.versions(latest_batches).items()
    }
    stale_days = [
        day for day in latest_batches if latest_batches[day] > committed.get(day, -1)
    ]
    high_water_marks = target.spark.createDataFrame(
        [(day, committed.get(day, -1)) for day in stale_days],
        "part string, taken bigint",
    )
    is_new = (target.partition() == col("part")) & (col("batch_id") > col("taken"))
    new_df = staged.join(
        broadcast_if_small(high_water_marks, len(stale_days)), is_new, "left_semi"
    )

    df = (
        target.read(stale_days)
        .unionByName(new_df.drop("batch_id"))
        .withColumn("part", target.partition())
    )
    file_counts = df.groupBy("part").agg(
        ceil(count("*") / ROWS_PER_FILE).alias("files")
    )
    bucket = pmod(xxhash64("file_name", "timestamp"), "files")
    output = df.join(
        broadcast_if_small(file_counts, len(stale_days)), "part"
    ).repartition("part", bucket)
    target.replace(stale_days, output, max(latest_batches.values()), rebalance=False)
    source.overwrite(source.empty())


def summarise_days(table: VersionedTable) -> DataFrame:
    """Report each day's row count, time range, total femtojoules, latest run and file count."""
    df = table.read().withColumn("data_file", input_file_name())
    day = coalesce(date_format("day", "yyyy-MM-dd"), lit("unknown"))
    return df.groupBy(day.alias("day")).agg(
        count("*").alias("row_count"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.sum(when(is_finite(col("energy")), col("energy") * 1e15)).alias("total_fj"),
        F.max("load_run").alias("last_run"),
        count_distinct("data_file").alias("data_files"),
    )
