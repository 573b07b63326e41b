"""Audit the stored series for rows lost to deduplication, spurious joins and incomplete loads."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from brontide.functions.bitmaps import flash_bit, flash_word
from brontide.functions.names import parse_stamp, precedes_start
from brontide.functions.times import hour_floor, micros_between
from brontide.intermediates import broadcast_if_small, materialize
from brontide.operators.series import stack_series
from brontide.operators.skew import SALT_COLUMN, salted_join, estimate_task_count
from brontide.schemas import FLASH_KEY


def discarded_rows(series: Mapping[str, DataFrame]) -> DataFrame:
    """Return the flashes that lose rows when deduplicating to the first row per timestamp.

    ``reason`` is ``reloaded`` for a harmless duplicate of the kept row, or ``shared_time`` for a
    different flash with the same timestamp.
    """
    key, first = ["ts_date", "series"], col("first")
    timestamped = {
        measure: df.dropna(subset="ts_date") for measure, df in series.items()
    }
    duplicates = stack_series(
        {measure: _duplicate_timestamps(df) for measure, df in timestamped.items()}
    )
    # The aggregate and the window reuse the join's partitioning, so neither adds a shuffle.
    flashes = materialize(
        salted_join(stack_series(timestamped).drop("value"), duplicates, key, "rows")
        .groupBy(*key, SALT_COLUMN, *FLASH_KEY)
        .agg(count("*").alias("copies"), F.max("rows").alias("rows"))
        .withColumns(
            {
                "first": F.min(struct(*FLASH_KEY)).over(
                    Window.partitionBy(*key, SALT_COLUMN)
                ),
                "is_split": F.sum("copies").over(Window.partitionBy(*key, SALT_COLUMN))
                < col("rows"),
            }
        )
        .select(*key, *FLASH_KEY, "copies", "first", "is_split")
    )
    is_kept = (col("source_file") == first["source_file"]) & (
        col("row_idx") == first["row_idx"]
    )
    return (
        flashes.filter(~col("is_split"))
        .drop("is_split")
        .unionByName(_aggregate_across_salts(flashes.filter("is_split"), key))
        .select(
            "series",
            *FLASH_KEY,
            "ts_date",
            (col("copies") - is_kept.cast("int")).alias("discarded"),
            first["source_file"].alias("kept_file"),
            first["row_idx"].alias("kept_row_idx"),
            when(is_kept, "reloaded").otherwise("shared_time").alias("reason"),
        )
        .filter(col("discarded") > 0)
    )


def _duplicate_timestamps(df: DataFrame) -> DataFrame:
    """Find timestamps that occur more than once, without reading or shuffling file names."""
    return df.groupBy("ts_date").agg(count("*").alias("rows")).filter(col("rows") > 1)


def _aggregate_across_salts(flashes: DataFrame, key: list[str]) -> DataFrame:
    """For timestamps split across salts, sum ``copies`` per flash and find the overall ``first``."""
    first_per_salt = flashes.filter(col("first") == struct(*FLASH_KEY))
    first_per_key = broadcast_if_small(
        first_per_salt.groupBy(*key).agg(F.min("first").alias("first"))
    )
    return (
        flashes.repartition(estimate_task_count(flashes), *key, *FLASH_KEY)
        .groupBy(*key, *FLASH_KEY)
        .agg(F.sum("copies").alias("copies"))
        .join(first_per_key, key)
    )


def join_audit(lon: DataFrame, lat: DataFrame) -> DataFrame:
    """Count, per hour, the spurious pairs from a timestamp join and the rows cleaning would drop.

    Pair counts are products of row counts; the join is never materialised.
    """
    lon_count, lat_count = col("lon"), col("lat")
    timestamp_counts = (
        stack_series({"lon": lon, "lat": lat})
        .filter(col("ts_date").isNotNull())
        .groupBy("ts_date", *FLASH_KEY)
        .agg(*(count_if(col("series") == axis).alias(axis) for axis in ("lon", "lat")))
        .groupBy("ts_date")
        .agg(
            F.sum(lon_count).alias("lon"),
            F.sum(lat_count).alias("lat"),
            F.sum(lon_count * lat_count).alias("real"),
        )
    )
    return timestamp_counts.groupBy(hour_floor("ts_date").alias("hour_start")).agg(
        F.sum(lon_count).alias("lon_rows"),
        F.sum(lat_count).alias("lat_rows"),
        F.sum(lon_count * lat_count).alias("joined_rows"),
        (F.sum(lon_count * lat_count) - F.sum("real")).alias("mixed_rows"),
        count_if(lon_count > 0).alias("clean_rows"),
        (F.sum(lon_count) - count_if(lon_count > 0)).alias("dropped_rows"),
        count_if(lat_count == 0).alias("lon_only"),
        count_if(lon_count == 0).alias("lat_only"),
    )


def reconcile_files(series: Mapping[str, DataFrame]) -> DataFrame:
    """Report, per source file, whether every series contains each of its flashes exactly once."""
    aggs = []
    for measure in series:
        in_series = col("series") == measure
        aggs.append(count_if(in_series).alias(f"{measure}_rows"))
        aggs.append(
            bit_or(when(in_series, flash_bit()).otherwise(0)).alias(f"{measure}_bits")
        )
    bitmap_words = stack_series(series).groupBy("source_file", flash_word()).agg(*aggs)

    count_cols = [f"{measure}_rows" for measure in series]
    bitmaps = [col(f"{measure}_bits") for measure in series]
    file_stats = bitmap_words.groupBy("source_file").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.sum(bit_count(reduce(lambda a, b: a.bitwiseOR(b), bitmaps))).alias("flashes"),
        F.sum(bit_count(reduce(lambda a, b: a.bitwiseAND(b), bitmaps))).alias(
            "complete_flashes"
        ),
        F.sum(sum(map(col, count_cols)) - sum(map(bit_count, bitmaps))).alias(
            "repeated_rows"
        ),
    )
    status = (
        when(least(*count_cols) == 0, "missing_series")
        .when(col("complete_flashes") < col("flashes"), "incomplete")
        .when(col("repeated_rows") > 0, "repeated")
        .otherwise("ok")
    )
    return file_stats.withColumn("status", status)


def audit_hour_mismatches(df: DataFrame) -> DataFrame:
    """Count flashes by file hour and event hour, and how many precede their file's start time.

    Rows where the two hours differ show why tables are overwritten by folder hour: overwriting by
    event hour would let a few early flashes replace all of the previous hour's data.
    """
    early_bit = when(precedes_start("ts_date", "source_file"), flash_bit()).otherwise(0)
    file_stats = (
        df.filter(col("ts_date").isNotNull())
        .groupBy("source_file", hour_floor("ts_date").alias("event_hour"), flash_word())
        .agg(
            bit_count(bit_or(flash_bit())).alias("flashes"),
            bit_count(bit_or(early_bit)).alias("early"),
            F.min("ts_date").alias("first_ts"),
        )
        .groupBy("source_file", "event_hour")
        .agg(
            F.sum("flashes").alias("flashes"),
            F.sum("early").alias("early"),
            F.min("first_ts").alias("first_ts"),
        )
        .withColumn("start_ts", parse_stamp("source_file", "start_ts"))
    )
    # Drop non-standard file names last: an earlier filter would be pushed down and run per flash.
    return (
        file_stats.groupBy(hour_floor("start_ts").alias("file_hour"), "event_hour")
        .agg(
            F.sum("flashes").alias("flashes"),
            count("start_ts").alias("files"),
            F.sum("early").alias("early_flashes"),
            F.max(greatest(micros_between("first_ts", "start_ts"), lit(0))).alias(
                "max_lead_micros"
            ),
        )
        .filter(col("files") > 0)
    )
