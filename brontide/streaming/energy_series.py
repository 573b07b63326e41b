"""Streaming preview and hourly aggregation of the energy series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit, to_date, try_divide, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from brontide.functions.bitmaps import flash_bit, flash_word
from brontide.intermediates import checkpoint
from brontide.operators.energy import hourly_energy
from brontide.session import run_concurrently
from brontide.sinks.versioned import VersionedTable
from brontide.sinks.warehouse import Warehouse
from brontide.streaming.control import start_batches
from brontide.streaming.history import BatchStateStore

_BITMAP_WORD_KEY = ["source_file", "word"]


def start_preview(
    energy: DataFrame,
    warehouse: Warehouse,
    interval: str | None = "5 seconds",
    shown: int = 20,
) -> StreamingQuery:
    """Append each batch to ``previewed_energy`` and print its first ``shown`` rows."""

    def preview_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.previewed_energy.append_batch(batch_df, batch_id)
        print(f"Batch {batch_id}")
        batch_df.show(shown, truncate=False)

    preview_df = energy.select(col("ts_date").alias("timestamp"), "energy")
    return start_batches(
        preview_df, preview_batch, warehouse.progress_of("preview"), interval
    )


def start_hourly_totals(
    energy: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the hourly aggregates in ``energy_totals``.

    Flashes are deduplicated against the ``counted_flashes`` bitmap, however late they arrive.
    """

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        state = BatchStateStore(batch_df, batch_id)
        counted_bitmap = _merge_bitmap_words(state.recall(warehouse.counted_flashes))
        is_new = zeroifnull("bits").bitwiseAND(flash_bit()) == 0
        new_df = (
            batch_df.distinct()
            .join(counted_bitmap, _BITMAP_WORD_KEY, "left")
            .filter(is_new)
        )
        batch_bitmap = _merge_bitmap_words(batch_df.withColumn("bits", flash_bit()))
        run_concurrently(
            warehouse.spark,
            lambda: _add_to_totals(
                hourly_energy(new_df), batch_id, warehouse.energy_totals
            ),
            lambda: state.remember(warehouse.counted_flashes, batch_bitmap),
        )

    valid_df = energy.filter(col("ts_date").isNotNull()).withColumn(
        "word", flash_word()
    )
    return start_batches(
        valid_df, update_totals, warehouse.progress_of("energy_totals"), interval
    )


def _merge_bitmap_words(bitmap_words: DataFrame) -> DataFrame:
    return bitmap_words.groupBy(_BITMAP_WORD_KEY).agg(bit_or("bits").alias("bits"))


def _add_to_totals(hourly_df: DataFrame, batch_id: int, totals: VersionedTable) -> None:
    """Merge a batch's hourly aggregates. Each hour's ``last_batch`` makes replays idempotent."""
    hourly_df = checkpoint(
        hourly_df.withColumns(
            {"last_batch": lit(batch_id), "day": to_date("hour_start")}
        )
    )
    days = totals.partitions_of(hourly_df)
    existing_df = totals.read(days)
    pending_df = hourly_df.join(existing_df, ["hour_start", "last_batch"], "left_anti")
    merged_df = (
        existing_df.unionByName(pending_df)
        .groupBy("day", "hour_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("flashes", "with_energy", "total_fj")
            ),
            *(F.max(name).alias(name) for name in ("max_fj", "last_batch")),
        )
        .withColumn("mean_fj", try_divide("total_fj", "with_energy"))
    )
    totals.replace(days, merged_df, batch_id)
