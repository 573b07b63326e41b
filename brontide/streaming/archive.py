"""Streaming jobs that ingest archive granules on arrival and monitor hourly completeness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    sort_array,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from brontide.functions.times import hour_floor
from brontide.intermediates import materialized
from brontide.operators.freshness import MAX_LAG
from brontide.operators.granules import archive_flashes, decode_payloads
from brontide.operators.listing import GRANULES_PER_HOUR, standard_granules
from brontide.sinks.warehouse import Warehouse
from brontide.sources.archive import granule_objects
from brontide.streaming.control import start_batches

_PLATFORM_HOUR_KEY = ["day", "product", "platform", "hour_start"]


def start_archive_ingest(
    objects: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append decoded flashes to ``streamed_flashes`` and invalid files to ``streamed_skips``."""

    def ingest_batch(granules: DataFrame, batch_id: int) -> None:
        with materialized(decode_payloads(granules)) as decoded_df:
            warehouse.streamed_skips.append_batch(
                decoded_df.filter("status <> 'sound'"), batch_id
            )
            warehouse.streamed_flashes.append_batch(
                archive_flashes(decoded_df), batch_id
            )

    checkpoint_path = warehouse.progress_of("streamed_flashes")
    return start_batches(
        granule_objects(objects), ingest_batch, checkpoint_path, interval
    )


def start_archive_monitor(
    objects: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``archive_status``: granule count, completion and late arrivals per platform hour.

    A granule's arrival time is the earliest across its versions, regardless of processing order.
    """
    arrivals = warehouse.granule_arrivals

    def update_status(batch_df: DataFrame, batch_id: int) -> None:
        days = arrivals.partitions_of(batch_df)
        merged_df = (
            arrivals.read(days)
            .unionByName(batch_df)
            .groupBy(*_PLATFORM_HOUR_KEY, "start_ts")
            .agg(F.min("arrival").alias("arrival"))
        )
        arrivals.replace(days, merged_df, batch_id)
        warehouse.archive_status.replace_partitions(
            _aggregate_hourly_status(arrivals.read(days))
        )

    listing = (
        standard_granules(granule_objects(objects))
        .filter(hour_floor("start_ts") == col("hour_start"))
        .withColumn("day", to_date("hour_start"))
        .select(*_PLATFORM_HOUR_KEY, "start_ts", col("last_modified").alias("arrival"))
    )
    return start_batches(
        listing, update_status, warehouse.progress_of("archive_status"), interval
    )


def _aggregate_hourly_status(arrivals: DataFrame) -> DataFrame:
    # Start times have 0.1-second resolution, so collect_list holds at most 36,000 values per hour.
    sorted_arrivals = sort_array(collect_list("arrival"))
    return arrivals.groupBy(_PLATFORM_HOUR_KEY).agg(
        count("*").alias("granules"),
        F.max("arrival").alias("last_arrival"),
        get(sorted_arrivals, GRANULES_PER_HOUR - 1).alias("complete_at"),
        count_if(col("arrival") > col("start_ts") + MAX_LAG).alias("late_granules"),
    )
