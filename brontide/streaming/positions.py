"""Build positions continuously from the longitude and latitude streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, struct, when
from pyspark.sql.streaming import StreamingQuery

from brontide.functions.times import hour_floor
from brontide.intermediates import materialized
from brontide.operators.series import stack_series
from brontide.schemas import AXES, FLASH_KEY
from brontide.sinks.warehouse import Warehouse
from brontide.streaming.control import start_batches
from brontide.streaming.history import BatchStateStore, file_day


def start_position_join(
    lon: DataFrame, lat: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each flash to ``matched_positions`` once both of its coordinates have arrived.

    Unmatched coordinates are buffered in ``unmatched_coordinates`` with no timeout and removed
    once matched. Duplicate rows are ignored.
    """
    matched = warehouse.matched_positions
    unmatched = warehouse.unmatched_coordinates

    def match_coordinates(batch_df: DataFrame, batch_id: int) -> None:
        # A day partition is committed after its matches are written, so a replay must skip it.
        days = unmatched.partitions_of(batch_df)
        days -= {
            day
            for day, ver in unmatched.versions(days).items()
            if ver.last_batch == batch_id
        }
        pending_df = batch_df.filter(col("file_day").isin(days))
        state = BatchStateStore(pending_df, batch_id)
        pairs = _pair_by_flash(pending_df.unionByName(unmatched.read(days)))
        with materialized(
            pairs.join(state.recall(matched), [*FLASH_KEY], "left_anti")
        ) as new_df:
            state.remember(matched, new_df.filter("has_lon AND has_lat"))
            unmatched.replace(days, _get_unmatched_coordinates(new_df), batch_id)

    coordinates = stack_series({"lon": lon, "lat": lat}).withColumn(
        "file_day", file_day()
    )
    return start_batches(
        coordinates,
        match_coordinates,
        warehouse.progress_of("matched_positions"),
        interval,
    )


def _pair_by_flash(coordinates: DataFrame) -> DataFrame:
    is_lon = col("series") == "lon"
    return coordinates.groupBy(*FLASH_KEY).agg(
        bool_or(is_lon).alias("has_lon"),
        bool_or(~is_lon).alias("has_lat"),
        F.max(when(is_lon, col("ts_date"))).alias("timestamp"),
        F.max(when(is_lon, col("value"))).alias("lon"),
        F.max(when(~is_lon, col("value"))).alias("lat"),
    )


def _get_unmatched_coordinates(flashes: DataFrame) -> DataFrame:
    return flashes.filter("has_lon != has_lat").select(
        *FLASH_KEY,
        when(col("has_lon"), "lon").otherwise("lat").alias("series"),
        col("timestamp").alias("ts_date"),
        coalesce(*AXES).alias("value"),
        file_day().alias("file_day"),
    )


def start_clean_points(
    lon: DataFrame, lat: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the first longitude and latitude for each timestamp into ``clean_points``.

    Each value is stored with its source file and row index, so a late row that sorts earlier
    replaces it and replays are idempotent. A batch rewrites only the affected hour partitions.
    """
    table = warehouse.clean_points

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        hours = table.partitions_of(batch_df)
        merged_df = (
            table.read(hours)
            .unionByName(batch_df)
            .groupBy("ts_date")
            .agg(*(F.min(axis).alias(axis) for axis in AXES))
            .withColumn("hour_start", hour_floor("ts_date"))
        )
        table.replace(hours, merged_df, batch_id)

    lon, lat = (
        df.select("ts_date", struct(*FLASH_KEY, col(axis).alias("value")).alias(axis))
        for axis, df in zip(AXES, (lon, lat))
    )
    coordinates = (
        lon.unionByName(lat, allowMissingColumns=True)
        .filter(col("ts_date").isNotNull())
        .withColumn("hour_start", hour_floor("ts_date"))
    )
    return start_batches(
        coordinates, upsert, warehouse.progress_of("clean_points"), interval
    )


def read_clean_points(warehouse: Warehouse) -> DataFrame:
    """Read the cleaned points, excluding latitudes that have no matching longitude yet."""
    points = warehouse.clean_points.read().filter(col("lon.row_idx").isNotNull())
    return points.select(
        "ts_date", *(col(f"{axis}.value").alias(axis) for axis in AXES)
    )
