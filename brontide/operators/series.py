"""Clean and combine the longitude, latitude and energy series.

Different flashes can share a timestamp, so there are three ways to combine series. Joining on
timestamp keeps every row but creates spurious positions. Deduplicating by timestamp drops flashes.
Matching on source file and row index avoids both problems.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from brontide.functions.geometry import has_position
from brontide.functions.values import hash_bucket
from brontide.intermediates import (
    broadcast_if_small,
    checkpoint_with_totals,
    materialize,
)
from brontide.operators.ordering import number_rows, top_per_group
from brontide.schemas import FLASH_KEY
from brontide.session import task_slots

# Timestamps with more rows than this on either side are joined in tiles of ~TILE_ROWS**2 pairs.
TILE_ROWS = 1_000
# Expected number of sampled rows per full tile when detecting hot keys.
_PROBES_PER_TILE = 16


def stack_series(series: Mapping[str, DataFrame]) -> DataFrame:
    """Union all series in long format, with the measure name in ``series`` and its ``value``."""
    return reduce(
        DataFrame.unionByName,
        (
            df.withColumnRenamed(measure, "value").withColumn("series", lit(measure))
            for measure, df in series.items()
        ),
    )


def deduplicate_by_time(
    df: DataFrame, *cols: str, order: Sequence[str] = FLASH_KEY
) -> DataFrame:
    """Return ``cols`` from the first row per non-null ``ts_date``, even if their values are null.

    ``dropDuplicates`` would keep an arbitrary row, and could take a longitude and a latitude from
    different flashes. Partial aggregation also collapses heavily repeated timestamps, such as
    those from a stuck clock, before the shuffle.
    """
    return (
        df.filter(col("ts_date").isNotNull())
        .groupBy("ts_date")
        .agg(*(min_by(name, struct(*order)).alias(name) for name in cols))
    )


def clean_positions(lon: DataFrame, lat: DataFrame) -> DataFrame:
    """Deduplicate both series by timestamp and left join them into ``ts_date, lon, lat``."""
    # Both aggregates are already partitioned and sorted by timestamp, so use a sort-merge join.
    latitudes = deduplicate_by_time(lat, "lat").hint("merge")
    return deduplicate_by_time(lon, "lon").join(latitudes, "ts_date", "left")


def usable_points(lon: DataFrame, lat: DataFrame) -> DataFrame:
    """Return the cleaned positions with finite coordinates, used as input to maps and models."""
    return clean_positions(lon, lat).filter(has_position())


def join_on_time(
    lon: DataFrame, lat: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join longitudes and latitudes on timestamp, returning ``timestamp, lon, lat``.

    A timestamp with ``m`` and ``n`` rows yields ``m * n`` pairs, which can overload a task long
    before adaptive query execution detects input skew. Hot keys are therefore detected up front
    and joined in tiles.
    """
    lon = lon.select("ts_date", "lon")
    lat = lat.select("ts_date", "lat")
    num_tiles = col("lon_tiles") * col("lat_tiles")
    hot_keys, (num_hot_keys, total_tiles) = checkpoint_with_totals(
        _estimate_tiles(lon, lat, tile_rows).filter(num_tiles > 1),
        count("*"),
        F.sum(num_tiles),
    )
    if num_hot_keys:
        tasks = min(total_tiles, 16 * task_slots(lon.sparkSession))
        pairs = _tiled_join(
            lon, lat, broadcast_if_small(hot_keys, num_hot_keys), tile_rows, tasks
        )
    else:
        pairs = lon.join(lat, "ts_date")
    return pairs.select(col("ts_date").alias("timestamp"), "lon", "lat")


def _estimate_tiles(lon: DataFrame, lat: DataFrame, tile_rows: int) -> DataFrame:
    """Estimate each side's tile count per timestamp. This affects parallelism, never results."""
    fraction = min(_PROBES_PER_TILE / tile_rows, 1.0)

    def n_tiles(side: str) -> Column:
        estimated_rows = count_if(col("series") == side) / fraction
        return greatest(ceil(estimated_rows / tile_rows), lit(1)).alias(f"{side}_tiles")

    sampled = stack_series({"lon": lon, "lat": lat}).sample(fraction, seed=0)
    return (
        sampled.dropna(subset="ts_date")
        .groupBy("ts_date")
        .agg(n_tiles("lon"), n_tiles("lat"))
    )


def _tiled_join(
    lon: DataFrame, lat: DataFrame, hot_keys: DataFrame, tile_rows: int, tasks: int
) -> DataFrame:
    join_key = ["ts_date", "lon_tile", "lat_tile"]

    def add_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # Duplicate rows hash to the same tile, so count them and re-expand with a copy index.
        counts = df.join(hot_keys, "ts_date").groupBy(*hot_keys.columns, side).count()
        chunk_end = least(col("first") + tile_rows - 1, "count")
        return (
            counts.withColumn(
                "first", explode(sequence(lit(1), "count", lit(tile_rows)))
            )
            .repartition(tasks, side, "first")
            .withColumn("copy", explode(sequence("first", chunk_end)))
            .withColumn(
                f"{side}_tile", hash_bucket(col(f"{side}_tiles"), side, "copy") + 1
            )
            .withColumn(
                f"{other_side}_tile", explode(sequence(lit(1), f"{other_side}_tiles"))
            )
            .select(*join_key, side)
            .repartition(tasks, *join_key)
        )

    hot_df = add_tiles(lon, "lon", "lat").join(
        add_tiles(lat, "lat", "lon").hint("merge"), join_key
    )
    cold_lon, cold_lat = (
        df.join(hot_keys, "ts_date", "left_anti") for df in (lon, lat)
    )
    return cold_lon.join(cold_lat, "ts_date").unionByName(
        hot_df.select("ts_date", "lon", "lat")
    )


def pairs_in_time_order(lon: DataFrame, lat: DataFrame) -> DataFrame:
    """Join on timestamp and number the pairs in ``seq`` by timestamp, lat and lon, nulls last."""
    columns = ["timestamp", "lat", "lon"]
    order_by = [asc_nulls_last(name) for name in columns]
    # A sort reads its input twice, first to sample range boundaries, which would repeat the join.
    pairs = materialize(join_on_time(lon, lat))
    return number_rows(pairs, order_by, "seq").select("seq", *columns)


def earliest_pairs(lon: DataFrame, lat: DataFrame, n: int = 20) -> DataFrame:
    """Return the first ``n`` rows of :func:`pairs_in_time_order` without computing the full join.

    For any timestamp, the first ``n`` pairs can only use each side's first ``n`` values.
    """
    lon, lat = (
        top_per_group(df, ["ts_date"], [asc_nulls_last(side)], n, "place").select(
            col("ts_date").alias("timestamp"), side
        )
        for side, df in (("lon", lon), ("lat", lat))
    )
    columns = ["timestamp", "lat", "lon"]
    order_by = [asc_nulls_last(name) for name in columns]
    earliest = lon.join(lat, "timestamp").orderBy(*order_by).limit(n)
    return top_per_group(earliest, [], order_by, n, "seq").select("seq", *columns)


def rebuild_flashes(series: Mapping[str, DataFrame]) -> DataFrame:
    """Return one wide row per flash found in any series, keyed by source file and row index.

    The timestamp is the first non-null one across the series, and ``series_found`` counts the
    series containing the flash. One aggregation replaces three deduplications and two outer joins.
    """

    def pivot_value(measure: str, column: str) -> Column:
        return F.max(when(col("series") == measure, col(column)))

    presence_flags = [
        F.max((col("series") == measure).cast("int")) for measure in series
    ]
    return (
        stack_series(series)
        .groupBy(*FLASH_KEY)
        .agg(
            coalesce(*(pivot_value(measure, "ts_date") for measure in series)).alias(
                "ts_date"
            ),
            *(pivot_value(measure, "value").alias(measure) for measure in series),
            sum(presence_flags).alias("series_found"),
        )
    )
