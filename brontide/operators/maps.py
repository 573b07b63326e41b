"""Prepare data for maps and time-lapses. A frame holds the points of one UTC date and hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    to_date,
)

from brontide.functions.geometry import WGS84_SRID, point_wkt
from brontide.functions.times import day_label, hour_floor
from brontide.functions.values import hash_bucket
from brontide.intermediates import broadcast_if_small, checkpoint
from brontide.operators.ordering import top_per_group

CLUSTERS_PER_FRAME = 7


def with_frame(points: DataFrame) -> DataFrame:
    """Add ``hour_start``, the start of each point's frame."""
    return points.withColumn("hour_start", hour_floor("ts_date"))


def with_calendar_labels(points: DataFrame) -> DataFrame:
    """Add the ``hour`` of the day and the ``day`` label."""
    return points.withColumns({"hour": F.hour("ts_date"), "day": day_label("ts_date")})


def at_hour_of_day(df: DataFrame, hour: int) -> DataFrame:
    """Filter to rows in the given hour of the day, across all dates."""
    return df.filter(F.hour("ts_date") == hour)


def with_geometry(points: DataFrame) -> DataFrame:
    """Add each point's ``wkt`` geometry and the WGS 84 ``srid``."""
    wkt = point_wkt(col("lon"), col("lat"))
    return points.withColumns({"wkt": wkt, "srid": lit(WGS84_SRID)})


def frame_layout(
    points: DataFrame, max_clusters: int = CLUSTERS_PER_FRAME
) -> DataFrame:
    """Return a numbered frame for every combination of observed date and observed hour.

    Each frame's ``k`` is ``max_clusters``, capped at its point count.
    """
    counts = checkpoint(
        points.groupBy(
            to_date("ts_date").alias("frame_date"), F.hour("ts_date").alias("hour")
        ).agg(count("*").alias("points"))
    )
    # Both arrays are bounded by the number of distinct dates and hours, not the number of points.
    observed = counts.agg(
        sort_array(collect_set("frame_date")).alias("dates"),
        sort_array(collect_set("hour")).alias("hours"),
    )
    frames = observed.select(
        posexplode("dates").alias("date_no", "frame_date"), "hours"
    ).select(
        "frame_date",
        (col("date_no") * size("hours")).alias("earlier_frames"),
        posexplode("hours").alias("hour_no", "hour"),
    )
    point_count = coalesce("points", lit(0))
    return frames.join(counts, ["frame_date", "hour"], "left").select(
        "frame_date",
        "hour",
        day_label("frame_date").alias("day"),
        (col("earlier_frames") + col("hour_no") + 1).alias("frame_no"),
        point_count.alias("points"),
        least(point_count, lit(max_clusters)).cast("int").alias("k"),
    )


def density_grid(points: DataFrame) -> DataFrame:
    """Count points per date and one-degree grid cell, with each cell's share of the daily total."""
    hour_bit = call_function("shiftleft", lit(1), F.hour("ts_date"))
    cells = (
        points.filter((F.abs("lon") <= 180) & (F.abs("lat") <= 90))
        .groupBy(
            to_date("ts_date").alias("flash_date"),
            floor("lon").cast("int").alias("cell_lon"),
            floor("lat").cast("int").alias("cell_lat"),
        )
        .agg(
            count("*").alias("points"),
            bit_count(bit_or(hour_bit)).alias("active_hours"),
        )
    )
    # Window partitions stay small: a date has at most 361 x 181 cells.
    day_total = F.sum("points").over(Window.partitionBy("flash_date"))
    return cells.withColumn("day_share", col("points") / day_total)


def sample_frames(
    points: DataFrame, sample_size: int = 500, seed: int = 42
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` points per frame, independent of input order.

    Each point gets a sort key between 0 and 1 from a seeded hash of its unique ``ts_date``, and
    the lowest keys are selected. Each task keeps at most ``sample_size`` rows per frame before
    the shuffle.
    """
    framed = with_frame(points)
    sizes = broadcast_if_small(
        framed.groupBy("hour_start").agg(count("*").alias("frame_points"))
    )
    hashed = framed.withColumn(
        "ticket", hash_bucket(2**53, lit(seed), "ts_date") / 2**53
    )
    sampled = top_per_group(
        hashed, ["hour_start"], ["ticket", "ts_date"], sample_size, "pick_no"
    )
    return sampled.join(sizes, "hour_start").select(
        "hour_start", "pick_no", "frame_points", "ts_date", "lon", "lat"
    )
