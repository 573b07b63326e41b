"""Derive manifests, completeness reports and coverage gaps from the archive's object listing."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    lead,
    lit,
    regexp_extract,
    session_window,
    split,
    to_date,
    transform,
    when,
)

from brontide.functions.names import (
    GRANULE_SUFFIX,
    STAMPS,
    base_name,
    hour_prefix,
    is_standard_name,
    parse_platform,
    parse_stamp,
    series_file_name,
)
from brontide.functions.times import hour_floor, micros_between
from brontide.intermediates import checkpoint
from brontide.operators.hours import expand_requests, explode_hours
from brontide.schemas import FOLDER_KEY

GRANULE_LENGTH = timedelta(seconds=20)
GRANULES_PER_HOUR = timedelta(hours=1) // GRANULE_LENGTH


def with_file_name_metadata(granules: DataFrame) -> DataFrame:
    """Add ``file_name``, plus the platform and timestamps parsed from standard file names."""
    return (
        granules.withColumn("file_name", base_name("object_key"))
        .withColumn("platform", parse_platform("file_name"))
        .withColumns({ts_col: parse_stamp("file_name", ts_col) for ts_col in STAMPS})
    )


def standard_granules(granules: DataFrame) -> DataFrame:
    """Return the granules that have a standard file name, with the metadata parsed from it."""
    return with_file_name_metadata(granules).filter(is_standard_name("file_name"))


def manifest(granules: DataFrame) -> DataFrame:
    """List each granule with its object key metadata and output series file names."""
    return with_file_name_metadata(granules).select(
        "object_key",
        *FOLDER_KEY,
        "file_name",
        "size_bytes",
        "last_modified",
        "platform",
        *STAMPS,
        series_file_name("file_name", "energy").alias("ene_file"),
        series_file_name("file_name", "lat").alias("lat_file"),
        series_file_name("file_name", "lon").alias("lon_file"),
    )


def plan_backfill(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each request's hours with the recursive ``.nc`` file count and size per prefix."""
    folder_totals = (
        objects.filter(col("object_key").endswith(GRANULE_SUFFIX))
        .groupBy(regexp_extract("object_key", r"(?s)\A(.*)/", 1).alias("folder"))
        .agg(count("*").alias("files"), F.sum("size_bytes").alias("total_bytes"))
    )
    parts = split("folder", "/")
    ancestors = transform(
        parts, lambda _, depth: array_join(F.slice(parts, 1, depth + 1), "/")
    )
    prefix_totals = (
        folder_totals.withColumn("ancestor", explode(ancestors))
        .groupBy(concat("ancestor", lit("/")).alias("prefix"))
        .agg(F.sum("files").alias("files"), F.sum("total_bytes").alias("total_bytes"))
    )
    return (
        expand_requests(requests)
        .withColumn("prefix", hour_prefix("product_line", "hour_start"))
        .join(prefix_totals, "prefix", "left")
        .select("request_id", "hour_start", "prefix", "files", "total_bytes")
        .fillna(0, ["files", "total_bytes"])
    )


def completeness(
    granules: DataFrame, expected_count: int = GRANULES_PER_HOUR
) -> DataFrame:
    """Compare granules per platform and hour with ``expected_count``, including empty hours.

    ``files`` counts all objects in the folder. ``granules`` counts the distinct start times within
    the hour, so reissued or misplaced files cannot mask a gap.
    """
    start_in_hour = when(hour_floor("start_ts") == col("hour_start"), col("start_ts"))
    hourly_counts = checkpoint(
        standard_granules(granules)
        .groupBy("platform", "hour_start")
        .agg(count("*").alias("files"), count_distinct(start_in_hour).alias("granules"))
    )
    start, end = (
        hourly_counts.agg(agg_fn("hour_start")).scalar() for agg_fn in (F.min, F.max)
    )
    return (
        explode_hours(
            hourly_counts.select("platform").distinct(), start, end, "hour_start"
        )
        .join(hourly_counts, ["platform", "hour_start"], "left")
        .fillna(0, ["files", "granules"])
        .withColumn("missing", greatest(expected_count - col("granules"), lit(0)))
        .withColumn("is_complete", col("missing") == 0)
    )


def find_coverage_gaps(granules: DataFrame) -> DataFrame:
    """Return the uncovered time intervals between each platform's first and last granule.

    Start times are first sessionized within each day, so the window over a platform's full
    history processes one row per day and gap rather than one per granule.
    """
    day = to_date("start_ts").alias("day")
    sessions = (
        standard_granules(granules)
        .select("platform", "start_ts")
        .distinct()
        .groupBy(
            "platform",
            day,
            session_window("start_ts", f"{GRANULE_LENGTH.seconds} seconds"),
        )
        .agg(F.min("start_ts").alias("first"), F.max("start_ts").alias("last"))
    )
    gaps = sessions.select(
        "platform",
        (col("last") + GRANULE_LENGTH).alias("gap_start"),
        lead("first")
        .over(Window.partitionBy("platform").orderBy("first"))
        .alias("gap_end"),
    ).filter(col("gap_start") < col("gap_end"))
    granule_micros = GRANULE_LENGTH // timedelta(microseconds=1)
    missing_count = ceil(micros_between("gap_start", "gap_end") / granule_micros)
    return gaps.withColumn("missing_granules", missing_count)
