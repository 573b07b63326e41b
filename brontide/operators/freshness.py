"""Data freshness checks: the current lag and the historical lag at each hour."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from brontide.functions.names import parse_platform
from brontide.functions.times import as_utc, hour_ceiling, micros_between
from brontide.intermediates import checkpoint
from brontide.operators.hours import explode_hours
from brontide.operators.listing import standard_granules
from brontide.operators.series import stack_series

MAX_LAG = timedelta(minutes=60)


def series_freshness(
    series: Mapping[str, DataFrame], as_of: datetime, max_lag: timedelta = MAX_LAG
) -> DataFrame:
    """Return the latest flash time up to ``as_of`` per series and platform, flagging stale data."""
    check_ts = lit(as_utc(as_of))
    # Aggregate by file first so that each file name is parsed once, not once per flash.
    latest_per_file = (
        stack_series(series)
        .groupBy("series", "source_file")
        .agg(F.max(when(col("ts_date") <= check_ts, col("ts_date"))).alias("latest_ts"))
    )
    platform = coalesce(parse_platform("source_file"), lit("unknown"))
    return (
        latest_per_file.groupBy("series", platform.alias("platform"))
        .agg(F.max("latest_ts").alias("latest_ts"))
        .withColumns(_lag_columns(col("latest_ts"), check_ts, max_lag))
    )


def delivery_freshness(granules: DataFrame, max_lag: timedelta = MAX_LAG) -> DataFrame:
    """Replay the freshness check at each hour boundary, using the granules delivered by then."""
    arrivals = checkpoint(
        standard_granules(granules)
        .groupBy("platform", hour_ceiling(col("last_modified")).alias("check_ts"))
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.max("last_modified").alias("last_modified"),
        )
    )
    first_check = arrivals.agg(F.min("check_ts")).scalar()
    last_arrival = arrivals.agg(F.max("last_modified")).scalar()
    latest_end = F.max("end_ts").over(
        Window.partitionBy("platform").orderBy("check_ts")
    )
    return (
        explode_hours(
            arrivals.select("platform").distinct(),
            first_check,
            last_arrival,
            "check_ts",
        )
        .join(arrivals, ["platform", "check_ts"], "left")
        .select("platform", "check_ts", latest_end.alias("newest_end"))
        .withColumns(_lag_columns(col("newest_end"), col("check_ts"), max_lag))
    )


def _lag_columns(
    latest_ts: Column, check_ts: Column, max_lag: timedelta
) -> dict[str, Column]:
    lag_seconds = micros_between(latest_ts, check_ts) / 1e6
    return {
        "lag_seconds": lag_seconds,
        "is_stale": coalesce(lag_seconds > max_lag.total_seconds(), lit(True)),
    }
