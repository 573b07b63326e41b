"""Build hour ranges as DataFrames, so a range is read in one scan rather than one job per hour."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    col,
    date_trunc,
    explode,
    lit,
    make_dt_interval,
    sequence,
)

from brontide.functions.times import as_utc
from brontide.session import single_row_df

ALL_HOURS = tuple(range(24))


def previous_hour(
    clock: datetime,
    year: int | None = None,
    day_of_year: int | None = None,
    hour: int | None = None,
) -> datetime:
    """Return the last full UTC hour before ``clock``, with optional year/day/hour overrides."""
    latest = as_utc(clock) - timedelta(hours=1)
    year = latest.year if year is None else year
    day_of_year = latest.timetuple().tm_yday if day_of_year is None else day_of_year
    hour = latest.hour if hour is None else hour
    start = datetime(year, 1, 1, hour) + timedelta(days=day_of_year - 1)
    if start.year != year:
        raise ValueError(f"{year} has no day {day_of_year}")
    return as_utc(start)


def expand_requests(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per requested ``hour_start``.

    A request covers the hours in ``hour_list`` on every day from ``start_date`` to ``end_date``.
    Null or reversed dates produce no rows, and hours outside 0 to 23 are ignored.
    """
    valid_hours = array_intersect("hour_list", sequence(lit(0), lit(23)))
    hour_start = col("_day").cast("timestamp") + make_dt_interval(hours="_hour")
    return (
        requests.filter(col("start_date") <= col("end_date"))
        .withColumn("_day", explode(sequence("start_date", "end_date")))
        .withColumn("_hour", explode(valid_hours))
        .select(*requests.columns, hour_start.alias("hour_start"))
    )


def requested_folders(requests: DataFrame) -> DataFrame:
    """Return the distinct ``product, hour_start`` folders across all requests."""
    hours = expand_requests(requests)
    return hours.select(col("product_line").alias("product"), "hour_start").distinct()


def folder_range(
    spark: SparkSession,
    product: str,
    start_date: date,
    end_date: date,
    hours: Iterable[int] = ALL_HOURS,
) -> DataFrame:
    """Return the ``product, hour_start`` folders for ``hours`` over an inclusive date range."""
    request = single_row_df(
        spark,
        start_date=lit(start_date),
        end_date=lit(end_date),
        hour_list=lit(list(hours)).cast("array<int>"),
    )
    return expand_requests(request).select(lit(product).alias("product"), "hour_start")


def explode_hours(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per whole hour from ``start`` to ``end``, inclusive.

    Rows with an empty range are dropped. Days are exploded before hours, so that an outlier date
    does not create a huge array.
    """
    one_hour = timedelta(hours=1)
    hours_of_day = sequence("_day", col("_day") + 23 * one_hour, lit(one_hour))
    return (
        df.withColumns({"_first": start, "_last": end})
        .filter(col("_first") <= col("_last"))
        .withColumn("_day", explode(sequence(date_trunc("day", "_first"), "_last")))
        .withColumn(output_col, explode(hours_of_day))
        .filter(col(output_col).between(col("_first"), col("_last")))
        .select(*df.columns, output_col)
    )
