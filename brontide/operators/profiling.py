"""Descriptive statistics of the stored series."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_format,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    sqrt,
    struct,
    to_date,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from brontide.functions.times import hour_floor
from brontide.functions.values import to_femtojoules, is_finite
from brontide.operators.ordering import number_rows
from brontide.intermediates import checkpoint
from brontide.operators.quantiles import exact_quantiles, histogram, log_bin
from brontide.operators.series import stack_series
from brontide.session import single_row_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_SKETCH_BITS = 14


def _value_in_report_units() -> Column:
    """Return the stacked ``value`` in degrees or femtojoules, or null if it is not finite."""
    value = col("value")
    return when(col("series") == "energy", to_femtojoules(value)).when(
        is_finite(value), value
    )


def _stack_timestamped_series(series: Mapping[str, DataFrame]) -> DataFrame:
    return stack_series(series).filter(col("ts_date").isNotNull())


def describe(series: Mapping[str, DataFrame]) -> DataFrame:
    """Compute summary statistics for the value and timestamp columns of each series.

    Reports count, mean, sample standard deviation, min, max and exact quartiles. Timestamps are
    expressed in Unix epoch seconds. Non-finite values are excluded.
    """
    keys = ["series", "column_name"]
    entry = col("entry")
    columns = {
        "value": _value_in_report_units(),
        "ts_date": unix_micros("ts_date") / 1e6,
    }
    numeric_dfs = {
        name: stack_series({name: series[name]}).withColumns(columns) for name in series
    }
    long_df = stack_series(numeric_dfs).unpivot(
        "series", list(columns), "column_name", "entry"
    )
    bins = when(col("column_name") == "ts_date", floor(entry / 60)).otherwise(
        log_bin(entry)
    )
    histogram_df = checkpoint(histogram(long_df, keys, "entry", bins))
    quartiles = exact_quantiles(long_df, keys, "entry", QUARTILES, bins, histogram_df)

    names = single_row_df(long_df.sparkSession).select(
        explode(lit(list(series))).alias("series")
    )
    return (
        names.withColumn("column_name", explode(lit(list(columns))))
        .join(_pooled_moments(histogram_df, keys).join(quartiles, keys), keys, "left")
        .fillna(0, ["n"])
        .select(*keys, "n", "mean", "stddev", "minimum", *QUARTILES, "maximum")
    )


def _pooled_moments(histogram_df: DataFrame, group_by: list[str]) -> DataFrame:
    """Pool per-bin moments by group, subtracting the lowest bin mean for numerical stability."""
    window = Window.partitionBy(*group_by)
    bin_count = col("count")
    offset = col("mean") - col("base")
    shifted = histogram_df.withColumn("base", F.min("mean").over(window)).withColumn(
        "shift", F.sum(bin_count * offset).over(window) / F.sum(bin_count).over(window)
    )
    sum_of_squares = F.sum(
        bin_count * (col("variance") + F.pow(offset - col("shift"), 2))
    )
    return shifted.groupBy(*group_by).agg(
        F.sum(bin_count).alias("n"),
        F.max(col("base") + col("shift")).alias("mean"),
        sqrt(try_divide(sum_of_squares, F.sum(bin_count) - 1)).alias("stddev"),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
    )


def daily_quartiles(
    series: Mapping[str, DataFrame], accuracy: int = 5_000
) -> DataFrame:
    """Compute the exact count, min and max and the approximate quartiles per series and day.

    The quartiles have a rank error of at most ``n / accuracy``.
    """
    approx_quartiles = percentile_approx("value", list(QUARTILES.values()), accuracy)
    return (
        _stack_timestamped_series(series)
        .withColumn("value", _value_in_report_units())
        .filter(col("value").isNotNull())
        .groupBy("series", to_date("ts_date").alias("flash_date"))
        .agg(
            count("*").alias("n"),
            F.min("value").alias("minimum"),
            *(
                approx_quartiles[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ),
            F.max("value").alias("maximum"),
        )
    )


def distinct_estimates(series: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct timestamp and file counts, per day and overall, in a single pass.

    The overall estimates come from merging the daily HyperLogLog sketches.
    """
    inputs = {"timestamps": unix_micros("ts_date"), "files": xxhash64("source_file")}
    sketches = (
        _stack_timestamped_series(series)
        .groupBy("series", to_date("ts_date").alias("day"))
        .agg(
            count("*").alias("rows"),
            *(
                hll_sketch_agg(expr, _SKETCH_BITS).alias(name)
                for name, expr in inputs.items()
            ),
        )
    )
    estimates = [
        least(hll_sketch_estimate(hll_union_agg(name)), F.sum("rows")).alias(name)
        for name in inputs
    ]
    return (
        sketches.withColumn(
            "period", explode(array(col("day").cast("string"), lit("all")))
        )
        .groupBy("series", "period")
        .agg(F.sum("rows").alias("row_count"), *estimates)
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Report each column's data type and its null, NaN and present counts in a single pass."""
    row_count = count("*")

    def build_profile(name: str, data_type: str) -> Column:
        nan_count = (
            count_if(isnan(name)) if data_type in ("float", "double") else lit(0)
        )
        return struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            row_count.alias("row_count"),
            (row_count * len(df.columns)).alias("cell_count"),
            (row_count - count(name)).alias("null_count"),
            nan_count.cast("bigint").alias("nan_count"),
            (count(name) - nan_count).alias("present_count"),
        )

    profiles = array(*(build_profile(name, data_type) for name, data_type in df.dtypes))
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))


def timestamp_counts(rows: DataFrame) -> DataFrame:
    """Count rows per non-null ``ts_date``, ranked in ``seq`` by descending count, then by time."""
    counts = (
        rows.select("ts_date").dropna().groupBy("ts_date").agg(count("*").alias("n"))
    )
    return number_rows(counts, [desc("n"), "ts_date"], "seq")


def summarise_time_coverage(rows: DataFrame) -> DataFrame:
    """Report the distinct timestamp count and time range overall, per date and per hour of day."""
    hourly_stats = (
        rows.select("ts_date")
        .dropna()
        .distinct()
        .groupBy(hour_floor("ts_date").alias("hour"))
        .agg(
            count("*").alias("n"),
            F.min("ts_date").alias("first"),
            F.max("ts_date").alias("last"),
        )
    )
    period_by_level = map_from_arrays(
        lit(["all", "day", "hour"]),
        array(lit("all"), date_format("hour", "yyyy-MM-dd"), date_format("hour", "HH")),
    )
    return (
        hourly_stats.select("*", explode(period_by_level).alias("level", "period"))
        .groupBy("level", "period")
        .agg(
            row_number()
            .over(Window.partitionBy("level").orderBy("period"))
            .alias("seq"),
            F.sum("n").alias("timestamps"),
            F.min("first").alias("first_ts"),
            F.max("last").alias("last_ts"),
        )
    )
