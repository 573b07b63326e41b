"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all of a group's distinct values in one task. This module uses a
histogram to find the bins containing the quantiles, then shuffles and ranks only their values.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    floor,
    log1p,
    signum,
    var_pop,
    when,
)

from brontide.intermediates import broadcast_if_small
from brontide.operators.ordering import running_total


def log_bin(value: Column | str) -> Column:
    """Return the log-scale bin index of ``value``.

    Bin width is 0.1% of the value, or 0.001 near zero. About 1.4 million bins cover all doubles.
    """
    return floor(signum(value) * log1p(F.abs(value)) * 1_000)


def histogram(
    df: DataFrame, group_by: Sequence[str], value_col: str, bins: Column
) -> DataFrame:
    """Compute the count, mean, variance, min and max of non-null values per group and bin."""
    aggs = {"mean": avg, "variance": var_pop, "minimum": F.min, "maximum": F.max}
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_by, bins.alias("_bin"))
        .agg(
            count("*").alias("count"),
            *(fn(value_col).alias(name) for name, fn in aggs.items()),
        )
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    bins: Column | None = None,
    histogram_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with non-null values, and one column per named quantile.

    Quantile ``p`` is interpolated at index ``p * (n - 1)`` of the ``n`` sorted values. Values
    must be finite or null, and nulls are ignored. The ``group_by`` columns must not be null.

    ``bins`` overrides :func:`log_bin` and must be monotonically non-decreasing in the value. It
    only affects performance: even a bin containing every row is ranked by a distributed sort.
    Pass ``histogram_df`` to reuse a precomputed :func:`histogram` of the same bins.
    """
    bins = log_bin(value_col) if bins is None else bins
    join_key = [*group_by, "_bin"]
    binned = df.filter(col(value_col).isNotNull()).select(
        *group_by, value_col, bins.alias("_bin")
    )
    ranks = [
        fn(_quantile_position(p)) for p in quantiles.values() for fn in (floor, ceil)
    ]

    window = Window.partitionBy(*group_by)
    bin_count = col("count")
    offset = col("_before")
    target_bins = (
        (
            histogram(df, group_by, value_col, bins)
            if histogram_df is None
            else histogram_df
        )
        .withColumn(
            "_before", F.sum(bin_count).over(window.orderBy("_bin")) - bin_count
        )
        .withColumn("_n", F.sum(bin_count).over(window))
        .filter(
            reduce(
                or_, (rank.between(offset, offset + bin_count - 1) for rank in ranks)
            )
        )
        .withColumn(
            "_skipped",
            offset + bin_count - F.sum(bin_count).over(window.orderBy("_bin")),
        )
        .select(*join_key, "_n", "_skipped")
    )
    candidates = binned.join(broadcast_if_small(target_bins), join_key)
    value_counts = candidates.groupBy(*group_by, "_n", "_skipped", value_col).count()
    return (
        running_total(value_counts, group_by, value_col, "count", "_through")
        .withColumn("_through", col("_through") + col("_skipped"))
        .groupBy(*group_by, "_n")
        .agg(
            *(
                _interpolate(col(value_col), p).alias(name)
                for name, p in quantiles.items()
            )
        )
        .drop("_n")
    )


def _quantile_position(quantile: float) -> Column:
    return (col("_n") - 1) * quantile


def _interpolate(value: Column, quantile: float) -> Column:
    index = _quantile_position(quantile)
    lower, upper = (
        F.min(when(col("_through") > rank, value))
        for rank in (floor(index), ceil(index))
    )
    return lower + (upper - lower) * (index - floor(index))
