"""Row numbering, running totals and top-N that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from brontide.functions.values import nested_literal
from brontide.intermediates import checkpoint


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive, 1-based global row numbers ordered by ``order_by``.

    Ties are broken by input partition ID, so many rows with the same sort key do not cause skew.
    """
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    return number_sorted_rows(sorted_df.drop("_origin"), output_col)


def number_sorted_rows(df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to a DataFrame that is already globally sorted.

    Each partition is numbered independently, then offset by the preceding partitions' row counts.
    """
    id_cols = {"_part": spark_partition_id(), "_place": monotonically_increasing_id()}
    # Every job resamples the range boundaries, so both steps must read the same checkpoint.
    indexed = checkpoint(df.withColumns(id_cols))
    partition_stats = sorted(
        indexed.groupBy("_part").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_number = 1
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = next_number - min_row_id
        next_number += row_count
    offset = nested_literal(offsets, "array<bigint>")[col("_part")]
    return indexed.select(*df.columns, (col("_place") + offset).alias(output_col))


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` per group, including the current row.

    ``order_by`` must be unique within a group. Groups are range-partitioned, and a row's total is
    the cumulative sum within its partition plus the group's total in all preceding partitions.
    """
    ranged = df.repartitionByRange(*group_by, order_by).withColumn(
        "_part", spark_partition_id()
    )
    checkpointed = checkpoint(ranged)
    partition_key = [*group_by, "_part"]
    cumulative_sum = F.sum("_sum").over(Window.partitionBy(*group_by).orderBy("_part"))
    offsets = (
        checkpointed.groupBy(*partition_key)
        .agg(F.sum(value_col).alias("_sum"))
        .select(*partition_key, (cumulative_sum - col("_sum")).alias("_earlier"))
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy(*partition_key).orderBy(order_by)
    )
    return (
        checkpointed.withColumn("_within", local_sum)
        .join(offsets, partition_key)
        .select(*df.columns, (col("_earlier") + col("_within")).alias(output_col))
    )


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task applies
    the per-group limit before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)
