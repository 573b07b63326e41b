"""Pack points into blocks of bounded size, so that large groups do not cause task skew."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    lit,
    pmod,
    xxhash64,
)

from brontide.intermediates import broadcast_if_small, checkpoint_with_totals
from brontide.schemas import AXES
from brontide.session import single_row_df, task_slots

# Half a megabyte of coordinates, small enough to stay in a core's cache during processing.
BLOCK_POINTS = 32_768
# Spark hash-aggregates up to 128 lists per task, then falls back to sort-based aggregation.
_POINTS_PER_TASK = 100 * BLOCK_POINTS


@dataclass(frozen=True)
class Blocks:
    """Rows of ``group_id, blocks, block_no, lon[], lat[]``; ``blocks`` counts the group's rows."""

    rows: DataFrame
    tasks: int
    groups: int
    split_groups: int
    most_blocks: int


def pack_points(
    points: DataFrame, by: str | None, block_points: int = BLOCK_POINTS
) -> Blocks:
    """Hash-partition the distinct rows of ``points`` into blocks of up to about ``block_points``.

    ``by`` names an integer or timestamp grouping column; without it all points form one group.
    Blocks are assigned by row hash, so their contents are deterministic regardless of input order,
    input partitioning or recomputation after executor loss.
    """
    keyed = points.select(
        (col(by) if by else lit(0)).cast("bigint").alias("group_id"),
        xxhash64(*points.columns).alias("row_hash"),
        *AXES,
    )
    if by:
        group_sizes = keyed.groupBy("group_id").agg(
            count("*").alias("points"), ceil(count("*") / block_points).alias("blocks")
        )
        group_sizes, totals = checkpoint_with_totals(
            group_sizes,
            count("*"),
            count_if(col("blocks") > 1),
            F.max("blocks"),
            F.sum("points"),
        )
        num_groups, num_split_groups, max_blocks, num_points = (
            value or 0 for value in totals
        )
        with_block_counts = keyed.join(
            broadcast_if_small(group_sizes, num_groups), "group_id"
        )
    elif num_points := points.count():
        max_blocks = math.ceil(num_points / block_points)
        num_groups = 1
        num_split_groups = int(max_blocks > 1)
        with_block_counts = keyed.withColumn("blocks", lit(max_blocks).cast("bigint"))
    else:
        return _create_empty_block(points.sparkSession)

    num_slots = max(min(task_slots(points.sparkSession), num_groups * max_blocks), 1)
    num_tasks = num_slots * (1 + num_points // (num_slots * _POINTS_PER_TASK))
    partition_id = round_robin_partition("block_no", num_tasks)
    block_rows = (
        with_block_counts.withColumn("block_no", pmod("row_hash", "blocks"))
        .select(partition_id.alias("task"), "group_id", "blocks", "block_no", *AXES)
        .repartitionById(num_tasks, "task")
        .groupBy("task", "group_id", "blocks", "block_no")
        .agg(*(collect_list(axis).alias(axis) for axis in AXES))
        .drop("task")
    )
    return Blocks(block_rows, num_tasks, num_groups, num_split_groups, max_blocks)


def _create_empty_block(spark: SparkSession) -> Blocks:
    zero = lit(0).cast("bigint")
    empty = array().cast("array<double>")
    df = single_row_df(
        spark, group_id=zero, blocks=zero + 1, block_no=zero, lon=empty, lat=empty
    )
    return Blocks(df, tasks=1, groups=1, split_groups=0, most_blocks=1)


def round_robin_partition(index_col: str, num_partitions: int) -> Column:
    """Assign a group's rows to partitions round-robin; hashing few rows would leave some empty."""
    return pmod(
        F.hash("group_id").cast("bigint") + col(index_col), lit(num_partitions)
    ).cast("int")
