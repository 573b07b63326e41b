"""A salted lookup join that distributes skewed keys across tasks."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
)

from brontide.intermediates import materialize
from brontide.session import task_slots

SALT_COLUMN = "_salt"
# Sorting or aggregating this many rows takes about 100 MB of memory.
ROWS_PER_TASK = 500_000
# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = 100_000
# Maximum number of hot keys to broadcast. Any remaining key holds under 0.01% of all rows.
_MAX_HOT_KEYS = 10_000


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count needed for each partition of the stored ``rows`` to fit in memory."""
    return max(task_slots(rows.sparkSession), math.ceil(rows.count() / ROWS_PER_TASK))


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], weight: str
) -> DataFrame:
    """Inner join ``rows`` to ``lookup`` on ``key``, salting hot keys.

    ``lookup`` must have one row per key, with that key's count in ``rows`` in column ``weight``.

    A hot key's lookup row is replicated once per salt. Salts are assigned round-robin, which
    unlike hashing also distributes exact duplicates. ``rows`` must therefore be read directly
    from stored files, so that a retried task sees the same row order.

    The result is partitioned by ``key`` and an added :data:`SALT_COLUMN`. The partition count is
    derived from the size of ``rows``, regardless of the session's shuffle partition setting.
    """
    key, tasks = list(key), estimate_task_count(rows)
    with _small_partitions(rows.sparkSession, tasks):
        lookup = materialize(lookup)
    hot_keys = broadcast(
        lookup.filter(col(weight) > ROWS_PER_SALT)
        .orderBy(desc(weight), *key)
        .limit(_MAX_HOT_KEYS)
        .select(*key, ceil(col(weight) / ROWS_PER_SALT).alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))
    row_salt = monotonically_increasing_id() % num_salts
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted = rows.join(hot_keys, key, "left").select(
        *rows.columns, row_salt.alias(SALT_COLUMN)
    )
    replicated = lookup.join(hot_keys, key, "left").select(
        *lookup.columns, all_salts.alias(SALT_COLUMN)
    )
    salted, replicated = (
        df.repartition(tasks, *key, SALT_COLUMN) for df in (salted, replicated)
    )
    # A shuffle hash join holds only the lookup in memory. A sort-merge join would sort all rows,
    # matched or not.
    return salted.join(replicated.hint("shuffle_hash"), [*key, SALT_COLUMN])


@contextmanager
def _small_partitions(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily shuffle into ``tasks`` partitions and coalesce only very small ones.

    Key-only rows take over ten times their shuffle size in memory during aggregation. Calling
    ``repartition`` first would also bound memory use, but send all rows of a hot key to one task.
    """
    overrides = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(tasks),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    }
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
