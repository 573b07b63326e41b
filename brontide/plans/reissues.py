"""Upsert redelivered, late-arriving and reissued granules into the current flash table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from brontide.intermediates import broadcast_if_small, checkpoint
from brontide.operators.granules import (
    flatten,
    granule_validation_error,
    granule_versions,
    invalid_granules,
    valid_granules,
)
from brontide.session import run_concurrently
from brontide.sinks.warehouse import Warehouse

_GRANULE_KEY = ["granule_id", "granule_hour", "granule_day"]


def report_invalid(granules: DataFrame, warehouse: Warehouse) -> None:
    """Record invalid granules and their validation errors in ``invalid_granules``."""
    warehouse.invalid_granules.append_new(invalid_granules(granules), ["source_file"])


def upsert_granules(granules: DataFrame, warehouse: Warehouse) -> None:
    """Upsert a batch of granules into ``current_flashes``.

    A granule's latest version, by creation timestamp and then file name, replaces all its flashes.
    ``current_versions`` tracks the latest versions, because a version with no flashes must still
    supersede older ones. It is written last, so an interrupted merge can safely be retried. Only
    partitions in which a latest version changed are rewritten.
    """
    run_concurrently(
        warehouse.spark,
        lambda: report_invalid(granules, warehouse),
        lambda: _merge_valid(granules, warehouse),
    )


def _merge_valid(granules: DataFrame, warehouse: Warehouse) -> None:
    versions_table = warehouse.current_versions
    flashes_table = warehouse.current_flashes

    valid_files = (
        granules.filter(granule_validation_error().isNull())
        .select("source_file")
        .distinct()
    )
    incoming = checkpoint(
        granule_versions(valid_files).withColumn("is_stored", lit(False))
    )
    day_partitions = versions_table.partitions_of(incoming)
    existing = versions_table.read(day_partitions).withColumn("is_stored", lit(True))
    latest_versions = checkpoint(
        incoming.unionByName(existing)
        .groupBy(_GRANULE_KEY)
        .agg(F.max(struct("created_ts", "source_file", "is_stored")).alias("winner"))
        .select(*_GRANULE_KEY, "winner.*")
    )

    changed_versions = latest_versions.filter(~col("is_stored"))
    lookup = broadcast_if_small(changed_versions, changed_versions.count())
    hour_partitions = flashes_table.partitions_of(changed_versions)
    unchanged_flashes = flashes_table.read(hour_partitions).join(
        lookup, "granule_id", "left_anti"
    )
    new_flashes = flatten(
        valid_granules(granules.join(lookup, "source_file")),
        "source_file",
        "granule_id",
        "granule_hour",
    )
    flashes_table.replace(hour_partitions, unchanged_flashes.unionByName(new_flashes))
    versions_table.replace(day_partitions, latest_versions)
