"""Parameters and inputs shared across queries."""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from brontide.clustering.centres import Centres
from brontide.intermediates import materialize, new_scratch_path
from brontide.operators.series import usable_points
from brontide.sinks.warehouse import Warehouse
from brontide.sources.archive import ArchiveTable
from brontide.sources.tables import DataFolder

FLASH_PRODUCT = "OFD-L2-FLSH"

# Cutoff for queries that run a job twice: the first run processes only data before this time.
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared checkpoint folder."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def open_archive(spark: SparkSession, data_dir: str) -> ArchiveTable:
    """Open the archive backed by the data folder's ``archive_objects`` table."""
    return ArchiveTable(spark, DataFolder(spark, data_dir).path_of("archive_objects"))


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one finite position per timestamp from the stored coordinate series."""
    return usable_points(**DataFolder(spark, data_dir).series("lon", "lat"))


def prepared_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize :func:`read_points` so that multi-pass jobs clean the data only once."""
    return materialize(read_points(spark, data_dir))


def read_start(spark: SparkSession, data_dir: str) -> Centres:
    """Read the first stored set of initial centres."""
    return Centres.first_restart(DataFolder(spark, data_dir).read("start_centres"))


def union_with_labels(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union ``dfs`` by name with their keys in a leading label column; missing columns are null."""
    labelled = (
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
