"""Tests for table write modes and storage of intermediate results."""

from dataclasses import replace
from datetime import datetime

import pytest

from brontide import intermediates, session
from brontide.sinks.table import Table
from brontide.sources.tables import DataFolder
from tests.support.compare import assert_rows_equal
from tests.support.tables import at, make_dataframe

SCHEMA = "value int, product string, hour_start timestamp"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, ("product", "hour_start"))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}
    # Initialise the checkpoint directory first so that a test's override does not become the default.
    intermediates.get_checkpoint_dir(spark)

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    set_conf("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def test_unwritten_table_reads_as_empty_with_declared_schema(table):
    assert table.read().dtypes == [
        tuple(column.split()) for column in SCHEMA.split(", ")
    ]
    assert_rows_equal(table.read(), [])


def test_only_partitions_with_new_rows_or_in_scope_are_replaced(spark, table):
    unchanged_row = (1, "a", at(0))
    replaced_row = (2, "a", at(3600))
    deleted_rows = [(3, "it's a/b=c%", at(0)), (4, "a", None)]
    table.append(
        make_dataframe(spark, [unchanged_row, replaced_row, *deleted_rows], SCHEMA)
    )
    new_df = make_dataframe(spark, [(5, "a", at(3600))], SCHEMA)
    table.replace_partitions(new_df, scope=make_dataframe(spark, deleted_rows, SCHEMA))
    assert_rows_equal(table.read(), [unchanged_row, (5, "a", at(3600))])


def test_append_new_skips_existing_keys(spark, table):
    for rows in ([(1, "a", at(0))], [(1, "b", at(0)), (2, "b", at(0))]):
        table.append_new(make_dataframe(spark, rows, SCHEMA), ["value"])
    assert_rows_equal(table.read(), [(1, "a", at(0)), (2, "b", at(0))])


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_append_new_matches_on_full_composite_key(
    spark, table, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(intermediates, "BROADCAST_ROWS", broadcast_rows)
    existing_rows = [(value, "a", at(0)) for value in (1, 3, 5, 7, None)]
    new_rows = [(3, "b", at(0)), (4, "a", at(0)), (None, "a", at(0))]
    for rows in (existing_rows, [*existing_rows[1:3], *new_rows]):
        table.append_new(make_dataframe(spark, rows, SCHEMA), ["value", "product"])
    assert_rows_equal(table.read(), existing_rows + new_rows)


def test_empty_append_does_not_read_existing_files(spark, tmp_path):
    rejects = Table(spark, str(tmp_path / "rejects"), SCHEMA)
    rejects.append_new(make_dataframe(spark, [(1, "a", at(0))], SCHEMA), ["value"])
    # Add a deliberately corrupt file that would fail the job if read.
    (tmp_path / "rejects" / "spoilt.parquet").write_text("not Parquet")
    files_before = set(tmp_path.rglob("*"))
    rejects.append_new(make_dataframe(spark, [], SCHEMA), ["value"])
    assert set(tmp_path.rglob("*")) == files_before


def test_register_rejects_name_used_by_another_table(table, tmp_path):
    for _ in range(2):
        table.register("taken_name")
    with pytest.raises(ValueError, match="taken_name"):
        replace(table, path=str(tmp_path / "other")).register("taken_name")


def test_materialize_writes_to_configured_checkpoint_dir(spark, setting, tmp_path):
    setting("spark.checkpoint.dir", str(tmp_path))
    rows = [(1, "a", datetime.min), (None, None, datetime.max)]
    materialized_df = intermediates.materialize(make_dataframe(spark, rows, SCHEMA))
    assert_rows_equal(materialized_df, rows)
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_materialized_deletes_only_its_own_files_on_exit(spark, setting, tmp_path):
    setting("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "neighbour").mkdir()
    with intermediates.materialized(spark.range(3)) as materialized_df:
        assert materialized_df.count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]


def test_non_local_master_requires_explicit_checkpoint_dir(spark, setting, monkeypatch):
    setting("spark.checkpoint.dir", "")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        intermediates.get_checkpoint_dir(spark)


def test_run_concurrently_waits_for_other_writes_before_raising(spark, table):
    df = make_dataframe(spark, [(1, "a", at(0))], SCHEMA)
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, lambda: 1 / 0, lambda: table.append(df))
    assert_rows_equal(table.read(), [(1, "a", at(0))])


def test_shuffle_partitions_scale_with_input_size_and_never_decrease(
    spark, setting, monkeypatch, awkward_dir
):
    setting("spark.sql.shuffle.partitions", "4")
    data_folder = DataFolder(spark, awkward_dir)
    partition_counts = []
    for bytes_per_partition in (2**20, 100, 2**20):
        monkeypatch.setattr(session, "PARQUET_BYTES_PER_PARTITION", bytes_per_partition)
        partitions_before = spark.conf.get("spark.sql.shuffle.partitions")
        data_folder.read("lon_series")
        assert spark.conf.get("spark.sql.shuffle.partitions") == partitions_before
        session.scale_shuffle_partitions(spark, data_folder.largest_table_bytes())
        partition_counts.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
    assert 4 == partition_counts[0] < partition_counts[1] == partition_counts[2]
