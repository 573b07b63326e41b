"""Tests that streams match batch results regardless of micro-batch boundaries, replays and failures."""

import logging
import random
import shutil
from pathlib import Path

import pytest
from brontide.plans.reissues import upsert_granules
from brontide.queries.sql import get_statement
from brontide.queries.streams import energy_stream_preview
from brontide.sinks.warehouse import Warehouse
from brontide.sources.tables import DataFolder
from brontide.streaming import positions
from tests.support.brute_force import granules_in
from tests.support.compare import assert_same_table, run_sql
from tests.support.crashes import crash_while_switching
from tests.support.tables import at


def copy_without_commit(warehouse: Warehouse, batch_id: int, target: Path) -> Warehouse:
    """Copy the warehouse, keeping the given batch's output but omitting its commit markers."""

    def ignore_commit_markers(directory: str, _names: list[str]) -> list[str]:
        return (
            [str(batch_id), f".{batch_id}.crc"] if directory.endswith("commits") else []
        )

    shutil.copytree(warehouse.path, target, ignore=ignore_commit_markers)
    return Warehouse(warehouse.spark, str(target))


def assert_matches_batch_query(actual_df, statement_name: str, data_dir: str) -> None:
    expected = run_sql(get_statement(statement_name), data_dir)
    assert_same_table(actual_df.select(expected.column_names), expected)


def test_monitored_stream_logs_status_and_stops(spark, awkward_dir, caplog):
    with caplog.at_level(logging.INFO, "brontide"):
        energy_stream_preview(spark, awkward_dir)
    assert "has caught up" in caplog.text and "isDataAvailable" in caplog.text
    assert not spark.streams.active


def test_interrupted_granule_upsert_completes_on_retry(spark, awkward_dir, warehouse):
    granules_df = DataFolder(spark, awkward_dir).read("granules")
    upsert_granules(granules_df.filter("hash(source_file) > 0"), warehouse)
    with crash_while_switching() as mock_switch:
        upsert_granules(granules_df, warehouse)
    assert mock_switch.call_count == 2
    upsert_granules(granules_df, warehouse)
    assert_matches_batch_query(
        warehouse.current_flashes.read(), "newest_version_flashes", awkward_dir
    )
