"""Fault injection helpers that simulate mid-commit crashes and executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import Mock, patch

from brontide.sinks.versioned import VersionedTable


@contextmanager
def crash_while_switching() -> Iterator[Mock]:
    """Let the first partition switch to its new version, then simulate a crash on the next.

    The simulated error exits the ``with`` block and is suppressed.
    """
    original_switch = VersionedTable._switch

    def fail_after_first_call(*args: object) -> None:
        if mock_switch.call_count > 1:
            raise OSError("simulated crash")
        original_switch(*args)

    with patch.object(VersionedTable, "_switch", autospec=True) as mock_switch:
        mock_switch.side_effect = fail_after_first_call
        try:
            yield mock_switch
        except Exception as error:
            if "simulated crash" not in str(error):
                raise


def simulate_executor_loss(spark) -> None:
    """Drop every cached block and shuffle output."""
    spark_env = spark._jsc.sc().env()
    executor_id = spark_env.executorId()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(executor_id)
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
