"""Helpers for injecting faults and inspecting scan metrics and write plans."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.comparing import settings
from wardflow import StoredTable


@contextmanager
def crashing(at_publish: int, after: bool):
    """Inject a failure just before or after publish number ``at_publish``, across all tables."""
    original_publish, calls = StoredTable.publish, []

    def failing_publish(*args, **kwargs):
        calls.append(args)
        if after or len(calls) != at_publish:
            original_publish(*args, **kwargs)
        if len(calls) == at_publish:
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(StoredTable, "publish", failing_publish)
        yield


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and count the rows output by its scans, excluding skipped data."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (
        scans.apply(i).metrics().get("numOutputRows") for i in range(scans.size())
    )
    return sum(metric.get().value() for metric in metrics if metric.isDefined())


@contextmanager
def plans_of_writes():
    """Capture the physical plan of each table written in the block, keyed by output path."""
    plans = {}

    def with_plan_capture(write):
        def wrapper(writer, path, *args, **options):
            plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
            return write(writer, path, *args, **options)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
            )
        yield plans
