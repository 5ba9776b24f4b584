"""Tests for file sizes and shuffles when updating a large history. All readings are synthetic."""

from __future__ import annotations

import re

from tests.comparing import assert_rows, settings
from tests.faults import plans_of_writes
from tests.rows import make_history_df, reading
from wardflow import HistoryStore, import_flags
from wardflow.jobs.runs import apply_snapshot
from wardflow.sources import history_store


def test_rewrite_limits_rows_per_file_for_parallel_reads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history_store, "ROWS_PER_FILE", 10)
    rows = [reading("A", hours, discharged=True) for hours in range(40)]
    store = HistoryStore(
        spark, str(tmp_path), initial=make_history_df(spark, *rows).coalesce(1)
    )
    import_flags(make_history_df(spark, reading("A", 0, chosen=True)), store)
    rows_per_file_df = store.read().groupBy("_metadata.file_path").count()
    assert max(row_count for _, row_count in rows_per_file_df.collect()) == 10
    assert_rows(
        store.read(), [reading("A", 0, chosen=True, discharged=True), *rows[1:]]
    )


def test_large_snapshot_with_few_stays_does_not_shuffle_open_rows(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    stored_rows = [reading("A", hours) for hours in range(5000)]
    store.replace(make_history_df(spark, *stored_rows))
    snapshot_rows = [reading("B", hours, hr=hours / 7) for hours in range(20_000)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        with plans_of_writes() as plans:
            apply_snapshot(
                make_history_df(spark, *snapshot_rows),
                make_history_df(spark, *snapshot_rows),
                store,
            )
    (rewrite_plan,) = (plan for plan in plans.values() if "stored_part" in plan)
    assert not re.search("SortMergeJoin.*LeftOuter", rewrite_plan)
    assert_rows(
        store.read(),
        [*snapshot_rows, *(row | {"isDischarged": True} for row in stored_rows)],
    )
