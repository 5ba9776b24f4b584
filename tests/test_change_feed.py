"""Tests that the change feed reconciles with the history after replays. Readings are synthetic."""

from __future__ import annotations

from tests.comparing import assert_rows
from tests.faults import crashing
from tests.rows import make_history_df, reading
from wardflow import (
    HistoryStore,
    StoredTable,
    import_flags,
    publish_changes,
    withdraw_edit,
)
from wardflow.jobs.change_feed import changes_since
from wardflow.operators.history import compute_row_deltas


def test_row_deltas_count_duplicates_and_are_null_safe(spark):
    unchanged = reading("A", None, hr=None)
    duplicated = reading("A", 1)
    inserted = reading("B", 2)
    before_df = make_history_df(
        spark, unchanged | {"isDischarged": None}, *[duplicated] * 3, reading(None, 1)
    )
    after_df = make_history_df(spark, unchanged, duplicated, inserted, inserted)
    assert_rows(
        compute_row_deltas(before_df, after_df),
        [duplicated | {"delta": -2}, inserted | {"delta": 2}],
    )
    assert_rows(compute_row_deltas(make_history_df(spark), make_history_df(spark)), [])


def test_changes_since_skips_unchanged_month_partitions(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    store.replace(make_history_df(spark, reading("old", 0, discharged=True)))
    base_version = store.table.version
    unchanged_files = store.read().inputFiles()
    store.append(make_history_df(spark, reading("A", 1)))
    changes_df = changes_since(store, base_version)
    assert_rows(changes_df, [reading("A", 1) | {"delta": 1}])
    assert unchanged_files and set(unchanged_files).isdisjoint(changes_df.inputFiles())


def test_withdrawn_edit_is_retracted_exactly_once_despite_crashes(spark, tmp_path):
    def publish() -> int:
        return publish_changes(store, StoredTable(spark, f"{tmp_path}/feed"))

    unflagged = reading("A", 1)
    flagged = reading("A", 1, chosen=True)
    store = HistoryStore(spark, f"{tmp_path}/history")
    store.replace(make_history_df(spark, unflagged))
    import_flags(make_history_df(spark, flagged), store)
    assert publish() == 1
    withdraw_edit(store, 1)
    for crash_after in (False, True):
        with crashing(1, crash_after):
            publish()
    assert publish() == 0
    entries = [(flagged, 1, 2), (flagged, -1, 3), (unflagged, 1, 3)]
    expected = [(*row.values(), delta, version) for row, delta, version in entries]
    assert_rows(StoredTable(spark, f"{tmp_path}/feed").read(), expected)
