"""Tests for the step-by-step audit trail of the current history. All readings are synthetic."""

from __future__ import annotations

import re

import pytest

from tests.comparing import assert_rows
from tests.faults import crashing, plans_of_writes
from tests.rows import at, make_history_df, reading
from wardflow import (
    HistoryStore,
    StoredTable,
    import_flags,
    record_audit_trail,
    update_history,
    withdraw_edit,
)
from wardflow.jobs.audit import AUDIT_TRAIL_SCHEMA, diff_history_by_stay
from wardflow.jobs.edits import log_and_apply_refresh


def test_diff_distinguishes_flag_updates_from_inserts_and_deletes(spark):
    chosen = reading("A", None, hr=None, chosen=True)
    before = [reading("A", None, hr=None)] * 2 + [reading("B", 1, chosen=True)] * 3
    before += [
        reading("C", 1, chosen=None),
        reading(None, 1),
        reading("D", 1, chosen=True),
    ]
    after = [chosen] * 3 + [
        reading("B", 1, discharged=True),
        reading("C", 1),
        reading("D", 2),
    ]
    assert_rows(
        diff_history_by_stay(
            make_history_df(spark, *before), make_history_df(spark, *after)
        ),
        [
            ("A", "1", 1, 1, 0, 0, 2, 0),
            ("B", "1", 0, 0, 2, 1, 0, 1),
            ("D", "1", 1, 0, 1, 0, 0, 0),
        ],
    )


def test_audit_trail_is_incremental_and_drops_withdrawn_steps(spark, tmp_path):
    store = HistoryStore(spark, f"{tmp_path}/history")

    def open_trail() -> StoredTable:
        return StoredTable(spark, f"{tmp_path}/trail")

    assert record_audit_trail(store, open_trail()) == 0
    assert (
        open_trail().read().columns == AUDIT_TRAIL_SCHEMA.names
        and open_trail().read().isEmpty()
    )

    store.append(make_history_df(spark, reading("A", 1), reading("B", 1)))
    import_flags(make_history_df(spark, reading("A", 1, chosen=True)), store, at(2))
    assert [record_audit_trail(store, open_trail()) for _ in range(2)] == [2, 0]
    append_rows = [
        (1, "unlogged write", None, None, cpmrn, "1", 1, 0, 0, 0, 0, 0)
        for cpmrn in "AB"
    ]
    rows_after_import = [
        *append_rows,
        (2, "flag import", 1, at(2), "A", "1", 0, 0, 0, 0, 1, 0),
    ]

    import_flags(make_history_df(spark, reading("B", 1, chosen=True)), store, at(3))
    withdraw_edit(store, 1)
    with crashing(1, after=False):
        record_audit_trail(store, open_trail())
    assert_rows(open_trail().read(), rows_after_import)
    assert record_audit_trail(store, open_trail()) == 2
    second_import_row = (3, "flag import", 2, at(3), "B", "1", 0, 0, 0, 0, 1, 0)
    assert_rows(open_trail().read(), [*append_rows, second_import_row])


def test_auditing_first_step_requires_initial_table(spark, tmp_path):
    store = HistoryStore(
        spark, f"{tmp_path}/history", initial=make_history_df(spark, reading("A", 1))
    )
    store.append(make_history_df(spark, reading("B", 1)))
    trail = StoredTable(spark, f"{tmp_path}/trail")
    with pytest.raises(ValueError, match="initial table"):
        record_audit_trail(HistoryStore(spark, f"{tmp_path}/history"), trail)
    record_audit_trail(store, trail)
    assert_rows(trail.read().select("cpmrn", "rows_added"), [("B", 1)])


def test_row_level_diff_is_limited_to_imported_stays(spark, tmp_path):
    initial_df = make_history_df(
        spark, reading("A", 1), reading("A", 2, chosen=True), reading("B", 1)
    )
    store = HistoryStore(spark, f"{tmp_path}/history", initial=initial_df)
    update_history(make_history_df(spark, reading("A", 3)), store)
    log_and_apply_refresh(
        store, make_history_df(spark, reading("A", 4), reading("C", 4)), at(4)
    )
    import_flags(
        make_history_df(spark, reading("A", 1, chosen=True), reading("A", 2)),
        store,
        at(5),
    )
    log_and_apply_refresh(store, make_history_df(spark, reading("C", 4)), at(6))
    trail = StoredTable(spark, f"{tmp_path}/trail")
    with plans_of_writes() as plans:
        record_audit_trail(store, trail)

    _, refresh_plan, import_plan, _ = plans.values()
    assert (
        not re.search("Exchange.*vitalTimestamp", refresh_plan)
        and "LeftSemi" in import_plan
    )
    assert_rows(
        trail.read().filter("step > 1").drop("kind", "step_id", "step_at", "encounter"),
        [
            (2, "A", 1, 1, 0, 0, 0, 0),
            (2, "C", 1, 0, 0, 0, 0, 0),
            (3, "A", 0, 0, 0, 0, 1, 1),
            (4, "A", 0, 0, 0, 4, 0, 0),
        ],
    )
