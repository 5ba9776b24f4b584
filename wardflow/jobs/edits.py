"""Changes to the history other than streaming runs: enrolments, imports, repairs and refreshes.

Each edit is written to a log with its timestamp and rows, then applied from that log. This lets the
stream handle a late-arriving run by rolling back the history and replaying later edits on top of it.
A mistaken edit is withdrawn the same way: every subsequent step is replayed without it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from wardflow.jobs.runs import merge_snapshot
from wardflow.operators import history
from wardflow.operators.history import (
    align_history_columns,
    conform_to_history,
    filter_missing_stay_key,
)
from wardflow.operators.joins import bloom_filter_by_keys
from wardflow.schemas import HISTORY_SCHEMA, STAY_KEY
from wardflow.session import scratch_space
from wardflow.sources.history_store import HistoryChange, HistoryStore, ProgressCallback
from wardflow.sources.timeline import (
    WITHDRAWAL,
    Edit,
    EditLog,
    get_latest_step_position,
    get_latest_run_position,
    rewind,
)

logger = logging.getLogger(__name__)

ENROLMENT = "enrolment"
FLAG_IMPORT = "flag import"
BACKFILL = "backfill"
COMPACTION = "compaction"
REFRESH = "refresh"


@dataclass(frozen=True)
class EditReport:
    """Summary of a logged edit, with its row count and status (applied, waiting or withdrawn)."""

    number: int
    kind: str
    at: str | None
    rows: int
    status: str
    withdraws: int | None


def log_edit(
    store: HistoryStore, kind: str, rows: DataFrame, edit_time: datetime | None = None
) -> DataFrame:
    """Log an edit and return its rows as logged. A naive ``edit_time`` is treated as UTC."""
    edit_log = EditLog(store.table)
    return edit_log.rows(
        edit_log.add(
            kind, align_history_columns(rows).select(HISTORY_SCHEMA.names), edit_time
        )
    )


def log_and_apply_refresh(
    store: HistoryStore, snapshot: DataFrame, edit_time: datetime | None = None
) -> HistoryChange:
    """Log a batch run's full snapshot, including extra columns, and merge it in timeline order.

    Returns the changes made by this refresh, with the total row count after replaying later steps.
    """
    refresh = EditLog(store.table).add(REFRESH, conform_to_history(snapshot), edit_time)
    refresh_change = _apply_pending(store).get(refresh.number, HistoryChange(0, 0, 0))
    return replace(refresh_change, total_rows=sum(store.table.folders.values()))


def list_edits(store: HistoryStore) -> list[EditReport]:
    """List the history's edits in log order. An edit counts as applied until it is rolled back."""
    edit_log = EditLog(store.table)
    withdrawn = edit_log.withdrawn()

    def build_report(edit: Edit) -> EditReport:
        unapplied_status = "withdrawn" if edit.number in withdrawn else "waiting"
        status = "applied" if edit.is_in(store.table.version) else unapplied_status
        edit_time = edit.at and edit.at.isoformat()
        return EditReport(
            edit.number,
            edit.kind,
            edit_time,
            edit_log.size(edit),
            status,
            edit.withdraws,
        )

    return [build_report(edit) for edit in edit_log.edits()]


def withdraw_edit(store: HistoryStore, edit_number: int) -> HistoryChange:
    """Rebuild the history as if the given edit had never been applied.

    This also removes the edit's flags from later readings that inherited them, so in a streamed
    history the withdrawal is deferred to the stream's next pass.
    """
    EditLog(store.table).withdraw(edit_number, store.oldest_version)
    return apply_new_edits(store)


def apply_new_edits(store: HistoryStore) -> HistoryChange:
    """Apply pending edits from the log and return the change made by the last one.

    In a streamed history, an edit that precedes an already applied step is deferred to the stream's
    next pass, which has the snapshots needed to replay the later runs.
    """
    unchanged = HistoryChange(0, 0, sum(store.table.folders.values()))
    return [unchanged, *_apply_pending(store).values()][-1]


def _apply_pending(store: HistoryStore) -> dict[int, HistoryChange]:
    edit_log, changes = EditLog(store.table), {}
    is_streamed = bool(get_latest_run_position(store.table))
    if not is_streamed and (pending := edit_log.pending()):
        rewind(store.table, pending[0].position, store.oldest_version)
    for edit in edit_log.pending():
        if is_streamed and edit.position < get_latest_step_position(
            store.table.version
        ):
            logger.warning(
                "%s %d is late and waits for the stream", edit.kind, edit.number
            )
        else:
            changes[edit.number] = apply_edit(store, edit_log, edit)
    return changes


def apply_edit(store: HistoryStore, edit_log: EditLog, edit: Edit) -> HistoryChange:
    """Apply one edit to the history and record it as applied in the same commit."""
    with scratch_space(store.table.spark):
        change = _EDIT_HANDLERS[edit.kind](
            store, edit_log.rows(edit), lambda _: edit_log.progress_note(edit)
        )
    logger.info(
        "applied %s %d to %s: %s", edit.kind, edit.number, store.table.location, change
    )
    return change


def _enrol(
    store: HistoryStore, rows: DataFrame, progress: ProgressCallback
) -> HistoryChange:
    stay_keys = rows.select(*STAY_KEY)
    return store.edit(
        stay_keys,
        lambda df: history.enrol(align_history_columns(df), stay_keys),
        progress,
    )


def _import_flags(
    store: HistoryStore, rows: DataFrame, progress: ProgressCallback
) -> HistoryChange:
    def update_flags(df: DataFrame) -> DataFrame:
        return history.apply_flag_edits(align_history_columns(df), rows).drop("changed")

    return store.edit(rows, update_flags, progress)


def _backfill(
    store: HistoryStore, rows: DataFrame, progress: ProgressCallback
) -> HistoryChange:
    """Append the readings that are still missing; a late-arriving run may have added some."""
    existing = bloom_filter_by_keys(
        conform_to_history(store.read_related(rows)), rows, STAY_KEY
    )
    return store.append(history.build_backfill_rows(existing, rows), progress)


def _compact(
    store: HistoryStore, _: DataFrame, progress: ProgressCallback
) -> HistoryChange:
    existing = align_history_columns(store.read())
    return store.replace(
        history.deduplicate_readings(existing),
        filter_missing_stay_key(existing),
        progress,
    )


def _commit_restored_state(
    store: HistoryStore, _: DataFrame, progress: ProgressCallback
) -> HistoryChange:
    """Commit the already rolled-back history as the latest version."""
    return store.append(store.read().limit(0), progress)


_EDIT_HANDLERS = {
    ENROLMENT: _enrol,
    FLAG_IMPORT: _import_flags,
    BACKFILL: _backfill,
    COMPACTION: _compact,
    REFRESH: merge_snapshot,
    WITHDRAWAL: _commit_restored_state,
}
