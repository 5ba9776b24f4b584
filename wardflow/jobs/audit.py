"""Audit trail for the history table, recording how each run or edit changed each stay.

A reading can be in the experiment because its stay was enrolled, a manual edit was imported, or it
inherited the flag on insert. The history stores only the resulting state. The audit trail is
derived from the table's versions, so after a late run or a withdrawal it describes the current
history rather than the superseded one.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.jobs.edits import BACKFILL, ENROLMENT, FLAG_IMPORT, REFRESH
from wardflow.operators.history import compute_row_deltas, get_valid_readings
from wardflow.operators.joins import bloom_filter_by_keys
from wardflow.schemas import (
    HISTORY_SCHEMA,
    HISTORY_FLAGS,
    TIMESTAMP,
    INT,
    LONG,
    STAY_KEY,
    TEXT,
    record,
)
from wardflow.sources.history_store import HistoryStore
from wardflow.sources.readers import create_empty_table
from wardflow.sources.stored import StoredTable, TableVersion
from wardflow.sources.timeline import Edit, EditLog

logger = logging.getLogger(__name__)

# Step kinds that do not correspond to a logged edit.
RUN, UNLOGGED_WRITE = "run", "unlogged write"

# Within a stay, these steps either add rows or change one flag in one direction, so changes never
# cancel out.
_MONOTONIC_STEP_KINDS = (RUN, REFRESH, BACKFILL, ENROLMENT)

_VALUE_COLUMNS = tuple(
    name for name in HISTORY_SCHEMA.names if name not in HISTORY_FLAGS
)

AUDIT_TRAIL_SCHEMA = record(
    step=INT,
    kind=TEXT,
    step_id=LONG,
    step_at=TIMESTAMP,
    cpmrn=TEXT,
    encounter=TEXT,
    rows_added=LONG,
    rows_added_chosen=LONG,
    rows_removed=LONG,
    rows_discharged=LONG,
    rows_chosen=LONG,
    rows_unchosen=LONG,
)


def record_audit_trail(store: HistoryStore, audit_table: StoredTable) -> int:
    """Incrementally update ``audit_table`` and return the number of steps processed.

    The table has one row per step and changed stay, with the :func:`diff_history_by_stay` counts.
    ``step`` starts at 1 and follows the order in which steps were applied. ``step_id`` is the run
    id or edit number. Unlogged writes have no id or timestamp.

    Only steps added since the last call are processed, and each reads only the folders it replaced
    or wrote. Steps superseded by a replay are removed in the same commit that adds their
    replacements, so an interrupted job leaves the previous audit trail intact.
    """
    recorded_steps = dict(audit_table.note.get("steps", []))
    version, pending_steps = store.table.version, []
    while version.number and version.number not in recorded_steps:
        parent = store.table.version_at(version.parent)
        pending_steps.append((parent, version))
        version = parent
    if audit_table.exists() and not pending_steps:
        return 0

    steps = {
        number: folder
        for number, folder in recorded_steps.items()
        if number <= version.number
    }
    folder_sizes = {
        folder: audit_table.folders.get(folder, 0) for folder in steps.values()
    }
    edit_log = EditLog(store.table)
    edits = edit_log.edits()
    for before, after in reversed(pending_steps):
        kind, edit = _infer_step(before, after, edits)
        step_diff = _compute_step_diff(store.at(after), before, kind, edit_log, edit)
        metadata_columns = {
            "step": F.lit(len(steps) + 1),
            **_step_metadata_columns(after, kind, edit),
        }
        folder, size = audit_table.stage(
            step_diff.withColumns(metadata_columns).select(AUDIT_TRAIL_SCHEMA.names)
        )
        steps[after.number], folder_sizes[folder] = folder, size
    audit_table.publish(
        folder_sizes,
        create_empty_table(audit_table.spark, AUDIT_TRAIL_SCHEMA),
        steps=list(steps.items()),
    )
    logger.info(
        "examined %d of the %d steps in %s",
        len(pending_steps),
        len(steps),
        audit_table.location,
    )
    return len(pending_steps)


def diff_history_by_stay(
    before: DataFrame, after: DataFrame, key_columns: Sequence[str] = _VALUE_COLUMNS
) -> DataFrame:
    """Compare two history snapshots and return change counts for each stay that differs.

    ``rows_added`` and ``rows_removed`` count inserted and deleted readings, and
    ``rows_added_chosen`` counts those inserted with the experiment flag set. ``rows_discharged``,
    ``rows_chosen`` and ``rows_unchosen`` count existing readings whose flag changed accordingly.
    Duplicate readings are indistinguishable, so the counts reflect the minimal set of changes.
    Rows without a stay are excluded, and null flags are treated as false.

    Readings are identified by ``key_columns``. The stay key alone is sufficient, and much cheaper,
    when changes within a stay cannot cancel out.
    """
    delta = F.col("delta")
    is_chosen = F.col("isChosenForExperiment")
    is_discharged = F.col("isDischarged")
    flag_conditions = {
        "chosen": is_chosen,
        "unchosen": ~is_chosen,
        "discharged": is_discharged,
        "present": ~is_discharged,
    }
    net_deltas = (
        F.sum(F.when(condition, delta).otherwise(0)).alias(name)
        for name, condition in flag_conditions.items()
    )
    reading_deltas = (
        compute_row_deltas(before, after, [*key_columns, *HISTORY_FLAGS])
        .groupBy(*key_columns)
        .agg(*net_deltas)
    )

    chosen, unchosen, discharged, present = map(F.col, flag_conditions)
    counts = {
        "rows_added": chosen + unchosen,
        "rows_added_chosen": F.least(chosen, chosen + unchosen),
        "rows_removed": -(chosen + unchosen),
        "rows_discharged": F.least(discharged, -present),
        "rows_chosen": F.least(chosen, -unchosen),
        "rows_unchosen": F.least(unchosen, -chosen),
    }
    totals = (
        F.sum(F.greatest(count, F.lit(0))).alias(name) for name, count in counts.items()
    )
    return reading_deltas.groupBy(*STAY_KEY).agg(*totals)


def _infer_step(
    before: TableVersion, after: TableVersion, edits: Sequence[Edit]
) -> tuple[str, Edit | None]:
    """Infer the step kind and its edit, if any, by comparing the metadata of two versions."""
    edit = next(
        (edit for edit in edits if edit.is_in(after) and not edit.is_in(before)), None
    )
    if edit:
        return edit.kind, edit
    return (
        RUN if after.note.get("runs") != before.note.get("runs") else UNLOGGED_WRITE
    ), None


def _compute_step_diff(
    store: HistoryStore,
    before: TableVersion,
    kind: str,
    edit_log: EditLog,
    edit: Edit | None,
) -> DataFrame:
    """Run :func:`diff_history_by_stay` for a step, shuffling full rows only if counts are ambiguous.

    CSV history files may also have been edited manually, so any of their rows may differ.
    """
    snapshots = store.read_unshared(before)
    if store.table.file_format == "csv":
        return diff_history_by_stay(*snapshots)
    if kind == FLAG_IMPORT:
        edit_rows = edit_log.rows(edit)
        return diff_history_by_stay(
            *(
                bloom_filter_by_keys(get_valid_readings(df), edit_rows, STAY_KEY)
                for df in snapshots
            )
        )
    return diff_history_by_stay(
        *snapshots, STAY_KEY if kind in _MONOTONIC_STEP_KINDS else _VALUE_COLUMNS
    )


def _step_metadata_columns(
    version: TableVersion, kind: str, edit: Edit | None
) -> dict[str, Column]:
    """Build the kind, id and timestamp columns for the step that produced a version."""
    step_id, at_micros = None, None
    if edit:
        step_id = edit.number
        at_micros = edit.at and edit.at_micros
    elif kind == RUN:
        (run,) = version.note["runs"]
        step_id = run["run_id"]
        at_micros = run["at_micros"]
    return {
        "kind": F.lit(kind),
        "step_id": F.lit(step_id).cast("long"),
        "step_at": F.timestamp_micros(F.lit(at_micros).cast("long")),
    }
