"""Merge a full snapshot into the stored history, for batch runs, streaming runs and replays."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from wardflow.operators import history
from wardflow.operators.history import (
    conform_to_history,
    filter_with_stay_key,
    filter_missing_stay_key,
)
from wardflow.session import materialize, scratch_space
from wardflow.sources.history_store import HistoryChange, HistoryStore, ProgressCallback

logger = logging.getLogger(__name__)


def merge_snapshot(
    store: HistoryStore, snapshot: DataFrame, progress: ProgressCallback | None = None
) -> HistoryChange:
    """Merge a conformed snapshot, which must be materialized so that every step sees the same rows.

    If the history is empty, the snapshot is stored with its own flags unchanged.
    """
    if not store.is_empty():
        new_rows = history.new_readings(
            conform_to_history(store.read_related(snapshot)), snapshot
        )
    elif progress is None and snapshot.isEmpty():
        return HistoryChange(0, 0, 0)
    else:
        new_rows = filter_with_stay_key(snapshot)
    return apply_snapshot(snapshot, new_rows, store, progress)


def apply_snapshot(
    snapshot: DataFrame,
    new_rows: DataFrame,
    store: HistoryStore,
    progress: ProgressCallback | None = None,
) -> HistoryChange:
    """Mark stays not in the snapshot as discharged, append new rows and quarantine keyless rows.

    The snapshot's distinct stays are materialized first, so Spark knows that side of the join is
    small and can avoid shuffling all open rows.
    """
    open_rows = conform_to_history(store.read_open())
    with scratch_space(store.table.spark):
        snapshot_stays = materialize(history.get_distinct_stays(snapshot))
        change = store.update_open(
            changed=history.mark_discharged(
                filter_with_stay_key(open_rows), snapshot_stays
            ),
            added=new_rows,
            quarantine=filter_missing_stay_key(
                open_rows.unionByName(snapshot, allowMissingColumns=True)
            ),
            progress=progress,
        )
    logger.info("updated %s: %s", store.table.location, change)
    return change
