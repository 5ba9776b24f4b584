"""Change data feed for the history table, used to keep downstream replicas in sync.

A timestamp watermark is not sufficient: a discharge updates old rows, and a late run or withdrawn
edit rewrites historical data. The feed therefore compares table versions and assigns each changed
row a ``delta``: the number of copies to insert (positive) or delete (negative). Summing the deltas
per row reconstructs the history.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.history import compute_row_deltas
from wardflow.sources.history_store import HistoryStore
from wardflow.sources.stored import StoredTable, TableVersion

logger = logging.getLogger(__name__)


def changes_since(store: HistoryStore, base_version: TableVersion) -> DataFrame:
    """Return the row deltas since ``base_version``, even if a replay has superseded that version.

    Closed months shared by both versions are skipped, so the cost scales with the open stays and
    edited months rather than the total size of the history.
    """
    return compute_row_deltas(*store.read_unshared(base_version))


def publish_changes(store: HistoryStore, feed: StoredTable) -> int:
    """Append unpublished changes to ``feed`` and return the number of rows written.

    The first batch is a full snapshot. Each row carries its target ``history_version``, which is
    saved in the feed's metadata in the same commit, so retrying an interrupted job is idempotent.
    Flag edits made directly in CSV history files create no version and are not reported.
    """
    current_version = store.table.version.number
    if not feed.exists():
        changes = compute_row_deltas(store.read().limit(0), store.read())
    elif (published_version := feed.note["history_version"]) < current_version:
        changes = changes_since(store, store.table.version_at(published_version))
    else:
        return 0
    versioned_changes = changes.withColumn(
        "history_version", F.lit(current_version).cast("long")
    )
    rows_written = feed.append(versioned_changes, history_version=current_version)
    logger.info(
        "published %d changes up to version %d in %s",
        rows_written,
        current_version,
        feed.location,
    )
    return rows_written
