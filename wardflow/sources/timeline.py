"""Ordering of runs and edits on a stored table, and the edit log.

Runs can be replayed from their snapshots, and edits from the log. Each version records the steps
applied to it, so rolling back to an earlier version leaves exactly the later steps pending.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime, timedelta
from operator import attrgetter
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wardflow.functions.values import to_microseconds
from wardflow.sources.stored import StoredTable, TableVersion

# A step's timestamp in epoch microseconds, followed by tie-breakers for equal timestamps. The empty
# list sorts first.
Position = list[int]

WITHDRAWAL = "withdrawal"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MIN_POSITION = -(2**63)
_AFTER_ALL_RUNS = 2**63 - 1


def to_epoch_micros(timestamp: datetime) -> int:
    """Convert to epoch microseconds, the first element of a position. Naive datetimes are UTC."""
    return to_microseconds(timestamp.replace(tzinfo=timestamp.tzinfo or UTC) - _EPOCH)


def get_latest_run_position(table: StoredTable) -> Position:
    """Return the position of the latest run in a table."""
    return table.note.get("position", [])


def get_latest_step_position(version: TableVersion) -> Position:
    """Return the position of the latest run or edit in a version."""
    return max(version.note.get("position", []), version.note.get("edit_position", []))


def find_version_before(
    table: StoredTable, position: Position, min_version: int = 0
) -> TableVersion:
    """Find the last version before ``position``, or the nearest one that allows a full replay.

    A version with the same position as its parent was written by another job and cannot be
    replayed, so the search never goes back past it, or below ``min_version``.
    """
    version = table.version
    while (
        get_latest_step_position(version) > position and version.parent >= min_version
    ):
        parent = table.version_at(version.parent)
        if get_latest_step_position(parent) == get_latest_step_position(version):
            break
        version = parent
    return version


def find_version_as_of(table: StoredTable, timestamp: datetime) -> TableVersion:
    """Find the last version with no run or edit later than ``timestamp``."""
    version = table.version
    upper_bound = [to_epoch_micros(timestamp) + 1]
    while get_latest_step_position(version) >= upper_bound:
        version = table.version_at(version.parent)
    return version


def rewind(table: StoredTable, position: Position, min_version: int = 0) -> None:
    """Base the next write on :func:`find_version_before`. Nothing is persisted until that write."""
    table.version = find_version_before(table, position, min_version)


@dataclass(frozen=True)
class Edit:
    """An edit log entry. It sorts after all runs and earlier edits with the same timestamp.

    A withdrawal sorts immediately before the edit it ``withdraws``, so the history rolls back to
    that point as it would for any late-arriving step.
    """

    at_micros: int
    number: int
    kind: str
    folder: str
    checksum: str | None
    withdraws: int | None = None

    @property
    def position(self) -> Position:
        tie_breakers = (
            [self.withdraws - 1, self.number] if self.withdraws else [self.number]
        )
        return [self.at_micros, _AFTER_ALL_RUNS, *tie_breakers]

    @property
    def at(self) -> datetime | None:
        """The edit's timestamp, or None if none was given and it preceded all other steps."""
        has_timestamp = self.at_micros != _MIN_POSITION
        return (
            _EPOCH + timedelta(microseconds=self.at_micros) if has_timestamp else None
        )

    def is_in(self, version: TableVersion) -> bool:
        return self.number in version.note.get("edits", [])


class EditLog:
    """A log of edits to a history table, including the rows needed to replay each edit."""

    def __init__(self, history: StoredTable):
        self._history = history
        self._table = StoredTable(history.spark, f"{history.location}/edits")

    def edits(self) -> list[Edit]:
        """Return all edits in the order they were logged."""
        entries = (Edit(**entry) for entry in self._table.note.get("entries", []))
        return sorted(entries, key=attrgetter("number"))

    def withdrawn(self) -> set[int]:
        """Return the numbers of all withdrawn edits."""
        return {edit.withdraws for edit in self.edits() if edit.withdraws}

    def pending(self) -> list[Edit]:
        """Return non-withdrawn edits not yet applied to the current version, in replay order."""
        version = self._history.version
        withdrawn = self.withdrawn()
        ordered = sorted(self.edits(), key=attrgetter("position"))
        return [
            edit
            for edit in ordered
            if not (edit.is_in(version) or edit.number in withdrawn)
        ]

    def rows(self, edit: Edit) -> DataFrame:
        """Read an edit's rows with the schema they were logged with."""
        return self._table.spark.read.parquet(*self._table.paths([edit.folder]))

    def size(self, edit: Edit) -> int:
        """Return the number of stays or readings listed in an edit."""
        return self._table.folders.get(edit.folder, 0)

    def add(self, kind: str, df: DataFrame, timestamp: datetime | None = None) -> Edit:
        """Log an edit. By default it takes the latest step's timestamp and sorts after that step.

        A duplicate of the last edit at the given timestamp is not logged again, so an interrupted
        job can be safely retried.
        """
        observation, edits, at_micros = (
            Observation(),
            self.edits(),
            timestamp and to_epoch_micros(timestamp),
        )
        row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)")
        folder, row_count = self._table.stage(
            df.observe(observation, F.sum(row_hash).cast("string"))
        )
        (checksum,) = observation.get.values()
        same_time_edits = [edit for edit in edits if edit.at_micros == at_micros]
        if same_time_edits and (
            same_time_edits[-1].kind,
            same_time_edits[-1].checksum,
        ) == (kind, checksum):
            return same_time_edits[-1]
        if at_micros is None:
            positions = [
                get_latest_step_position(self._history.version),
                *(edit.position for edit in edits),
            ]
            at_micros = max([_MIN_POSITION], *positions)[0]
        return self._publish(
            Edit(at_micros, len(edits) + 1, kind, folder, checksum), df, row_count
        )

    def withdraw(self, number: int, min_version: int = 0) -> None:
        """Log a withdrawal so the edit is treated as never applied. This is idempotent.

        Raises if the history cannot roll back to before the edit; see :func:`find_version_before`.
        """
        edits = self.edits()
        edit = next(
            (edit for edit in edits if edit.number == number and not edit.withdraws),
            None,
        )
        if edit is None:
            raise ValueError(
                f"{self._history.location} has no edit {number} to withdraw"
            )
        if number in self.withdrawn():
            return
        withdrawal = replace(
            edit, number=len(edits) + 1, kind=WITHDRAWAL, withdraws=number
        )
        if edit.is_in(
            find_version_before(self._history, withdrawal.position, min_version)
        ):
            raise ValueError(
                f"{edit.kind} {number} cannot be undone: it needs the initial history,"
                " or a later write is in no log and could not be made again"
            )
        self._publish(withdrawal, self.rows(edit), self.size(edit))

    def progress_note(self, edit: Edit) -> dict[str, Any]:
        """Build the metadata for the version that applies ``edit`` to the history."""
        note = self._history.note
        return {
            "edits": [*note.get("edits", []), edit.number],
            "edit_position": max(note.get("edit_position", []), edit.position),
        }

    def _publish(self, edit: Edit, df: DataFrame, row_count: int) -> Edit:
        entries = [asdict(entry) for entry in (*self.edits(), edit)]
        self._table.publish(
            {**self._table.folders, edit.folder: row_count}, df, entries=entries
        )
        return edit
