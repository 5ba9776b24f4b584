"""Versioned storage for the vitals history.

A Parquet history has an open partition, which every run rewrites, and monthly closed partitions,
which hold the discharged rows and grow without bound. Jobs look up their stays in the index of
closed partitions and read only the relevant ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.joins import join_lookup, semi_join_by_keys
from wardflow.schemas import HISTORY_SCHEMA, HISTORY_FLAGS, STAY_KEY
from wardflow.session import small_tasks
from wardflow.sources.files import Location
from wardflow.sources.formats import create_strict_reader, cast_to_schema
from wardflow.sources.readers import create_empty_table
from wardflow.sources.stay_index import StayIndex
from wardflow.sources.stored import (
    PARTITION_COLUMN,
    StoredTable,
    TableVersion,
    month_partition,
    get_folder_partition,
)
from wardflow.sources.timeline import find_version_as_of

# Readings compress to a few bytes, so millions fit in one Parquet row group, which a single task
# must read. Without a limit, each rewrite produces fewer, larger files and reduces parallelism.
ROWS_PER_FILE = 250_000

_RESERVED_NAME_PATTERN = re.compile(r"[_.].*|quarantine|edits|v\d{8}-[0-9a-f]{8}")


@dataclass(frozen=True)
class HistoryChange:
    """Row counts for one history write. Previously quarantined rows are not counted."""

    rows_added: int
    rows_quarantined: int
    total_rows: int


# Maps the result of a write to metadata that is committed with the new version.
ProgressCallback = Callable[[HistoryChange], Mapping[str, Any]]


class HistoryStore:
    """A vitals history table with atomic writes. A missing table reads as empty.

    Reads use ``initial`` until the first write, which allows migrating an existing unversioned
    table. In Parquet, discharged rows are partitioned separately and later runs rewrite only open
    stays. A CSV history is fully rewritten by each run; its flags may be hand-edited between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        file_format: str = "parquet",
        initial: DataFrame | None = None,
    ):
        self.table = StoredTable(spark, location, file_format)
        self.index = StayIndex(self.table)
        self._initial = initial
        names = (
            [] if self.table.exists() else Location(spark, self.table.location).names()
        )
        if not all(map(_RESERVED_NAME_PATTERN.fullmatch, names)):
            raise ValueError(
                f"{location} holds other files; to take over a plain table, "
                "give it as the initial history of a new location"
            )

    @property
    def oldest_version(self) -> int:
        """The earliest readable version. Version 0 is ``initial``, which is not stored."""
        return 1 if self.table.note.get("taken_over") and self._initial is None else 0

    def is_empty(self) -> bool:
        if self.table.exists() and self.table.file_format != "csv":
            return not self.table.folders
        return self.read().isEmpty()

    def read(self) -> DataFrame:
        """Read the full history."""
        return self._read(self.table.folders)

    def at(self, version: TableVersion) -> HistoryStore:
        """Return a store for this history at the given version."""
        if version.number < self.oldest_version:
            raise ValueError(
                "at that time the history was its initial table; give that again"
            )
        store = HistoryStore(
            self.table.spark, self.table.location, initial=self._initial
        )
        store.table.version = version
        return store

    def read_as_of(self, timestamp: datetime) -> DataFrame:
        """Read the history after streamed runs and logged edits up to ``timestamp``, even if late.

        This reads a stored version without recomputing it. An unlogged write, such as a batch
        refresh, has no timestamp of its own and inherits that of the preceding step.
        """
        return self.at(find_version_as_of(self.table, timestamp)).read()

    def read_unshared(self, other: TableVersion) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the ``other`` version and this one, excluding folders they share."""
        other_folders = other.folders.keys()
        current_folders = self.table.folders.keys()
        return self.at(other)._read(
            sorted(other_folders - current_folders)
        ), self._read(sorted(current_folders - other_folders))

    def read_stays(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows for the stays in ``keys_df``, or its patients if it has no ``encounter``.

        The index is used to prune closed partitions.
        """
        join_keys = [key for key in STAY_KEY if key in keys_df.columns]
        pruned_folders = {}
        keys_df = keys_df.select(join_keys).distinct()
        if self.index.segments:
            entries = self.index.entries_of(keys_df, self._closed_folders(), join_keys)
            pruned_folders = self._closed_without(keys_df, entries)
        history_df = self._read(sorted(self.table.folders.keys() - pruned_folders))
        return semi_join_by_keys(history_df, keys_df, join_keys)

    def read_open(self) -> DataFrame:
        """Read all but the closed partitions: a superset of the rows that a run could update."""
        return self._read(sorted(self.table.folders.keys() - self._closed_folders()))

    def read_related(self, readings: DataFrame) -> DataFrame:
        """Read all potential duplicates of ``readings``, plus the latest row of each of its stays.

        Rows may be duplicated or contain only the reading and experiment flag. A closed partition
        is scanned only if one of its stays reappears in ``readings``.
        """
        if not self.index.segments:
            return self.read()
        entries = self.index.entries_of(readings, self._closed_folders())
        pruned_folders = self._closed_without(readings, entries)
        history_df = self._read(sorted(self.table.folders.keys() - pruned_folders))
        return history_df.unionByName(entries.drop("folder"), allowMissingColumns=True)

    def read_quarantine(self) -> DataFrame:
        """Read the rows quarantined for a missing stay key, as first seen."""
        folders = self.table.note.get("quarantine")
        return (
            self._read(folders)
            if folders
            else create_empty_table(self.table.spark, HISTORY_SCHEMA)
        )

    def replace(
        self,
        df: DataFrame,
        quarantine: DataFrame | None = None,
        progress: ProgressCallback | None = None,
    ) -> HistoryChange:
        """Replace the entire history with ``df``."""
        return self._write({}, df, df.limit(0), quarantine, progress)

    def append(
        self, added: DataFrame, progress: ProgressCallback | None = None
    ) -> HistoryChange:
        """Append rows, leaving existing rows unchanged."""
        if self.table.exists() and self.table.file_format != "csv":
            return self._write(
                self.table.folders, self.read().limit(0), added, None, progress
            )
        return self._write({}, self.read(), added, None, progress)

    def edit(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        progress: ProgressCallback | None = None,
    ) -> HistoryChange:
        """Apply ``transform`` only to partitions that may hold stays or readings in ``keys_df``."""
        unchanged_folders = {}
        if self.index.segments:
            entries = self.index.entries_of(keys_df, self._closed_folders())
            unchanged_folders = self._closed_without(keys_df, entries)
        updated_df = transform(
            self._read(sorted(self.table.folders.keys() - unchanged_folders))
        )
        return self._write(
            unchanged_folders, updated_df, updated_df.limit(0), None, progress
        )

    def update_open(
        self,
        changed: DataFrame,
        added: DataFrame,
        quarantine: DataFrame,
        progress: ProgressCallback | None = None,
    ) -> HistoryChange:
        """Replace the rows from :meth:`read_open` with ``changed`` and append ``added``."""
        return self._write(self._closed_folders(), changed, added, quarantine, progress)

    def _write(
        self,
        kept: Mapping[str, int],
        rewritten_df: DataFrame,
        added: DataFrame,
        quarantine: DataFrame | None = None,
        progress: ProgressCallback | None = None,
    ) -> HistoryChange:
        tagged_df = rewritten_df.withColumn("_role", F.lit("kept")).unionByName(
            added.withColumn("_role", F.lit("added")), allowMissingColumns=True
        )
        keyless = (
            tagged_df.drop("_role").limit(0)
            if quarantine is None
            else self._unknown(quarantine)
        )
        observation = Observation()
        rows_added = F.count_if(F.col("_role") == "added").alias("added")
        quarantine_folders = {}
        if self.table.file_format == "csv":
            tagged_df = tagged_df.observe(observation, rows_added)
            staged_folders = dict([self.table.stage(tagged_df.drop("_role"))])
            if not keyless.isEmpty():
                quarantine_folders = dict(
                    [self.table.stage(keyless, under="quarantine/")]
                )
        else:
            keyless = keyless.withColumn("_role", F.lit("quarantine"))
            tagged_df = tagged_df.unionByName(keyless, allowMissingColumns=True)
            tagged_df = tagged_df.observe(observation, rows_added)
            staged_folders = self._stage_parts(tagged_df)
            for name in [
                name
                for name in staged_folders
                if get_folder_partition(name) == "quarantine"
            ]:
                quarantine_folders[name] = staged_folders.pop(name)

        folders = {**kept, **staged_folders}
        change = HistoryChange(
            observation.get["added"],
            sum(quarantine_folders.values()),
            sum(folders.values()),
        )
        commit_metadata = progress(change) if progress else {}
        self.table.publish(
            folders,
            tagged_df.drop("_role"),
            quarantine=[*self.table.note.get("quarantine", []), *quarantine_folders],
            taken_over=self.table.note.get("taken_over", self._initial is not None),
            stay_index=self.index.extended(
                _filter_closed_folders(kept), _filter_closed_folders(staged_folders)
            ),
            **commit_metadata,
        )
        return change

    def _unknown(self, keyless: DataFrame) -> DataFrame:
        """Drop rows that are already quarantined, since every snapshot includes them again."""
        join_keys = [name for name in HISTORY_SCHEMA.names if name not in HISTORY_FLAGS]
        quarantined_df = self.read_quarantine().select(*join_keys).distinct()
        return join_lookup(
            keyless, quarantined_df, join_keys, "left_anti", nulls_match=True
        )

    def _stage_parts(self, tagged_df: DataFrame) -> dict[str, int]:
        # Runs never update a discharged row whose stay key and both flags are non-null.
        is_closed = F.col("isDischarged")
        for name in (*STAY_KEY, "isChosenForExperiment"):
            is_closed &= F.col(name).isNotNull()
        partition_expr = (
            F.when(F.col("_role") == "quarantine", "quarantine")
            .when(is_closed, _closed_partition_expr())
            .otherwise("open")
        )
        output_df = tagged_df.withColumn(PARTITION_COLUMN, partition_expr).drop("_role")
        # Keep tasks small: each sorts all of its rows by the partition column before writing.
        with small_tasks(output_df.sparkSession):
            return self.table.stage_parts(output_df, ROWS_PER_FILE)

    def _closed_folders(self) -> dict[str, int]:
        return _filter_closed_folders(self.table.folders)

    def _closed_without(self, keys_df: DataFrame, entries: DataFrame) -> dict[str, int]:
        """Use index ``entries`` to find closed folders with no stay or reading in ``keys_df``."""
        if "vitalTimestamp" in keys_df.columns:
            stay_months_df = keys_df.select(
                *STAY_KEY, _closed_partition_expr().alias("part")
            ).distinct()
            entries = entries.withColumn("part", F.substring_index("folder", "=", -1))
            entries = entries.join(stay_months_df, stay_months_df.columns, "left_semi")
        matched_folders = {
            row.folder for row in entries.select("folder").distinct().collect()
        }
        return {
            name: row_count
            for name, row_count in self._closed_folders().items()
            if name not in matched_folders
        }

    def _read(self, folders: Collection[str]) -> DataFrame:
        if not self.table.exists():
            if self._initial is None:
                return create_empty_table(self.table.spark, HISTORY_SCHEMA)
            return self._initial
        if folders and self.table.file_format == "csv":
            raw_df = create_strict_reader(self.table.spark, "csv").load(
                self.table.paths(folders)
            )
            return cast_to_schema(raw_df, HISTORY_SCHEMA)
        return self.table.read(folders)


def _closed_partition_expr() -> Column:
    return F.concat(F.lit("closed-"), month_partition("vitalTimestamp"))


def _filter_closed_folders(folders: Mapping[str, int]) -> dict[str, int]:
    return {
        name: row_count
        for name, row_count in folders.items()
        if get_folder_partition(name).startswith("closed")
    }
