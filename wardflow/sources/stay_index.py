"""Index mapping each stay to the closed history folders containing it and its latest row in each.

The index is stored as a few segments sorted by stay and listed in the history's version metadata.
A write that closes rows adds one segment and compacts the newest segments into it, so each run
opens only a few segments regardless of how many runs preceded it.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.operators.history import TIME_COLUMN, latest_flag, recency_sort_key
from wardflow.operators.joins import semi_join_by_keys
from wardflow.schemas import HISTORY_SCHEMA, STAY_KEY, TEXT, record
from wardflow.session import materialize
from wardflow.sources.segments import filter_by_key_ranges, select_segments_to_merge
from wardflow.sources.stored import StoredTable

_LATEST_ROW_COLUMNS = ("vitalTimestamp", "isChosenForExperiment", "HR", "RR")
_INDEX_ENTRY_SCHEMA = StructType(
    [
        *(HISTORY_SCHEMA[name] for name in STAY_KEY + _LATEST_ROW_COLUMNS),
        *record(folder=TEXT),
    ]
)


class StayIndex:
    """The stay index for the current version of a history table."""

    def __init__(self, table: StoredTable):
        self._table = table

    @property
    def segments(self) -> dict[str, int]:
        """Segment names, oldest first, mapped to the number of history rows they index."""
        return self._table.note.get("stay_index", {})

    def entries_of(
        self,
        keys_df: DataFrame,
        closed_folders: Collection[str],
        keys: Sequence[str] = STAY_KEY,
    ) -> DataFrame:
        """Return the latest row of each stay in ``keys_df`` within each of ``closed_folders``.

        If ``keys`` contains only the patient number, all of that patient's stays match.
        """
        stays = keys_df.select(*keys).distinct()
        candidates = filter_by_key_ranges(
            self._read(self.segments, closed_folders), stays, STAY_KEY[0]
        )
        return materialize(semi_join_by_keys(candidates, stays, keys))

    def extended(
        self, kept: Mapping[str, int], added: Mapping[str, int]
    ) -> dict[str, int]:
        """Index the ``added`` closed folders, and return the segments for the next version."""
        segments = self.segments if kept else {}
        if not added:
            return segments
        unindexed = dict(added) if segments else {**kept, **added}
        df = self._table.spark.read.schema(HISTORY_SCHEMA).parquet(
            *self._table.paths(unindexed)
        )
        folder = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -3), "/", 2
        )
        entries = _get_latest_rows(df.withColumn("folder", folder))
        row_count = sum(unindexed.values())
        if to_merge := select_segments_to_merge(segments, row_count):
            entries = entries.union(self._read(to_merge, kept)).hint("rebalance")
        new_segment = f"{min(added).partition('/')[0]}/stay_index"
        entries.sortWithinPartitions(*STAY_KEY).write.parquet(
            *self._table.paths([new_segment])
        )
        retained = {
            segment: size
            for segment, size in segments.items()
            if segment not in to_merge
        }
        return retained | {new_segment: row_count + sum(map(segments.get, to_merge))}

    def _read(
        self, segments: Collection[str], closed_folders: Collection[str]
    ) -> DataFrame:
        """Read live entries. Those for folders rewritten by an edit persist until compaction."""
        entries = self._table.spark.read.schema(_INDEX_ENTRY_SCHEMA).parquet(
            *self._table.paths(segments)
        )
        return entries.filter(F.col("folder").isin(*closed_folders))


def _get_latest_rows(df: DataFrame) -> DataFrame:
    """Return the latest row per stay and ``folder``. Rows chosen for the experiment win ties.

    All aggregates are primitive values, so each task keeps only one entry per stay. Taking the max
    of a struct would force Spark to sort, and therefore buffer, every row the task reads.
    """
    sort_key = recency_sort_key()
    is_chosen = latest_flag()
    chosen_sort_key = F.when(F.col("isChosenForExperiment"), sort_key)

    def get_latest_value(column: str) -> Column:
        latest_chosen = F.max_by(column, chosen_sort_key)
        latest_overall = F.max_by(column, sort_key)
        return F.when(is_chosen, latest_chosen).otherwise(latest_overall).alias(column)

    latest_df = df.groupBy(*STAY_KEY, "folder").agg(
        F.max(TIME_COLUMN).alias(TIME_COLUMN),
        is_chosen.alias("isChosenForExperiment"),
        get_latest_value("HR"),
        get_latest_value("RR"),
    )
    return latest_df.select(_INDEX_ENTRY_SCHEMA.names)
