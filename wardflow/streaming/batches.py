"""Streaming file sources and exactly-once micro-batch sinks."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardflow.operators.joins import join_lookup, bloom_filter_by_keys
from wardflow.session import scratch_space
from wardflow.sources.files import Location
from wardflow.sources.segments import filter_by_key_ranges, select_segments_to_merge
from wardflow.sources.stored import StoredTable

# By default Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def stream_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new Parquet files in a folder."""
    if Location(spark, location).is_file():
        # The file source only accepts directories and globs, so convert the file name to a glob.
        location = re.sub(r"[^/]+$", r"{\g<0>}", location)
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location)


def start(
    stream: DataFrame,
    location: str,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` per micro-batch, then drops intermediate tables.

    ``every`` is the trigger interval (e.g. "6 hours"). If unset, process available data and stop.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.trigger(**trigger).foreachBatch(process_with_cleanup)
    return writer.option("checkpointLocation", f"{location}/_checkpoint").start()


def append_idempotent(table: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch unless a previous attempt already committed it."""
    if batch_id > table.note.get("batch", -1):
        table.append(batch_df, batch=batch_id)


class KeyedTable:
    """A merge-on-read table where each micro-batch replaces all rows for the keys it contains.

    A batch writes only its own rows, sorted by key, and reads resolve each key to its latest batch.
    When the folder count exceeds ``max_batches``, recent folders are compacted and large older ones
    are left in place. Lookups use the first of the ``keys`` for data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        max_batches: int = 8,
    ):
        self.table = StoredTable(spark, location)
        self.keys = list(keys)
        self.max_batches = max_batches

    def exists(self) -> bool:
        return self.table.exists()

    def read(self) -> DataFrame:
        """Read the current rows, excluding internal columns prefixed with ``state_``."""
        df = self._current(self.table.read())
        return df.drop(
            "_batch", *(name for name in df.columns if name.startswith("state_"))
        )

    def state_of(self, keys_df: DataFrame) -> DataFrame:
        """Look up the current rows for ``keys_df``, including their state columns.

        ``keys_df`` may have just a prefix of the key columns. Results may include false positives.
        """
        keys = [key for key in self.keys if key in keys_df.columns]
        candidates = bloom_filter_by_keys(
            filter_by_key_ranges(self.table.read(), keys_df, keys[0]), keys_df, keys
        )
        return self._current(candidates).drop("_batch")

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by ``batch_id``, which must be the latest batch."""
        return self.table.read().filter(F.col("_batch") == batch_id).drop("_batch")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        batch_df = df.withColumn("_batch", F.lit(batch_id).cast("long"))
        append_idempotent(
            self.table, batch_df.sortWithinPartitions(*self.keys), batch_id
        )
        if len(self.table.folders) > self.max_batches:
            self._merge_recent()

    def _merge_recent(self) -> None:
        retained = dict(self.table.folders)
        to_merge = dict([retained.popitem(), retained.popitem()])
        to_merge |= {
            name: retained.pop(name)
            for name in select_segments_to_merge(retained, sum(to_merge.values()))
        }
        compacted_df = self._current(self.table.read(to_merge)).hint("rebalance")
        folder, row_count = self.table.stage(
            compacted_df.sortWithinPartitions(*self.keys)
        )
        self.table.publish(retained | {folder: row_count}, compacted_df)

    def _current(self, df: DataFrame) -> DataFrame:
        if len(self.table.folders) <= 1:
            return df
        latest_batches = df.groupBy(*self.keys).agg(F.max("_batch").alias("_batch"))
        return join_lookup(
            df, latest_batches, [*self.keys, "_batch"], "left_semi", nulls_match=True
        )
