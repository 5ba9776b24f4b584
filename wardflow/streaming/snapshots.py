"""Jobs that process successive full snapshots. Each call incrementally applies the new runs.

Discharge is inferred from absence, so a partial snapshot would permanently discharge the missing
stays. Micro-batches can split a snapshot at any point, so the stream only stages rows, partitioned
by run. The fetcher adds a run to the ledger after writing its last row, and a run is applied only
if the ledger listed it as finished before the stream was drained.

Each table version's commit metadata lists only the runs it added, so progress is committed
atomically with the rows, and data collected to the driver does not grow with the applied run count.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardflow.functions.values import hours_between
from wardflow.jobs.change_feed import changes_since
from wardflow.jobs.edits import apply_edit
from wardflow.jobs.runs import apply_snapshot
from wardflow.operators.history import (
    TIME_COLUMN,
    conform_to_history,
    dated,
    mark_discharged,
    new_readings,
    unseen_readings,
    get_valid_readings,
    filter_with_stay_key,
)
from wardflow.operators.joins import join_lookup, bloom_filter_by_keys
from wardflow.operators.patients import admitted
from wardflow.operators.vitals import extract_readings, is_reading
from wardflow.schemas import (
    HISTORY_SCHEMA,
    TIMESTAMP,
    INT,
    LONG,
    PATIENT_SNAPSHOT_SCHEMA,
    READING_KEY,
    SNAPSHOT_RUN_SCHEMA,
    STAY_KEY,
    record,
)
from wardflow.session import materialize, scratch_space, small_tasks, work_folder
from wardflow.sources.history_store import HistoryChange, HistoryStore
from wardflow.sources.readers import read_table
from wardflow.sources.stored import StoredTable
from wardflow.sources.timeline import (
    Edit,
    EditLog,
    Position,
    get_latest_step_position,
    get_latest_run_position,
    rewind,
    find_version_as_of,
)
from wardflow.streaming.batches import start, stream_table

logger = logging.getLogger(__name__)

_STEP_SCHEMA = record(
    step=INT, run_id=LONG, run_at=TIMESTAMP, previous_run_at=TIMESTAMP
)

_STAGED_SNAPSHOT_SCHEMA = StructType([*PATIENT_SNAPSHOT_SCHEMA, *record(readings=INT)])

_RUN_METADATA_FIELDS = (
    "run_id",
    "at_micros",
    "patients_read",
    "readings",
    "rows_added",
    "total_rows",
)


@dataclass(frozen=True, order=True)
class SnapshotRun:
    """A finished fetch, with patient and reading counts from :meth:`SnapshotFeed.applicable`."""

    at_micros: int
    run_id: int
    patients_read: int = 0
    readings: int = 0

    @property
    def position(self) -> Position:
        return [self.at_micros, self.run_id]


@dataclass(frozen=True)
class SnapshotFeed:
    """A snapshot source: the fetcher's rows, its run ledger and a staging directory."""

    spark: SparkSession
    snapshots_location: str
    runs_location: str
    landing_location: str
    files_per_batch: int | None = None

    def ledger(self) -> DataFrame:
        """Return the current run ledger, after staging all rows that arrived before it was read."""
        ledger_df = materialize(
            read_table(self.spark, self.runs_location, SNAPSHOT_RUN_SCHEMA)
        )
        # Keep tasks small, since each sorts all of its rows by run for the partitioned write.
        with small_tasks(self.spark):
            self._drain()
        return ledger_df

    def applicable(self, ledger_df: DataFrame) -> list[SnapshotRun]:
        """Return the finished, non-empty runs in ``ledger_df``, in order and with their counts.

        A fetch that is incomplete or has no admitted patients cannot be used to infer discharges.
        """
        finished_df = ledger_df.where(F.col("finished")).select(
            F.unix_micros("run_at"), "run_id"
        )
        runs = sorted({SnapshotRun(*row) for row in finished_df.collect()})
        staged_by_run = self._landed(runs).groupBy("run_id")
        counts_df = staged_by_run.agg(
            F.count("*").alias("patients_read"),
            F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
        )
        counts = {row.run_id: row.asDict() for row in counts_df.collect()}
        return [
            replace(run, **counts[run.run_id]) for run in runs if run.run_id in counts
        ]

    def readings(self, runs: Sequence[SnapshotRun]) -> DataFrame:
        """Return the readings in ``runs``, with ``run_id`` and the history columns."""
        return extract_readings(self._landed(runs), "run_id")

    def follow(self, job: Callable[[], object], every: str) -> StreamingQuery:
        """Start a streaming query that calls ``job`` whenever the ledger has new files."""
        ledger_df = stream_table(self.spark, self.runs_location, SNAPSHOT_RUN_SCHEMA)
        return start(
            ledger_df, f"{self.landing_location}/ledger", lambda *_: job(), every
        )

    def _landed(self, runs: Sequence[SnapshotRun]) -> DataFrame:
        staged_df = read_table(
            self.spark, f"{self.landing_location}/rows", _STAGED_SNAPSHOT_SCHEMA
        )
        return staged_df.where(F.col("run_id").isin([run.run_id for run in runs]))

    def _drain(self) -> None:
        snapshots_df = stream_table(
            self.spark,
            self.snapshots_location,
            PATIENT_SNAPSHOT_SCHEMA,
            self.files_per_batch,
        )
        filtered_df = admitted(snapshots_df).withColumn(
            "vitals", F.filter("vitals", is_reading)
        )
        has_null_key = F.col("CPMRN").isNull() | F.col("encounters").isNull()
        reading_count = F.when(has_null_key, 0).otherwise(F.array_size("vitals"))
        staged_df = filtered_df.withColumn("readings", reading_count)
        query = staged_df.writeStream.partitionBy("run_id").start(
            f"{self.landing_location}/rows",
            format="parquet",
            checkpointLocation=f"{self.landing_location}/_checkpoint",
        )
        try:
            query.processAllAvailable()
            if not query.isActive:
                raise InterruptedError(
                    "the snapshot stream was stopped before it had caught up"
                )
        finally:
            query.stop()


def live_vitals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all finished snapshots and return the resulting history."""
    store, _ = _build_merged_history(spark, data_dir)
    return get_valid_readings(store.read())


def stream_history_as_of(
    spark: SparkSession,
    data_dir: str,
    time: datetime = datetime(2024, 3, 31, 1, tzinfo=UTC),
) -> DataFrame:
    """Merge all snapshots and return the history as of ``time``.

    Models that predict from that time onward must train on this point-in-time view to avoid
    leakage from later readings and discharges.
    """
    store, _ = _build_merged_history(spark, data_dir)
    return get_valid_readings(store.read_as_of(time))


def stream_history_changes(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 3, 31, 1, tzinfo=UTC),
) -> DataFrame:
    """Merge all snapshots and return the history's change feed relative to ``since``.

    Each row's ``delta`` is the number of copies to insert or, if negative, delete. A row that has
    since been marked as discharged appears twice, as a delete and as an insert.
    """
    store, _ = _build_merged_history(spark, data_dir)
    return changes_since(store, find_version_as_of(store.table, since))


def _build_merged_history(
    spark: SparkSession, data_dir: str
) -> tuple[HistoryStore, StoredTable]:
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    store = HistoryStore(spark, work_folder(spark, "history"), initial=history_df)
    run_log = StoredTable(spark, work_folder(spark, "log"))
    merge_snapshots(_create_feed(spark, data_dir), store, run_log)
    return store, run_log


def merge_snapshots(
    feed: SnapshotFeed, store: HistoryStore, run_log: StoredTable
) -> dict[int, HistoryChange]:
    """Merge each new run into the history, committing after each, and overwrite the run log.

    Runs and logged edits are applied in event-time order, regardless of arrival order: a late
    arrival rolls the history back to its position, and the later runs and edits are replayed.
    Batch refreshes of a streamed history are also logged. Only unlogged writes, such as direct
    writes to ``store``, are never rolled back. A run that predates such a write appends its
    readings to the current history without discharging any stays. The same applies to a run that
    predates the first run, if the history was adopted from a table that ``store`` does not have.

    A run's counts are committed in the same version as its rows, and the run log is derived from
    them, so a failure between the two writes loses nothing. Returns the changes keyed by run ID.
    """
    with scratch_space(feed.spark):
        ledger_df, edit_log, changes = feed.ledger(), EditLog(store.table), {}
        if pending_edits := edit_log.pending():
            rewind(store.table, pending_edits[0].position, store.oldest_version)
        runs = prepare_pending_runs(feed, ledger_df, store.table, store.oldest_version)
        steps = sorted([*runs, *edit_log.pending()], key=lambda step: step.position)
        for step_type, step_group in groupby(steps, type):
            if step_type is Edit:
                for edit in step_group:
                    apply_edit(store, edit_log, edit)
            else:
                changes |= _merge_runs(feed, list(step_group), store)
        run_log.replace(_build_run_log(ledger_df, store))
    return changes


def _merge_runs(
    feed: SnapshotFeed, runs: Sequence[SnapshotRun], store: HistoryStore
) -> dict[int, HistoryChange]:
    def build_metadata(run: SnapshotRun, change: HistoryChange) -> dict[str, Any]:
        return progress_note(store.table, [run], **asdict(change))

    changes = {}
    for run, added_df in _compute_additions_by_run(feed, runs, store):
        if run.position > get_latest_run_position(store.table):
            snapshot_df = feed.readings([run]).drop("run_id")
            change = apply_snapshot(
                snapshot_df, added_df, store, partial(build_metadata, run)
            )
        else:
            active_df = store.read_open().where(~F.col("isDischarged").eqNullSafe(True))
            change = store.append(
                mark_discharged(added_df, active_df), partial(build_metadata, run)
            )
        changes[run.run_id] = change
        logger.info("run %d added %d rows", run.run_id, change.rows_added)
    return changes


def progress_note(
    table: StoredTable, runs: Sequence[SnapshotRun], **counts: int
) -> dict[str, Any]:
    """Build the commit metadata for a version that adds ``runs`` to ``table``."""
    return {
        "position": max(
            [get_latest_run_position(table), *(run.position for run in runs)]
        ),
        "runs": [asdict(run) | counts for run in runs],
    }


def _compute_additions_by_run(
    feed: SnapshotFeed, runs: Sequence[SnapshotRun], store: HistoryStore
) -> list[tuple[SnapshotRun, DataFrame]]:
    """Compute the rows added by each consecutive run, using a single history lookup.

    A reading is added by the first run that contains it. Added rows inherit their stay's latest
    flag and so never change it, which lets all runs share one lookup. That lookup sorts the
    readings of all runs, so its parallelism is based on the total reading count.
    """
    readings_df = feed.readings(runs)
    related_df = conform_to_history(store.read_related(readings_df))
    with small_tasks(
        feed.spark, related_df.count() + sum(run.readings for run in runs)
    ):
        added_df = materialize(new_readings(related_df, readings_df))
        if len(runs) > 1:
            numbered_df = added_df.join(
                _build_run_steps(feed, runs, []).select("run_id", "step"), "run_id"
            )
            first_step_df = numbered_df.groupBy(*READING_KEY).agg(
                F.min("step").alias("step")
            )
            first_seen_df = join_lookup(
                numbered_df,
                first_step_df,
                [*READING_KEY, "step"],
                "left_semi",
                nulls_match=True,
            )
            added_df = materialize(first_seen_df)
    return [
        (
            run,
            added_df.where(F.col("run_id") == run.run_id).select(HISTORY_SCHEMA.names),
        )
        for run in runs
    ]


def _build_run_steps(
    feed: SnapshotFeed, runs: Sequence[SnapshotRun], position: Position
) -> DataFrame:
    """Number the new runs from 1 and attach the timestamp of each one's preceding applied run."""
    run_times = [position[0] if position else None, *(run.at_micros for run in runs)]
    steps = [
        dict(
            zip(
                _STEP_SCHEMA.names,
                (step, run.run_id, run.at_micros, run_times[step - 1]),
            )
        )
        for step, run in enumerate(runs, 1)
    ]
    return feed.spark.createDataFrame(
        pa.Table.from_pylist(steps, to_arrow_schema(_STEP_SCHEMA))
    )


def prepare_pending_runs(
    feed: SnapshotFeed,
    ledger_df: DataFrame,
    table: StoredTable,
    oldest_version: int = 0,
) -> list[SnapshotRun]:
    """Return the pending runs in order, rolling the table back first if one arrived late.

    If a run finished after later runs or edits were applied, the table is rolled back as far as
    :func:`rewind` allows, and the reverted runs and edits become pending again.
    """

    def get_pending_runs() -> list[SnapshotRun]:
        return feed.applicable(
            ledger_df.join(get_applied_runs(table), "run_id", "left_anti")
        )

    pending_runs = get_pending_runs()
    if not pending_runs or pending_runs[0].position > get_latest_step_position(
        table.version
    ):
        return pending_runs
    logger.warning(
        "run %d finished late; replaying %s", pending_runs[0].run_id, table.location
    )
    rewind(table, pending_runs[0].position, oldest_version)
    return get_pending_runs()


def get_applied_runs(table: StoredTable) -> DataFrame:
    """Return the applied runs, each with the counts and ``version`` of its latest commit."""
    fields = ", ".join(f"{name}: long" for name in _RUN_METADATA_FIELDS)
    metadata_df = table.notes(f"runs: array<struct<{fields}>>")
    by_run = metadata_df.select("number", F.explode("note.runs").alias("run")).groupBy(
        "run.run_id"
    )
    latest_df = by_run.agg(
        F.max_by("run", "number").alias("run"), F.max("number").alias("version")
    )
    latest_df = latest_df.select("run.*", "version")
    if not get_latest_run_position(table):
        return latest_df.limit(0)
    at_micros, run_id = get_latest_run_position(table)
    tiebreak_condition = (F.col("at_micros") == at_micros) & (F.col("run_id") <= run_id)
    return latest_df.where((F.col("at_micros") < at_micros) | tiebreak_condition)


def _build_run_log(ledger_df: DataFrame, store: HistoryStore) -> DataFrame:
    """Build one row per run. ``total_rows`` is the initial row count plus cumulative rows added."""
    runs_df = ledger_df.groupBy("run_id").agg(
        F.max("run_at").alias("run_at"), F.max("finished").alias("finished")
    )
    applied_df = get_applied_runs(store.table).withColumn("applied", F.lit(True))
    is_applied = F.col("applied")
    status = (
        F.when(is_applied, "applied")
        .when(F.col("finished"), "empty")
        .otherwise("unfinished")
    )
    cumulative_added = F.sum("rows_added").over(Window.orderBy("run_at", "run_id"))
    if get_latest_run_position(store.table):
        rows_before = F.col("total_rows") - F.col("rows_added")
        initial_count = F.min_by(rows_before, "version").over(Window.partitionBy())
    else:
        initial_count = F.lit(get_valid_readings(store.read()).count())
    count_columns = ("patients_read", "readings", "rows_added")
    return runs_df.join(applied_df, "run_id", "left").select(
        "run_id",
        "run_at",
        status.alias("status"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in count_columns),
        (initial_count + F.coalesce(cumulative_added, F.lit(0))).alias("total_rows"),
    )


def _create_feed(spark: SparkSession, data_dir: str) -> SnapshotFeed:
    snapshots_path = f"{data_dir}/patient_snapshots.parquet"
    runs_path = f"{data_dir}/snapshot_runs.parquet"
    return SnapshotFeed(
        spark, snapshots_path, runs_path, work_folder(spark, "snapshots")
    )


def stream_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vitals job's run log, with the status and row counts of each fetch."""
    _, run_log = _build_merged_history(spark, data_dir)
    return run_log.read()


def stream_stay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events where a stay appeared in, departed from or returned to the snapshots."""
    events_table = StoredTable(spark, work_folder(spark, "stay-events"))
    record_stay_events(_create_feed(spark, data_dir), events_table)
    return events_table.read()


def record_stay_events(feed: SnapshotFeed, events_table: StoredTable) -> None:
    """Append an event for each stay that appeared, departed or returned in the new runs.

    All new runs are processed in one pass. State is derived from the existing events: arrivals and
    departures alternate, so a stay with an odd event count was present in the last applied run
    (step 0), while a stay with an even count was only present earlier.
    """
    with scratch_space(feed.spark):
        runs = prepare_pending_runs(feed, feed.ledger(), events_table)
    if events_table.exists() and not runs:
        return
    steps_df = _build_run_steps(feed, runs, get_latest_run_position(events_table))
    presence_df = (
        filter_with_stay_key(feed.readings(runs)).select("run_id", *STAY_KEY).distinct()
    )
    presence_df = presence_df.join(steps_df, "run_id").select(*STAY_KEY, "step")
    if events_table.exists():
        last_step = F.when(F.count("*") % 2 == 1, 0).otherwise(-1)
        presence_df = presence_df.unionByName(
            events_table.read().groupBy(*STAY_KEY).agg(last_step.alias("step"))
        )
    step = F.col("step")
    prev_step = F.col("before")
    next_step = F.col("after")
    stay_window = Window.partitionBy(*STAY_KEY).orderBy(step)
    adjacent_steps_df = presence_df.select(
        "*",
        F.lag(step).over(stay_window).alias("before"),
        F.lead(step, 1, len(runs) + 1).over(stay_window).alias("after"),
    )
    arrival = F.when(prev_step.isNull(), "appeared").when(
        prev_step < step - 1, "returned"
    )
    departure = F.when(next_step > step + 1, "departed")
    transitions_df = adjacent_steps_df.select(
        *STAY_KEY,
        F.stack(F.lit(2), step, arrival, step + 1, departure).alias("step", "event"),
    )
    new_events_df = transitions_df.where(F.col("event").isNotNull()).join(
        steps_df, "step"
    )
    events_table.append(
        new_events_df.select("run_id", *STAY_KEY, "run_at", "event"),
        **progress_note(events_table, runs),
    )


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that arrived at least one run late relative to their measurement time."""
    first_seen_table = StoredTable(spark, work_folder(spark, "sightings"))
    record_first_seen_readings(_create_feed(spark, data_dir), first_seen_table)
    return filter_late_readings(first_seen_table.read())


def record_first_seen_readings(
    feed: SnapshotFeed, first_seen_table: StoredTable
) -> None:
    """Append each unseen timestamped reading in the new runs, with the run it first appeared in."""
    with scratch_space(feed.spark):
        runs = prepare_pending_runs(feed, feed.ledger(), first_seen_table)
    if first_seen_table.exists() and not runs:
        return
    steps_df = _build_run_steps(feed, runs, get_latest_run_position(first_seen_table))
    readings_df = dated(feed.readings(runs)).join(steps_df, "run_id")
    first_step_df = readings_df.groupBy(*READING_KEY).agg(F.min("step").alias("step"))
    if first_seen_table.exists():
        first_step_df = unseen_readings(
            first_step_df,
            bloom_filter_by_keys(first_seen_table.read(), readings_df, STAY_KEY),
        )
    first_seen_df = first_step_df.join(steps_df, "step").select(
        *READING_KEY,
        "run_id",
        hours_between(TIME_COLUMN, "run_at").alias("delay_hours"),
        (F.col(TIME_COLUMN) <= F.col("previous_run_at"))
        .eqNullSafe(True)
        .alias("is_late"),
    )
    first_seen_table.append(first_seen_df, **progress_note(first_seen_table, runs))


def filter_late_readings(first_seen_df: DataFrame) -> DataFrame:
    """Keep readings measured at or before the run preceding the one they first appeared in."""
    return first_seen_df.where(F.col("is_late")).drop("is_late")
