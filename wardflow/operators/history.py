"""Vitals history operations: snapshot merge, enrolment, backfill and compaction.

A stay is keyed by (``cpmrn``, ``encounter``), and a reading by its stay, timestamp, heart rate and
respiratory rate. A snapshot contains every reading of the admitted patients, so a stay that is
missing from it is treated as discharged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.values import identifier
from wardflow.operators.joins import (
    join_lookup,
    bloom_filter_by_keys,
    bloom_exclude_by_keys,
)
from wardflow.operators.patients import admitted
from wardflow.operators.vitals import (
    stay_key_columns,
    extract_readings,
    vitals_snapshot,
)
from wardflow.schemas import (
    BED_KEY,
    HISTORY_SCHEMA,
    HISTORY_FLAGS,
    READING_KEY,
    STAY_KEY,
)

TIME_COLUMN = "vitalTimestamp"

# Respiratory rates above this value, in breaths per minute, count as high.
HIGH_RR_THRESHOLD = 24


def has_stay_key() -> Column:
    """Return a predicate that is true when both stay key columns are non-null."""
    return F.col("cpmrn").isNotNull() & F.col("encounter").isNotNull()


def recency_sort_key() -> Column:
    """Return the timestamp as a non-null numeric sort key, with null timestamps sorting first."""
    return F.coalesce(F.unix_micros(TIME_COLUMN), F.lit(-(2**63)))


def latest_flag() -> Column:
    """Return an aggregate expression for the experiment flag of a stay's latest row.

    Null timestamps sort first, a null flag counts as false, and ties resolve to true.
    """
    sort_key = recency_sort_key()
    return F.max(F.when(F.col("isChosenForExperiment"), sort_key)).eqNullSafe(
        F.max(sort_key)
    )


def filter_with_stay_key(readings: DataFrame) -> DataFrame:
    """Return the rows with a complete stay key."""
    return readings.filter(has_stay_key())


def filter_missing_stay_key(readings: DataFrame) -> DataFrame:
    """Return the rows with a null in the stay key, which cannot be matched or discharged."""
    return readings.filter(~has_stay_key())


def align_history_columns(readings: DataFrame) -> DataFrame:
    """Order and cast columns to the history schema. Missing columns are null; extras come last."""
    input_cols = {name: F.col(identifier(name)) for name in readings.columns}
    schema_cols = [
        input_cols.pop(field.name, F.lit(None))
        .cast(field.dataType.simpleString())
        .alias(field.name)
        for field in HISTORY_SCHEMA
    ]
    return readings.select(*schema_cols, *input_cols.values())


def conform_to_history(readings: DataFrame) -> DataFrame:
    """Apply :func:`align_history_columns` and default missing or null flags to false."""
    return align_history_columns(readings).fillna(False, subset=list(HISTORY_FLAGS))


def get_valid_readings(readings: DataFrame) -> DataFrame:
    """Conform readings to the history schema and drop those without a complete stay key."""
    return filter_with_stay_key(conform_to_history(readings))


def get_distinct_stays(readings: DataFrame) -> DataFrame:
    """Return the distinct non-null stay keys."""
    return filter_with_stay_key(readings).select(*STAY_KEY).distinct()


def find_departed_stays(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the stays in the history that have no reading in the snapshot."""
    return get_distinct_stays(history).join(
        get_distinct_stays(snapshot), list(STAY_KEY), "left_anti"
    )


def admitted_stays(patients: DataFrame) -> DataFrame:
    """Return the distinct stay keys of currently admitted patients."""
    return get_distinct_stays(admitted(patients).select(stay_key_columns()))


def mark_discharged(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Set ``isDischarged`` on every row whose stay is missing from the snapshot.

    The flag is never cleared, so already discharged rows (most of a long history) skip the join.
    """
    active_df = history.filter(~F.col("isDischarged").eqNullSafe(True))
    marked_df = _set_flag(
        active_df, "isDischarged", get_distinct_stays(snapshot), if_listed=False
    )
    return history.filter(F.col("isDischarged")).unionByName(marked_df)


def enrol(history: DataFrame, stays: DataFrame) -> DataFrame:
    """Set ``isChosenForExperiment`` on every row of the given stays; nothing else changes."""
    candidates_df = bloom_filter_by_keys(history, stays, STAY_KEY)
    flagged_df = _set_flag(
        candidates_df,
        "isChosenForExperiment",
        get_distinct_stays(stays),
        if_listed=True,
    )
    return bloom_exclude_by_keys(history, stays, STAY_KEY).unionByName(flagged_df)


def apply_flag_edits(history: DataFrame, edits: DataFrame) -> DataFrame:
    """Update the experiment flag from ``edits`` by reading key. Conflicting edits resolve to true.

    Adds ``changed``: whether the flag differs from the stored value, treating null as false.
    """
    resolved_edits = edits.groupBy(*READING_KEY).agg(
        F.bool_or("isChosenForExperiment").alias("_edit")
    )
    candidates_df = join_lookup(
        bloom_filter_by_keys(history, edits, STAY_KEY),
        resolved_edits,
        READING_KEY,
        nulls_match=True,
    )
    combined_df = candidates_df.unionByName(
        bloom_exclude_by_keys(history, edits, STAY_KEY), allowMissingColumns=True
    )
    was_chosen = F.col("isChosenForExperiment").eqNullSafe(True)
    updated_cols = {
        "changed": (F.col("_edit") != was_chosen).eqNullSafe(True),
        "isChosenForExperiment": F.coalesce("_edit", "isChosenForExperiment"),
    }
    return combined_df.withColumns(updated_cols).drop("_edit")


def _set_flag(
    history: DataFrame, flag: str, stays: DataFrame, if_listed: bool
) -> DataFrame:
    """Set ``flag`` on rows that match ``stays`` if ``if_listed``, otherwise on unmatched rows."""
    joined_df = join_lookup(history, stays.withColumn("_listed", F.lit(True)), STAY_KEY)
    should_set = F.col("_listed") if if_listed else F.col("_listed").isNull()
    return joined_df.withColumn(
        flag, F.when(should_set, True).otherwise(F.col(flag))
    ).drop("_listed")


def unseen_readings(readings: DataFrame, known: DataFrame) -> DataFrame:
    """Return the ``readings`` not in ``known``, using a null-safe anti join. Keeps duplicates."""
    known_keys = known.select(*READING_KEY).distinct()
    return join_lookup(readings, known_keys, READING_KEY, "left_anti", nulls_match=True)


def carry_flag(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Copy each stay's latest stored experiment flag to its readings, defaulting to false."""
    return _with_latest_flag(
        readings, bloom_filter_by_keys(history, readings, STAY_KEY), latest_flag()
    )


def _with_latest_flag(
    readings: DataFrame, history: DataFrame, flag_agg: Column
) -> DataFrame:
    enrolled_stays = (
        history.groupBy(*STAY_KEY)
        .agg(flag_agg.alias("_chosen"))
        .filter(F.col("_chosen"))
    )
    return (
        join_lookup(readings, enrolled_stays, STAY_KEY)
        .withColumn("isChosenForExperiment", F.col("_chosen").eqNullSafe(True))
        .drop("_chosen")
    )


def new_readings(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the snapshot readings missing from the history, with their stay's experiment flag.

    Includes late-arriving and corrected readings. The history is scanned once and pre-filtered
    by the snapshot's stay keys before the shuffle.
    """
    snapshot = filter_with_stay_key(snapshot)
    return _build_new_rows(
        bloom_filter_by_keys(filter_with_stay_key(history), snapshot, STAY_KEY),
        snapshot,
        discharged=False,
    )


def _build_new_rows(
    history: DataFrame, readings: DataFrame, discharged: bool
) -> DataFrame:
    # Both joins reuse one shuffle of `known`. With `max` instead of `max_by`, the optimizer would
    # drop the `distinct` from the second join and rescan the history. Ordering by a struct of
    # timestamp and flag would force a sort of every row.
    is_chosen = F.col("isChosenForExperiment").eqNullSafe(True)
    known = history.select(*READING_KEY, is_chosen.alias("_flag")).distinct()
    new_df = join_lookup(readings, known, READING_KEY, "left_anti", nulls_match=True)
    sort_key = recency_sort_key()
    flag_agg = F.max_by(sort_key, F.when(F.col("_flag"), sort_key)).eqNullSafe(
        F.max(sort_key)
    )
    flagged_df = _with_latest_flag(new_df, known, flag_agg)
    return flagged_df.withColumn("isDischarged", F.lit(discharged))


def get_rows_to_append(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """:func:`new_readings`, except that an empty history takes a snapshot with its own flags."""
    return (
        filter_with_stay_key(snapshot)
        if history.isEmpty()
        else new_readings(history, snapshot)
    )


def merge_vitals(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge a snapshot into the history, marking discharged stays and appending new readings.

    Rows without a complete stay key are dropped. The merge is idempotent.
    """
    history = conform_to_history(history)
    snapshot = conform_to_history(snapshot)
    marked_df = mark_discharged(filter_with_stay_key(history), snapshot)
    return marked_df.unionByName(
        get_rows_to_append(history, snapshot), allowMissingColumns=True
    )


def merge_patient_snapshot(history: DataFrame, patients: DataFrame) -> DataFrame:
    """The history after one run. A fetch that finds nobody admitted changes nothing."""
    if admitted(patients).isEmpty():
        return get_valid_readings(history)
    return merge_vitals(history, vitals_snapshot(patients))


def find_missed_readings(history: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the readings of ended stays that are missing from the history, marked discharged."""
    discharged_df = join_lookup(
        extract_readings(patients), admitted_stays(patients), STAY_KEY, "left_anti"
    )
    return build_backfill_rows(history, discharged_df)


def build_backfill_rows(history: DataFrame, readings: DataFrame) -> DataFrame:
    """Return ``readings`` not in the history, marked discharged, with their stay's experiment flag."""
    return _build_new_rows(
        filter_with_stay_key(history), filter_with_stay_key(readings), discharged=True
    )


def deduplicate_readings(history: DataFrame) -> DataFrame:
    """Deduplicate by reading key, recording the number of source rows in ``copies``.

    A flag is true if it is true on any duplicate. Bed and admission time come from the same row,
    and extra columns take their maximum non-null value. Rows without a stay key are dropped.
    """
    admission_cols = (*BED_KEY, "admissionTime")
    extra_cols = [
        name
        for name in history.columns
        if name not in (*HISTORY_SCHEMA.names, "copies")
    ]
    copy_count = F.lit(1)
    if "copies" in history.columns:
        copy_count = F.coalesce(F.col("copies").cast("long"), copy_count)
    deduplicated_df = (
        filter_with_stay_key(history)
        .groupBy(*READING_KEY)
        .agg(
            F.max(F.struct(*admission_cols)).alias("_place"),
            *(
                F.bool_or(F.col(flag).eqNullSafe(True)).alias(flag)
                for flag in HISTORY_FLAGS
            ),
            *(F.max(identifier(name)).alias(name) for name in extra_cols),
            F.sum(copy_count).alias("copies"),
        )
    )
    return align_history_columns(deduplicated_df.select("*", "_place.*").drop("_place"))


def compute_row_deltas(
    before: DataFrame,
    after: DataFrame,
    columns: Sequence[str] = tuple(HISTORY_SCHEMA.names),
) -> DataFrame:
    """Return each distinct row with ``delta``, its count in ``after`` minus that in ``before``.

    Both inputs go through :func:`get_valid_readings`. The comparison is null-safe and uses only
    ``columns``. Rows with a delta of 0 are dropped.
    """
    signed_before, signed_after = (
        get_valid_readings(df).select(*columns, F.lit(sign).alias("delta"))
        for df, sign in ((before, -1), (after, 1))
    )
    deltas_df = (
        signed_before.unionByName(signed_after)
        .groupBy(*columns)
        .agg(F.sum("delta").alias("delta"))
    )
    return deltas_df.filter(F.col("delta") != 0)


def dated(history: DataFrame) -> DataFrame:
    """Return the rows with a complete stay key and a non-null timestamp."""
    return filter_with_stay_key(history).filter(F.col(TIME_COLUMN).isNotNull())
