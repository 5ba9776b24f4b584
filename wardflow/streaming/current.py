"""Tables kept current from streams of rows: distress flags, latest vitals and unit windows.

Document versions and readings may come in any order and count however late they are, so no key
ever expires. The streams therefore hold no state: each micro-batch is summarized and merged into
the stored rows of its keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.values import HOUR, period_number, period_start
from wardflow.jobs.exports import rejected_table, version_flags
from wardflow.operators.distress import FLAG_COLUMNS
from wardflow.operators.documents import (
    get_latest_versions,
    validate_lines,
    split_rejections,
)
from wardflow.operators.history import HIGH_RR_THRESHOLD, TIME_COLUMN, dated
from wardflow.operators.joins import join_lookup
from wardflow.operators.sequences import KeyWindows, apply_with_skew_handling
from wardflow.schemas import EXPORT_LINE_SCHEMA, HISTORY_SCHEMA, STAY_KEY, UNIT_KEY
from wardflow.session import DUPLICATE_KEYS_SETTING, materialize, work_folder
from wardflow.sources.readers import ensure_min_parallelism
from wardflow.streaming.batches import (
    KeyedTable,
    append_idempotent,
    start,
    stream_table,
)

_WINDOW_DURATION = 6 * HOUR


def stream_feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream document versions and return each patient's current distress flags."""
    spark.conf.set(
        DUPLICATE_KEYS_SETTING, spark.conf.get(DUPLICATE_KEYS_SETTING, "true")
    )
    location = work_folder(spark, "flags")
    stream = stream_table(
        spark, f"{data_dir}/patient_export.parquet", EXPORT_LINE_SCHEMA
    )
    keep_current_flags(stream, location).awaitTermination()
    return get_flags_table(spark, location).read()


def keep_current_flags(
    lines: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Upsert one row per patient from the latest document version, ignoring stale versions."""
    table = get_flags_table(lines.sparkSession, location)

    def process_versions(versions: DataFrame, batch_id: int) -> None:
        latest_df = get_latest_versions(versions)
        if table.exists():
            latest_df = materialize(latest_df)
            version = F.struct("updatedAt", "line_id")
            existing_df = table.state_of(latest_df).select(
                "_id", version.alias("stored")
            )
            is_newer = F.col("stored").isNull() | (version > F.col("stored"))
            latest_df = (
                latest_df.join(existing_df, "_id", "left")
                .filter(is_newer)
                .drop("stored")
            )
        table.upsert(latest_df, batch_id)

    return _start_flag_stream(lines, location, process_versions, every)


def get_flags_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the current flags or flag periods table at ``location``."""
    return KeyedTable(spark, location, ["_id"])


def _start_flag_stream(
    lines: DataFrame,
    location: str,
    process_versions: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Quarantine each batch's invalid lines and pass valid lines' flags to ``process_versions``.

    Each line is read and parsed once; only the flags and rejected lines are materialized.
    """
    quarantine = rejected_table(lines.sparkSession, location)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(
            version_flags(validate_lines(ensure_min_parallelism(batch_df)))
        )
        versions, rejected_df = split_rejections(validated_df)
        append_idempotent(quarantine, rejected_df, batch_id)
        process_versions(versions, batch_id)

    return start(lines, location, process_batch, every)


def stream_flag_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream document versions and return the validity periods of each patient's distress flags."""
    spark.conf.set(
        DUPLICATE_KEYS_SETTING, spark.conf.get(DUPLICATE_KEYS_SETTING, "true")
    )
    location = work_folder(spark, "periods")
    stream = stream_table(
        spark, f"{data_dir}/patient_export.parquet", EXPORT_LINE_SCHEMA
    )
    keep_flag_periods(stream, location).awaitTermination()
    return get_flags_table(spark, location).read()


def keep_flag_periods(
    lines: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain an SCD Type 2 history of each patient's flags.

    A late-arriving version can split a period, so the flags of all timestamped versions are also
    stored. Each batch rebuilds periods only for the patients it contains.
    """
    table = get_flags_table(lines.sparkSession, location)
    flag_log = KeyedTable(
        lines.sparkSession, f"{location}/flag_log", ["_id", "updatedAt", "line_id"]
    )

    def process_versions(versions: DataFrame, batch_id: int) -> None:
        flag_log.upsert(versions, batch_id)
        if table.exists():
            ids = flag_log.written_by(batch_id).select("_id").distinct()
            logged_versions = join_lookup(
                flag_log.state_of(ids), ids, ["_id"], "left_semi"
            )
        else:
            logged_versions = flag_log.read()
        table.upsert(flag_periods(logged_versions), batch_id)

    return _start_flag_stream(lines, location, process_versions, every)


def flag_periods(versions: DataFrame) -> DataFrame:
    """Collapse each patient's consecutive timestamped versions with equal flags into one period.

    The highest ``line_id`` breaks timestamp ties. ``valid_to`` is null for the current period.
    """
    flags = F.max_by(F.struct(*FLAG_COLUMNS), "line_id").alias("flags")

    def build_periods(df: DataFrame, windows: KeyWindows) -> DataFrame:
        states = df.groupBy("_id", F.col("updatedAt").alias("valid_from")).agg(flags)
        lagged_df = windows.with_lags(states, "valid_from", "flags", {"earlier": 1})
        changes = lagged_df.filter(~F.col("flags").eqNullSafe(F.col("earlier")))
        return windows.with_lags(changes, "valid_from", "valid_from", {"valid_to": -1})

    periods = apply_with_skew_handling(
        versions.filter(F.col("updatedAt").isNotNull()), ["_id"], build_periods
    )
    return periods.select("_id", "valid_from", "valid_to", "flags.*")


def stream_latest_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings and return each stay's latest heart rate and respiratory rate."""
    location = work_folder(spark, "latest")
    stream = stream_table(spark, f"{data_dir}/vitals_history.parquet", HISTORY_SCHEMA)
    keep_latest_vitals(stream, location).awaitTermination()
    return latest_vitals_table(spark, location).read()


def keep_latest_vitals(
    readings: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain :func:`latest_vitals_table` from a stream of possibly out-of-order readings."""
    table = latest_vitals_table(readings.sparkSession, location)
    return _start_merge_stream(
        _to_vitals_summaries(readings), _merge_latest_vitals, table, every
    )


def latest_vitals_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(spark, location, STAY_KEY)


def _start_merge_stream(
    summaries: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    stored: KeyedTable,
    every: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merged_df = merge(batch_df)
        if stored.exists():
            merged_df = materialize(merged_df)
            merged_df = merge(merged_df.unionByName(stored.state_of(merged_df)))
        stored.upsert(merged_df, batch_id)

    return start(summaries, stored.table.location, process_batch, every)


def _to_vitals_summaries(readings: DataFrame) -> DataFrame:
    return dated(readings).select(
        *STAY_KEY,
        "HR",
        "RR",
        F.when(F.col("HR").isNotNull(), F.col(TIME_COLUMN)).alias("hr_time"),
        F.when(F.col("RR").isNotNull(), F.col(TIME_COLUMN)).alias("rr_time"),
        F.lit(1).alias("readings"),
    )


def _merge_latest_vitals(summaries: DataFrame) -> DataFrame:
    """Return each stay's latest heart and respiratory rates, taking the highest value on ties."""
    merged_df = summaries.groupBy(*STAY_KEY).agg(
        F.max(F.struct("hr_time", "HR")).alias("heart"),
        F.max(F.struct("rr_time", "RR")).alias("breath"),
        F.sum("readings").alias("readings"),
    )
    latest_columns = ("heart.HR", "heart.hr_time", "breath.RR", "breath.rr_time")
    return merged_df.select(*STAY_KEY, *latest_columns, "readings")


def stream_unit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings and return counts and mean rates per unit and six-hour tumbling window."""
    location = work_folder(spark, "windows")
    stream = stream_table(spark, f"{data_dir}/vitals_history.parquet", HISTORY_SCHEMA)
    keep_unit_windows(stream, location).awaitTermination()
    return unit_windows_table(spark, location).read()


def keep_unit_windows(
    readings: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain :func:`unit_windows_table` from a stream of possibly out-of-order readings."""
    table = unit_windows_table(readings.sparkSession, location)
    return _start_merge_stream(
        _to_unit_window_summaries(readings), _merge_unit_windows, table, every
    )


def unit_windows_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(spark, location, ["period_start", *UNIT_KEY])


def _to_unit_window_summaries(readings: DataFrame) -> DataFrame:
    """Convert each timestamped reading to a partial aggregate for its unit and window."""
    return readings.filter(F.col(TIME_COLUMN).isNotNull()).select(
        *UNIT_KEY,
        period_start(
            period_number(TIME_COLUMN, _WINDOW_DURATION), _WINDOW_DURATION
        ).alias("period_start"),
        F.lit(1).alias("readings"),
        F.when(F.col("RR") > HIGH_RR_THRESHOLD, 1).otherwise(0).alias("fast_readings"),
        F.col("HR").alias("state_hr_sum"),
        F.col("HR").isNotNull().cast("int").alias("state_hr_count"),
        F.col("RR").alias("state_rr_sum"),
        F.col("RR").isNotNull().cast("int").alias("state_rr_count"),
    )


def _merge_unit_windows(summaries: DataFrame) -> DataFrame:
    """Aggregate reading counts and mean rates per unit and six-hour window (UTC)."""
    state_columns = ("state_hr_sum", "state_hr_count", "state_rr_sum", "state_rr_count")
    return (
        summaries.groupBy(*UNIT_KEY, "period_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("readings", "fast_readings", *state_columns)
            )
        )
        .withColumn("mean_hr", F.try_divide("state_hr_sum", "state_hr_count"))
        .withColumn("mean_rr", F.try_divide("state_rr_sum", "state_rr_count"))
    )
