"""Jobs that compute distributions and time-series trends from the vitals history.

Rows are pre-aggregated by stay and timestamp (or hour), so window functions never see duplicates.
Sigma-clipped means and medians need all of a stay's values: regular stays are aggregated in one
step, while skewed stays get the same exact result from distributed value counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.values import (
    DAY,
    HOUR,
    hours_between,
    let,
    to_microseconds,
    period_number,
    period_start,
    to_utc_date,
)
from wardflow.operators.history import (
    HIGH_RR_THRESHOLD,
    TIME_COLUMN,
    dated,
    filter_with_stay_key,
)
from wardflow.operators.joins import join_lookup
from wardflow.operators.sequences import (
    SlicedWindows,
    KeyWindows,
    apply_with_skew_handling,
    rate_sums,
    with_trailing_rates,
)
from wardflow.schemas import BED_KEY, HISTORY_SCHEMA, READING_KEY, STAY_KEY
from wardflow.session import materialize

# HLL sketches with 2^16 registers have a standard error of 0.4% and take at most 64 KB per day.
_SKETCH_BITS = 16

_SERIES_KEY = (*STAY_KEY, "measure")
# Keep values within this many standard deviations, plus a tolerance for floating-point error.
_CLIP_STDDEVS = 3
_CLIP_TOLERANCE = 1e-6


def stay_vitals_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range and the min, mean and max rates for each stay."""
    history = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    return summarize_stays(history)


def summarize_stays(history: DataFrame) -> DataFrame:
    """Aggregate deduplicated readings into a time range, rate statistics and open flag per stay."""
    is_open = F.bool_or(~F.col("isDischarged").eqNullSafe(True))
    readings = (
        filter_with_stay_key(history)
        .groupBy(*READING_KEY)
        .agg(is_open.alias("is_open"))
    )
    rate_aggs = (
        agg_func(rate_col).alias(f"{name}_{rate_col.lower()}")
        for rate_col in ("HR", "RR")
        for name, agg_func in (("min", F.min), ("mean", F.avg), ("max", F.max))
    )
    return readings.groupBy(*STAY_KEY).agg(
        F.count("*").alias("readings"),
        F.min("vitalTimestamp").alias("first_time"),
        F.max("vitalTimestamp").alias("last_time"),
        *rate_aggs,
        F.bool_or("is_open").alias("is_open"),
    )


def approx_vitals_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate HR and RR percentiles for each hospital."""
    history = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    return estimate_rate_percentiles(history)


def estimate_rate_percentiles(
    history: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p05, p50 and p95 of HR and RR per hospital using mergeable sketches."""
    percentiles = F.approx_percentile("value", [0.05, 0.5, 0.95], round(1 / rank_error))
    return (
        unpivot_measures(history, "hospitalName")
        .groupBy("hospitalName", "measure")
        .agg(F.count("*").alias("readings"), percentiles.alias("found"))
        .withColumns(
            {name: F.col("found")[i] for i, name in enumerate(("p05", "p50", "p95"))}
        )
        .drop("found")
    )


def unpivot_measures(history: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot HR and RR into rows of ``id_cols``, ``measure`` and non-null ``value``."""
    unpivoted = history.unpivot(list(id_cols), ["HR", "RR"], "measure", "value")
    return unpivoted.filter(F.col("value").isNotNull())


def approx_monitored_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of stays monitored per day and per trailing week."""
    history = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    return estimate_monitored_stays(history)


def estimate_monitored_stays(history: DataFrame) -> DataFrame:
    """Estimate the number of distinct stays with a reading per UTC day and trailing 7-day window.

    The history is scanned once to build daily HLL sketches, which are unioned for weekly counts.
    """
    daily_sketches = (
        dated(history)
        .groupBy(to_utc_date("vitalTimestamp").alias("charted"))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg(F.xxhash64(*STAY_KEY), _SKETCH_BITS).alias("sketch"),
        )
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("charted", "age").alias("day"))
        .agg(
            F.max(F.when(is_same_day, F.col("readings"))).alias("readings"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias("stays"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week"),
        )
        .filter(F.col("readings").isNotNull())
        .select(
            "day", "readings", "stays", F.greatest("stays", "week").alias("stays_7d")
        )
    )


def clipped_vitals_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's baseline rates, excluding outliers such as data entry errors."""
    history = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    return compute_clipped_baselines(history)


def compute_clipped_baselines(history: DataFrame) -> DataFrame:
    """Compute the sigma-clipped mean and range for each stay and measure.

    Values more than three standard deviations from the mean are removed iteratively until no
    outliers remain.
    """

    def compute(df: DataFrame, windows: KeyWindows) -> DataFrame:
        return (
            _clip_iteratively(_value_counts(df)) if windows.sliced else _clip_in_row(df)
        )

    return apply_with_skew_handling(filter_with_stay_key(history), STAY_KEY, compute)


def _clip_iteratively(counts: DataFrame) -> DataFrame:
    """Sigma-clip value counts, tightening each series' bounds until all series converge."""
    value, frequency = F.col("value"), F.col("copies")
    baseline, low, high, threshold = map(F.col, ("baseline", "low", "high", "reach"))

    def compute_stats(df: DataFrame) -> DataFrame:
        """Compute the mean and deviations in two passes to avoid catastrophic cancellation."""
        means = df.groupBy(*_SERIES_KEY).agg(
            (F.sum(frequency * value) / F.sum(frequency)).alias("mean")
        )
        stddev = F.sqrt(
            F.sum(frequency * (value - F.col("mean")) ** 2) / F.sum(frequency)
        )
        with_means = join_lookup(df, means, _SERIES_KEY, "inner")
        summaries = with_means.groupBy(*_SERIES_KEY).agg(
            F.coalesce(F.max("total"), F.sum(frequency)).alias("total"),
            F.sum(frequency).alias("kept"),
            F.max("mean").alias("baseline"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            (_CLIP_STDDEVS * stddev + _CLIP_TOLERANCE).alias("reach"),
        )
        return materialize(summaries)

    stats = compute_stats(counts.withColumn("total", F.lit(None).cast("long")))
    while not stats.filter(
        F.greatest(baseline - low, high - baseline) > threshold
    ).isEmpty():
        is_inlier = value.between(low, high) & (F.abs(value - baseline) <= threshold)
        stats = compute_stats(
            join_lookup(counts, stats, _SERIES_KEY, "inner").filter(is_inlier)
        )
    outlier_count = F.col("total") - F.col("kept")
    return stats.select(
        *_SERIES_KEY, "kept", outlier_count.alias("discarded"), baseline, low, high
    )


def _value_counts(df: DataFrame) -> DataFrame:
    grouped = unpivot_measures(df, *STAY_KEY).groupBy(*_SERIES_KEY, "value")
    return materialize(grouped.agg(F.count("*").alias("copies")))


def _clip_in_row(df: DataFrame) -> DataFrame:
    """Sigma-clip each series as an array, using a fold to tighten its bounds until convergence.

    Every iteration but the last removes a value, so the array length bounds the iteration count.
    """
    all_values = F.col("all_values")
    clipped = F.col("clipped")

    def filter_within_bounds(state: Column) -> Column:
        return F.filter(
            all_values, lambda value: value.between(state["low"], state["high"])
        )

    def remove_outliers(values: Column, mean: Column) -> Column:
        stddev = F.sqrt(
            _array_mean(values, lambda value: (value - mean) * (value - mean))
        )
        return let(
            _CLIP_STDDEVS * stddev + _CLIP_TOLERANCE,
            lambda threshold: F.filter(
                values, lambda value: F.abs(value - mean) <= threshold
            ),
        )

    def update_bounds(values: Column) -> Column:
        return let(
            let(_array_mean(values), lambda mean: remove_outliers(values, mean)),
            lambda inliers: F.struct(
                F.array_min(inliers).alias("low"),
                F.array_max(inliers).alias("high"),
                (F.size(inliers) == F.size(values)).alias("done"),
            ),
        )

    def clip_once(state: Column, _: Column) -> Column:
        return F.when(state["done"], state).otherwise(
            let(filter_within_bounds(state), update_bounds)
        )

    initial_state = F.struct(
        F.lit(-math.inf).alias("low"),
        F.lit(math.inf).alias("high"),
        F.lit(False).alias("done"),
    )
    return (
        df.groupBy(*STAY_KEY)
        .agg(F.collect_list("HR").alias("HR"), F.collect_list("RR").alias("RR"))
        .unpivot(list(STAY_KEY), ["HR", "RR"], "measure", "all_values")
        .filter(F.size(all_values) > 0)
        .withColumn(
            "clipped",
            F.aggregate(all_values, initial_state, clip_once, filter_within_bounds),
        )
        .select(
            *_SERIES_KEY,
            F.size(clipped).cast("long").alias("kept"),
            (F.size(all_values) - F.size(clipped)).cast("long").alias("discarded"),
            _array_mean(clipped).alias("baseline"),
            F.array_min(clipped).alias("low"),
            F.array_max(clipped).alias("high"),
        )
    )


def _array_mean(
    values: Column, term: Callable[[Column], Column] = lambda value: value
) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + term(value))
    return total / F.size(values)


def hourly_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's rates resampled hourly and forward-filled for up to six hours."""
    history = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    return resample_rates_hourly(history)


def resample_rates_hourly(history: DataFrame, max_fill_hours: int = 6) -> DataFrame:
    """Resample each stay to hourly mean rates, forward-filling each for up to ``max_fill_hours``.

    The window processes one row per stay and hour, regardless of the number of readings.
    """
    hourly_means = (
        dated(history)
        .groupBy(*STAY_KEY, period_number(TIME_COLUMN, HOUR).alias("hour"))
        .agg(
            F.count("*").alias("readings"),
            F.avg("HR").alias("HR"),
            F.avg("RR").alias("RR"),
        )
    )
    hour, slot = F.col("hour"), F.col("slot")
    window = Window.partitionBy(*STAY_KEY).orderBy(hour)

    def get_last_observation(rate_col: str) -> Column:
        observation = F.when(
            F.col(rate_col).isNotNull(), F.struct(hour, F.col(rate_col).alias("mean"))
        )
        return F.last(observation, ignorenulls=True).over(window).alias(rate_col)

    def forward_fill(rate_col: str) -> Column:
        return F.when(
            slot - F.col(rate_col)["hour"] <= max_fill_hours, F.col(rate_col)["mean"]
        ).alias(rate_col)

    fill_end = F.least(hour + max_fill_hours, F.lead(hour).over(window) - 1)
    fill_ranges = hourly_means.select(
        *STAY_KEY,
        hour,
        "readings",
        fill_end.alias("until"),
        get_last_observation("HR"),
        get_last_observation("RR"),
    )
    return fill_ranges.withColumn("slot", F.explode(F.sequence(hour, "until"))).select(
        *STAY_KEY,
        period_start(slot, HOUR).alias("hour_start"),
        F.when(slot == hour, F.col("readings")).otherwise(0).alias("readings"),
        forward_fill("HR"),
        forward_fill("RR"),
    )


def rolling_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current, previous and 24-hour rolling mean rates at each reading timestamp."""
    history = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    return rolling_rates(history)


def rolling_rates(history: DataFrame) -> DataFrame:
    """Compute the current, previous and 24-hour rolling mean rates per stay and timestamp."""

    def compute(df: DataFrame, windows: KeyWindows) -> DataFrame:
        totals = df.groupBy(*STAY_KEY, TIME_COLUMN).agg(
            F.count("*").alias("readings"), *rate_sums()
        )
        rates = with_trailing_rates(totals, windows, DAY).withColumns(
            {
                "HR": F.try_divide("hr_sum", "hr_count"),
                "RR": F.try_divide("rr_sum", "rr_count"),
            }
        )
        return windows.with_lags(
            rates, TIME_COLUMN, F.struct("HR", "RR"), {"previous": 1}
        )

    return apply_with_skew_handling(dated(history), STAY_KEY, compute).select(
        *STAY_KEY,
        TIME_COLUMN,
        "HR",
        "RR",
        F.col("previous.HR").alias("previous_hr"),
        F.col("previous.RR").alias("previous_rr"),
        F.col("trailing_readings").alias("readings_24h"),
        F.col("trailing_hr").alias("mean_hr_24h"),
        F.col("trailing_rr").alias("mean_rr_24h"),
    )


def fast_breathing_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episodes in which a stay's respiratory rate remained above 24."""
    history = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    return find_episodes(history)


def find_episodes(
    history: DataFrame, above: float = HIGH_RR_THRESHOLD, max_gap: timedelta = 8 * HOUR
) -> DataFrame:
    """Find episodes of two or more consecutive timestamps where a stay's max RR exceeds ``above``.

    An episode ends at a value at or below the threshold, or at a gap longer than ``max_gap``.
    Skewed stays are sessionized per slice, and only boundary intervals are merged across slices.
    """
    output_cols = (*STAY_KEY, "start_time", "end_time", "points", "peak_rr", "fast")

    def compute(df: DataFrame, windows: KeyWindows) -> DataFrame:
        peaks = df.groupBy(*STAY_KEY, TIME_COLUMN).agg(F.max("RR").alias("peak_rr"))
        point_intervals = peaks.select(
            "*",
            (F.col("peak_rr") > above).alias("fast"),
            F.col(TIME_COLUMN).alias("start_time"),
            F.col(TIME_COLUMN).alias("end_time"),
            F.lit(1).alias("points"),
        )
        if not windows.sliced:
            return _merge_series(point_intervals, STAY_KEY, max_gap).select(
                *output_cols
            )
        slice_intervals = _merge_series(
            windows.cut(point_intervals, [TIME_COLUMN]), [*STAY_KEY, "_slice"], max_gap
        )
        is_boundary = F.col("opens") | F.col("closes")
        merged = _merge_series(
            slice_intervals.filter(is_boundary), STAY_KEY, max_gap, across_slices=True
        )
        return (
            slice_intervals.filter(~is_boundary)
            .select(*output_cols)
            .union(merged.select(*output_cols))
        )

    intervals = apply_with_skew_handling(
        dated(history).filter(F.col("RR").isNotNull()), STAY_KEY, compute
    )
    return intervals.filter(F.col("fast") & (F.col("points") >= 2)).drop("fast")


def _merge_series(
    intervals: DataFrame,
    partition_cols: Sequence[str],
    max_gap: timedelta,
    across_slices: bool = False,
) -> DataFrame:
    """Merge adjacent intervals that have the same ``fast`` flag and are within ``max_gap``.

    ``opens`` and ``closes`` flag the first and last merged interval in each partition.
    """
    window = Window.partitionBy(*partition_cols).orderBy("start_time")
    gap = F.unix_micros("start_time") - F.unix_micros(F.lag("end_time").over(window))
    is_continuation = (F.col("fast") == F.lag("fast").over(window)) & (
        gap <= to_microseconds(max_gap)
    )
    if across_slices:
        is_continuation &= F.col("opens")
    flagged = intervals.select(
        "*",
        F.when(is_continuation, 0).otherwise(1).alias("begins"),
        F.lead("fast").over(window).isNull().alias("is_last"),
    )
    with_series_id = flagged.withColumn("series", F.sum("begins").over(window))
    merged = with_series_id.groupBy(*partition_cols, "series", "fast").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("points").alias("points"),
        F.max("peak_rr").alias("peak_rr"),
        (F.col("series") == 1).alias("opens"),
        F.bool_or("is_last").alias("closes"),
    )
    return merged.drop("series")


def charting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than twelve hours between a stay's readings."""
    history = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    return find_charting_gaps(history)


def find_charting_gaps(
    history: DataFrame, gap_threshold: timedelta = 12 * HOUR
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between a stay's consecutive timestamps.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last
    timestamps of each bucket are kept.
    """
    buckets = (
        dated(history)
        .groupBy(*STAY_KEY, period_number(TIME_COLUMN, gap_threshold).alias("period"))
        .agg(F.min(TIME_COLUMN).alias("gap_end"), F.max(TIME_COLUMN).alias("last_time"))
    )
    gap_start = F.lag("last_time").over(Window.partitionBy(*STAY_KEY).orderBy("period"))
    return (
        buckets.select(*STAY_KEY, gap_start.alias("gap_start"), "gap_end")
        .filter(
            F.unix_micros("gap_end") - F.unix_micros("gap_start")
            > to_microseconds(gap_threshold)
        )
        .withColumn("gap_hours", hours_between("gap_start", "gap_end"))
    )


def bed_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bed transfers for each stay."""
    history = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    return find_bed_moves(history)


def find_bed_moves(history: DataFrame) -> DataFrame:
    """Find bed changes between a stay's consecutive timestamps, breaking ties by lowest bed key."""

    def compute(df: DataFrame, windows: KeyWindows) -> DataFrame:
        beds = df.groupBy(*STAY_KEY, TIME_COLUMN).agg(
            F.min(F.struct(*BED_KEY)).alias("bed")
        )
        return windows.with_lags(beds, TIME_COLUMN, "bed", {"earlier": 1})

    with_bed_key = dated(history).dropna(subset=list(BED_KEY))
    moves = apply_with_skew_handling(with_bed_key, STAY_KEY, compute).filter(
        F.col("bed") != F.col("earlier")
    )
    bed_fields = dict(zip(("hospital", "unit", "bed"), BED_KEY))
    return moves.select(
        *STAY_KEY,
        F.col(TIME_COLUMN).alias("moved_at"),
        *(
            F.col("earlier")[field].alias(f"from_{suffix}")
            for suffix, field in bed_fields.items()
        ),
        *(
            F.col("bed")[field].alias(f"to_{suffix}")
            for suffix, field in bed_fields.items()
        ),
    )


def compute_rate_profiles(history: DataFrame) -> DataFrame:
    """Compute ``median_hr``, ``median_rr`` and ``fast_share`` for each stay with both HR and RR."""

    def compute(df: DataFrame, windows: KeyWindows) -> DataFrame:
        return (
            _profile_from_counts(_value_counts(df))
            if windows.sliced
            else _profile_from_rows(df)
        )

    profiles = apply_with_skew_handling(
        filter_with_stay_key(history), STAY_KEY, compute
    )
    return profiles.filter(
        F.col("median_hr").isNotNull() & F.col("median_rr").isNotNull()
    )


def _profile_from_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*STAY_KEY).agg(
        F.median("HR").alias("median_hr"),
        F.median("RR").alias("median_rr"),
        F.avg((F.col("RR") > HIGH_RR_THRESHOLD).cast("int")).alias("fast_share"),
    )


def _profile_from_counts(counts: DataFrame) -> DataFrame:
    value = F.col("value")
    twice_running_count = 2 * F.col("running")
    total = F.col("total")

    def compute_median(measure: str) -> Column:
        is_measure = F.col("measure") == measure
        lower = F.min(F.when(is_measure & (twice_running_count >= total), value))
        upper = F.min(F.when(is_measure & (twice_running_count > total), value))
        return (lower + upper) / 2

    rr_count = F.when(F.col("measure") == "RR", F.col("copies"))
    running_counts = SlicedWindows(_SERIES_KEY).with_running_total(
        counts, ["value"], weight="copies"
    )
    return running_counts.groupBy(*STAY_KEY).agg(
        compute_median("HR").alias("median_hr"),
        compute_median("RR").alias("median_rr"),
        (
            F.sum(rr_count * (value > HIGH_RR_THRESHOLD).cast("int")) / F.sum(rr_count)
        ).alias("fast_share"),
    )
