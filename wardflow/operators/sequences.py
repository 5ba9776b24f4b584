"""Per-key window computations that avoid sending all rows of a skewed key to one task.

A placeholder stay can account for a third of a table, so a plain window over the key would not
finish. :func:`apply_with_skew_handling` uses plain windows (one shuffle) for regular keys, and
computes the same results for skewed keys from slices that are processed in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wardflow.functions.values import identifier, period_number, period_offset
from wardflow.operators.history import TIME_COLUMN
from wardflow.operators.joins import join_lookup
from wardflow.session import materialize

MAX_ROWS_SETTING = "spark.wardflow.maxRowsPerKey"
DEFAULT_MAX_ROWS = 20_000

# A task buffers its rows once per sort and aggregate, at many times their shuffle size. Tasks are
# therefore sized by row count rather than by the session's partition count or compressed bytes.
ROWS_PER_TASK = 200_000

_SLICES_PER_TASK = 4
_KEY_BUCKETS = 2**16
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def apply_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, KeyWindows], DataFrame],
) -> DataFrame:
    """Apply ``transform`` separately to regular and skewed keys, and union the results.

    A key is skewed if its row count exceeds ``spark.wardflow.maxRowsPerKey``. Skewed keys are
    tracked by hash bucket to keep the collected list bounded; a regular key in the same bucket
    simply takes the slower path too. ``rows`` is read up to three times, so it should be a scan or
    a materialized table. Both paths limit a task to about ``ROWS_PER_TASK`` rows, so larger inputs
    need more tasks rather than more memory.
    """
    max_rows = int(rows.sparkSession.conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS)))
    key_hash = F.xxhash64(*keys)
    key_counts = rows.groupBy(key_hash.alias("key_hash")).count()
    exceeds_limit = F.col("count") > max_rows
    skewed_buckets, regular_row_count, skewed_row_count = key_counts.select(
        F.collect_set(F.when(exceeds_limit, F.pmod("key_hash", F.lit(_KEY_BUCKETS)))),
        F.sum(F.when(~exceeds_limit, F.col("count"))),
        F.sum(F.when(exceeds_limit, F.col("count"))),
    ).first()
    num_partitions = _estimate_num_partitions(rows.sparkSession, regular_row_count or 0)
    if not skewed_buckets:
        return transform(
            _repartition_by_keys(rows, keys, num_partitions), KeyWindows(keys)
        )
    is_skewed = F.pmod(key_hash, F.lit(_KEY_BUCKETS)).isin(skewed_buckets)
    regular_df = transform(
        _repartition_by_keys(rows.filter(~is_skewed), keys, num_partitions),
        KeyWindows(keys),
    )
    sliced_windows = SlicedWindows(
        keys, _estimate_num_partitions(rows.sparkSession, skewed_row_count)
    )
    return regular_df.unionByName(transform(rows.filter(is_skewed), sliced_windows))


def _estimate_num_partitions(spark: SparkSession, rows: int) -> int | None:
    """Return the partition count for ``rows`` rows, or None to let Spark choose if one suffices."""
    if rows <= ROWS_PER_TASK:
        return None
    return max(math.ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def _repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def _replicate_to_next_period(
    rows: DataFrame, time_col: str, duration: timedelta
) -> DataFrame:
    return rows.withColumn("_carried", F.explode(F.lit([0, 1]))).select(
        "*",
        (period_number(time_col, duration) + F.col("_carried")).alias("_period"),
        period_offset(time_col, duration).alias("_offset"),
    )


def _combine_period_sums(earlier: WindowSpec, later: WindowSpec, column: str) -> Column:
    value = F.col(column)
    is_replica = F.col("_carried") == 1
    current_period_sum = F.sum(F.when(~is_replica, value)).over(earlier)
    previous_period_sum = F.sum(F.when(is_replica, value)).over(later)
    return F.coalesce(current_period_sum, F.lit(0)) + F.coalesce(
        previous_period_sum, F.lit(0)
    )


def _compute_trailing_sums(
    replicated_df: DataFrame, partition_cols: Sequence[str], sum_cols: Mapping[str, str]
) -> DataFrame:
    earlier = Window.partitionBy(*partition_cols).orderBy("_offset")
    later = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.desc("_offset"))
        .rangeBetween(*_PRECEDING_ROWS_FRAME)
    )
    totals = {
        name: _combine_period_sums(earlier, later, column)
        for name, column in sum_cols.items()
    }
    return replicated_df.withColumns(totals).filter(F.col("_carried") == 0)


@dataclass(frozen=True)
class KeyWindows:
    """Window operations partitioned by keys known not to be skewed. Null keys form a group."""

    keys: Sequence[str]
    sliced = False

    def with_lags(
        self,
        rows: DataFrame,
        time_col: str,
        value: Column | str,
        lags: Mapping[str, int],
    ) -> DataFrame:
        """Add lagged copies of ``value``. ``lags`` maps each output column name to a row offset.

        A negative lag is a lead. ``rows`` must have one row per key and non-null ``time_col``.
        """
        window = Window.partitionBy(*self.keys).orderBy(time_col)
        lag_cols = {
            name: F.lag(value, offset).over(window) for name, offset in lags.items()
        }
        return rows.withColumns(lag_cols)

    def with_trailing_sums(
        self,
        rows: DataFrame,
        time_col: str,
        duration: timedelta,
        sum_cols: Mapping[str, str],
    ) -> DataFrame:
        """Add per-key sums over (t - duration, t]. ``sum_cols`` maps output to input column names.

        With time bucketed into periods of ``duration``, a window covers the end of one period and
        the start of the next. Each row is replicated into the next period, so a row's window is
        its period's original rows up to its offset plus the replicas after it. Both are running
        sums: the cost is linear, and nothing is subtracted, so an extreme outlier cannot corrupt
        later totals.
        """
        summed_df = _compute_trailing_sums(
            _replicate_to_next_period(rows, time_col, duration),
            [*self.keys, "_period"],
            sum_cols,
        )
        return summed_df.select(*rows.columns, *sum_cols)

    def with_running_total(
        self, rows: DataFrame, order: Sequence[Column | str], weight: str | None = None
    ) -> DataFrame:
        """Add ``total``, the per-key sum of ``weight``, and ``running``, its cumulative sum.

        Without a weight, these are the key's row count and the row number in ``order``.
        """
        ordered_window = Window.partitionBy(*self.keys).orderBy(*order)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        total = F.sum(weight or F.lit(1))
        return rows.withColumns(
            {"total": total.over(full_window), "running": total.over(running_window)}
        )


@dataclass(frozen=True)
class SlicedWindows(KeyWindows):
    """A skew-tolerant :class:`KeyWindows` that splits each key into ordered slices.

    Only a few rows per slice are exchanged across slice boundaries. Slices are distributed over
    ``tasks`` partitions, or over the session's partitions if it is not set.
    """

    tasks: int | None = None
    sliced = True

    def cut(self, rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
        """Add a ``_slice`` ID that splits the rows into evenly sized ranges by key and ``order``.

        Range partitioning balances the slices regardless of the data distribution. The result is
        materialized so that slice IDs are stable across task retries.
        """
        partition_args = [self.tasks * _SLICES_PER_TASK] if self.tasks else []
        partitioned_df = rows.repartitionByRange(*partition_args, *self.keys, *order)
        sliced_df = materialize(
            partitioned_df.withColumn("_slice", F.spark_partition_id())
        )
        return sliced_df.repartition(self.tasks, "_slice") if self.tasks else sliced_df

    def with_lags(
        self,
        rows: DataFrame,
        time_col: str,
        value: Column | str,
        lags: Mapping[str, int],
    ) -> DataFrame:
        """Compute lags within each slice for interior rows, and across slices for boundary rows."""
        max_lag = max(0, *lags.values())
        max_lead = -min(0, *lags.values())
        boundary_size = max_lag + max_lead
        slice_windows = KeyWindows([*self.keys, "_slice"])
        numbered_df = slice_windows.with_running_total(
            self.cut(rows, [time_col]), [time_col]
        )
        row_number = F.col("running")
        slice_size = F.col("total")
        is_interior = (row_number > max_lag) & (row_number <= slice_size - max_lead)
        interior_lags_df = slice_windows.with_lags(
            numbered_df, time_col, value, lags
        ).filter(is_interior)
        boundary_df = numbered_df.filter(
            (row_number <= boundary_size) | (row_number > slice_size - boundary_size)
        )
        boundary_lags_df = (
            super().with_lags(boundary_df, time_col, value, lags).filter(~is_interior)
        )
        return interior_lags_df.unionByName(boundary_lags_df).drop(
            "_slice", "running", "total"
        )

    def with_trailing_sums(
        self,
        rows: DataFrame,
        time_col: str,
        duration: timedelta,
        sum_cols: Mapping[str, str],
    ) -> DataFrame:
        """Compute trailing sums per slice, then add contributions from the period's other slices."""
        sliced_df = self.cut(
            _replicate_to_next_period(rows, time_col, duration), ["_period", "_offset"]
        )
        period_keys = [*self.keys, "_period"]
        slice_keys = [*self.keys, "_period", "_slice"]

        earlier = (
            Window.partitionBy(*period_keys)
            .orderBy("_slice")
            .rangeBetween(*_PRECEDING_ROWS_FRAME)
        )
        later = (
            Window.partitionBy(*period_keys)
            .orderBy(F.desc("_slice"))
            .rangeBetween(*_PRECEDING_ROWS_FRAME)
        )
        cross_slice_sums = (
            _combine_period_sums(earlier, later, sum_cols[name]).alias(name)
            for name in sum_cols
        )
        cross_slice_df = (
            sliced_df.groupBy(*slice_keys, "_carried")
            .agg(
                *(
                    F.sum(column).alias(column)
                    for column in dict.fromkeys(sum_cols.values())
                )
            )
            .select(
                *slice_keys, "_carried", F.struct(*cross_slice_sums).alias("_elsewhere")
            )
        )
        summed_df = _compute_trailing_sums(sliced_df, slice_keys, sum_cols)
        joined_df = join_lookup(
            summed_df,
            cross_slice_df,
            [*slice_keys, "_carried"],
            "inner",
            nulls_match=True,
        )
        totals = {name: F.col(name) + F.col("_elsewhere")[name] for name in sum_cols}
        return joined_df.withColumns(totals).select(*rows.columns, *sum_cols)

    def with_running_total(
        self,
        rows: DataFrame,
        order: Sequence[Column | str],
        weight: str | None = None,
        slice_by: Column | None = None,
    ) -> DataFrame:
        """Compute running totals per slice, then add the total weight of the preceding slices.

        If balanced slices are known in advance, pass ``slice_by`` to skip :meth:`cut`. It must
        have bounded cardinality and be non-decreasing in ``order``.
        """
        sliced_df = (
            self.cut(rows, order)
            if slice_by is None
            else rows.withColumn("_slice", slice_by)
        )
        slice_keys = [*self.keys, "_slice"]
        weights_df = sliced_df.groupBy(*slice_keys).agg(
            F.sum(weight or F.lit(1)).alias("_weight")
        )
        offsets_df = super().with_running_total(weights_df, ["_slice"], "_weight")
        preceding_weight = F.col("running") - F.col("_weight")
        offsets_df = offsets_df.select(
            *slice_keys, "total", preceding_weight.alias("_before")
        )
        local_totals_df = (
            KeyWindows(slice_keys)
            .with_running_total(sliced_df, order, weight)
            .drop("total")
        )
        joined_df = join_lookup(
            local_totals_df, offsets_df, slice_keys, "inner", nulls_match=True
        )
        running_total = F.col("_before") + F.col("running")
        return joined_df.select(
            *map(identifier, rows.columns), "total", running_total.alias("running")
        )


def rate_sums() -> list[Column]:
    """Return additive HR and RR aggregates (sums and counts) for means over any time range."""
    return [
        F.sum("HR").alias("hr_sum"),
        F.count("HR").alias("hr_count"),
        F.sum("RR").alias("rr_sum"),
        F.count("RR").alias("rr_count"),
    ]


def with_trailing_rates(
    rows: DataFrame, windows: KeyWindows, duration: timedelta
) -> DataFrame:
    """Add ``trailing_readings``, ``trailing_hr`` and ``trailing_rr`` over the last ``duration``.

    ``rows`` must have a ``readings`` count and the columns from :func:`rate_sums`.
    """
    input_cols = ("readings", "hr_sum", "hr_count", "rr_sum", "rr_count")
    summed_df = windows.with_trailing_sums(
        rows, TIME_COLUMN, duration, {f"_{name}": name for name in input_cols}
    )
    return summed_df.select(
        *rows.columns,
        F.col("_readings").alias("trailing_readings"),
        F.try_divide("_hr_sum", "_hr_count").alias("trailing_hr"),
        F.try_divide("_rr_sum", "_rr_count").alias("trailing_rr"),
    )
