"""Test that task count scales with rows, regardless of session partitions. All data is synthetic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import assert_rows, settings
from tests.rows import at, make_history_df, patient, make_patients_df, reading
from wardflow.jobs.labs import summarize_vitals_before_reports
from wardflow.jobs.trends import rolling_rates
from wardflow.operators import sequences


def max_partition_rows(df: DataFrame) -> int:
    partition_counts_df = (
        df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    return max(row_count for _, row_count in partition_counts_df.collect())


def test_vitals_before_reports_has_bounded_partition_size(spark, monkeypatch):
    stays = [f"S{i}" for i in range(200)]
    abg_report = {"label": "ABG", "reportedAt": at(6).isoformat()}
    patients_df = make_patients_df(
        spark, *(patient(stay, documents=[abg_report]) for stay in stays)
    )
    rows = [
        reading(stay, hours, hr=70.0 + hours)
        for stay in stays
        for hours in (0, 2, 6, 7)
    ]
    monkeypatch.setattr(sequences, "ROWS_PER_TASK", 50)
    result_df = summarize_vitals_before_reports(
        patients_df, make_history_df(spark, *rows)
    )
    assert max_partition_rows(result_df) <= 25
    assert_rows(result_df, [(stay, 1, at(6), False, 2, 74.0, 18.0) for stay in stays])


def test_rolling_rates_has_bounded_partition_size_for_short_and_long_stays(
    spark, monkeypatch
):
    short_stay_rows = [
        reading(f"S{n // 5}", 7 * n, hr=60.0 + n % 31) for n in range(1000)
    ]
    long_stay_rows = [reading("long", n // 2, hr=60.0 + n % 31) for n in range(600)]
    history_df = make_history_df(spark, *short_stay_rows, *long_stay_rows)
    expected_rows = rolling_rates(history_df).collect()
    monkeypatch.setattr(sequences, "ROWS_PER_TASK", 60)
    with settings(spark, {sequences.MAX_ROWS_SETTING: "20"}):
        result_df = rolling_rates(history_df)
    assert max_partition_rows(result_df) <= 180
    assert_rows(result_df, expected_rows)
