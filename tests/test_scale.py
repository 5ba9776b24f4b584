"""Test the query plans and fallbacks that let jobs run on large and skewed tables."""

from __future__ import annotations

import random
import re
from itertools import pairwise
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests import plain, tables
from tests.comparing import assert_rows, settings
from tests.rows import at, make_history_df, patient, make_patients_df, reading
from wardflow import distress_features, session
from wardflow.catalog import named_queries
from wardflow.jobs.patients import link_records
from wardflow.jobs.trends import (
    compute_clipped_baselines,
    find_episodes,
    compute_rate_profiles,
    rolling_rates,
)
from wardflow.operators import history, joins
from wardflow.operators.documents import get_current_documents
from wardflow.operators.history import dated
from wardflow.operators.sequences import (
    MAX_ROWS_SETTING,
    SlicedWindows,
    KeyWindows,
    apply_with_skew_handling,
)
from wardflow.schemas import STAY_KEY
from wardflow.sources import csv_files

QUERIES = named_queries()

# Cluster size thresholds, scaled down for test data.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}
SLICING_MODES = pytest.mark.parametrize(
    "max_rows", [2, 10_000], ids=["sliced", "whole"]
)


def override_skew_threshold(spark, max_rows: int):
    """Override the skew threshold and disable coalescing to exercise slice boundaries."""
    slicing_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return settings(spark, {MAX_ROWS_SETTING: str(max_rows), **slicing_conf})


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "admitted_distress_flags",
        "admitted_base_table",
        "extract_vitals",
        "keyword_evidence",
        "keyword_rule_flags",
        "lab_flags_at_reading",
        "lab_rule_flags",
        "latest_lab_reports",
    ],
)
def test_per_document_queries_avoid_shuffles_and_python_udfs(spark, data_dir, name):
    assert not re.search(
        "Exchange|Python|Join", get_executed_plan(QUERIES[name](spark, data_dir))
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        vitals_plan = get_executed_plan(QUERIES["extract_vitals"](spark, data_dir))
        features_df = distress_features(tables.patients(spark, data_dir))
        orders_plan = get_executed_plan(features_df.select("isRelevantOrder"))
    assert (
        "EqualTo(isCurrentlyAdmitted,true)" in vitals_plan
        and "notes" not in vitals_plan
    )
    assert "medications" in orders_plan and not re.search(
        "communications|vitals|documents", orders_plan
    )


@pytest.mark.parametrize(
    "name", ["rejected_documents", "note_values", "flatten_documents"]
)
def test_each_json_line_is_parsed_once(spark, data_dir, name):
    assert get_executed_plan(QUERIES[name](spark, data_dir)).count("parseJson") == 1


def test_window_group_limit_is_applied_before_shuffle(spark, data_dir):
    latest_df = get_current_documents(tables.export(spark, data_dir)).select(
        "_id", "line_id"
    )
    for df in (latest_df, QUERIES["distress_watchlist"](spark, data_dir)):
        assert re.search(r"WindowGroupLimit .*Partial", get_executed_plan(df))


@pytest.mark.parametrize(
    "name", ["rolling_vitals", "bed_moves", "fast_breathing_episodes"]
)
def test_unskewed_stays_require_one_shuffle(spark, data_dir, name):
    assert get_executed_plan(QUERIES[name](spark, data_dir)).count("Exchange") == 1


@pytest.mark.parametrize(
    "join", [history.mark_discharged, history.carry_flag, history.unseen_readings]
)
def test_hot_stay_key_triggers_skew_join(spark, join):
    history_df = history.conform_to_history(
        spark.range(0, 60_000, numPartitions=8).selectExpr(
            "IF(id % 3 = 0, 'hot', string(id)) AS cpmrn",
            "'1' AS encounter",
            "sha2(string(id), 256) AS bedNo",
            "true AS isChosenForExperiment",
        )
    )
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = join(history_df, history_df.filter("cpmrn LIKE '%7'"))
        joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


def test_bloom_filter_has_no_false_negatives_when_undersized(spark, monkeypatch):
    df = spark.range(20_000).selectExpr("nullif(string(id), '0') AS key")
    keys_df = df.filter("key IS NULL OR key LIKE '%7'")
    assert (
        joins.bloom_filter_by_keys(df, keys_df, ["key"]).count()
        < 1.01 * keys_df.count()
    )
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", 64)
    assert keys_df.subtract(joins.bloom_filter_by_keys(df, keys_df, ["key"])).isEmpty()


@pytest.mark.parametrize(
    "name, column",
    [("cohort_lookup", "name"), ("new_readings", "HR"), ("stale_readings", "HR")],
)
def test_large_tables_are_filtered_before_any_shuffle(spark, data_dir, name, column):
    with settings(spark, LARGE_SCALE_CONF):
        nodes = get_executed_plan(QUERIES[name](spark, data_dir)).splitlines()
    nodes = [node for node in nodes if re.search("Exchange|Join|FileScan", node)]
    is_large_scan = re.compile(rf"FileScan parquet \[[^\]]*\b{column}#").search
    consumers = [consumer for consumer, node in pairwise(nodes) if is_large_scan(node)]
    assert consumers and all("BroadcastHashJoin" in consumer for consumer in consumers)


def test_new_readings_scans_history_once(spark, data_dir):
    with settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.maxMetadataStringLength": "2000"}
    ):
        new_readings_df = QUERIES["new_readings"](spark, data_dir)
        new_readings_df.collect()
        final_plan = get_executed_plan(new_readings_df).partition("== Initial Plan ==")[
            0
        ]
    assert final_plan.count("vitals_history.parquet") == 1


def test_large_csv_files_preserve_record_numbers(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 5000)
    assert_rows(
        QUERIES["read_history_files"](spark, odd_dir), plain.read_history_files(odd_dir)
    )


def test_only_skewed_keys_are_sliced(spark):
    df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    with override_skew_threshold(spark, 100):
        sliced_df = apply_with_skew_handling(
            df,
            ["key"],
            lambda subset_df, windows: subset_df.filter(str(windows.sliced)),
        )
    assert_rows(sliced_df.groupBy("key").count(), [(-1, 300), (None, 300)])


@pytest.mark.parametrize(
    "name",
    [
        "bed_moves",
        "clipped_vitals_baseline",
        "fast_breathing_episodes",
        "link_patient_records",
        "next_rr_forecast",
        "rolling_vitals",
        "stream_flag_versions",
        "vitals_before_abg",
    ],
)
def test_skew_handling_does_not_change_results(spark, odd_dir, name):
    with override_skew_threshold(spark, 8):
        sliced_df = QUERIES[name](spark, odd_dir)
    assert_rows(sliced_df, QUERIES[name](spark, odd_dir))


def test_sliced_windows_support_lag_and_lead(spark, data_dir):
    readings_df = dated(tables.history(spark, data_dir))
    series_df = readings_df.groupBy(*STAY_KEY, "vitalTimestamp").agg(
        F.max("RR").alias("rr")
    )
    args = series_df, "vitalTimestamp", "rr", {"a": 3, "b": 1, "c": -2}
    with override_skew_threshold(spark, 0):
        sliced_df = SlicedWindows(STAY_KEY).with_lags(*args)
    assert_rows(sliced_df, KeyWindows(STAY_KEY).with_lags(*args))


@pytest.mark.parametrize("operator", [rolling_rates, find_episodes])
def test_dense_two_day_stay_is_split_into_intraday_slices(spark, operator):
    readings_df = spark.range(3000).selectExpr(
        "'hot' AS cpmrn",
        "'1' AS encounter",
        "timestamp_seconds(120 * pmod(hash(id), 1440)) AS vitalTimestamp",
        "double(nullif(id % 90, 0)) AS HR",
        "double(20 + pmod(hash(id, 1), 12)) AS RR",
    )
    with override_skew_threshold(spark, 100):
        slice_counts_df = (
            SlicedWindows(STAY_KEY)
            .cut(readings_df, ["vitalTimestamp"])
            .groupBy("_slice")
            .count()
        )
        sliced_df = operator(readings_df)
    assert slice_counts_df.selectExpr("max(count)").first()[0] < 400
    assert_rows(sliced_df, operator(readings_df))


def test_running_totals_continue_across_range_slices(spark):
    df = spark.range(3000).selectExpr(
        "nullif(id % 5 div 3, 1) AS key", "hash(id) AS place", "id"
    )
    with settings(spark, LARGE_SCALE_CONF):
        sliced_df = SlicedWindows(["key"]).with_running_total(df, ["place", "id"], "id")
    assert_rows(
        sliced_df, KeyWindows(["key"]).with_running_total(df, ["place", "id"], "id")
    )


@SLICING_MODES
def test_extreme_outlier_does_not_affect_later_windows(spark, max_rows):
    history_df = make_history_df(
        spark, reading("A", 1, 1e300), reading("A", 24, 70.0), reading("A", 25, 80.0)
    )
    with override_skew_threshold(spark, max_rows):
        assert (
            rolling_rates(history_df).sort("vitalTimestamp").tail(1)[0].mean_hr_24h
            == 75.0
        )


@SLICING_MODES
def test_medians_are_exact(spark, odd_dir, max_rows):
    series = plain.rates_by_stay(odd_dir)
    expected_profiles = [
        (
            *stay,
            median(series[*stay, "HR"]),
            median(rr),
            sum(rate > 24 for rate in rr) / len(rr),
        )
        for (*stay, measure), rr in list(series.items())
        if measure == "RR" and series[*stay, "HR"]
    ]
    with override_skew_threshold(spark, max_rows):
        assert_rows(
            compute_rate_profiles(tables.history(spark, odd_dir)), expected_profiles
        )


@SLICING_MODES
def test_clipping_iterates_until_convergence(spark, max_rows):
    values = [80.0] * 30 + [10.0**power for power in range(3, 9)]
    history_df = make_history_df(
        spark, *(reading("A", 1, value, None) for value in values)
    )
    with override_skew_threshold(spark, max_rows):
        baselines_df = compute_clipped_baselines(history_df)
    assert_rows(baselines_df, [("A", "1", "HR", 30, 6, 80.0, 80.0, 80.0)])


@pytest.mark.parametrize("max_rows", [20_000, 20_001], ids=["sliced", "whole"])
def test_baseline_is_robust_to_single_extreme_outlier(spark, max_rows):
    df = spark.range(20_001).selectExpr("id", "explode(sequence(13, 18)) AS power")
    history_df = df.selectExpr(
        "string(power) AS cpmrn",
        "'1' AS encounter",
        "CASE id WHEN 0 THEN pow(10, power) WHEN 1 THEN 835 WHEN 2 THEN 80 ELSE 79 + id % 3 END HR",
        "double(NULL) AS RR",
    )
    with override_skew_threshold(spark, max_rows):
        baselines_df = compute_clipped_baselines(history_df)
    expected_baseline = ("1", "HR", 19_999, 2, 80.0, 79.0, 81.0)
    assert_rows(
        baselines_df, [(str(power), *expected_baseline) for power in range(13, 19)]
    )


@pytest.mark.parametrize("name", ["rolling_vitals", "vitals_before_abg"])
def test_range_frames_avoid_per_row_reaggregation(spark, data_dir, name):
    lower_bounds = re.findall(
        r"\(RangeFrame, ([^,]+)", get_executed_plan(QUERIES[name](spark, data_dir))
    )
    assert set(lower_bounds) == {"unboundedpreceding$()"}


def test_record_linkage_resolves_long_chain_and_large_group_to_one_person_each(spark):
    ids = [f"c{i:03d}" for i in random.Random(5).sample(range(120), 120)]
    chain = [
        patient(_id, CPMRN=f"C{i // 2}", MRN=f"M{(i + 1) // 2}", ICUAdmitDate=at(i))
        for i, _id in enumerate(ids)
    ]
    group = [patient(f"g{i:04d}", MRN="unknown") for i in range(2000)]
    assert_rows(
        link_records(make_patients_df(spark, *chain, *group)),
        [
            (row["_id"], person_id, len(rows), visit_number)
            for person_id, rows in (("c000", chain), ("g0000", group))
            for visit_number, row in enumerate(rows, 1)
        ],
    )


def test_materialize_writes_to_shared_folder(spark):
    files = session.materialize(spark.range(3)).inputFiles()
    shared_folder = session.get_shared_folder(spark).removeprefix("file:")
    assert files and all(shared_folder in file for file in files)


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "spark.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        session.get_shared_folder(spark)
