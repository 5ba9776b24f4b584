"""Tests for approximate aggregates, sampling and models against exact counts and holdout data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import tables
from tests.comparing import assert_rows, table_rows
from tests.rows import make_df, make_history_df, patient, make_patients_df, reading
from wardflow.jobs import models, patients, proposals, trends
from wardflow.jobs.patients import stratified_sample
from wardflow.schemas import CASE_REVIEW_SCHEMA


def test_approx_percentiles_have_rank_error_within_one_percent(spark, any_tables):
    groups = defaultdict(list)
    for row in table_rows(any_tables, "vitals_history"):
        for measure in ("HR", "RR"):
            if row[measure] is not None:
                groups[row["hospitalName"], measure].append(row[measure])
    for row in trends.approx_vitals_percentiles(spark, any_tables).collect():
        values = np.array(groups.pop(row[:2]))
        assert row.readings == len(values)
        for quantile, value in zip((0.05, 0.5, 0.95), row[3:]):
            assert value in values
            assert (
                (values < value).mean() - 0.01
                <= quantile
                <= (values <= value).mean() + 0.01
            )
    assert not groups


def test_approx_stay_counts_are_within_five_percent(spark, any_tables):
    stays_by_day = defaultdict(list)
    for row in table_rows(any_tables, "vitals_history"):
        if None not in (row["cpmrn"], row["encounter"], row["vitalTimestamp"]):
            stays_by_day[row["vitalTimestamp"].date()].append(
                (row["cpmrn"], row["encounter"])
            )
    rows = trends.approx_monitored_stays(spark, any_tables).collect()
    assert {row.day: row.readings for row in rows} == {
        day: len(stays_by_day[day]) for day in stays_by_day
    }
    for row in rows:
        for window_days, estimate in ((1, row.stays), (7, row.stays_7d)):
            stays = {
                stay
                for lag in range(window_days)
                for stay in stays_by_day[row.day - timedelta(lag)]
            }
            assert estimate == pytest.approx(len(stays), rel=0.05, abs=2)


def test_stratified_sample_fills_each_hospital_quota(spark, any_tables):
    patient_rows = table_rows(any_tables, "patients")
    sizes = Counter(
        row["hospitalName"] for row in patient_rows if row["isCurrentlyAdmitted"]
    )
    quotas = {hospital: math.ceil(size / 5) for hospital, size in sizes.items()}
    rows = patients.experiment_sample(spark, any_tables).collect()
    assert Counter(row.hospitalName for row in rows) == sizes
    assert Counter(row.hospitalName for row in rows if row.chosen) == quotas
    assert all(
        row[2:4] == (sizes[row.hospitalName], quotas[row.hospitalName]) for row in rows
    )


def test_stratified_sample_is_deterministic_per_seed_and_unbiased(spark):
    patients_df = make_patients_df(spark, *(patient(f"{i:04d}") for i in range(1000)))

    def sample_ids(df, seed):
        sample_df = stratified_sample(df, seed=seed).filter("chosen")
        return {int(row._id) for row in sample_df.collect()}

    first_ids = sample_ids(patients_df, 1)
    second_ids = sample_ids(patients_df, 2)
    assert sample_ids(patients_df.repartition(7), 1) == first_ids
    assert 20 < len(first_ids & second_ids) < 60
    assert all(
        20 < count < 60 for count in Counter(i // 200 for i in first_ids).values()
    )


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_risk_model_beats_baselines_on_holdout(spark, test_data, scale):
    data_dir = str(test_data / scale)
    labeled = [
        row
        for row in table_rows(data_dir, "case_reviews")
        if row["distress"] is not None
    ]
    scored = {
        row._id: row for row in models.distress_risk_model(spark, data_dir).collect()
    }
    cases = [
        (*scored[row["_id"]][1:], row["distress"])
        for row in labeled
        if row["_id"] in scored
    ]
    flag_count, predicted, labels = map(np.array, zip(*cases))
    base_rate = np.mean([row["distress"] for row in labeled if not row["holdout"]])
    assert area_under_roc(predicted, labels) > area_under_roc(flag_count, labels)
    assert np.mean((predicted - labels) ** 2) < np.mean((base_rate - labels) ** 2)


def test_risk_model_ignores_holdout_labels_and_row_order(spark, odd_dir):
    patients_df = tables.patients(spark, odd_dir)
    reviews_df = tables.read(spark, odd_dir, "case_reviews")
    flipped_df = reviews_df.withColumn("distress", F.expr("distress != holdout"))
    expected_df = models.score_holdout_cases(patients_df, reviews_df)
    assert_rows(
        models.score_holdout_cases(patients_df.repartition(5), flipped_df), expected_df
    )


def test_risk_defaults_to_one_half_without_training_data(spark):
    reviews_df = make_df(
        spark, CASE_REVIEW_SCHEMA, [{"_id": "a", "distress": True, "holdout": True}]
    )
    assert_rows(
        models.score_holdout_cases(make_patients_df(spark, patient("a")), reviews_df),
        [("a", 0, 0.5)],
    )


@pytest.mark.parametrize("scale, most", [("sf0.01", 1.0), ("sf0.1", 0.97)])
def test_forecast_beats_naive_baseline(spark, test_data, scale, most):
    forecast_df = models.next_rr_forecast(spark, str(test_data / scale))
    mae_exprs = (
        f"avg(abs({column} - actual_rr))" for column in ("predicted_rr", "previous_rr")
    )
    model_mae, naive_mae = forecast_df.selectExpr(*mae_exprs).first()
    assert model_mae <= most * naive_mae


def test_forecast_has_no_target_leakage(spark, odd_dir):
    history_df = tables.history(spark, odd_dir)
    forecast_df = models.forecast_last_points(history_df)
    series = defaultdict(lambda: defaultdict(list))
    for row in table_rows(odd_dir, "vitals_history"):
        if None not in (
            row["cpmrn"],
            row["encounter"],
            row["vitalTimestamp"],
            row["RR"],
        ):
            series[row["cpmrn"], row["encounter"]][row["vitalTimestamp"]].append(
                row["RR"]
            )
    expected = [
        (*stay, times[-1], fmean(rates[times[-1]]), fmean(rates[times[-2]]))
        for stay, rates in series.items()
        if len(times := sorted(rates)) >= 4
    ]
    assert_rows(forecast_df.drop("predicted_rr"), expected)
    last_ts_expr = (
        "max(IF(RR IS NULL, NULL, vitalTimestamp)) OVER (PARTITION BY cpmrn, encounter)"
    )
    perturbed_df = history_df.withColumn(
        "RR", F.expr(f"IF(vitalTimestamp = {last_ts_expr}, RR + 50, RR)")
    )
    assert_rows(
        models.forecast_last_points(perturbed_df).drop("actual_rr"),
        forecast_df.drop("actual_rr"),
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_phenotype_clusters_are_compact_and_deterministic(spark, test_data, scale):
    phenotypes_df = models.vitals_phenotypes(spark, str(test_data / scale))
    rows = phenotypes_df.collect()
    features = np.array([row[2:5] for row in rows])
    labels = np.array([row.phenotype for row in rows])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2
    repartitioned_df = tables.history(spark, str(test_data / scale)).repartition(5)
    assert_rows(models.cluster_phenotypes(repartitioned_df), phenotypes_df)


def test_identical_stays_share_a_phenotype(spark):
    phenotypes_df = models.cluster_phenotypes(
        make_history_df(spark, reading("A", 1), reading("B", 1))
    )
    assert_rows(phenotypes_df.select("phenotype"), [(0,), (0,)])


def test_suggests_predictive_phrase_but_not_one_cooccurring_with_existing_keyword(
    spark,
):
    # Synthetic complaints and labels: "blue lips" indicates distress unless it is negated.
    complaints = [
        "Blue lips, cough",
        "cough, no blue lips",
        "cough",
        "chest pain with grunting",
    ]
    patient_rows = [
        patient(str(i), chiefComplaint=complaints[i % 4]) for i in range(120)
    ]
    reviews = [
        {"_id": str(i), "distress": i % 4 in (0, 3), "holdout": i % 3 == 0}
        for i in range(120)
    ]
    input_dfs = make_patients_df(spark, *patient_rows), make_df(
        spark, CASE_REVIEW_SCHEMA, reviews
    )
    columns = ("flag", "rank", "phrase", "cases", "holdout_distress_share")
    assert_rows(
        models.suggest_keywords(*input_dfs).select(*columns),
        [("symptoms", 1, "blue lips", 20, 1.0)],
    )


def test_suggested_phrases_generalize_to_holdout(spark, test_data):
    suggestions_df = models.chart_keyword_suggestions(spark, str(test_data / "sf0.1"))
    top_suggestions = suggestions_df.filter("rank <= 3").collect()
    assert (
        np.mean(
            [row.holdout_distress_share - row.base_share for row in top_suggestions]
        )
        > 0.1
    )


@pytest.mark.parametrize(
    "query",
    [
        models.distress_risk_model,
        models.chart_keyword_suggestions,
        proposals.keyword_suggestions,
        models.next_rr_forecast,
        models.vitals_phenotypes,
    ],
)
def test_models_accept_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
