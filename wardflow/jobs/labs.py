"""Jobs on the lab reports nested in patient documents: flags, long tables and as-of lookups."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.labs import (
    LabRule,
    ReportRule,
    parse_analyte_value,
    latest_index,
    report_times,
)
from wardflow.functions.values import HOUR, any_of, decimal_number, iso_time, let
from wardflow.operators import rules
from wardflow.operators.distress import (
    ABG,
    FLAGS,
    KETONE_RULE,
    RBS,
    with_distress_flags,
)
from wardflow.operators.history import TIME_COLUMN, dated
from wardflow.operators.sequences import (
    KeyWindows,
    apply_with_skew_handling,
    rate_sums,
    with_trailing_rates,
)
from wardflow.operators.vitals import stay_key_columns, is_reading
from wardflow.schemas import (
    HISTORY_SCHEMA,
    LAB_RULE_SCHEMA,
    PATIENT_SCHEMA,
    READING_KEY,
    STAY_KEY,
)
from wardflow.session import materialize

# Urine report values that indicate a negative ketone result.
_NEGATIVE_RESULTS = ("negative", "nil", "0")


def flag_abg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pH and bicarbonate from the latest blood gas report, and whether either is low."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return explain_lab_rule(patients, ABG, FLAGS["abg"])


def explain_lab_rule(patients: DataFrame, rule: LabRule, flag_column: str) -> DataFrame:
    """Return the rule's analyte values and outcome for each patient's latest matching report."""
    report = F.col("report")
    analytes = dict.fromkeys(limit.analyte for limit in rule.limits)
    return patients.select("_id", rule.latest_report().alias("report")).select(
        "_id",
        *(parse_analyte_value(report, analyte).alias(analyte) for analyte in analytes),
        rule.holds(report).alias(flag_column),
    )


def flag_rbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest random blood sugar and whether it exceeds 300."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return explain_lab_rule(patients, RBS, FLAGS["rbs"])


def flag_ketosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag patients with high latest blood sugar and a ketone entry in the latest urine report."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return with_distress_flags(patients).select("_id", FLAGS["ketosis"])


def urine_ketones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ketone rule per patient, showing where it fires despite a negative result."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return explain_ketones(patients)


def explain_ketones(patients: DataFrame) -> DataFrame:
    """Evaluate the ketone rule on the latest urine report and mark negative results."""
    ketone_text = F.col("report.attributes")[KETONE_RULE.analyte]["value"]
    return patients.select("_id", KETONE_RULE.latest_report().alias("report")).select(
        "_id",
        KETONE_RULE.holds(F.col("report")).alias("has_ketones"),
        ketone_text.alias("ketone_text"),
        F.lower(F.trim(ketone_text))
        .isin(*_NEGATIVE_RESULTS)
        .eqNullSafe(True)
        .alias("reads_negative"),
    )


def lab_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every user-defined lab rule for each patient."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    stored_rules = spark.read.schema(LAB_RULE_SCHEMA).parquet(
        f"{data_dir}/lab_rules.parquet"
    )
    return rules.apply_lab_rules(patients, stored_rules)


def labs_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports whose label is used by a distress flag."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    has_relevant_label = any_of(
        rule.applies_to(F.col("report")) for rule in (ABG, RBS, KETONE_RULE)
    )
    reports = lab_reports(patients).filter(has_relevant_label)
    return reports.select("_id", "report_position", "report.label", "reported_at")


def lab_reports(patients: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return one row per non-null report, with its 1-based position and parsed timestamp."""
    return (
        patients.select(
            "_id", *extra_columns, F.posexplode("documents").alias("index", "report")
        )
        .filter(F.col("report").isNotNull())
        .withColumn("report_position", F.col("index") + 1)
        .withColumn("reported_at", iso_time(F.col("report.reportedAt")))
        .drop("index")
    )


def latest_lab_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report per patient and label."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return get_latest_reports(patients)


def get_latest_reports(patients: DataFrame) -> DataFrame:
    """Select the latest report per patient and label as the flags do, without a shuffle."""
    report_arrays = patients.select(
        "_id",
        F.col("documents.label").alias("labels"),
        F.col("documents.reportedAt").alias("written_times"),
        report_times(F.col("documents")).alias("all_times"),
    )
    labels = F.col("labels")

    def build_summary(label: Column, indices: Column, times: Column) -> Column:
        return let(
            indices[latest_index(times)],
            lambda report_index: F.struct(
                label.alias("label"),
                (report_index + 1).alias("report_position"),
                F.col("written_times")[report_index].alias("reportedAt"),
                F.size(indices).alias("reports"),
                F.exists(times, lambda time: time.isNull()).alias(
                    "has_unreadable_time"
                ),
            ),
        )

    def get_latest_from_indices(label: Column, indices: Column) -> Column:
        label_times = F.transform(indices, lambda index: F.col("all_times")[index])
        return let(label_times, lambda times: build_summary(label, indices, times))

    def get_latest_for_label(label: Column) -> Column:
        all_indices = F.sequence(F.lit(0), F.size(labels) - 1)
        label_indices = F.filter(all_indices, lambda index: labels[index] == label)
        return let(
            label_indices, lambda indices: get_latest_from_indices(label, indices)
        )

    distinct_labels = F.array_distinct(F.array_compact(labels))
    return report_arrays.select(
        "_id", F.inline(F.transform(distinct_labels, get_latest_for_label))
    )


def lab_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all numeric lab results in long format."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return explode_lab_results(patients).filter(F.col("value").isNotNull())


def explode_lab_results(patients: DataFrame) -> DataFrame:
    """Return one row per report attribute. ``value`` is null unless it parses as a decimal."""
    attribute = F.explode("report.attributes").alias("analyte", "result")
    results = lab_reports(patients).select(
        "_id", "report_position", "reported_at", "report.label", attribute
    )
    return results.select(
        "_id",
        "report_position",
        "label",
        "reported_at",
        "analyte",
        decimal_number(F.col("result.value")).alias("value"),
        "result.unit",
    )


def lab_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lab results by the exact spelling of label and analyte."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return compute_label_coverage(patients)


def compute_label_coverage(patients: DataFrame) -> DataFrame:
    """Aggregate results by label and analyte to expose spellings that exact-match rules miss."""
    per_patient = (
        explode_lab_results(patients)
        .groupBy("label", "analyte", "_id")
        .agg(
            F.count("*").alias("results"),
            F.count("value").alias("numbers"),
            F.count("reported_at").alias("dated"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    return per_patient.groupBy("label", "analyte").agg(
        F.sum("results").alias("results"),
        F.count("*").alias("patients"),
        F.sum("numbers").alias("numeric_results"),
        F.sum(F.col("results") - F.col("dated")).alias("undated_results"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
    )


def lab_flags_at_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with point-in-time lab flags, avoiding leakage from later results."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return get_lab_flags_at_readings(patients)


def get_lab_flags_at_readings(patients: DataFrame) -> DataFrame:
    """Return each timestamped reading with the lab flags as of its timestamp.

    A patient's readings and reports share a row, so this as-of join needs no shuffle: each rule's
    outcomes are sorted by time once, then looked up by binary search for each reading.
    """
    timelines = patients.select(
        "_id",
        "vitals",
        _build_rule_timeline(ABG).alias("abg"),
        _build_rule_timeline(RBS).alias("rbs"),
        _build_rule_timeline(KETONE_RULE).alias("urine"),
    )

    def flag_reading(entry: Column, index: Column) -> Column:
        time = entry["timestamp"]
        reading = let(
            _outcome_as_of("rbs", time),
            lambda is_rbs_high: F.struct(
                (index + 1).alias("entry_position"),
                time.alias("vitalTimestamp"),
                entry["daysHR"].alias("HR"),
                entry["daysRR"].alias("RR"),
                _outcome_as_of("abg", time).alias(FLAGS["abg"]),
                is_rbs_high.alias(FLAGS["rbs"]),
                (is_rbs_high & _outcome_as_of("urine", time)).alias(FLAGS["ketosis"]),
            ),
        )
        return F.when(is_reading(entry) & time.isNotNull(), reading)

    return timelines.select(
        "_id", F.inline(F.array_compact(F.transform("vitals", flag_reading)))
    )


def _build_rule_timeline(rule: ReportRule) -> Column:
    """Return rule outcomes for timestamped reports by time; on ties, the first listed sorts last."""
    outcomes = F.transform(
        "documents",
        lambda report, index: F.when(
            rule.applies_to(report),
            F.struct(
                iso_time(report["reportedAt"]).alias("time"),
                (-index).alias("precedence"),
                rule.holds(report).alias("holds"),
            ),
        ),
    )
    return F.sort_array(F.filter(outcomes, lambda outcome: outcome["time"].isNotNull()))


def _outcome_as_of(timeline: str, time: Column) -> Column:
    """Binary search for the latest outcome at or before ``time``, defaulting to false."""
    exponents = F.sequence(F.log2(F.size(timeline) + 1).cast("int"), F.lit(0))

    def advance_index(index: Column, exponent: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            F.get(timeline, next_index)["time"] <= time, next_index
        ).otherwise(index)

    latest_outcome = F.get(timeline, F.aggregate(exponents, F.lit(-1), advance_index))
    return ((F.size(timeline) > 0) & latest_outcome["holds"]).eqNullSafe(True)


def vitals_before_abg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each blood gas report with the stay's mean HR and RR over the preceding six hours."""
    history = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return summarize_vitals_before_reports(patients, history)


def summarize_vitals_before_reports(
    patients: DataFrame,
    history: DataFrame,
    rule: ReportRule = ABG,
    lookback: timedelta = 6 * HOUR,
) -> DataFrame:
    """Summarize the stay's vitals in the ``lookback`` before each timestamped report for ``rule``.

    Reports are unioned with readings and aggregated over a window, which avoids a many-to-many
    join for stays with many of both.
    """
    report = F.col("report")
    time = F.col("reported_at")
    summary = F.struct(
        "_id", "report_position", time, rule.holds(report).alias("abnormal")
    )
    reports = (
        lab_reports(patients, *stay_key_columns())
        .filter(rule.applies_to(report) & time.isNotNull())
        .select(*STAY_KEY, time.alias(TIME_COLUMN), summary.alias("report"))
    )

    def compute_trailing_rates(df: DataFrame, windows: KeyWindows) -> DataFrame:
        timeline = df.groupBy(*STAY_KEY, TIME_COLUMN, "report").agg(
            F.count_if(report.isNull()).alias("readings"), *rate_sums()
        )
        return with_trailing_rates(timeline, windows, lookback).filter(
            report.isNotNull()
        )

    readings = dated(history).select(*READING_KEY)
    events = readings.unionByName(materialize(reports), allowMissingColumns=True)
    return apply_with_skew_handling(events, STAY_KEY, compute_trailing_rates).select(
        "report.*",
        F.col("trailing_readings").alias("readings"),
        F.col("trailing_hr").alias("mean_hr"),
        F.col("trailing_rr").alias("mean_rr"),
    )
