"""Distress flag jobs: the feature table, keyword audits and summaries.

The audits report keyword matches, likely false positives and missed matches. Flags are computed
during the scan, so the summaries shuffle only booleans.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from decimal import Decimal
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.keywords import KeywordRule
from wardflow.functions.values import let
from wardflow.operators import rules
from wardflow.operators.distress import (
    FLAG_COLUMNS,
    FLAGS,
    KEYWORD_RULES,
    SEARCHED_ORDER_FIELDS,
    distress_features,
    with_distress_flags,
    with_rules,
)
from wardflow.operators.patients import admitted
from wardflow.schemas import (
    BED_KEY,
    CASE_REVIEW_SCHEMA,
    KEYWORD_RULE_SCHEMA,
    ORDER_STATUSES,
    PATIENT_SCHEMA,
    UNIT_KEY,
)
from wardflow.session import materialize, work_folder
from wardflow.sources.readers import ensure_min_parallelism
from wardflow.sources.stored import export_csv

logger = logging.getLogger(__name__)

Rules = Mapping[str, KeywordRule]

# Words that negate the term immediately following them.
NEGATIONS = ("no", "not", "denies", "without")
_NEGATION_PATTERN = f"(?<![a-z])(?:{'|'.join(NEGATIONS)}) "

# Minimum keyword length for fuzzy matching; shorter keywords are similar to too many words.
_MIN_LETTERS = 6
_MAX_EDIT_DISTANCE = 2

# Free-text fields that may mention a diagnosis missing from the diagnosis list.
NARRATIVE_FIELDS = (
    "notesDiagnoses",
    "notesSummary",
    "chiefComplaint",
    "otherComplications",
)


def admitted_distress_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the respiratory distress flags and bed location of each admitted patient."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    flagged = with_distress_flags(admitted(patients))
    return flagged.select("_id", *BED_KEY, *FLAG_COLUMNS)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 46-column feature table to CSV and return it with underscores for dots in names."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    patients = ensure_min_parallelism(patients)
    features = write_feature_table(patients, work_folder(spark, "features"))
    return features.toDF(*(name.replace(".", "_") for name in features.columns))


def write_feature_table(patients: DataFrame, location: str) -> DataFrame:
    """Write every document's features to CSV and return them. An empty table is not written."""
    features = distress_features(patients)
    logger.info("wrote %d feature rows to %s", export_csv(features, location), location)
    return features


def flag_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag patients whose signs, diagnoses or diagnosis notes name a distress-related condition."""
    return _compute_keyword_flag(spark, data_dir, "diagnosis")


def _compute_keyword_flag(spark: SparkSession, data_dir: str, flag: str) -> DataFrame:
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    flagged = with_rules(patients, {FLAGS[flag]: KEYWORD_RULES[flag]})
    return flagged.select("_id", FLAGS[flag])


def flag_symptoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag patients whose complaints or symptoms indicate distress."""
    return _compute_keyword_flag(spark, data_dir, "symptoms")


def flag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag patients with relevant history in chronic conditions, immune status or summary notes."""
    return _compute_keyword_flag(spark, data_dir, "history")


def flag_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag patients with an order for respiratory support or a related treatment."""
    return _compute_keyword_flag(spark, data_dir, "orders")


def keyword_match(
    spark: SparkSession, data_dir: str, keyword: str = "pneumonia"
) -> DataFrame:
    """Flag patients with ``keyword`` in any text field, including notes and lab reports."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    wildcard_rule = KeywordRule([keyword], ["*"])
    return with_rules(patients, {"matched": wildcard_rule}).select("_id", "matched")


def keyword_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each user-defined keyword rule for each patient."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    stored_rules = spark.read.schema(KEYWORD_RULE_SCHEMA).parquet(
        f"{data_dir}/keyword_rules.parquet"
    )
    return rules.apply_keyword_rules(patients, stored_rules)


def unlisted_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diagnoses mentioned in notes or complaints but absent from the patient's list."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return find_unlisted_diagnoses(patients, build_diagnosis_catalogue(patients))


def build_diagnosis_catalogue(patients: DataFrame, min_patients: int = 2) -> DataFrame:
    """Return each trimmed, lowercased ``diagnosis`` listed in ``min_patients`` or more documents."""
    diagnoses = F.array_distinct(
        F.transform("diagnoses", lambda text: F.lower(F.trim(text)))
    )
    counts = (
        patients.select(F.explode(diagnoses).alias("diagnosis"))
        .groupBy("diagnosis")
        .count()
    )
    return counts.filter(
        (F.col("diagnosis") != "") & (F.col("count") >= min_patients)
    ).drop("count")


def find_unlisted_diagnoses(patients: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return ``_id`` and ``diagnosis`` pairs found only in free text, for medical coders to review.

    Each ``catalogue`` diagnosis becomes a keyword rule, and one scan evaluates thousands of them.
    A diagnosis counts as listed if it is a case-insensitive substring of any ``diagnoses`` element.
    As with all keywords, negated mentions still match.
    """
    diagnosis_rules = (
        catalogue.select("diagnosis")
        .dropna()
        .distinct()
        .select(
            F.col("diagnosis").alias("rule_name"),
            F.array("diagnosis").alias("keywords"),
            F.lit(list(NARRATIVE_FIELDS)).alias("targets"),
        )
    )
    mentions = rules.find_keyword_rule_matches(
        patients, materialize(diagnosis_rules), "diagnoses"
    )
    is_listed = F.exists(
        "diagnoses", lambda text: F.lower(text).contains(F.lower("rule_name"))
    )
    unlisted = mentions.filter(~is_listed.eqNullSafe(True))
    return unlisted.select("_id", F.col("rule_name").alias("diagnosis"))


def pluck_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text field from each element of the patients' searchable order arrays."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return explode_orders(patients, "_id")


def explode_orders(patients: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode searchable orders to ``status``, ``kind``, 1-based ``position`` and ``order_text``."""
    order_groups = [
        F.struct(
            F.lit(status).alias("status"),
            F.lit(kind).alias("kind"),
            F.col(f"orders.{status}.{kind}.{field}").alias("texts"),
        )
        for status in ORDER_STATUSES
        for kind, field in SEARCHED_ORDER_FIELDS.items()
    ]
    return (
        patients.select(*passthrough_cols, F.inline(F.array(*order_groups)))
        .select(
            *passthrough_cols,
            "status",
            "kind",
            F.posexplode("texts").alias("position", "order_text"),
        )
        .withColumn("position", F.col("position") + 1)
    )


def keyword_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword, field and text that triggered each keyword flag."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return find_keyword_evidence(patients)


def find_keyword_evidence(
    patients: DataFrame, rules: Rules = KEYWORD_RULES
) -> DataFrame:
    """Return the matching text count and first match per patient, flag, keyword and field."""
    field_structs = [
        F.struct(
            F.lit(flag).alias("flag"),
            F.lit(target.partition("[")[0]).alias("field"),
            texts.alias("texts"),
        )
        for flag, rule in rules.items()
        for target, texts in rule.texts(patients.schema).items()
    ]
    non_empty_fields = F.filter(
        F.array(*field_structs), lambda field: F.size(field["texts"]) > 0
    )
    terms = _lookup_flag_terms({flag: rule.terms for flag, rule in rules.items()})
    candidates = let(
        F.lower(F.array_join("texts", " ")), lambda text: _matching_terms(terms, text)
    )

    def with_matching_texts(keyword: Column) -> Column:
        matching_texts = F.filter("texts", lambda text: F.lower(text).contains(keyword))
        return F.struct(keyword.alias("keyword"), matching_texts.alias("containing"))

    hit_count = F.size("containing")
    first_text = F.col("containing")[0]
    return (
        patients.select("_id", F.inline(non_empty_fields))
        .select(
            "_id",
            "flag",
            "field",
            F.inline(F.transform(candidates, with_matching_texts)),
        )
        .filter(hit_count > 0)
        .select(
            "_id",
            "flag",
            "keyword",
            "field",
            hit_count.alias("hits"),
            first_text.alias("first_text"),
        )
    )


def _lookup_flag_terms(terms_by_flag: Mapping[str, list[str]]) -> Column:
    """Look up the keyword array for the row's ``flag``."""
    term_arrays = F.lit(list(terms_by_flag.values())).cast("array<array<string>>")
    return F.map_from_arrays(F.lit(list(terms_by_flag)), term_arrays)[F.col("flag")]


def _matching_terms(terms: Column, lowercase_text: Column) -> Column:
    return F.filter(terms, lambda term: lowercase_text.contains(term))


def keyword_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients each keyword matches as a whole word, inside a longer word or negated."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return audit_keyword_matches(patients)


def audit_keyword_matches(
    patients: DataFrame, rules: Rules = KEYWORD_RULES
) -> DataFrame:
    """Count patients per keyword by match type: embedded, negated, plain or a flag's only match."""

    def matches_in_context(prefix: str, suffix: str = "") -> Column:
        return F.rlike("text", F.concat(F.lit(prefix), "pattern", F.lit(suffix)))

    is_sole_match = F.size("found") == 1
    matches = (
        _build_search_texts(patients, rules)
        .select(
            "flag",
            "text",
            is_sole_match.alias("sole"),
            F.explode("found").alias("keyword"),
        )
        .withColumn("pattern", F.regexp_replace("keyword", r"\p{Punct}", r"\\$0"))
    )
    conditions = {
        "patients": F.lit(True),
        "embedded_patients": matches_in_context("[a-z]")
        | matches_in_context("", "[a-z]"),
        "negated_patients": matches_in_context(_NEGATION_PATTERN),
        "plain_patients": matches_in_context(
            f"(?<![a-z])(?<!{_NEGATION_PATTERN})", "(?![a-z])"
        ),
        "sole_patients": F.col("sole"),
    }
    terms = _lookup_flag_terms({flag: rule.terms for flag, rule in rules.items()})
    all_keywords = (
        patients.sparkSession.range(0, 1, numPartitions=1)
        .select(F.explode(F.lit(list(rules))).alias("flag"))
        .withColumn("keyword", F.explode(terms))
    )
    return (
        matches.select(
            "flag",
            "keyword",
            *(condition.alias(name) for name, condition in conditions.items()),
        )
        .unionByName(all_keywords, allowMissingColumns=True)
        .groupBy("flag", "keyword")
        .agg(*(F.count_if(name).alias(name) for name in conditions))
    )


def _build_search_texts(patients: DataFrame, rules: Rules) -> DataFrame:
    """Return the concatenated search ``text`` and the terms ``found`` per patient and flag."""

    def build_search_struct(flag: str, rule: KeywordRule) -> Column:
        terms = F.lit(rule.terms).cast("array<string>")
        return let(
            rule.search_text(patients.schema),
            lambda text: F.struct(
                F.lit(flag).alias("flag"),
                text.alias("text"),
                _matching_terms(terms, text).alias("found"),
            ),
        )

    return patients.select(
        F.inline(F.array(*starmap(build_search_struct, rules.items())))
    )


def keyword_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants in the records that the keywords fail to match."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return find_near_misses(patients)


def find_near_misses(patients: DataFrame, rules: Rules = KEYWORD_RULES) -> DataFrame:
    """Find words at edit distance 1 or 2 from a single-word keyword that do not contain it.

    Words are aggregated first, so each distinct word is compared with its flag's keywords once.
    """
    distinct_words = F.array_distinct(F.regexp_extract_all("text", F.lit(r"\p{L}+"), 0))
    words = _build_search_texts(patients, rules).select(
        "flag",
        (F.size("found") == 0).alias("unflagged"),
        F.explode(distinct_words).alias("word"),
    )
    vocabulary = (
        words.filter(F.length("word") >= _MIN_LETTERS - _MAX_EDIT_DISTANCE)
        .groupBy("flag", "word")
        .agg(
            F.count("*").alias("patients"),
            F.count_if("unflagged").alias("unflagged_patients"),
        )
    )
    single_word_terms = {
        flag: [
            term for term in rule.terms if term.isalpha() and len(term) >= _MIN_LETTERS
        ]
        for flag, rule in rules.items()
    }
    candidate_pairs = vocabulary.withColumn(
        "keyword", F.explode(_lookup_flag_terms(single_word_terms))
    )
    return candidate_pairs.select(
        "flag",
        "keyword",
        "word",
        F.levenshtein("word", "keyword", _MAX_EDIT_DISTANCE).alias("distance"),
        "patients",
        "unflagged_patients",
    ).filter((F.col("distance") > 0) & ~F.col("word").contains(F.col("keyword")))


def frequent_order_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common order texts and whether each matches an order keyword."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return find_frequent_orders(patients)


def find_frequent_orders(patients: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find order texts with a relative frequency of at least ``min_share``; flag keyword matches.

    Texts are lowercased and trimmed. Counts are exact.
    """
    texts = explode_orders(patients).filter(F.trim("order_text") != "")
    threshold = texts.select(F.count("*") * F.lit(Decimal(str(min_share)))).scalar()
    return (
        texts.groupBy(F.lower(F.trim("order_text")).alias("order_text"))
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") >= threshold)
        .withColumn(
            "matches_keyword", KEYWORD_RULES["orders"].found_in(F.col("order_text"))
        )
    )


def flag_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admitted patients with each flag by unit, hospital and network."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return compute_prevalence(patients)


def compute_prevalence(patients: DataFrame) -> DataFrame:
    """Count admitted patients per flag by unit and hospital, always including a network total."""
    conditions = {
        "patients": F.lit(True),
        **{f"with_{flag}": F.col(column) for flag, column in FLAGS.items()},
        "with_any": F.greatest(*FLAG_COLUMNS),
    }
    unit_counts = (
        with_distress_flags(admitted(patients))
        .groupBy(*UNIT_KEY)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    level = F.col("level")
    rollup_rows = unit_counts.withColumn(
        "level", F.explode(F.lit(["unit", "hospital", "network"]))
    ).select(
        level,
        F.when(level != "network", F.col("hospitalName")).alias("hospitalName"),
        F.when(level == "unit", F.col("unitName")).alias("unitName"),
        *conditions,
    )
    one_row = patients.sparkSession.range(0, 1, numPartitions=1)
    network_placeholder = one_row.select(F.lit("network").alias("level"))
    return (
        rollup_rows.unionByName(network_placeholder, allowMissingColumns=True)
        .groupBy("level", *UNIT_KEY)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in conditions))
    )


def flag_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed flag combination with its patients' mean respiratory rate (RR)."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return aggregate_flag_combinations(patients)


def aggregate_flag_combinations(patients: DataFrame) -> DataFrame:
    """Count patients per flag combination and average their per-patient mean verified RR."""
    rates = F.filter("vitals", _has_verified_rr)["daysRR"]
    rate_sum = F.aggregate("rates", F.lit(0.0), lambda acc, rate: acc + rate)
    return (
        with_distress_flags(patients)
        .select(*FLAG_COLUMNS, rates.alias("rates"))
        .select(*FLAG_COLUMNS, F.try_divide(rate_sum, F.size("rates")).alias("rr"))
        .groupBy(*FLAG_COLUMNS)
        .agg(
            F.count("*").alias("patients"),
            F.count("rr").alias("measured_patients"),
            F.avg("rr").alias("mean_rr"),
        )
    )


def _has_verified_rr(entry: Column) -> Column:
    return entry["isVerified"] & entry["daysRR"].isNotNull()


def flag_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each flag against the case review labels."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    reviews = spark.read.schema(CASE_REVIEW_SCHEMA).parquet(
        f"{data_dir}/case_reviews.parquet"
    )
    return compute_accuracy(patients, reviews)


def compute_accuracy(patients: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each flag's confusion matrix, sensitivity and specificity on the labelled cases."""
    distress = F.col("distress")
    flags = with_distress_flags(patients).select("_id", *FLAG_COLUMNS)
    labelled_cases = flags.join(reviews.filter(distress.isNotNull()), "_id")
    confusion_counts = [
        F.struct(
            F.lit(flag).alias("flag"),
            F.count_if(F.col(column) & distress).alias("true_positives"),
            F.count_if(F.col(column) & ~distress).alias("false_positives"),
            F.count_if(~F.col(column) & distress).alias("false_negatives"),
            F.count_if(~F.col(column) & ~distress).alias("true_negatives"),
        )
        for flag, column in FLAGS.items()
    ]
    actual_positives = F.col("true_positives") + F.col("false_negatives")
    actual_negatives = F.col("true_negatives") + F.col("false_positives")
    return (
        labelled_cases.agg(F.array(*confusion_counts).alias("counts"))
        .select(F.inline("counts"))
        .withColumn("sensitivity", F.try_divide("true_positives", actual_positives))
        .withColumn("specificity", F.try_divide("true_negatives", actual_negatives))
    )


def distress_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three admitted patients with the most flags in each unit."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return build_watchlist(patients)


def build_watchlist(patients: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` flagged admitted patients per unit by flag count, then latest RR.

    Each task shuffles only its local top rows for each unit.
    """
    valid_vitals = F.filter(
        "vitals", lambda entry: _has_verified_rr(entry) & entry["timestamp"].isNotNull()
    )
    rr_readings = F.transform(
        valid_vitals,
        lambda entry: F.struct(
            entry["timestamp"].alias("time"), entry["daysRR"].alias("rr")
        ),
    )
    scored = with_distress_flags(
        admitted(patients).dropna(subset=list(UNIT_KEY))
    ).select(
        *UNIT_KEY,
        "_id",
        "bedNo",
        sum(F.col(column).cast("int") for column in FLAG_COLUMNS).alias("flag_count"),
        F.array_max(rr_readings)["rr"].alias("latest_rr"),
    )
    urgency_window = Window.partitionBy(*UNIT_KEY).orderBy(
        F.desc("flag_count"), F.desc("latest_rr"), "_id"
    )
    rank = F.row_number().over(urgency_window)
    ranked = scored.select(
        *UNIT_KEY, rank.alias("place"), "_id", "bedNo", "flag_count", "latest_rr"
    )
    return ranked.filter((F.col("place") <= top_n) & (F.col("flag_count") > 0))
