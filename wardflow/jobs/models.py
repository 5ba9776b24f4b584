"""Machine learning jobs: risk scoring, keyword suggestion, phenotype clustering and forecasting.

Training runs on the cluster, and scoring uses native column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.values import (
    DAY,
    hours_between,
    let,
    to_microseconds,
    period_offset,
)
from wardflow.jobs.flags import NEGATIONS
from wardflow.jobs.trends import compute_rate_profiles
from wardflow.operators.distress import (
    FLAG_COLUMNS,
    FLAGS,
    KEYWORD_RULES,
    with_distress_flags,
)
from wardflow.operators.history import HIGH_RR_THRESHOLD, TIME_COLUMN, dated
from wardflow.operators.joins import join_lookup
from wardflow.operators.sequences import KeyWindows, apply_with_skew_handling
from wardflow.schemas import (
    CASE_REVIEW_SCHEMA,
    HISTORY_SCHEMA,
    PATIENT_SCHEMA,
    STAY_KEY,
)
from wardflow.session import materialize

# Partial sums reach the solver in nondeterministic order; rounding removes the floating-point noise.
_DECIMALS = 6

# L2 penalty, divided by the number of cases: it stabilizes small samples and barely affects large ones.
_L2_PENALTY = 10.0

# Flags based on clinicians' free text: diagnoses, complaints, history and notes.
_FLAGS = ("diagnosis", "symptoms", "history")
_MAX_WORDS = 3

# A clause is a sequence of words separated by single spaces, so each of its n-grams is
# a literal substring of the text and can be used as a keyword unchanged.
_LETTER = r"[\p{L}\p{M}]"
_CLAUSE = f"{_LETTER}++(?: {_LETTER}++)*+"
_NEGATED_CLAUSE = f"(?<!{_LETTER})(?:{'|'.join(NEGATIONS)}) {_CLAUSE}"

# Words that cannot begin or end a phrase.
_STOP_WORDS = "a|an|and|at|by|for|in|of|on|or|since|the|to|with|x"
EDGE_STOP_WORD_PATTERN = f"^(?:{_STOP_WORDS})(?: |$)| (?:{_STOP_WORDS})$"

_CLUSTER_FEATURES = ("median_hr", "median_rr", "fast_share")
_STAYS_PER_TASK = 50_000
_CENTROID_DECIMALS = 9

# K-means has converged once centroids move by less than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01

_LAGS = {f"back_{offset}": offset for offset in range(1, 9)}
_MIN_POINTS = 4

# Deviations from a stay's rolling median are clamped to this many breaths per minute.
_MAX_DEVIATION = 8


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, estimator: Estimator, examples: DataFrame, feature_names: Sequence[str]
    ) -> LinearModel:
        """Fit an MLlib linear estimator to predict ``label``. Feature columns must be non-null."""
        features = array_to_vector(F.array(*feature_names))
        model = estimator.fit(examples.withColumn("features", features))
        weights = (round(float(weight), _DECIMALS) for weight in model.coefficients)
        return cls(round(model.intercept, _DECIMALS), dict(zip(feature_names, weights)))

    def score(self) -> Column:
        """Return the linear predictor as an expression over the feature columns."""
        terms = (weight * F.col(name) for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def distress_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of distress for each patient in the holdout set."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    reviews = spark.read.schema(CASE_REVIEW_SCHEMA).parquet(
        f"{data_dir}/case_reviews.parquet"
    )
    return score_holdout_cases(patients, reviews)


def score_holdout_cases(patients: DataFrame, reviews: DataFrame) -> DataFrame:
    """Fit the risk model on the training set and score the holdout set."""
    cases = materialize(build_risk_features(patients).join(reviews, "_id"))
    model = fit_risk_model(cases.filter(~F.col("holdout")))
    return with_risk(cases.filter(F.col("holdout")), model).select(
        "_id", "flag_count", "risk"
    )


def build_risk_features(patients: DataFrame) -> DataFrame:
    """Build each patient's ``flag_count`` and features from flags, age and verified vitals."""
    verified_vitals = F.filter("vitals", lambda entry: entry["isVerified"])
    return (
        with_distress_flags(patients)
        .withColumn("hr", F.sort_array(F.array_compact(verified_vitals["daysHR"])))
        .withColumn("rr", F.sort_array(F.array_compact(verified_vitals["daysRR"])))
        .select(
            "_id",
            sum(F.col(column).cast("int") for column in FLAG_COLUMNS).alias(
                "flag_count"
            ),
            *(value.alias(name) for name, value in _risk_feature_columns().items()),
        )
    )


def _risk_feature_columns() -> dict[str, Column]:
    """Return risk feature expressions, with age and rates standardized by typical adult values.

    Nulls are imputed with the typical value; age and RR also get missing-value indicators.
    """
    high_rr_values = F.filter("rr", lambda rate: rate > HIGH_RR_THRESHOLD)
    return {
        **{
            f"has_{flag}": F.col(column).cast("double")
            for flag, column in FLAGS.items()
        },
        "age_years": clamp((F.col("age.year") - 60.0) / 20, 4),
        "age_unknown": F.col("age.year").isNull().cast("double"),
        "median_hr": clamp((sorted_median("hr") - 85) / 15, 4),
        "median_rr": clamp((sorted_median("rr") - 18) / 5, 4),
        "fast_share": clamp(
            F.try_divide(F.array_size(high_rr_values), F.size("rr")), 1
        ),
        "rr_unknown": (F.coalesce(F.array_size("rr"), F.lit(0)) == 0).cast("double"),
    }


def clamp(value: Column, limit: float) -> Column:
    """Clamp to ``[-limit, limit]`` so data entry errors cannot dominate. Null becomes 0."""
    return F.least(
        F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(-limit)), F.lit(limit)
    )


def sorted_median(array_column: str) -> Column:
    """Return the median of a sorted array column, or null for an empty array."""
    lower = F.get(array_column, ((F.size(array_column) - 1) / 2).cast("int"))
    upper = F.get(array_column, (F.size(array_column) / 2).cast("int"))
    return (lower + upper) / 2


def fit_risk_model(cases: DataFrame) -> LinearModel:
    """Fit a logistic regression for ``distress`` on labeled :func:`build_risk_features` rows.

    If either class is absent, return an intercept-only model of the smoothed distress rate.
    """
    distress = F.col("distress")
    examples = cases.filter(distress.isNotNull()).withColumn(
        "label", distress.cast("double")
    )
    positives, negatives = examples.agg(
        F.count_if(distress), F.count_if(~distress)
    ).first()
    if not (positives and negatives):
        return LinearModel(math.log((positives + 1) / (negatives + 1)))
    penalty = _L2_PENALTY / (positives + negatives)
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=penalty, tol=1e-4
    )
    return LinearModel.fit(estimator, examples, list(_risk_feature_columns()))


def with_risk(features: DataFrame, model: LinearModel) -> DataFrame:
    """Add a ``risk`` column with the predicted probability of distress."""
    return features.withColumn("risk", 1 / (1 + F.exp(-model.score())))


def chart_keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest phrases per flag that indicate distress in patients with no free-text flag set."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    reviews = spark.read.schema(CASE_REVIEW_SCHEMA).parquet(
        f"{data_dir}/chart_reviews.parquet"
    )
    return suggest_keywords(patients, reviews)


def suggest_keywords(
    patients: DataFrame,
    reviews: DataFrame,
    max_per_flag: int = 20,
    min_cases: int = 3,
    min_score: float = 2.0,
) -> DataFrame:
    """Return each flag's phrases of up to three words most strongly associated with distress.

    Only cases with no free-text flag set are counted, and each is attributed to its top-scoring
    phrase. Every suggestion therefore covers new patients, and words that merely co-occur with
    an existing keyword or a better phrase are excluded. Negated phrases ("no cough") are removed
    first. ``score`` is the z-score of the log odds ratio of distress between the training cases
    attributed to a phrase and all other training cases. The holdout columns are for validation
    and do not affect selection. Among phrases covering the same cases, the longest is chosen. A
    document with multiple reviews is labeled by majority vote, and is held out if any review is.
    """
    holdout = F.col("holdout")
    distress = F.col("distress")
    score = F.col("score")
    count_conditions = {
        "cases": ~holdout,
        "distress_cases": ~holdout & distress,
        "holdout_cases": holdout,
        "holdout_distress_cases": holdout & distress,
    }
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in count_conditions.items()
    ]
    cases = materialize(_extract_case_clauses(patients, reviews))
    totals = cases.filter(F.col("flag") == _FLAGS[0]).agg(*counts).first()
    case_phrases = cases.withColumn(
        "phrase", F.explode(_extract_phrases("clauses"))
    ).drop("clauses")

    def score_and_filter(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("flag", "phrase")
            .agg(*counts)
            .withColumn("score", _z_score(totals.cases, totals.distress_cases))
            .filter((F.col("cases") >= min_cases) & (score >= min_score))
        )

    sort_key = F.struct(-score, -F.length("phrase"), "flag", "phrase")
    candidates = score_and_filter(
        case_phrases.filter(~F.col("phrase").rlike(EDGE_STOP_WORD_PATTERN))
    )
    candidates = candidates.select("flag", "phrase", sort_key.alias("turn"))
    matches = join_lookup(case_phrases, candidates, ["flag", "phrase"], "inner")
    best_matches = matches.groupBy("_id", "holdout", "distress").agg(
        F.min("turn").alias("turn")
    )
    rank = F.row_number().over(
        Window.partitionBy("flag").orderBy(score.desc(), "phrase")
    )
    ranked = score_and_filter(
        best_matches.select("*", "turn.flag", "turn.phrase")
    ).withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= max_per_flag).select(
        "flag",
        "rank",
        "phrase",
        "score",
        *count_conditions,
        (F.col("distress_cases") / F.col("cases")).alias("distress_share"),
        F.try_divide(F.lit(totals.distress_cases), F.lit(totals.cases)).alias(
            "base_share"
        ),
        F.try_divide("holdout_distress_cases", "holdout_cases").alias(
            "holdout_distress_share"
        ),
    )


def _extract_case_clauses(patients: DataFrame, reviews: DataFrame) -> DataFrame:
    """Extract the non-negated ``clauses`` per flag for each labeled, unflagged case."""

    def extract_clauses(flag: str) -> Column:
        search_text = KEYWORD_RULES[flag].search_text(patients.schema)
        distinct_clauses = F.array_distinct(
            F.regexp_extract_all(search_text, F.lit(_CLAUSE), 0)
        )
        non_negated_text = F.regexp_replace(
            F.array_join(distinct_clauses, "."), _NEGATED_CLAUSE, "."
        )
        clauses = F.regexp_extract_all(non_negated_text, F.lit(_CLAUSE), 0)
        return F.struct(F.lit(flag).alias("flag"), clauses.alias("clauses"))

    for flag in _FLAGS:
        patients = patients.filter(~KEYWORD_RULES[flag].column(patients.schema))
    majority_vote = F.nullif(F.avg(F.col("distress").cast("int")), F.lit(0.5)) > 0.5
    labels = reviews.groupBy("_id").agg(
        majority_vote.alias("distress"), F.bool_or("holdout").alias("holdout")
    )
    patient_clauses = patients.select(
        "_id", F.inline(F.array(*map(extract_clauses, _FLAGS)))
    )
    return patient_clauses.join(labels.filter(F.col("distress").isNotNull()), "_id")


def _extract_phrases(clauses_column: str) -> Column:
    """Return the distinct word n-grams in an array of clauses."""
    clause_ngrams = F.transform(
        clauses_column, lambda clause: let(F.split(clause, " "), _word_ngrams)
    )
    return F.array_distinct(F.flatten(clause_ngrams))


def _word_ngrams(words: Column) -> Column:
    def build_ngrams_at(_: Column, start: Column) -> Column:
        sizes = F.sequence(F.lit(1), F.least(F.lit(_MAX_WORDS), F.size(words) - start))
        return F.transform(
            sizes, lambda size: F.array_join(F.slice(words, start + 1, size), " ")
        )

    return F.flatten(F.transform(words, build_ngrams_at))


def _z_score(total_cases: int, total_distress_cases: int) -> Column:
    """Return the log odds ratio z-score, adding 0.5 to each 2x2 table cell to keep it finite."""
    cases = F.col("cases")
    distress_cases = F.col("distress_cases")
    both = distress_cases + 0.5
    phrase_only = cases - distress_cases + 0.5
    distress_only = total_distress_cases - distress_cases + 0.5
    neither = total_cases - total_distress_cases - cases + distress_cases + 0.5
    standard_error = F.sqrt(
        1 / both + 1 / phrase_only + 1 / distress_only + 1 / neither
    )
    return F.ln(both * neither / (phrase_only * distress_only)) / standard_error


def vitals_phenotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stays into four phenotypes by their vitals profiles."""
    history = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    return cluster_phenotypes(history)


def cluster_phenotypes(
    history: DataFrame, k: int = 4, num_runs: int = 2, seed: int = 1
) -> DataFrame:
    """Return each stay's profile and ``phenotype``, numbered by ascending centroid heart rate.

    Features are standardized, and the lowest-cost of ``num_runs`` seeded k-means fits is used.
    """
    profiles = materialize(compute_rate_profiles(history))
    stats = profiles.agg(
        F.count("*").alias("stays"),
        *(
            F.array(F.avg(name), F.stddev_pop(name)).alias(name)
            for name in _CLUSTER_FEATURES
        ),
    ).first()
    if not stats.stays:
        return profiles.withColumn("phenotype", F.lit(0))
    features = [_standardize(name, *stats[name]) for name in _CLUSTER_FEATURES]
    num_partitions = 1 + stats.stays // _STAYS_PER_TASK
    centroids = _fit_best_centroids(
        profiles, features, num_partitions, k, range(seed, seed + num_runs)
    )
    squared_distances = [
        sum((value - center) ** 2 for value, center in zip(features, centroid))
        for centroid in centroids
    ]
    nearest_cluster = (
        F.array_position("distances", F.array_min("distances")).cast("int") - 1
    )
    profiles_with_distances = profiles.withColumn(
        "distances", F.array(*squared_distances)
    )
    return profiles_with_distances.withColumn("phenotype", nearest_cluster).drop(
        "distances"
    )


def _standardize(column: str, mean: float, stddev: float) -> Column:
    mean = round(mean, _CENTROID_DECIMALS)
    stddev = round(stddev, _CENTROID_DECIMALS)
    return (F.col(column) - mean) / stddev if stddev else F.lit(0.0)


def _fit_best_centroids(
    profiles: DataFrame,
    features: list[Column],
    num_partitions: int,
    k: int,
    seeds: range,
) -> list[list[float]]:
    """Fit k-means once per seed and return the sorted centroids of the lowest-cost model.

    Points are partitioned and sorted by value so initialization does not depend on input order.
    """
    points = (
        profiles.groupBy(F.array(*features).alias("point"))
        .count()
        .repartition(num_partitions, "point")
        .sortWithinPartitions("point")
        .select(array_to_vector("point").alias("features"), "count")
        .persist()
    )
    try:
        if len(first_rows := points.take(k + 1)) <= k:
            return sorted(row.features.toArray().tolist() for row in first_rows)
        k_means = KMeans(k=k, weightCol="count", maxIter=50, tol=_CONVERGENCE_TOLERANCE)
        models = [k_means.setSeed(seed).fit(points) for seed in seeds]
    finally:
        points.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        centroid.round(_CENTROID_DECIMALS).tolist()
        for centroid in best_model.clusterCenters()
    )


def next_rr_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's last respiratory rate and its forecast from earlier readings."""
    history = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    return forecast_last_points(history)


def forecast_last_points(history: DataFrame) -> DataFrame:
    """Hold out each stay's last point and predict it with a model trained on all other points."""
    examples = materialize(build_forecast_examples(history))
    model = fit_forecast(examples.filter(~F.col("is_last")))
    predicted_rr = F.col("level") + model.score()
    return examples.filter(F.col("is_last") & F.col("has_enough_points")).select(
        *STAY_KEY,
        "target_time",
        "actual_rr",
        "previous_rr",
        predicted_rr.alias("predicted_rr"),
    )


def build_forecast_examples(history: DataFrame) -> DataFrame:
    """Build one example per point after a stay's first, using only earlier values as features.

    ``level`` is the rolling median of prior values, and ``label`` is the clamped deviation from it.
    Points less than an hour apart get proportionally less ``weight``, so a densely sampled stay,
    such as a placeholder ID shared by many patients, cannot dominate the model.
    """

    def compute_lags(df: DataFrame, windows: KeyWindows) -> DataFrame:
        points = df.groupBy(*STAY_KEY, TIME_COLUMN).agg(F.avg("RR").alias("rr"))
        point = F.struct(F.col(TIME_COLUMN).alias("time"), "rr")
        return windows.with_lags(points, TIME_COLUMN, point, {**_LAGS, "next": -1})

    lagged = apply_with_skew_handling(
        dated(history).filter(F.col("RR").isNotNull()), STAY_KEY, compute_lags
    )
    recent_rates = F.sort_array(
        F.array_compact(F.array(*(f"{name}.rr" for name in _LAGS)))
    )
    points_with_baseline = (
        lagged.filter(F.col("back_1").isNotNull())
        .withColumn("recent", recent_rates)
        .withColumn("level", sorted_median("recent"))
    )
    return points_with_baseline.select(
        *STAY_KEY,
        "level",
        F.col(TIME_COLUMN).alias("target_time"),
        F.col("rr").alias("actual_rr"),
        F.col("back_1.rr").alias("previous_rr"),
        F.col("next").isNull().alias("is_last"),
        F.col(f"back_{_MIN_POINTS - 1}").isNotNull().alias("has_enough_points"),
        clamp(F.col("rr") - F.col("level"), _MAX_DEVIATION).alias("label"),
        F.least(hours_between("back_1.time", TIME_COLUMN), F.lit(1.0)).alias("weight"),
        *(value.alias(name) for name, value in _forecast_feature_columns().items()),
    )


def _forecast_feature_columns() -> dict[str, Column]:
    """Return lag deviations from ``level`` and time-of-day encodings for the target and lags."""
    baseline = F.col("level")
    lags = [F.col(name) for name in _LAGS]

    def to_daily_phase(time: Column) -> Column:
        return 2 * math.pi * period_offset(time, DAY) / to_microseconds(DAY)

    deviations = [clamp(lag["rr"] - baseline, _MAX_DEVIATION) for lag in lags]
    lag_count = sum(lag.isNotNull().cast("int") for lag in lags)
    features = {f"{name}_deviation": value for name, value in zip(_LAGS, deviations)}
    features["fresh_deviation"] = deviations[0] * F.exp(
        -hours_between("back_1.time", TIME_COLUMN) / 6
    )
    features["unusual_level"] = clamp(baseline - 18, 20)
    features["uncertain_level"] = features["unusual_level"] / lag_count
    for name, trig_fn in (("sin", F.sin), ("cos", F.cos)):
        lag_encodings = [
            F.coalesce(trig_fn(to_daily_phase(lag["time"])), F.lit(0.0)) for lag in lags
        ]
        features[f"{name}_target"] = trig_fn(to_daily_phase(F.col(TIME_COLUMN)))
        features[f"{name}_previous"] = lag_encodings[0]
        features[f"{name}_level"] = sum(lag_encodings) / lag_count
    return features


def fit_forecast(examples: DataFrame) -> LinearModel:
    """Fit a ridge regression using the normal equations, which takes one pass over the examples."""
    if examples.isEmpty():
        return LinearModel()
    estimator = LinearRegression(solver="normal", regParam=0.01, weightCol="weight")
    return LinearModel.fit(estimator, examples, list(_forecast_feature_columns()))
