"""Suggest new keywords from the texts that the existing keyword lists do not match.

Phrases are mined from the reviewed cases, and the highest-scoring become candidates. Candidates are
matched as substrings, exactly like keywords, and selected one at a time by marginal gain: a greedy
set cover of the distress cases that penalizes false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.keywords import KeywordRule, matching_rule_indexes
from wardflow.functions.values import collection_literal
from wardflow.jobs.models import EDGE_STOP_WORD_PATTERN
from wardflow.operators.distress import KEYWORD_RULES
from wardflow.schemas import CASE_REVIEW_SCHEMA, PATIENT_SCHEMA
from wardflow.session import materialize

MAX_WORDS = 3

_TRAIN_COUNT_COLUMNS = ("train_cases", "train_distress")
_COUNT_COLUMNS = (*_TRAIN_COUNT_COLUMNS, "holdout_cases", "holdout_distress")


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suggested keyword phrases with their training and holdout match counts."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    reviews = spark.read.schema(CASE_REVIEW_SCHEMA).parquet(
        f"{data_dir}/chart_reviews.parquet"
    )
    return propose_keywords(patients, reviews)


def propose_keywords(
    patients: DataFrame,
    reviews: DataFrame,
    limit: int = 20,
    max_candidates: int = 1000,
    std_error_penalty: float = 1.5,
) -> DataFrame:
    """Return up to ``limit`` (``flag``, ``phrase``) proposals, ranked by ``place`` (1 is best).

    A case is a labelled review of a known patient; repeated reviews each count. A proposal matches
    a case if its phrase occurs in a text that the flag searches but whose keywords do not match.
    The counts cover all matched cases and those with distress, in the training and holdout sets.

    A proposal's gain is the increase in sensitivity plus specificity on the training set, minus
    ``std_error_penalty`` standard errors. Selection stops when no candidate has a positive gain, so
    each proposal covers a new distress case. Ties go to the longer phrase. Holdout labels do not
    affect selection.
    """
    cases = materialize(
        find_unmatched_texts(patients).join(_count_review_outcomes(reviews), "_id")
    )
    gain = _gain_score(
        cases.agg(*_sum_columns(_TRAIN_COUNT_COLUMNS)).first(), std_error_penalty
    )
    candidates = _select_candidates(cases, gain, max_candidates)
    rules = [KeywordRule([phrase], [flag]) for flag, phrase in candidates]
    matched_indexes = matching_rule_indexes(rules, cases.schema).alias("found")
    case_matches = materialize(cases.select(*_COUNT_COLUMNS, matched_indexes))

    def count_by_candidate(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("number", F.explode("found"))
            .groupBy("number")
            .agg(*_sum_columns(_COUNT_COLUMNS))
        )

    selected = []
    while len(selected) < limit:
        uncovered = case_matches.filter(
            ~F.arrays_overlap("found", collection_literal(selected, "array<int>"))
        )
        best = (
            count_by_candidate(uncovered)
            .filter(gain > 0)
            .orderBy(gain.desc(), "number")
            .first()
        )
        if best is None:
            break
        selected.append(best.number)

    candidate_dicts = [row.asDict() for row in candidates]
    candidate_array = collection_literal(
        candidate_dicts, "array<struct<flag: string, phrase: string>>"
    )
    rank = F.array_position(
        collection_literal(selected, "array<int>"), F.col("number")
    ).cast("int")
    proposals = count_by_candidate(case_matches).filter(rank > 0)
    proposals = proposals.withColumn("proposal", candidate_array[F.col("number")])
    return proposals.select("proposal.*", rank.alias("place"), *_COUNT_COLUMNS)


def find_unmatched_texts(patients: DataFrame) -> DataFrame:
    """Return, per patient and flag, the distinct lowercased texts that match none of its keywords."""

    def get_unmatched_texts(rule: KeywordRule) -> Column:
        texts = F.flatten(
            F.array_compact(F.array(*rule.texts(patients.schema).values()))
        )
        lowercased = F.array_distinct(F.transform(texts, lambda text: F.lower(text)))
        return F.filter(lowercased, lambda text: ~rule.found_in(text))

    texts_by_flag = (
        get_unmatched_texts(rule).alias(flag) for flag, rule in KEYWORD_RULES.items()
    )
    return patients.select("_id", *texts_by_flag)


def _count_review_outcomes(reviews: DataFrame) -> DataFrame:
    holdout = F.col("holdout")
    distress = F.col("distress")
    conditions = (~holdout, ~holdout & distress, holdout, holdout & distress)
    counts = (
        F.count_if(condition).alias(name)
        for condition, name in zip(conditions, _COUNT_COLUMNS)
    )
    return reviews.filter(distress.isNotNull()).groupBy("_id").agg(*counts)


def _sum_columns(names: tuple[str, ...]) -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]


def _gain_score(totals: Row, std_error_penalty: float) -> Column:
    positives = max(totals.train_distress, 1)
    negatives = max(totals.train_cases - totals.train_distress, 1)
    tpr = F.col("train_distress") / positives
    fpr = (F.col("train_cases") - F.col("train_distress")) / negatives
    return tpr - fpr - std_error_penalty * F.sqrt(tpr / positives + fpr / negatives)


def _select_candidates(
    cases: DataFrame, gain: Column, max_candidates: int
) -> list[Row]:
    """Collect the ``flag`` and ``phrase`` of the highest-gain n-grams, sorted longest first."""
    texts = cases.filter(F.col("train_cases") > 0).unpivot(
        list(_TRAIN_COUNT_COLUMNS), list(KEYWORD_RULES), "flag", "texts"
    )
    ranked = (
        texts.withColumn("phrase", F.explode(_extract_phrases("texts")))
        .groupBy("flag", "phrase")
        .agg(*_sum_columns(_TRAIN_COUNT_COLUMNS))
        .filter((gain > 0) & ~F.col("phrase").rlike(EDGE_STOP_WORD_PATTERN))
        .orderBy(gain.desc(), "flag", "phrase")
        .select("flag", "phrase")
    )
    return sorted(ranked.take(max_candidates), key=lambda row: (-len(row.phrase), *row))


def _extract_phrases(texts_column: str) -> Column:
    """Extract the distinct n-grams of 1 to ``MAX_WORDS`` words (letter runs) from a text array."""

    def extract_ngrams(text: Column, n: int) -> Column:
        # Each match consumes one word, and captures an empty string if too few words follow it.
        ngram_pattern = rf"\p{{L}}++(?:\P{{L}}++\p{{L}}++){{{n - 1}}}"
        return F.regexp_extract_all(text, F.lit(rf"(?=({ngram_pattern}|))\p{{L}}++"), 1)

    ngrams_per_text = F.transform(
        texts_column,
        lambda text: F.concat(*(extract_ngrams(text, i + 1) for i in range(MAX_WORDS))),
    )
    return F.array_remove(F.array_distinct(F.flatten(ngrams_per_text)), "")
