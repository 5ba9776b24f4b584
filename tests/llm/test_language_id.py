"""Test language identification on held-out and edge-case texts."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from wardflow.llm.language_id import (
    identify_languages,
    presence_kernel,
    extract_spectra,
    train_language_model,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 20 + n, lang), lang)
        for lang in SYLLABLES
        for n in range(60)
    ]
    rows += [(1, generate_text(0, 20), "aa")] * 100 + [
        (2, "no label", None),
        (3, "123", "digits"),
    ]
    return train_language_model(
        documents(spark, [None], rows), texts_per_language=50, landmarks=30
    )


def reference_kernel(left_texts, right_texts):
    def extract_ngrams(text):
        padded = f" {text.lower()}    ".replace(".", " ").encode()
        return {padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - 3)}

    left, right = (
        list(map(extract_ngrams, texts)) for texts in (left_texts, right_texts)
    )
    return np.array(
        [[len(a & b) / math.sqrt(len(a) * len(b)) for b in right] for a in left]
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["abab abab", "Ab cd", "übel", "zzzz"]
    spectra = extract_spectra(pa.array(texts))
    assert presence_kernel(spectra, spectra) == pytest.approx(
        reference_kernel(texts, texts), abs=1e-6
    )


def test_scores_match_dual_ridge_regression_on_nystrom_kernel(spark):
    rows = [
        (n, generate_text(n, 12, lang), lang) for lang in SYLLABLES for n in range(12)
    ]
    train_df = documents(spark, [], rows)
    fitted_model = train_language_model(train_df, landmarks=12, ridge=0.01)
    by_hash = train_df.orderBy(F.xxhash64("text")).toPandas()
    landmarks = by_hash.groupby("lang").head(4).text
    texts = by_hash.text
    mixed_texts = [
        f"{generate_text(99, n)} {generate_text(98, 9 - n, 'bb')} {generate_text(n, 2, 'cc')}"
        for n in range(1, 9)
    ]

    projection = np.linalg.solve(
        reference_kernel(landmarks, landmarks), reference_kernel(landmarks, texts)
    )
    regularized_kernel = reference_kernel(texts, landmarks) @ projection + 0.01 * len(
        rows
    ) * np.eye(len(rows))
    dual_coefs = np.linalg.solve(
        regularized_kernel, np.equal.outer(list(by_hash.lang), list(SYLLABLES))
    )
    scores = np.maximum(
        reference_kernel(mixed_texts, landmarks) @ projection @ dual_coefs, 0
    )
    actual = (
        identify_languages(documents(spark, mixed_texts), fitted_model)
        .orderBy("doc_id")
        .toPandas()
    )
    assert list(actual.lang_pred) == [list(SYLLABLES)[i] for i in scores.argmax(1)]
    assert list(actual.score) == pytest.approx(scores.max(1) / scores.sum(1), abs=1e-3)


def test_breaks_language_ties_alphabetically(spark, model):
    tied_model = replace(model, weights=np.zeros_like(model.weights))
    assert identify_languages(documents(spark, ["жапо"]), tied_model).first()[-2:] == (
        "aa",
        0.3333,
    )


def test_classifies_held_out_texts(spark, model):
    rows = [
        (n, generate_text(1000 + n, 5 + n, lang), lang)
        for lang in SYLLABLES
        for n in range(80)
    ]
    actual = identify_languages(documents(spark, [], rows), model).collect()
    assert model.languages == ("aa", "bb", "cc") and len(actual) == len(rows)
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in actual)


def test_long_text_is_not_truncated(spark, model):
    text = "ka " * 100_000 + generate_text(1, 300, "cc")
    assert identify_languages(documents(spark, [text]), model).first().lang_pred == "cc"


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = documents(spark, EDGE_CASE_TEXTS, [(None, "kalo", None)] * 2)
    actual = identify_languages(docs, model).collect()
    assert len(actual) == len(EDGE_CASE_TEXTS) + 2 and actual[0].row == "extra"
    for row in actual:
        has_letter = any(char.isalpha() for char in row.text or "")
        assert (row.lang_pred != "und") == (row.score > 0) == has_letter


def test_learns_rare_languages_among_many_classes(spark):
    # Each synthetic language has its own three-letter alphabet.
    alphabets = {
        f"l{n:03}": [chr(0x4E00 + 64 * n + i) for i in range(3)] for n in range(300)
    }
    rows = [(1, f"{a}{b} {c}{a}{b}", lang) for lang, (a, b, c) in alphabets.items()]
    rows += [
        (2, f"{c}{a} {a}{b}", lang)
        for lang, (a, b, c) in alphabets.items()
        if lang < "l280"
    ]
    model = train_language_model(documents(spark, [], rows))
    held_out_rows = [
        (3, f"{c}{a}{b} {b}", lang) for lang, (a, b, c) in alphabets.items()
    ]
    actual = identify_languages(documents(spark, [], held_out_rows), model).collect()
    assert {row.lang for row in actual if row.lang_pred == row.lang} == set(alphabets)


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), empty_model).collect() == []
    assert identify_languages(documents(spark, ["kalo"]), empty_model).first()[-2:] == (
        "und",
        0.0,
    )
