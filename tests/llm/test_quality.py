"""Test the quality filter on junk text and benign noise, and against its reference formula."""

import hashlib
import math
import random
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, generate_text
from wardflow.llm import quality
from wardflow.llm.quality import HOLDOUT_MODULUS, score_document_quality


def is_held_out():
    return F.xxhash64("text") % HOLDOUT_MODULUS == 0


def test_held_out_text_is_kept_with_noise_token_but_rejected_when_shuffled(
    spark, test_data
):
    docs = spark.read.parquet(f"{test_data}/sf0.1/documents.parquet").drop(
        "source", "n_chars"
    )
    labels = spark.read.parquet(f"{test_data}/sf0.1/labels.parquet")
    trusted_df = labels.where("quality = 1 AND toxic = 0")
    held_out = docs.join(trusted_df, "doc_id", "semi").where(is_held_out()).collect()
    rng = random.Random(0)
    # Synthetic perturbations of the held-out text.
    perturbations = {
        "unchanged": lambda text: text,
        "digest": lambda text: f"{text} {hashlib.sha256(text.encode()).hexdigest()}",
        "foreign": lambda text: f"{text} これは日本語で書いた短い文です",
        "shuffled": lambda text: " ".join(
            sorted(text.split(), key=lambda _: rng.random())
        ),
    }
    cases = [
        (name, perturbations[name](row.text), row.lang)
        for name in perturbations
        for row in held_out
    ]
    perturbed_rows = [(-1 - i, *case[1:]) for i, case in enumerate(cases)]
    scored_df = score_document_quality(
        docs.union(spark.createDataFrame(perturbed_rows, docs.schema)), trusted_df
    )
    kept_rows = scored_df.where("doc_id < 0 AND keep").collect()
    kept_counts = Counter(cases[-1 - row.doc_id][0] for row in kept_rows)
    assert min(
        kept_counts[name] for name in ("unchanged", "digest", "foreign")
    ) >= 0.99 * len(held_out)
    assert kept_counts["shuffled"] <= 0.25 * len(held_out)
    low_quality_df = scored_df.join(labels.where("quality = 0"), "doc_id")
    assert low_quality_df.where("keep").count() <= 0.05 * low_quality_df.count()


def test_thresholds_and_keep_flags_match_reference_formula(spark):
    languages = ["aa"] * 100 + ["bb"] * 100 + ["cc"] * 10 + [None] * 10
    rows = [
        (n, generate_text(n, 3 + n % 90, lang or "aa"), lang)
        for n, lang in enumerate(languages)
    ]
    docs = documents(
        spark, [], [*rows, (300, generate_text(0, 50, "cc").upper(), "aa")]
    )
    scored_df = score_document_quality(
        docs, spark.range(300).toDF("doc_id"), quantile=0.8, clean_loss=0.1
    )
    scored_df = scored_df.join(
        docs.select("doc_id", is_held_out().alias("held_out")), "doc_id"
    ).toPandas()
    scored_df = scored_df.assign(
        entropy=np.log(scored_df.perplexity).round(3), root=np.sqrt(scored_df.n_tokens)
    )
    clean_df = scored_df[scored_df.held_out & (scored_df.doc_id < 300)]
    median = clean_df.groupby("lang", dropna=False).entropy.transform("median")
    clean_df = clean_df.assign(noise=(clean_df.entropy - median) * clean_df.root)
    for row in scored_df.itertuples():
        lang_df = clean_df[clean_df.lang == row.lang]
        quantiles = (lang_df if len(lang_df) >= 8 else clean_df)[
            ["entropy", "noise", "root"]
        ].quantile(0.8)
        # Standard normal quantiles at 0.9 and 0.8.
        margin = (1.2816 / 0.8416 - 1) * quantiles.noise / min(row.root, quantiles.root)
        assert math.log(row.max_perplexity) == pytest.approx(
            quantiles.entropy + margin, abs=0.01
        )
        assert row.keep == (row.perplexity <= row.max_perplexity)
    assert 0 < (~scored_df.keep).sum() < 20


def test_scoring_does_not_modify_caller_session(spark):
    original_conf = spark.conf.getAll
    scored_df = score_document_quality(
        documents(spark, ["any words"]), spark.range(1).toDF("doc_id")
    )
    assert scored_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert not spark.catalog.listTables("global_temp")


def test_gibberish_and_an_unseen_script_are_rejected(spark):
    rng = random.Random(0)

    def generate_gibberish(alphabet):
        return " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(100)
        )

    # Compound words give the clean text a long tail of rare words, as in natural text.
    clean_texts = [
        generate_text(n, 300).replace("a ", "a").replace("o ", "o") for n in range(300)
    ]
    # Synthetic, deliberately meaningless text.
    junk_texts = [
        generate_gibberish(string.ascii_lowercase),
        generate_gibberish("αβγδεζηθικλμ"),
        generate_text(0, 100, "cc"),
    ]
    trusted_df = spark.range(250).select(F.col("id").alias("doc_id"))
    actual = score_document_quality(
        documents(spark, clean_texts + junk_texts), trusted_df
    ).collect()
    assert sorted(row.doc_id for row in actual if not row.keep) == [300, 301, 302]


def test_junk_is_rejected_and_unseen_clean_text_is_kept(spark):
    languages = ["aa", "bb"] * 300
    clean_rows = [
        (n, generate_text(n, 1 + n % 250, lang), lang)
        for n, lang in enumerate(languages)
    ]
    clean_rows += [
        (600, generate_text(600, 30_000), "aa"),
        *[(601, generate_text(601, 90), None)] * 2,
    ]
    words = generate_text(700, 150).split()
    # Synthetic, deliberately corrupted text.
    junk_texts = [
        "!! ".join(words).upper(),
        " | ".join(words),
        "### ".join(words),
        "ka " * 200,
    ]
    junk_texts += [None, " "]
    rows = [
        *clean_rows,
        *((1_000 + n, text, "aa") for n, text in enumerate(junk_texts)),
        (None, "ka", "aa"),
    ]
    trusted_df = spark.range(500).selectExpr("id AS doc_id")
    actual = score_document_quality(documents(spark, [], rows), trusted_df).collect()
    assert Counter(row.doc_id for row in actual if row.keep) == Counter(
        row[0] for row in clean_rows
    )
    assert len(actual) == len(rows)


def test_threshold_margin_scales_with_per_language_spread(spark):
    def make_text(seed, lang, n_rare_words):
        words = generate_text(seed, 400, lang).split()
        compounds = ["".join(words[i : i + 3]) for i in range(n_rare_words)]
        return " ".join(compounds + words[n_rare_words:])

    # Clean "aa" texts are homogeneous, while the rare-word fraction varies widely in "bb".
    rows = [(n, make_text(n, "aa", 0), "aa") for n in range(200)]
    rows += [(n, make_text(n, "bb", n % 100), "bb") for n in range(200, 400)]
    rows += [
        (400, make_text(400, "aa", 25), "aa"),
        (401, make_text(401, "bb", 140), "bb"),
    ]
    rows += [(402, make_text(402, "aa", 0), "aa"), (403, generate_text(403, 10), "aa")]
    trusted_df = spark.range(400).select(F.col("id").alias("doc_id"))
    actual = sorted(
        score_document_quality(documents(spark, [], rows), trusted_df).collect()
    )
    assert [row.doc_id for row in actual if not row.keep] == [400]
    assert actual[403].max_perplexity > actual[402].max_perplexity


def test_keeps_all_texts_with_words_when_trusted_set_is_empty(spark):
    empty_trusted_df = spark.range(0).selectExpr("id AS doc_id")
    actual = sorted(
        score_document_quality(
            documents(spark, ["any words", ""]), empty_trusted_df
        ).collect()
    )
    assert [(row.keep, row.max_perplexity) for row in actual] == [
        (True, None),
        (False, None),
    ]
    assert (
        score_document_quality(documents(spark, []), empty_trusted_df).collect() == []
    )


def test_perplexity_threshold_is_inclusive(spark, monkeypatch):
    scores = spark.range(101).selectExpr(
        "id AS doc_id", "4 AS n_tokens", "IF(id < 100, -8D, -8.001D) AS log_probability"
    )
    monkeypatch.setattr(quality, "train_ngram_model", lambda *_: None)
    monkeypatch.setattr(quality, "score_texts", lambda *_: scores)
    docs = documents(spark, map(str, range(101)))
    actual = score_document_quality(docs, spark.range(100).toDF("doc_id")).collect()
    assert all(row.keep == (row.perplexity == row.max_perplexity) for row in actual)
    assert [row.doc_id for row in actual if not row.keep] == [100]
