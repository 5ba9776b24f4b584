"""Test source divergence against a dense pure-Python reference. All text is synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_sorted_rows,
    add_conflicting_columns,
)
from wardflow.llm import source_divergence
from wardflow.llm.source_divergence import (
    SOURCE_DIVERGENCES_SQL,
    compute_source_divergences,
    count_terms,
    source_divergences,
)


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def smoothed_frequencies(counts, vocab):
    total = sum(counts[term] + 2 for term in vocab)
    return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}


def divergence_term(p, q):
    return (p - q) ** 2 // (p + q)


def reference_audit(rows, min_documents):
    rows = [tuple(value or "" for value in row) for row in rows]
    for lang in {row[0] for row in rows}:
        docs = [
            (source, extract_terms(text))
            for language, source, text in rows
            if language == lang
        ]
        doc_freqs = Counter(term for _, terms in docs for term in set(terms))
        vocab = [term for term, count in doc_freqs.items() if count >= min_documents]
        counts = {source: Counter() for source, _ in docs}
        for source, terms in docs:
            counts[source].update(terms)
        pooled_freqs = smoothed_frequencies(sum(counts.values(), Counter()), vocab)
        source_freqs = {
            source: smoothed_frequencies(term_counts, vocab)
            for source, term_counts in counts.items()
        }
        for source, p in source_freqs.items():
            other_freqs = {
                name: q for name, q in source_freqs.items() if name != source
            }
            pairs = {
                name: sum(divergence_term(p[t], q[t]) for t in vocab)
                for name, q in other_freqs.items()
            }
            overrepresented = [
                t for t in vocab if counts[source][t] and p[t] > pooled_freqs[t]
            ]
            terms = {t: divergence_term(p[t], pooled_freqs[t]) for t in overrepresented}
            for part, values, limit in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )
                yield from (
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked[:limit], 1)
                )


def make_documents_df(spark, rows):
    df = spark.createDataFrame(
        rows, "lang string, source string, text string"
    ).coalesce(3)
    return add_conflicting_columns(df).withColumns(
        dict.fromkeys(["term", "p", "total"], F.lit("extra"))
    )


@pytest.mark.parametrize(("tile_sources", "tile_terms"), [(32, 4096), (2, 7)])
def test_divergences_match_reference_regardless_of_tile_size(
    spark, tile_sources, tile_terms
):
    rows = [
        ("aa", f"s{n % 7}", generate_text(n, 5 + n, "bb" if n % 7 == 0 else "aa"))
        for n in range(90)
    ]
    rows += [
        ("aa", "silent", None),
        ("aa", None, "ka KA"),
        ("aa", "", "lo"),
        ("one", "s0", "x"),
    ]
    rows += [(None, f"s{n % 2}", text) for n, text in enumerate(EDGE_CASE_TEXTS)] * 3
    rows += [
        ("rare", "s0", "all different"),
        ("rare", "s1", "words here"),
        ("rare", "é", ""),
    ]
    rows += [("tied", "s0", "b a \U0001f600 ～ é É"), ("tied", "s1", "z")] * 3
    result_df = compute_source_divergences(
        make_documents_df(spark, rows), 3, 10, tile_sources, tile_terms
    )
    assert collect_sorted_rows(result_df) == sorted(reference_audit(rows, 3), key=repr)


def test_counts_term_and_document_frequencies(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "_HELD_ROWS", 1)
    rows = [
        ("aa", "s", "Ab1ab_É[é`@{"),
        ("aa", "s", "AB"),
        (None, None, "x"),
        ("aa", "s", None),
    ]
    assert collect_sorted_rows(count_terms(make_documents_df(spark, rows))) == [
        ("", "", "x", 1, 1),
        ("aa", "s", "ab", 3, 2),
        ("aa", "s", "É", 1, 1),
        ("aa", "s", "é", 1, 1),
    ]


def test_frequencies_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    counts = {"s": Counter(a=7 * 10**13, b=10**13 + 1), "t": Counter(a=3, b=10**12)}
    rows = [
        ("aa", name, *item, 10)
        for name, term_counts in counts.items()
        for item in term_counts.items()
    ]
    counts_df = spark.createDataFrame(
        rows, ["lang", "source", "term", "occurrences", "documents"]
    )
    monkeypatch.setattr(source_divergence, "count_terms", lambda _: counts_df)
    result_df = compute_source_divergences(
        make_documents_df(spark, [("aa", name, "") for name in counts])
    )
    p, q = (smoothed_frequencies(term_counts, "ab") for term_counts in counts.values())
    expected = sum(divergence_term(p[term], q[term]) for term in "ab")
    assert [row.value for row in result_df.filter("part = 'pair'").collect()] == [
        expected
    ] * 2


def test_empty_input_returns_no_rows(spark):
    assert compute_source_divergences(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    result_df = source_divergences(spark, data_dir)
    assert (
        dict(result_df.dtypes)["value"] == "bigint"
        and dict(result_df.dtypes)["rank"] == "int"
    )
    assert_matches_sql(result_df, SOURCE_DIVERGENCES_SQL, data_dir)
