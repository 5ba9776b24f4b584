"""Test periodic run detection against a brute-force search over periods. All text is synthetic."""

import hashlib
import random
from itertools import product

import pytest

from tests.llm.brute_force import collapse_repeated_runs
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from wardflow.llm.periodic_runs import find_periodic_runs, summarize_runs


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    pattern = generate_nested_repeats(rng, depth - 1) + rng.choices(
        "abc", k=rng.randint(0, 2)
    )
    return (pattern * 6)[
        : rng.randint(len(pattern), 6 * len(pattern))
    ] + generate_nested_repeats(rng, depth - 1)


def fibonacci_word(min_length: int) -> str:
    previous, current = "a", "ab"
    while len(current) < min_length:
        previous, current = current, current + previous
    return current


@pytest.mark.parametrize(("min_length", "min_repeats"), [(6, 4), (1, 3)])
def test_runs_match_brute_force(spark, min_length, min_repeats):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 300) for n in range(5)),
        " ".join(fibonacci_word(900)),
    ]
    texts += [" ".join(letters) for letters in product("ab", repeat=10)]
    texts += [
        rng.choice(" \n\t").join(generate_nested_repeats(rng, n % 4))
        for n in range(300)
    ]
    actual = find_periodic_runs(
        documents(spark, texts), min_length, min_repeats
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        words = (texts[row.doc_id] or "").encode().split()
        expected_runs, expected_words = collapse_repeated_runs(
            words, min_length, min_repeats
        )
        assert list(map(tuple, row.runs)) == expected_runs
        assert row.collapsed_text.encode() == b" ".join(expected_words)
        assert (row.n_words, row.n_dropped) == (
            len(words),
            len(words) - len(expected_words),
        )


def test_runs_do_not_cross_document_boundaries(spark):
    result_df = find_periodic_runs(
        documents(spark, ["a b a b a b"] * 9 + ["x x x"] * 9).coalesce(1)
    )
    assert [row.runs for row in result_df.collect()] == [[]] * 18


def test_detects_long_period_in_large_document(spark):
    pattern = " ".join(f"w{n}" for n in range(70_001))
    (row,) = find_periodic_runs(
        documents(spark, [f"first {f'{pattern} ' * 4} w0 last"])
    ).collect()
    assert list(map(tuple, row.runs)) == [(1, 280_005, 70_001)]
    assert row.collapsed_text == f"first {pattern} last"


def test_summary_reports_earliest_longest_run(spark):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    tied_runs_text = "x " * 6 + "a b " * 4 + "c " * 8
    rows = [(7, tied_runs_text, None), (7, tied_runs_text, None), (None, None, None)]
    summary_df = summarize_runs(find_periodic_runs(documents(spark, [], rows))).orderBy(
        "doc_id"
    )
    assert list(map(tuple, summary_df.collect())) == [
        (None, 0, None, None, None, None, sha256_hex(""), sha256_hex("")),
        *[
            (
                7,
                3,
                6,
                8,
                2,
                4000,
                sha256_hex("0,6,1\n6,8,2\n14,8,1\n"),
                sha256_hex("x a b c"),
            )
        ]
        * 2,
    ]


def test_accepts_empty_input_and_rejects_min_repeats_below_three(spark):
    assert summarize_runs(find_periodic_runs(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="three times"):
        find_periodic_runs(documents(spark, []), min_repeats=2)
