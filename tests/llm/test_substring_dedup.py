"""Test repeated-passage removal against brute-force sliding-window counts."""

import random
from collections import Counter

import pytest

from tests.comparing import settings as session_settings
from tests.llm.brute_force import find_duplicate_positions, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edited, generate_text
from wardflow.llm import substring_dedup
from wardflow.llm.substring_dedup import remove_repeated_passages


def sample_texts():
    shared_passage = generate_text(1, 60)
    rng = random.Random(0)
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, n % 9)} {shared_passage} {generate_text(-n - 99, n % 40)}"
            for n in range(10, 50)
        ),
        shared_passage.replace(" ", " \n\t"),
        *[generate_text(2, 34)] * 2,
        *[generate_text(3, 35)] * 2,
        f"{generate_text(4, 40)} between {generate_text(4, 40)}",
        *(edited(generate_text(5, 300), 4, seed) for seed in range(4)),
        " ".join(shared_passage.split()[:30]),
        " ".join(shared_passage.split()[30:]),
        " ".join(rng.choices("ab", k=3_000)),
        generate_text(6, 20_000),
    ]


@pytest.mark.parametrize(
    ("window", "settings"),
    [
        (35, {}),
        (35, {"shard_bytes": 8_000, "crowded_anchor": 3}),
        (12, {"shard_bytes": 50_000}),
        (1, {}),
    ],
)
def test_removes_exactly_the_words_in_repeated_windows(spark, window, settings):
    texts = sample_texts()
    actual = sorted(
        remove_repeated_passages(documents(spark, texts), window, **settings).collect()
    )
    assert len(actual) == len(texts)
    for row, text, duplicate_positions in zip(
        actual, texts, find_duplicate_positions(texts, window)
    ):
        words = split_words(text)
        assert (row.n_words, row.n_removed) == (len(words), len(duplicate_positions))
        assert {
            i for start, end in row.removed for i in range(start, end)
        } == duplicate_positions
        assert split_words(row.kept_text) == [
            w for i, w in enumerate(words) if i not in duplicate_positions
        ]
        assert duplicate_positions or row.kept_text == text


def test_handles_phrases_split_across_multiple_automata(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "AUTOMATON_WORDS", 100)
    texts = [f"own{n} {generate_text(n // 2, 200)}" for n in range(6)]
    result_df = remove_repeated_passages(documents(spark, texts))
    assert sorted(row.kept_text for row in result_df.collect()) == [
        f"own{n}" for n in range(6)
    ]


def test_handles_shard_split_across_arrow_batches(spark):
    texts = [
        None if n % 5 == 0 else f"own{n} {generate_text(n // 2, 60)}" for n in range(12)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        batched_rows = sorted(
            remove_repeated_passages(documents(spark, texts)).collect()
        )
    assert batched_rows == sorted(
        remove_repeated_passages(documents(spark, texts)).collect()
    )


def test_kept_text_preserves_whitespace(spark):
    texts = [" one\n\nA B C  two\tthree ", "A  B\nC four", "five A B C\n"]
    actual = sorted(
        remove_repeated_passages(documents(spark, texts), 3, carry=["lang"]).collect()
    )
    assert [row.kept_text for row in actual] == [
        " one\n\ntwo\tthree ",
        "four",
        "five\n",
    ]
    assert {row.lang for row in actual} == {"aa"}


def test_duplicate_rows_count_as_repeats_and_null_ids_are_retained(spark):
    rows = [(7, generate_text(1, 60), None)] * 2 + [(None, generate_text(2, 60), None)]
    result_df = remove_repeated_passages(documents(spark, [], rows)).select(
        "doc_id", "n_removed"
    )
    assert Counter(map(tuple, result_df.collect())) == {(7, 60): 2, (None, 0): 1}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


@pytest.mark.parametrize("name", ["_shard", "N_Words"])
def test_rejects_passthrough_column_with_reserved_name(spark, name):
    with pytest.raises(ValueError, match=f"rename {name.lower()}"):
        remove_repeated_passages(documents(spark, []), carry=[name])
