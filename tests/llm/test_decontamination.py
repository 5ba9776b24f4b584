"""Test phrase search and decontamination against a brute-force scan. All text is synthetic."""

import hashlib
import random
import re

import pandas as pd
import pytest

from tests.comparing import assert_matches_sql, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    add_conflicting_columns,
)
from wardflow.llm.decontamination import (
    EXACT_CONTAMINATION_SQL,
    contaminated_documents,
    find_contamination,
)
from wardflow.llm.positional_index import build_index, find_phrases, read_index


def split_words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_matches(words, phrase, slop):
    """Yield the start position and maximum word delay of each match."""
    word_at = dict(enumerate(words))
    for start in range(-slop, len(words)):
        delays = [
            next(
                (
                    delay
                    for delay in range(slop + 1)
                    if word_at.get(pos + delay) == word
                ),
                None,
            )
            for pos, word in enumerate(phrase, start)
        ]
        if None not in delays and 0 in delays:
            yield start, max(delays)


def reference_contamination(text, items, ngram_size, slop):
    words = split_words(text)
    hit_positions = set()
    exact_ids = set()
    near_ids = set()
    for item_id, item in ((item_id, split_words(item)) for item_id, item in items):
        for ngram in (
            item[i : i + ngram_size] for i in range(max(len(item) - ngram_size + 1, 1))
        ):
            for start, delay in (
                reference_matches(words, ngram, slop) if {*ngram} <= {*words} else ()
            ):
                (near_ids if delay else exact_ids).add(item_id)
                hit_positions.update(() if delay else range(start, start + len(ngram)))
    starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
    ends = sorted(pos + 1 for pos in hit_positions if pos + 1 not in hit_positions)
    spans = [(start, end - start) for start, end in zip(starts, ends)]
    id_lists = (
        sorted(map(str, ids - {None})) for ids in (exact_ids, near_ids - exact_ids)
    )
    return len(words), len(hit_positions), spans, *id_lists


def make_items_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


def test_index_word_boundaries_match_reference(spark):
    code_points = [*range(0x250), 0x2028, 0x212A, 0x3000, 0x1F600]
    text = "".join(f"X{chr(code)}" for code in code_points)
    postings = build_index(documents(spark, [text])).postings.orderBy("position")
    assert [row.term for row in postings.collect()] == split_words(text)


@pytest.mark.parametrize("slop, longest", [(0, 70), (3, 10)])
def test_phrase_search_matches_brute_force(spark, slop, longest):
    rng = random.Random(slop)
    texts = [rng.choices("abcde", [9, 5, 3, 2, 1], k=n) for n in range(0, 120, 5)]
    phrases = [rng.choices("abcdef", k=n % 6) for n in range(60)]
    phrases += [texts[-1][20 : 20 + longest], texts[-2][-longest:]]
    index = build_index(documents(spark, map(" ".join, texts)))
    phrases_df = spark.createDataFrame(
        list(enumerate(phrases)), "phrase long, words array<string>"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = find_phrases(index, phrases_df, slop).join(index.documents, "doc")
        actual = sorted(
            map(tuple, actual.select("doc_id", "phrase", "start", "delay").collect())
        )
    assert actual == [
        (doc_id, phrase_id, *match)
        for doc_id, words in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for match in reference_matches(words, phrase, slop)
    ]


def test_contamination_matches_brute_force_on_edge_cases(spark):
    long_item = generate_text(1, 40).split()
    other_item = generate_text(2, 30).split()
    items = [
        (10, " ".join(long_item)),
        (9, " ".join(long_item[5:20])),
        (None, " ".join(other_item)),
    ]
    items += [
        (3, "AGAIN again"),
        (3, "AGAIN again"),
        (4, None),
        (5, "?!"),
        (6, "ÉCOLE İstanbul"),
    ]
    items += [(7, "école"), (8, " ".join(other_item[:10]))]
    overlapping_docs = [
        (
            20,
            f"{generate_text(3, 25)} {' '.join(long_item[:17]).upper()}, {generate_text(4, 9)} {' '.join(long_item[28:])}",
        ),
        (21, " ".join([*other_item[:5], "two", "more", *other_item[5:10]])),
        *[(22, " ".join(other_item[8:]))] * 2,
        (23, " ".join(long_item[:5])),
        (23, " ".join(["x"] * 5 + long_item[5:10])),
        (None, " ".join(long_item)),
    ]
    index = build_index(
        documents(spark, EDGE_CASE_TEXTS, [(*row, None) for row in overlapping_docs])
    )
    actual = find_contamination(index, make_items_df(spark, items)).collect()
    actual = [(*row[:3], list(map(tuple, row.spans)), *row[4:]) for row in actual]
    rows = [*enumerate(EDGE_CASE_TEXTS), *overlapping_docs]
    expected = [
        (doc_id, *reference_contamination(text, items, 10, 2)) for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert (21, 12, 0, [], [], ["8"]) in actual


def test_reloads_persisted_index_and_handles_empty_inputs(spark, tmp_path):
    build_index(documents(spark, ["one two three"]), f"{tmp_path}/index")
    index = read_index(spark, f"{tmp_path}/index")
    assert collect_sorted_rows(find_contamination(index, make_items_df(spark, []))) == [
        (0, 3, 0, [], [], [])
    ]
    empty_index = build_index(documents(spark, []))
    assert (
        find_contamination(empty_index, make_items_df(spark, [(1, "two")])).collect()
        == []
    )


def test_digest_sorts_item_ids_lexicographically(spark, tmp_path):
    docs = pd.DataFrame({"doc_id": [1, 2], "text": ["a b c", None]})
    items = pd.DataFrame({"item_id": [9, 10], "text": ["a", "C"]})
    docs.to_parquet(tmp_path / "documents.parquet")
    items.to_parquet(tmp_path / "benchmark.parquet")
    assert collect_sorted_rows(contaminated_documents(spark, str(tmp_path))) == [
        (1, 3, 2, 2, hashlib.sha256(b"10,9").hexdigest(), True, 0),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), False, 0),
    ]


def test_query_matches_reference_sql(spark, data_dir):
    actual = contaminated_documents(spark, data_dir)
    assert_matches_sql(actual.drop("n_near_items"), EXACT_CONTAMINATION_SQL, data_dir)
    assert not actual.where("contaminated").isEmpty()
