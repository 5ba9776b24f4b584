"""Test the corpus pipeline stages on injected defects and edge-case documents."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    collect_sorted_rows,
)
from wardflow.llm.frames import stored
from wardflow.llm.tokenizer import DEFAULT_VOCABULARY

CLEAN_DOCS = [
    (n, generate_text(n, 60 + n, lang), lang)
    for n, lang in enumerate(["aa", "bb"] * 120)
]
SHARED_PASSAGE = generate_text(900, 55)
# Synthetic low-quality and duplicate documents.
INJECTED_DOCS = [
    (1_000, generate_text(901, 90).upper().replace(" ", "!! "), "aa"),
    (1_001, None, None),
    (1_002, CLEAN_DOCS[200][1], "aa"),
    (1_003, edited(CLEAN_DOCS[202][1], 2, 0), "aa"),
    (1_004, f"{generate_text(902, 70)} {SHARED_PASSAGE}", "aa"),
    (1_005, f"{SHARED_PASSAGE} {generate_text(903, 70)}", None),
]
EXPECTED_DOCS = [
    *CLEAN_DOCS,
    (1_004, generate_text(902, 70), "aa"),
    (1_005, generate_text(903, 70), "aa"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, [], CLEAN_DOCS + INJECTED_DOCS).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels = spark.range(200).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    labels.write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_defects(spark, tables):
    docs, dropped_ids = spark.read.parquet(f"{tables}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stored(stage(spark, docs, tables))
        assert result_df.dtypes == docs.dtypes
        dropped_ids.append(
            sorted(
                row.doc_id for row in docs.join(result_df, "doc_id", "anti").collect()
            )
        )
        docs = result_df
    assert dropped_ids == [[1_000, 1_001], [], [1_002, 1_003], []]
    assert collect_sorted_rows(docs) == collect_sorted_rows(
        documents(spark, [], EXPECTED_DOCS)
    )


def test_packed_token_ids_decode_to_retained_texts(spark, tables):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    pieces = sorted(corpus_pipeline.run(spark, tables).collect())
    texts = [
        tokenizer.decode(np.frombuffer(row.token_ids, "<u4")[:-1].tolist())
        for row in pieces
    ]
    assert texts == [text for _, text, _ in EXPECTED_DOCS]


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality", [3, 4, 5, 6, 7, 8, 9, 50, 50]),
        ("language", [None, 3, 5, 6, 7, 8, 9, 50, 50]),
        ("near_duplicates", [*range(10), 50]),
        ("repeated_passages", [None, *range(9), 50, 50]),
        ("packing", [None, *range(10), 50, 50]),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, tables, name, kept_ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = documents(
        spark, EDGE_CASE_TEXTS, [(None, "no id", None), *[(50, "twice", None)] * 2]
    )
    result_df = stage(spark, docs, tables)
    result_df = result_df.filter("piece = 0") if name == "packing" else result_df
    assert [
        row.doc_id for row in result_df.select("doc_id").orderBy("doc_id").collect()
    ] == kept_ids
    assert stage(spark, documents(spark, []), tables).collect() == []


def test_id_is_retained_if_it_has_a_non_duplicate_row(spark, tables):
    docs = documents(spark, ["one text", "one text"], [(1, "another", None)])
    deduped_df = corpus_pipeline.drop_near_duplicates(
        spark, docs.selectExpr("*", "1 AS `a.b`"), tables
    )
    result_df = deduped_df.select("doc_id", "text", "`a.b`")
    assert collect_sorted_rows(result_df) == [(0, "one text", 1), (1, "another", 1)]
