"""Test the built-in corpus queries on realistic tables."""

import base64
import hashlib
import os
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from wardflow.llm.bpe import token_round_trip
from wardflow.llm.embedding_dedup import near_duplicate_embeddings
from wardflow.llm.language_id import document_languages
from wardflow.llm.licenses import document_licenses
from wardflow.llm.minhash import near_duplicate_documents
from wardflow.llm.packing import packed_sequences
from wardflow.llm.quality import document_quality
from wardflow.llm.substring_dedup import REPEATED_PASSAGES_SQL, repeated_passages
from wardflow.llm.tokenizer import DEFAULT_VOCABULARY
from wardflow.llm.top_k import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from wardflow.llm.warc import archived_pages


@pytest.fixture(scope="module")
def docs(data_dir):
    return (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (nearest_embeddings, NEAREST_EMBEDDINGS_SQL),
        (repeated_passages, REPEATED_PASSAGES_SQL),
    ],
    ids=["nearest_embeddings", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.sql(statement)
    result_df = query(spark, data_dir)
    assert result_df.columns == expected.columns
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def test_language_predictions_are_accurate_on_held_out_documents(spark, data_dir, docs):
    result_df = document_languages(spark, data_dir).toPandas().join(docs, on="doc_id")
    held_out = result_df[result_df.held_out]
    assert set(held_out.doc_id) == {
        n for n in docs.index if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert (
        len(result_df) == len(docs)
        and (held_out.lang_pred == held_out.lang).mean() >= 0.99
    )


def test_quality_filter_agrees_with_labels(spark, data_dir):
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    result_df = document_quality(spark, data_dir).toPandas().merge(labels)
    keep_rates = result_df.groupby("quality").keep.mean()
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05


def test_archived_pages_match_payload_lengths_and_digests(spark, data_dir):
    pages = pd.read_parquet(f"{data_dir}/pages.parquet")
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        for page_id, payload in zip(pages.page_id, pages.html.str.encode("utf-8"))
    ]
    actual = archived_pages(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(expected)


def test_revisits_resolve_to_latest_identical_page(spark, tmp_path):
    # Synthetic pages.
    pages = [(1, "é"), (5, "é"), (3, "é"), (2, None), (4, ""), (4, ""), (6, "other")]
    pages_df = pd.DataFrame(pages, columns=["page_id", "html"]).assign(
        url="http://site.test/"
    )
    pages_df.to_parquet(tmp_path / "pages.parquet")
    actual = archived_pages(spark, str(tmp_path)).drop("payload_digest").collect()
    assert sorted(map(tuple, actual)) == [
        (1, 2, "revisit", 5),
        (2, 0, "revisit", 4),
        (3, 2, "revisit", 5),
        *[(4, 0, "response", None)] * 2,
        (5, 2, "response", None),
        (6, 5, "response", None),
    ]


def test_detects_all_license_names(spark, data_dir, docs):
    actual = sorted(document_licenses(spark, data_dir).collect())
    assert [row[1:6] for row in actual] == list(map(brute_force.named_in, docs.text))


def test_tokens_round_trip_and_are_all_packed(spark, data_dir, docs):
    encoded = sorted(token_round_trip(spark, data_dir).collect())
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in docs.text]
    assert [row.decoded_sha256 for row in encoded] == digests
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    encodings = tokenizer.encode_batch(list(docs.text), add_special_tokens=False)
    token_ids = {
        n: np.array([*encoding.ids, 0], "<u4")
        for n, encoding in zip(docs.index, encodings)
    }
    for row in encoded:
        assert row.ids_sha256 == hashlib.sha256(token_ids[row.doc_id][:-1]).hexdigest()
    pieces = packed_sequences(spark, data_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(row.n_tokens + 1 for row in encoded)
    assert sum(row.length for row in pieces) == total_tokens
    assert (
        brute_force.assert_contiguous_packing(pieces, 2048)
        <= 1.005 * total_tokens / 2048
    )


def test_duplicate_clusters_match_brute_force(spark, test_data):
    dataset_dir = test_data / "sf0.001"
    texts = (
        pd.read_parquet(dataset_dir / "documents.parquet").sort_values("doc_id").text
    )
    actual = near_duplicate_documents(spark, str(dataset_dir)).collect()
    assert sorted(map(tuple, actual)) == brute_force.cluster_texts(texts, 2)
    vectors = (
        pd.read_parquet(dataset_dir / "embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    )
    actual = near_duplicate_embeddings(spark, str(dataset_dir)).collect()
    assert sorted(map(tuple, actual)) == brute_force.cluster_vectors(
        np.stack(vectors).astype(float)
    )
