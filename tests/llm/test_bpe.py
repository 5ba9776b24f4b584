"""Test chunked BPE encoding and decoding against the tokenizers library."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
)
from wardflow.llm import bpe
from wardflow.llm.tokenizer import DEFAULT_VOCABULARY, get_codec, broadcast_vocabulary

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'",
    "ll",
    "a",
    "the",
    "é",
    "à",
    "7",
    ".",
    "\u00a0",
]
EDGE_CASE_FRAGMENTS += [
    "\u2003",
    "\x85",
    "\x1c",
    "😀",
    "語",
    "<|endoftext|>",
    "<|",
    "\x00",
]


@pytest.fixture(scope="module")
def vocabulary_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


@pytest.fixture(scope="module")
def library(vocabulary_file):
    return Tokenizer.from_file(str(vocabulary_file))


@pytest.fixture(scope="module")
def codec(spark):
    return get_codec(broadcast_vocabulary(spark))


def encode_to_bytes(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def sample_texts():
    rng = random.Random(0)
    shared_passage = generate_text(1, 900, "bb")
    return [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generate_text(n, n)}{shared_passage}{generate_text(-n, n, 'cc')}"
            for n in range(8)
        ),
        *("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=600)) for _ in range(30)),
        "".join(rng.choices("日本語のテキスト、。", k=5_000)),
    ]


@pytest.mark.parametrize(
    ("chunk_bytes", "broadcast_ids"), [(1024, 999), (4, 999), (64, 0)]
)
def test_token_ids_match_library_and_round_trip(
    spark, library, monkeypatch, chunk_bytes, broadcast_ids
):
    monkeypatch.setattr("wardflow.llm.frames.MAX_BROADCAST_IDS", broadcast_ids)
    texts = sample_texts()
    extra_rows = [(None, texts[-40], None), *[(900, texts[-38], None)] * 2]
    encoded = bpe.encode_texts(
        documents(spark, texts, extra_rows), chunk_bytes=chunk_bytes
    )
    input_rows = [*enumerate(texts), *(row[:2] for row in extra_rows)]
    expected = [
        (doc_id, encode_to_bytes(library, text), text or "")
        for doc_id, text in input_rows
    ]
    assert collect_sorted_rows(bpe.decode_tokens(encoded)) == sorted(expected, key=repr)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_word_cache_does_not_change_token_ids(codec, library, texts):
    actual = codec.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [encode_to_bytes(library, text) for text in texts]


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.integers(90, 260) | st.integers(50_250, 50_260)))
def test_decoding_arbitrary_ids_matches_library(codec, library, ids):
    actual = codec.decode(pa.array([np.array(ids, "<u4").tobytes(), None]))
    assert actual.to_pylist() == [library.decode(ids, skip_special_tokens=False), ""]


def test_shared_passage_at_different_offsets_is_encoded_once(spark):
    docs = documents(
        spark, [f"{generate_text(n, n)} {generate_text(99, 3_000)}" for n in range(5)]
    )
    texts = docs.select("doc_id", "text")
    chunk_refs = (
        bpe._find_shared_chunk_refs(texts, 256).toPandas().groupby("chunk")["encodes"]
    )
    assert set(chunk_refs.sum()) == {1} and (chunk_refs.size() == 5).sum() > 40


def test_repairs_chunk_boundaries_with_custom_pre_tokenizer(
    spark, vocabulary_file, tmp_path
):
    tokenizer = Tokenizer.from_file(str(vocabulary_file))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    tokenizer.save(str(tmp_path / "other.json"))
    texts = sample_texts()[-20:]
    actual = bpe.encode_texts(
        documents(spark, texts), str(tmp_path / "other.json"), chunk_bytes=8
    )
    assert [row.token_ids for row in sorted(actual.collect())] == [
        encode_to_bytes(tokenizer, t) for t in texts
    ]


def test_ignores_truncation_and_padding_config(
    spark, vocabulary_file, library, tmp_path
):
    tokenizer = Tokenizer.from_file(str(vocabulary_file))
    tokenizer.enable_truncation(4)
    tokenizer.enable_padding(length=64)
    tokenizer.save(str(tmp_path / "limited.json"))
    actual = bpe.encode_texts(
        documents(spark, [generate_text(1, 9)]), str(tmp_path / "limited.json")
    )
    assert actual.first().token_ids == encode_to_bytes(library, generate_text(1, 9))


def test_rejects_vocabulary_with_normalizer(spark, vocabulary_file, tmp_path):
    config = json.loads(vocabulary_file.read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lowering.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_vocabulary(spark, str(tmp_path / "lowering.json"))


def test_empty_input_returns_no_rows(spark):
    assert bpe.decode_tokens(bpe.encode_texts(documents(spark, []))).collect() == []
