"""Tests for tokenizing and hashing text batches, including slices of larger batches."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import split_words
from wardflow.llm.arrays import slice_batches
from wardflow.llm.language_id import extract_spectra
from wardflow.llm.minhash import hash_shingles
from wardflow.llm.words import TokenizedTexts

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x00", "a", "B", "é", "abcdefgh", "x" * 39]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS).map("".join), min_size=1, max_size=8
)


@settings(max_examples=200, deadline=None, database=None)
@given(TEXTS, TEXTS)
def test_sliced_array_is_tokenized_and_hashed_by_content(prefix_texts, texts):
    tokenized = TokenizedTexts(
        pa.array(prefix_texts + texts, pa.string())[len(prefix_texts) :]
    )
    tokens = tokenized.column().to_pylist()
    hashes = tokenized.hashes().tolist()
    assert tokens == [word.encode() for text in texts for word in split_words(text)]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@settings(max_examples=200, deadline=None, database=None)
@given(TEXTS, st.integers(1, 200))
def test_text_features_are_independent_of_batching(texts, limit):
    def extract_features(column):
        feature_pairs = zip(extract_spectra(column), hash_shingles(column, 2))
        return [
            (ngrams.tolist(), shingles.tolist()) for ngrams, shingles in feature_pairs
        ]

    batches = slice_batches(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], limit=limit
    )
    expected = [extract_features(pa.array([text], pa.string()))[0] for text in texts]
    assert [
        features for batch in batches for features in extract_features(batch["text"])
    ] == expected
