"""Tokenization, n-gram extraction and sharding for a word-level language model.

Each word produces up to three tokens: a case marker if it has uppercase letters, its lowercased
stem, and its trailing punctuation. This lets the model learn sentence boundaries even around
out-of-vocabulary words. Stems are identified by 64-bit hashes, with no vocabulary size limit. A word
equal to the previous two becomes ``REPEAT``, which is never learned, so repetition is penalized as
heavily as unknown text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wardflow.llm import arrays
from wardflow.llm.words import HASH_MULTIPLIER, TokenizedTexts

# BOUNDARY means start of text in a context and end of text as a token. NOTHING is an absent token.
MARKS = NOTHING, BOUNDARY, REPEAT, CAPITALIZED, OTHER_CAPITALS = range(5)

PUNCTUATION = ".,;:!?"


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a lookup table of hashes, each token's index into it, and each token's text index.

    Every text with at least one word ends with ``BOUNDARY``. Texts must be valid UTF-8.
    """
    words = TokenizedTexts(texts)
    encoded = pc.dictionary_encode(words.column())
    special_tokens = np.array(
        [[REPEAT, NOTHING, NOTHING], [BOUNDARY, NOTHING, NOTHING]], np.uint64
    )
    token_table = np.vstack(
        [_tokenize_words(encoded.dictionary.view(pa.string())), special_tokens]
    )

    word_ids = encoded.indices.to_numpy().astype(np.int64)
    is_repeat = np.zeros(len(words) + 1, bool)
    is_repeat[1:-1] = word_ids[1:] == word_ids[:-1]
    is_repeat[words.offsets] = False
    word_ids[1:][is_repeat[1:-1] & is_repeat[:-2]] = len(token_table) - 2
    word_ids = np.insert(
        word_ids, words.offsets[1:][words.counts > 0], len(token_table) - 1
    )

    text_indices = arrays.offsets_to_parent_indices(
        arrays.lengths_to_offsets(words.counts + (words.counts > 0))
    )
    word_positions, token_offsets = np.nonzero(
        (token_table != NOTHING).take(word_ids, axis=0)
    )
    return (
        token_table.ravel(),
        3 * word_ids[word_positions] + token_offsets,
        text_indices[word_positions],
    )


def _tokenize_words(words: pa.Array) -> np.ndarray:
    """Return one row per word: its case marker, stem hash and trailing punctuation hash."""
    stems = pc.ascii_rtrim(words, PUNCTUATION)
    lowercase_stems = pc.utf8_lower(stems)
    case_markers = pc.if_else(pc.utf8_is_title(stems), CAPITALIZED, OTHER_CAPITALS)
    case_tokens = (
        pc.if_else(pc.equal(stems, lowercase_stems), NOTHING, case_markers)
        .to_numpy()
        .astype(np.uint64)
    )
    data, offsets = arrays.flatten_bytes(words)
    split_offsets = np.repeat(offsets, 2)[:-1]
    split_offsets[1::2] += pc.binary_length(stems).to_numpy()
    punctuation_hashes = _hash_tokens(arrays.to_binary_column(data, split_offsets))[
        1::2
    ]
    return np.column_stack(
        [case_tokens, _hash_tokens(lowercase_stems), punctuation_hashes]
    )


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    words = TokenizedTexts(tokens)
    hashes = np.full(len(tokens), NOTHING, np.uint64)
    hashes[words.counts > 0] = words.hashes()
    return hashes


def compute_ngram_keys(token_rows: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit key for each column of tokens. A unigram's key is the token itself."""
    keys = token_rows[0]
    for row in token_rows[1:]:
        keys = arrays.mix64(keys * HASH_MULTIPLIER + row)
    return keys


@dataclass(frozen=True)
class ShardLayout:
    """Token encoding and n-gram shard assignment. The layout does not affect model probabilities.

    The ``frequent`` tokens, special tokens first, are encoded as their indices in that array, which
    compress well. N-grams are sharded by their nearest context token. To limit skew, hot tokens are
    salted with a second token and spread over the number of shards given in ``splits``, whose last
    entry applies to all remaining tokens. ``NOTHING``, the unigram context, is also salted.
    """

    shards: int
    frequent: np.ndarray
    splits: np.ndarray

    @classmethod
    def of(
        cls, token_counts: dict[int, int], total_tokens: int, shards: int
    ) -> ShardLayout:
        """Build a layout from the counts of the most frequent tokens, given in descending order."""
        token_counts = dict.fromkeys(MARKS, 0) | token_counts
        splits = [
            min(1 + 2 * shards * count // max(total_tokens, 1), shards)
            for count in token_counts.values()
        ]
        splits = [
            shards,
            *splits[1 : len(MARKS)],
            *(n for n in splits[len(MARKS) :] if n > 1),
            1,
        ]
        frequent = np.array(list(token_counts), np.int64).view(np.uint64)
        return cls(shards, frequent, np.array(splits, np.uint64))

    def ngrams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token and the index of its source text.

        Each column is one n-gram: its context from nearest to farthest, followed by its token.
        """
        hashes, token_indices, text_indices = tokenize(texts)
        ranks = pd.Index(self.frequent).get_indexer(hashes)
        ngrams = np.full((order, len(token_indices)), BOUNDARY, np.uint64)
        ngrams[-1] = np.where(ranks < 0, hashes, ranks.astype(np.uint64))[token_indices]
        ngrams[0, 1:] = ngrams[-1, :-1]
        for lag in range(1, order - 1):
            ngrams[lag, 1:] = np.where(
                ngrams[0, 1:] == BOUNDARY, BOUNDARY, ngrams[lag - 1, :-1]
            )
        return ngrams, text_indices

    def splits_of(self, contexts: np.ndarray) -> np.ndarray:
        return self.splits[np.minimum(contexts, len(self.splits) - 1).view(np.int64)]

    def shard_of(self, contexts: np.ndarray, salt_tokens: np.ndarray) -> np.ndarray:
        base_shard = (contexts * HASH_MULTIPLIER >> 32) * self.shards >> 32
        shard_offset = (salt_tokens * HASH_MULTIPLIER >> 32) * self.splits_of(
            contexts
        ) >> 32
        return (base_shard + shard_offset).astype(np.uint32) % self.shards
