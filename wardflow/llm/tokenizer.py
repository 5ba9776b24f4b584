"""Batch encoding and decoding of text with a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardflow.llm import arrays

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Token ids are stored as binary values of little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

# Maximum number of words whose token ids a codec caches.
WORD_CACHE_SIZE = 500_000

_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Lookup table of bytes that can end the UTF-8 encoding of a Unicode whitespace character.
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_BYTES_PER_CALL = 1 << 16


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Validate and broadcast a ``tokenizers`` file, by default the one in ``TOKENIZER_DIR``."""
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_bytes()
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or (config["decoder"] or {}).get("type") != "ByteLevel"
        or any(
            step.get("add_prefix_space")
            for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        )
        or any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    ):
        raise ValueError(
            "the vocabulary must be byte-level and leave its input unchanged"
        )
    splits_at_spaces = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not any(
            char.isspace() for token in added_tokens for char in token["content"]
        )
    )
    codec_args = tokenizer_json, _build_token_bytes(config), splits_at_spaces
    return spark.sparkContext.broadcast({"parts": codec_args})


def get_codec(vocabulary: Broadcast) -> Codec:
    """Return this worker's codec, cached on the broadcast value so later tasks reuse it."""
    if "codec" not in vocabulary.value:
        vocabulary.value["codec"] = Codec(*vocabulary.value["parts"])
    return vocabulary.value["codec"]


def _build_token_bytes(config: dict) -> list[bytes]:
    """Return the bytes of each token, indexed by token id.

    Vocabularies represent unprintable bytes as characters starting at U+0100.
    """
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    unicode_to_byte = {256 + i: byte for i, byte in enumerate(unprintable)}
    token_bytes = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    for token, token_id in config["model"]["vocab"].items():
        if token_id not in token_bytes:
            token_bytes[token_id] = token.translate(unicode_to_byte).encode("latin-1")
    return [token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 1)]


def find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return byte offsets where whitespace follows non-whitespace.

    The standard byte-level pre-tokenizer always splits at these offsets.
    """
    candidates = np.flatnonzero(data[1:] <= 0x20) + 1
    return candidates[
        _IS_WHITESPACE[data[candidates]]
        & ~_IS_WHITESPACE_END_BYTE[data[candidates - 1]]
    ]


class Codec:
    """An encoder and decoder that give the same results as the ``tokenizers`` library."""

    def __init__(
        self, tokenizer_json: bytes, token_bytes: list[bytes], splits_at_spaces: bool
    ):
        self.spellings = token_bytes
        self._splits_at_spaces = splits_at_spaces
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_buffer(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._spelled = pa.array(self.spellings, pa.large_binary())
        self._sizes = pc.binary_length(self._spelled).to_numpy()
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.binary())

    def encode_one(self, text: bytes) -> list[int]:
        """Encode a single short UTF-8 text as token ids."""
        return self._library_ids([text.decode()])[0]

    def starts_word(self, previous_id: int, token_id: int) -> bool:
        """Return whether there is a word boundary between two consecutive tokens."""
        first_byte = self.spellings[token_id][0]
        previous_byte = self.spellings[previous_id][-1]
        return _IS_WHITESPACE[first_byte] and not _IS_WHITESPACE_END_BYTE[previous_byte]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids, treating null as empty.

        If the vocabulary splits on whitespace, BPE merges run only once per distinct word.
        """
        data, offsets = arrays.flatten_bytes(texts)
        if not self._splits_at_spaces:
            return self._encode_parts(data, offsets, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[find_word_starts(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        num_cached = len(self._words)
        batch_words = arrays.to_binary_column(data, boundaries)
        words = pc.dictionary_encode(pa.concat_arrays([self._words, batch_words]))
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(words.dictionary[num_cached:])]
        )
        self._words = words.dictionary[:WORD_CACHE_SIZE]
        self._word_ids = word_ids[:WORD_CACHE_SIZE]
        ids, id_offsets = arrays.flatten_bytes(
            word_ids.take(words.indices[num_cached:])
        )
        return arrays.to_binary_column(
            ids, id_offsets[np.searchsorted(boundaries, offsets)]
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        packed, offsets = arrays.flatten_bytes(packed_ids)
        ids = packed.view(TOKEN_DTYPE)
        valid_ids = pa.array(ids, mask=ids >= len(self._spelled))
        data, token_offsets = arrays.flatten_bytes(self._spelled.take(valid_ids))
        texts = arrays.to_binary_column(
            data, token_offsets[offsets // TOKEN_DTYPE.itemsize]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._library.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, splitting wherever adjacent words could merge."""
        data, offsets = arrays.flatten_bytes(words)
        needs_split = ~np.isin(offsets, find_word_starts(data), kind="table")
        needs_split[::64] = True
        return self._encode_parts(data, offsets[needs_split], offsets)

    def _encode_parts(
        self, data: np.ndarray, chunk_offsets: np.ndarray, row_offsets: np.ndarray
    ) -> pa.Array:
        """Encode each chunk and split the ids into rows. Both offset arrays index into ``data``."""
        texts = arrays.to_binary_column(data, chunk_offsets).cast(pa.string())
        id_batches = [np.empty(0, TOKEN_DTYPE)]
        for start, end in arrays.split_ranges_by_size(
            np.diff(chunk_offsets), _BYTES_PER_CALL
        ):
            encoded = self._library_ids(texts[start:end].to_pylist())
            id_batches.append(np.fromiter(chain.from_iterable(encoded), TOKEN_DTYPE))
        ids = np.concatenate(id_batches)
        return arrays.to_binary_column(
            ids,
            np.searchsorted(arrays.lengths_to_offsets(self._sizes[ids]), row_offsets),
        )
