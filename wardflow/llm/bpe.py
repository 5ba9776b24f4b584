"""BPE encoding and decoding, with text shared between documents encoded only once.

Texts are split by content-defined chunking with a 32-byte rolling hash (gear hashing, Xia et al.
2016), so a shared passage produces the same chunks regardless of its position. Only fingerprints
are shuffled to find chunks that occur in multiple documents. Each shared chunk is encoded from one
document and joined to the others. Chunk boundaries usually fall inside a word, so the tokens around
each boundary are re-encoded over a growing window until they match the original ids on both sides.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import arrays
from wardflow.llm.frames import (
    ARROW_BATCH_SETTING,
    ARROW_BATCH_SIZE,
    split_by_ids,
    stored,
)
from wardflow.llm.tokenizer import (
    Codec,
    get_codec,
    broadcast_vocabulary,
    find_word_starts,
)
from wardflow.operators.joins import join_lookup
from wardflow.sources.readers import ensure_min_parallelism

_GEAR_TABLE = arrays.mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_ENCODE_BYTES = 4 << 20


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)
    )
    docs = ensure_min_parallelism(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return encode_texts(docs, round_trip=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def encode_texts(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    round_trip: bool = False,
    chunk_bytes: int = 1024,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per row, exactly as ``tokenizers`` encodes the full text.

    ``token_ids`` is binary: little-endian unsigned 32-bit integers. No special tokens are added and
    nothing is truncated or padded. Null or empty text produces no tokens. Duplicate rows and rows
    with a null id are encoded normally, and empty input returns no rows. ``chunk_bytes``, the
    target chunk size, affects how much is reused but never the result. ``round_trip`` adds the same
    ``text`` column as :func:`decode_tokens` without the memory overhead of a second Python worker.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    chunk_refs = stored(_find_shared_chunk_refs(docs, chunk_bytes))
    encoded_chunks = _encode_shared_chunks(docs, chunk_refs, vocabulary, chunk_bytes)
    reusable_chunks = (
        chunk_refs.join(encoded_chunks, "chunk")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("chunk", "token_ids")).alias("reused"))
    )
    # Documents with no shared chunks go from the scan to the encoder without a shuffle.
    overlapping_docs, other_docs = split_by_ids(
        docs, stored(chunk_refs.select("doc_id").distinct())
    )
    encoder_input = overlapping_docs.join(
        reusable_chunks, "doc_id", "left"
    ).unionByName(other_docs, allowMissingColumns=True)

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, limit=_ENCODE_BYTES):
            codec = get_codec(vocabulary)
            chunks = _Chunks(batch["text"], chunk_bytes)
            ids_by_chunk = dict(
                zip(
                    *(
                        field.to_pylist()
                        for field in batch["reused"].flatten().flatten()
                    )
                )
            )
            ids_by_chunk |= chunks.encode(
                codec, set(chunks.fingerprints) - ids_by_chunk.keys()
            )
            token_ids = [
                _merge_encoded_chunks(
                    codec, map(ids_by_chunk.get, chunks.fingerprints[start:end])
                )
                for start, end in pairwise(chunks.offsets.tolist())
            ]
            result = pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": token_ids}
            )
            yield (
                result.append_column("text", codec.decode(result[1]))
                if round_trip
                else result
            )

    schema = "doc_id long, token_ids binary"
    return encoder_input.mapInArrow(
        encode_documents, f"{schema}, text string" if round_trip else schema
    )


def decode_tokens(
    encoded_docs: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Decode ``token_ids`` into ``text``, including special tokens and preserving other columns.

    Null decodes to an empty string, unknown ids are skipped and invalid UTF-8 becomes U+FFFD.
    Empty input returns no rows.
    """
    vocabulary = broadcast_vocabulary(encoded_docs.sparkSession, vocabulary_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in batches:
            codec = get_codec(vocabulary)
            slices = arrays.slice_batches([pa.record_batch({"ids": token_ids})], "ids")
            yield pa.concat_arrays([codec.decode(batch["ids"]) for batch in slices])

    return encoded_docs.withColumn("text", decode("token_ids"))


class _Chunks:
    """Content-defined chunks of a batch; text ``t`` spans chunks ``offsets[t]:offsets[t + 1]``."""

    def __init__(self, texts: pa.Array, chunk_bytes: int):
        data, text_offsets = arrays.flatten_bytes(texts)
        boundaries = np.union1d(
            text_offsets, _find_chunk_boundaries(data, text_offsets, chunk_bytes)
        )
        self.offsets = np.searchsorted(boundaries, text_offsets)
        self._texts = arrays.to_binary_column(data, boundaries)
        view = memoryview(data)
        self.fingerprints = [
            xxhash.xxh3_128_digest(view[start:end])
            for start, end in pairwise(boundaries.tolist())
        ]

    def encode(self, codec: Codec, fingerprints: set[bytes]) -> dict[bytes, bytes]:
        """Encode the requested chunks and return their packed token ids, keyed by fingerprint."""
        chunk_indices = {
            digest: i
            for i, digest in enumerate(self.fingerprints)
            if digest in fingerprints
        }
        texts = self._texts.take(pa.array(chunk_indices.values(), pa.int64()))
        return dict(zip(chunk_indices, codec.encode(texts).to_pylist()))


def _find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Find character boundaries with a low rolling hash, at most one between two word starts."""
    rolling_hashes = _GEAR_TABLE[data]
    for shift in (1, 2, 4, 8, 16):
        rolling_hashes[shift:] += rolling_hashes[:-shift] << np.uint32(shift)
    boundaries = np.flatnonzero(rolling_hashes <= (2**32 - 1) // chunk_bytes)
    text_indices = np.searchsorted(offsets, boundaries, "right") - 1
    is_valid = (boundaries - offsets[text_indices] >= 32) & (
        data[boundaries] & 0xC0 != 0x80
    )
    boundaries = boundaries[is_valid]
    text_indices = text_indices[is_valid]
    return boundaries[
        arrays.find_run_starts(
            np.searchsorted(find_word_starts(data), boundaries) + text_indices
        )
    ]


def _find_shared_chunk_refs(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return (``doc_id``, ``chunk``) pairs for chunks that occur in multiple documents.

    ``encodes`` flags the document used to encode each chunk: the one with the lowest id.
    """

    def fingerprint_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            chunks = _Chunks(batch["text"], chunk_bytes)
            columns = {
                "doc_id": batch["doc_id"].take(
                    arrays.offsets_to_parent_indices(chunks.offsets)
                ),
                "chunk": pa.array(chunks.fingerprints, pa.binary()),
            }
            distinct_refs = (
                pa.table(columns)
                .group_by(list(columns), use_threads=False)
                .aggregate([])
            )
            yield from distinct_refs.to_batches()

    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    chunk_refs = stored(
        docs_with_id.mapInArrow(fingerprint_chunks, "doc_id long, chunk binary")
    )
    shared_chunks = (
        chunk_refs.groupBy("chunk")
        .agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"))
        .filter(F.col("lowest") < F.col("highest"))
    )
    shared_refs = join_lookup(chunk_refs, shared_chunks, ["chunk"], "inner")
    return shared_refs.select(
        "doc_id", "chunk", (F.col("doc_id") == F.col("lowest")).alias("encodes")
    )


def _encode_shared_chunks(
    docs: DataFrame, chunk_refs: DataFrame, vocabulary: Broadcast, chunk_bytes: int
) -> DataFrame:
    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, limit=_ENCODE_BYTES):
            codec = get_codec(vocabulary)
            fingerprints = set(batch["chunks"].flatten().to_pylist())
            ids_by_chunk = _Chunks(batch["text"], chunk_bytes).encode(
                codec, fingerprints
            )
            columns = [
                pa.array(ids_by_chunk.keys(), pa.binary()),
                pa.array(ids_by_chunk.values(), pa.binary()),
            ]
            yield pa.record_batch(columns, ["chunk", "token_ids"])

    assigned_chunks = stored(
        chunk_refs.filter(F.col("encodes"))
        .groupBy("doc_id")
        .agg(F.collect_set("chunk").alias("chunks"))
    )
    source_docs, _ = split_by_ids(docs, assigned_chunks.select("doc_id"))
    encoder_input = source_docs.join(assigned_chunks, "doc_id")
    return encoder_input.mapInArrow(encode_chunks, "chunk binary, token_ids binary")


def _merge_encoded_chunks(codec: Codec, chunks: Iterable[bytes]) -> bytes:
    token_ids = array("I")
    for chunk in chunks:
        _append_reencoding_boundary(codec, token_ids, array("I", chunk))
    return token_ids.tobytes()


def _append_reencoding_boundary(codec: Codec, left: array, right: array) -> None:
    """Append ``right`` to ``left`` in place, re-encoding the words around the boundary.

    The window doubles until, on each side, the outermost word's tokens are unchanged or the window
    reaches the end of the array.
    """
    if not left:
        left.extend(right)
        return

    def take_word_starts(ids: array, positions: range, count: int) -> list[int]:
        return list(
            islice(
                (i for i in positions if codec.starts_word(ids[i - 1], ids[i])), count
            )
        )

    n_words = 2
    while True:
        left_starts = take_word_starts(left, range(len(left) - 1, 0, -1), n_words)
        right_starts = take_word_starts(right, range(1, len(right)), n_words)
        head_end, start = left_starts[-2:] if len(left_starts) == n_words else (0, 0)
        tail_start, end = (
            right_starts[-2:]
            if len(right_starts) == n_words
            else (len(right), len(right))
        )
        head = left[start:head_end]
        tail = right[tail_start:end]
        text = b"".join(
            [codec.spellings[token] for token in left[start:] + right[:end]]
        )
        reencoded = array("I", codec.encode_one(text))
        if (
            reencoded[: len(head)] == head
            and reencoded[len(reencoded) - len(tail) :] == tail
        ):
            left[start:] = reencoded + right[end:]
            return
        n_words *= 2
