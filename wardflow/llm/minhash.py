"""Near-duplicate detection with bottom-k sketches (Broder 1997; Cohen and Kaplan 2007).

All shingles use a single hash function, and a document's sketch is its ``k`` lowest hashes.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Find overlapping sketches through inverted lists of their hashes. True matches share many
   lists, so each document can skip its longest lists, which tend to come from boilerplate.
3. Estimate similarity from the ``k`` lowest hashes in the union of two sketches. Merge pairs that
   are not far below the threshold into candidate clusters.
4. Shuffle each text once, to its cluster, and verify pairs by exact Jaccard on the full sets.

A common shingle such as "of the" would put much of the corpus in one list. To limit this skew,
lists for shingles of fewer than five words are also keyed by the next hashes in the sketch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import arrays
from wardflow.llm.components import Comparer, connect_within_groups
from wardflow.llm.frames import ARROW_BATCH_SETTING, ARROW_BATCH_SIZE, stored
from wardflow.llm.words import TokenizedTexts, hash_ngrams
from wardflow.operators.joins import join_lookup
from wardflow.sources.readers import ensure_min_parallelism

_WORDS_PER_LIST_KEY = 5
_ROW_WEIGHT = 256
_PADDING = np.iinfo(np.int64).max


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the documents in ``data_dir`` by word-bigram Jaccard similarity of at least 0.8."""
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)
    )
    docs = ensure_min_parallelism(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return find_near_duplicate_texts(docs, shingle_words=2)


def find_near_duplicate_texts(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 64,
    miss_rate: float = 1e-6,
    block_shingles: int = 1 << 18,
    with_text_hash: bool = False,
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest ID in the connected component)
    and ``kept`` (whether the row has that ID) for each row. Texts are split on ASCII whitespace,
    with A-Z lowercased, and are never truncated. A text shorter than one shingle counts as a single
    shingle; null or blank texts have no shingles and match nothing. Rows with a null ID are dropped,
    duplicate rows get the same result, and empty input returns no rows. ``with_text_hash`` adds
    each text's ``xxhash64`` as ``text_hash`` to distinguish rows that share an ID.

    Every match is verified on the full sets of 63-bit shingle hashes. The inverted lists and the
    sketch estimate each miss a pair exactly at the threshold with probability ``miss_rate``.
    ``block_shingles`` bounds memory per task and does not affect the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold lies in (0, 1] and a shingle has at least one word"
        )
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs = docs.filter(F.col("doc_id").isNotNull())
    sketches_df = stored(_compute_sketches(docs, shingle_words, sketch_size))
    deduped_df = stored(
        sketches_df.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            F.first("n_shingles").alias("size"),
            F.first("sketch").alias("payload"),
        )
    )
    candidate_clusters_df = connect_within_groups(
        _build_inverted_lists(
            deduped_df, shingle_words, sketch_size, threshold, miss_rate
        ),
        deduped_df.select("node", "payload"),
        _make_sketch_comparer(sketch_size, threshold, miss_rate),
        block_shingles,
    )
    members_df = candidate_clusters_df.union(
        candidate_clusters_df.select("root", "root").distinct()
    )
    components_df = connect_within_groups(
        members_df.join(deduped_df, "node").select(
            F.col("root").alias("group"),
            "node",
            (F.col("size") + _ROW_WEIGHT).alias("weight"),
            F.lit(1).alias("overlap"),
        ),
        docs.select(F.col("doc_id").alias("node"), F.col("text").alias("payload")),
        _make_jaccard_comparer(shingle_words, Fraction(str(threshold))),
        block_shingles,
    )
    component_lookup_df = deduped_df.join(components_df, "node", "left").select(
        "digest", "node", "root"
    )
    component_id = F.coalesce("root", "node", "doc_id")
    return join_lookup(
        sketches_df.drop("sketch"), component_lookup_df, ["digest"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("doc_id") == component_id).alias("kept"),
        *(["text_hash"] if with_text_hash else []),
    )


def hash_shingles(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 63-bit shingle hashes of each text."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, shingle_words)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= shingle_words:
            shingle_hashes = ngram_hashes[start : end - shingle_words + 1]
        else:
            shingle_hashes = hash_ngrams(word_hashes[start:end], max(end - start, 1))
        shingle_hashes = np.sort(shingle_hashes >> np.uint64(1)).view(np.int64)
        yield shingle_hashes[arrays.find_run_starts(shingle_hashes)]


def _compute_sketches(
    docs: DataFrame, shingle_words: int, sketch_size: int
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            shingle_sets = list(hash_shingles(batch["text"], shingle_words))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "sketch": pa.array(
                        [hashes[:sketch_size] for hashes in shingle_sets],
                        pa.list_(pa.int64()),
                    ),
                }
            )

    schema = "doc_id long, text_hash long, n_shingles long, digest binary, sketch array<long>"
    return docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        sketch_batches, schema
    )


def _build_inverted_lists(
    deduped_df: DataFrame,
    shingle_words: int,
    sketch_size: int,
    threshold: float,
    miss_rate: float,
) -> DataFrame:
    """Return one row per sketch hash, keyed by that hash and the next ``run_length - 1``.

    Runs wrap around the sketch. Each unshared hash therefore breaks at most ``run_length - 1`` runs
    of shared hashes, so small sets at the threshold are guaranteed to share a fraction of their runs.
    """
    run_length = math.ceil(_WORDS_PER_LIST_KEY / shingle_words)
    while (
        guaranteed_fraction := 1 - run_length * (1 - threshold)
    ) < 0.3 and run_length > 1:
        run_length -= 1
    min_overlap = max(
        _min_shared_runs(sketch_size, run_length, threshold, miss_rate), 1
    )
    sketch = F.col("payload")

    def build_list_key(value: Column, position: Column) -> Column:
        return F.xxhash64(
            value,
            *(
                sketch[(position + step) % F.size(sketch)]
                for step in range(1, run_length)
            ),
        )

    return deduped_df.select(
        F.explode(F.transform(sketch, build_list_key)).alias("group"),
        "node",
        F.lit(_ROW_WEIGHT).alias("weight"),
        F.least(
            F.lit(min_overlap), F.ceil(F.col("size") * guaranteed_fraction - 1e-9)
        ).alias("overlap"),
    )


def _min_shared_runs(
    sketch_size: int, run_length: int, threshold: float, miss_rate: float
) -> int:
    """Return the ``miss_rate`` quantile of the shared-run count in a union sketch at the threshold."""
    # state_probs[streak, runs] is the probability of each state after the hashes processed so far.
    state_probs = np.zeros((run_length, sketch_size + 1))
    state_probs[0, 0] = 1
    for _ in range(sketch_size):
        completed_run_probs = np.roll(state_probs[-1], 1) * threshold
        state_probs = np.vstack(
            [state_probs.sum(0) * (1 - threshold), state_probs[:-1] * threshold]
        )
        state_probs[-1] += completed_run_probs
    return int((state_probs.sum(0).cumsum() <= miss_rate).sum())


def _make_sketch_comparer(
    sketch_size: int, threshold: float, miss_rate: float
) -> Comparer:
    """Build a comparer that accepts pairs whose union sketch has enough overlap to plausibly match."""
    min_shared = _min_shared_runs(sketch_size, 1, threshold, miss_rate)

    def prepare(payloads: pa.Array):
        sketches = arrays.to_padded_matrix(payloads, sketch_size, np.int64, _PADDING)

        def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            merged = np.empty((len(candidates), 2 * sketch_size), np.int64)
            merged[:, :sketch_size], merged[:, sketch_size:] = (
                sketches[row],
                sketches[candidates],
            )
            merged.sort(axis=1)
            is_valid = merged[:, 1:] != _PADDING
            is_shared = (merged[:, 1:] == merged[:, :-1]) & is_valid
            rank = 1 + np.cumsum(is_valid & ~is_shared, axis=1)
            num_shared = (is_shared & (rank <= sketch_size)).sum(1)
            union_size = rank[:, -1]
            return num_shared >= np.where(
                union_size < sketch_size, threshold * union_size - 1e-9, min_shared
            )

        return is_similar

    return prepare


def _make_jaccard_comparer(shingle_words: int, threshold: Fraction) -> Comparer:
    def prepare(texts: pa.Array):
        shingle_sets = list(hash_shingles(texts, shingle_words))
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        offsets = arrays.lengths_to_offsets(sizes)
        shingles = pc.dictionary_encode(np.concatenate(shingle_sets))
        shingle_ids = shingles.indices.to_numpy()

        def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            is_in_row = np.zeros(len(shingles.dictionary), bool)
            is_in_row[shingle_ids[offsets[row] : offsets[row + 1]]] = True
            hits = is_in_row[
                shingle_ids[
                    arrays.concat_ranges(offsets[candidates], sizes[candidates])
                ]
            ]
            num_shared = np.add.reduceat(
                hits, arrays.lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union_size = sizes[row] + sizes[candidates] - num_shared
            return (
                num_shared * threshold.denominator >= union_size * threshold.numerator
            )

        return is_similar

    return prepare
