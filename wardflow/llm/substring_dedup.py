"""Substring deduplication with sharded Aho-Corasick automata.

1. *Generate candidates.* Each window of words is keyed by its anchor, the n-gram in it with the
   lowest hash (winnowing, Schleimer et al. 2003). Equal windows have equal anchors, so only
   passages whose anchor occurs more than once can be duplicates, and only those are shuffled.
2. *Verify.* Candidates are grouped by anchor and compared word by word. Verified duplicates are
   called phrases. Hashes only route text, so a collision never causes a false match.
3. *Match.* Documents are partitioned into shards of bounded size. Each shard builds an automaton
   from its own phrases and scans all its documents with it, so the cost is linear in the corpus
   size rather than corpus size times shard count.

Candidates are deduplicated within each shard. The windows of a skewed (very frequent) anchor are
counted individually in a regular aggregation, so no single task has to hold them all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.llm import arrays
from wardflow.llm.frames import (
    ARROW_BATCH_SETTING,
    ARROW_BATCH_SIZE,
    PARTITIONS_SETTING,
    num_partitions_for,
    stored,
)
from wardflow.llm.words import TokenizedTexts, hash_ngrams
from wardflow.operators.joins import join_lookup

ANCHOR_WORDS = 10

# Maximum number of phrase words per automaton. Each word takes about 160 bytes.
AUTOMATON_WORDS = 400_000

_RESERVED_COLUMNS = {
    "doc_id",
    "text",
    "_shard",
    "n_words",
    "n_removed",
    "removed",
    "kept_text",
}
_CANDIDATE_SCHEMA = "shard long, anchor long, passage binary, times long"
_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows and hash the remaining text."""
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    deduplicated = remove_repeated_passages(docs, window=35)
    normalized = F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    digest = F.sha2(F.coalesce(F.trim(normalized), F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    carry: Sequence[str] = (),
    shard_bytes: int = 1 << 20,
    crowded_anchor: int = 500,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Returns one row per input row, with ``doc_id``, the ``carry`` passthrough columns, ``n_words``,
    ``n_removed``, the ``removed`` spans (0-based word positions, end exclusive) and ``kept_text``.
    A ``carry`` column named like another output column, ``text`` or ``_shard`` raises an error.

    All occurrences are removed, including those within one document, so no tie-breaking is needed.
    Duplicate rows count as repeats of each other. Words are split on ASCII whitespace and compared
    exactly. The remaining text preserves its whitespace, and a text with no removals, including a
    null or empty one, is returned unchanged. Texts are never truncated, a null ``doc_id`` is passed
    through, and empty input returns no rows.

    ``shard_bytes`` (target shard size) and ``crowded_anchor`` (the count above which an anchor is
    treated as skewed) affect only the execution plan.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    if conflicts := {name.lower() for name in carry} & _RESERVED_COLUMNS:
        raise ValueError(f"rename {', '.join(sorted(conflicts))} to carry it")
    docs = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *carry
    )
    num_shards = num_partitions_for(
        docs.agg(F.sum(F.octet_length("text"))).first()[0], shard_bytes
    )
    sharded = docs.withColumn(
        "_shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_shards))
    )
    anchors = stored(_find_repeated_anchors(sharded, window))

    def apply_per_shard(other: DataFrame, func, schema) -> DataFrame:
        cogrouped = sharded.groupBy("_shard").cogroup(other.groupBy("shard"))
        return cogrouped.applyInArrow(func, schema)

    def get_candidates(selected_anchors: DataFrame, singly: bool) -> DataFrame:
        return apply_per_shard(
            selected_anchors.drop("times"),
            lambda rows, shard_anchors: _generate_candidates(
                rows, shard_anchors, window, singly
            ),
            _CANDIDATE_SCHEMA,
        )

    candidates = get_candidates(
        anchors.filter(F.col("times") <= crowded_anchor), singly=False
    )
    num_buckets = max(
        num_shards, 4 * int(docs.sparkSession.conf.get(PARTITIONS_SETTING))
    )
    phrases = (
        candidates.withColumn("anchor", F.pmod("anchor", F.lit(num_buckets)))
        .groupBy("anchor")
        .applyInArrow(
            lambda rows: _verify_candidates(rows, window), "shard long, passage binary"
        )
    )
    skewed = anchors.filter(F.col("times") > crowded_anchor)
    if not skewed.isEmpty():
        phrases = phrases.unionByName(
            _verify_candidates_by_count(get_candidates(skewed, singly=True))
        )
    schema = StructType(
        [*docs.drop("text").schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return apply_per_shard(phrases, _remove_phrases, schema)


def _find_repeated_anchors(sharded: DataFrame, window: int) -> DataFrame:
    """Return each shard's anchors that repeat in the corpus, with their corpus-wide counts."""

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            words = TokenizedTexts(batch["text"])
            anchors, starts, _ = _find_anchor_runs(words, window)
            shard_ids = batch["_shard"].take(
                np.searchsorted(words.offsets, starts, "right") - 1
            )
            occurrences = pa.table({"anchor": anchors, "shard": shard_ids})
            grouped = occurrences.group_by(["anchor", "shard"], use_threads=False)
            yield from grouped.aggregate([([], "count_all")]).to_batches()

    partial_counts = sharded.select("_shard", "text").mapInArrow(
        count_anchors, "anchor long, shard long, count_all long"
    )
    totals = partial_counts.groupBy("anchor").agg(F.sum("count_all").alias("times"))
    repeated = totals.filter(F.col("times") > 1)
    return join_lookup(partial_counts.drop("count_all"), repeated, ["anchor"], "inner")


def _find_anchor_runs(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, start position and length of each run of windows sharing an anchor."""
    starts = words.window_starts(window)
    ngram_size = min(ANCHOR_WORDS, (window + 1) // 2)
    hashes = hash_ngrams(words.hashes(), ngram_size)
    position_mask = np.uint64(0xFFFFFFFF)
    rolling_min = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    ngrams_per_window = window - ngram_size + 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span += step
    positions = (rolling_min[starts] & position_mask).astype(np.int64)
    runs = arrays.find_run_starts(positions)
    return (
        hashes[positions[runs]].view(np.int64),
        starts[runs],
        np.diff(runs, append=len(starts)),
    )


def _generate_candidates(
    docs: pa.Table, shard_anchors: pa.Table, window: int, singly: bool
) -> pa.Table:
    """Return a shard's distinct passages for ``shard_anchors``, with occurrence counts.

    If ``singly`` is true, emit individual windows instead of one passage per run of windows.
    """
    words = TokenizedTexts(
        docs["text"] if len(shard_anchors) else pa.array([], pa.string())
    )
    anchors, starts, run_lengths = _find_anchor_runs(words, window)
    mask = pc.is_in(anchors, arrays.whole(shard_anchors["anchor"])).to_numpy(
        zero_copy_only=False
    )
    anchors = anchors[mask]
    starts = starts[mask]
    run_lengths = run_lengths[mask]
    if singly:
        anchors = np.repeat(anchors, run_lengths)
        starts = arrays.concat_ranges(starts, run_lengths)
        run_lengths = 1
    counts = Counter(
        zip(anchors.tolist(), words.passages(starts, starts + run_lengths + window - 2))
    )
    return pa.table(
        {
            "shard": pa.repeat(docs["_shard"][0], len(counts)),
            "anchor": pa.array([anchor for anchor, _ in counts], pa.int64()),
            "passage": pa.array([passage for _, passage in counts], pa.binary()),
            "times": pa.array(counts.values(), pa.int64()),
        }
    )


def _verify_candidates(candidates: pa.Table, window: int) -> pa.Table:
    """Return the maximal spans of each candidate in which every window occurs more than once."""
    words = TokenizedTexts(candidates["passage"])
    starts = words.window_starts(window)
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    window_ids = _assign_window_ids(words, window)[starts]
    is_repeated = (
        np.bincount(window_ids, candidates["times"].to_numpy()[row_indices])[window_ids]
        > 1
    )
    starts = starts[is_repeated]
    row_indices = row_indices[is_repeated]
    runs = arrays.find_run_starts(starts + row_indices - np.arange(len(starts)))
    last_positions = starts[runs] + np.diff(runs, append=len(starts)) + window - 2
    phrases = pa.array(words.passages(starts[runs], last_positions), pa.binary())
    return pa.table(
        {"shard": candidates["shard"].take(row_indices[runs]), "passage": phrases}
    )


def _assign_window_ids(words: TokenizedTexts, window: int) -> np.ndarray:
    """Assign ids by prefix doubling, so windows share an id if and only if they are equal."""
    ids = pc.dictionary_encode(words.column()).indices.to_numpy()
    span = 1
    while span < window:
        step = min(span, window - span)
        pairs = ids[:-step].astype(np.int64) << 32 | ids[step:]
        ids = pc.dictionary_encode(pairs).indices.to_numpy()
        span = span + step
    return ids


def _verify_candidates_by_count(windows: DataFrame) -> DataFrame:
    normalized = F.regexp_replace(
        F.col("passage").cast("string"), r"[\x20\x09-\x0D]+", " "
    )
    windows = windows.select(
        "shard", normalized.cast("binary").alias("passage"), "times"
    )
    totals = windows.groupBy("passage").agg(F.sum("times").alias("total"))
    repeated = totals.filter(F.col("total") > 1)
    return join_lookup(windows.drop("times"), repeated, ["passage"], "left_semi")


def _build_coverage_mask(words: TokenizedTexts, phrases: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words covered by any phrase match."""
    max_ends = np.zeros(len(words), np.int64)
    text_words = words.column()
    for start, end in arrays.split_ranges_by_size(
        TokenizedTexts(phrases).counts, AUTOMATON_WORDS
    ):
        match_starts, match_ends = _find_phrase_occurrences(
            text_words, TokenizedTexts(phrases[start:end])
        )
        within_doc = (
            match_ends
            <= words.offsets[np.searchsorted(words.offsets, match_starts, "right")]
        )
        np.maximum.at(max_ends, match_starts[within_doc], match_ends[within_doc])
    return np.maximum.accumulate(max_ends) > np.arange(len(words))


def _find_phrase_occurrences(
    text_words: pa.Array, phrases: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Match phrases with Aho-Corasick and return their word ranges (end exclusive).

    Each word is encoded as two characters from disjoint alphabets. This keeps matches aligned to
    word boundaries and node fan-out low, which matters because the automaton scans edges linearly.
    """
    phrase_words = pc.dictionary_encode(phrases.column())
    unknown_id = len(phrase_words.dictionary)
    base = int(unknown_id**0.5) + 1

    def encode_ids(word_ids: pa.Array) -> str:
        high, low = np.divmod(word_ids.to_numpy(), base)
        return (
            np.stack([high + 1, low + base + 1], 1)
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )

    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    encoded = encode_ids(phrase_words.indices)
    offsets = (2 * phrases.offsets).tolist()
    for start, end in zip(offsets, offsets[1:]):
        automaton.add_word(encoded[start:end])
    automaton.make_automaton()
    matches = automaton.iter(
        encode_ids(
            pc.index_in(text_words, phrase_words.dictionary).fill_null(unknown_id)
        )
    )
    last_positions, lengths = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )
    return (last_positions + 1 - lengths) // 2, (last_positions + 1) // 2


def _remove_phrases(docs: pa.Table, phrases: pa.Table) -> pa.Table:
    """Remove all occurrences of a shard's phrases from its documents."""
    texts = arrays.whole(docs["text"])
    words = TokenizedTexts(texts)
    covered = np.flatnonzero(
        _build_coverage_mask(words, pc.unique(arrays.whole(phrases["passage"])))
    )
    doc_indices = np.searchsorted(words.offsets, covered, "right") - 1
    runs = arrays.find_run_starts(covered + doc_indices - np.arange(len(covered)))
    starts = covered[runs]
    span_docs = doc_indices[runs]
    ends = starts + np.diff(runs, append=len(covered))
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[span_docs], ends - words.offsets[span_docs]],
        ["start", "end"],
    )
    cleaned_texts = _remove_spans(words, span_docs, starts, ends)
    result_columns = {
        "n_words": words.counts,
        "n_removed": np.bincount(doc_indices, minlength=len(docs)),
        "removed": arrays.to_list_column(
            spans, np.searchsorted(span_docs, np.arange(len(docs) + 1))
        ),
        "kept_text": pc.if_else(
            texts.is_valid(), cleaned_texts, pa.scalar(None, pa.string())
        ),
    }
    passthrough = docs.drop_columns(["text", "_shard"])
    return pa.table(
        {**dict(zip(passthrough.column_names, passthrough.columns)), **result_columns}
    )


def _remove_spans(
    words: TokenizedTexts, span_docs: np.ndarray, starts: np.ndarray, after: np.ndarray
):
    """Remove the word spans ``[starts, after)`` and their trailing whitespace from each text.

    For a span at the end of a text, remove the whitespace back to the previous word instead.
    """
    is_prefix = starts == words.offsets[span_docs]
    is_suffix = after == words.offsets[span_docs + 1]
    byte_starts = np.where(
        is_suffix & ~is_prefix, words.ends[starts - 1], words.starts[starts]
    )
    byte_ends = np.where(
        is_suffix, words.ends[after - 1], words.starts[after - is_suffix]
    )
    retained_ranges = zip(
        [0, *byte_ends.tolist()], [*byte_starts.tolist(), len(words.data)]
    )
    data = np.concatenate([words.data[start:end] for start, end in retained_ranges])
    bytes_removed = np.bincount(
        span_docs, byte_ends - byte_starts, len(words.counts)
    ).astype(np.int64)
    offsets = arrays.lengths_to_offsets(np.diff(words.text_offsets) - bytes_removed)
    return arrays.to_binary_column(data, offsets).cast(pa.string())


# Brute-force DuckDB reference query for `repeated_passages`.
REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS passage
    FROM places
), counted AS (
    SELECT *, place + 35 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows
), judged AS (
    SELECT doc_id, place, word, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING
    ) AS removed
    FROM counted
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
