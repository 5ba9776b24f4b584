"""Detect and collapse periodic runs of words, such as generation loops or broken template output.

A *basic factor* is a span of 1, 2, 4, ... words. The dictionary of basic factors (Karp, Miller
and Rosenberg 1972) assigns equal factors the same id, derived from the ids of their two halves.
Occurrences of a factor within a window of twice its length overlap or are adjacent, so they form an
arithmetic progression whose difference is the smallest period of the span they cover. Each
progression gives a candidate period, and merging those of adjacent factors recovers the full run.

A factor that occurs only once in its text cannot be half of a repeated factor and is pruned, so
typical prose finishes after two or three factor lengths. Only one length is in memory at a time,
words are compared by bytes rather than by hashes, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm import arrays
from wardflow.llm.words import TokenizedTexts

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = """doc_id long, n_words long, n_dropped long,
    runs array<struct<start: long, length: long, period: long>>, collapsed_text string"""


def find_periodic_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Find all periodic runs in each ``text`` and collapse each run to its first period.

    A run is a maximal span of words with smallest period ``q`` that is at least ``min_length``
    and ``min_repeats * q`` words long. Words are split on ASCII whitespace and compared exactly.
    Overlapping and nested runs are all reported.

    Returns ``doc_id``, ``n_words``, ``n_dropped`` (the number of words in any run after its first
    period), ``runs`` (zero-based ``start``, ``length``, ``period``; sorted by start, then period)
    and ``collapsed_text``, the remaining words joined by single spaces. A null or blank text has no
    runs and collapses to an empty string. Duplicate rows and rows with a null id are processed
    normally, and empty input returns no rows. Memory usage is linear in the longest text.
    """
    if min_repeats < 3:
        raise ValueError("a run repeats its period at least three times")

    def collapse_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            words = TokenizedTexts(batch["text"])
            tokens = words.column()
            doc_indices = arrays.offsets_to_parent_indices(words.offsets)
            runs = np.hstack(
                [
                    np.empty((3, 0), np.int64),
                    *_find_runs_by_factor_length(tokens, doc_indices),
                ]
            )
            runs = runs[:, runs[1] >= np.maximum(min_length, min_repeats * runs[2])]
            starts, lengths, periods = runs[:, np.lexsort((runs[2], runs[0]))]

            kept_indices = np.flatnonzero(
                ~_coverage_mask(starts + periods, starts + lengths, len(words))
            )
            kept_offsets = np.searchsorted(kept_indices, words.offsets)
            collapsed = pc.binary_join(
                arrays.to_list_column(tokens.take(kept_indices), kept_offsets), b" "
            )
            fields = starts - words.offsets[doc_indices[starts]], lengths, periods
            run_structs = pa.StructArray.from_arrays(
                list(map(pa.array, fields)), _RUN_FIELDS
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "n_dropped": words.counts - np.diff(kept_offsets),
                    "runs": arrays.to_list_column(
                        run_structs, np.searchsorted(starts, words.offsets)
                    ),
                    "collapsed_text": collapsed.view(pa.string()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(collapse_runs, _RESULT_SCHEMA)


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize each row from :func:`find_periodic_runs` for ranking and comparing documents.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (repeat count in thousandths) describe
    the longest run, with ties broken by earliest start, then smallest period. They are null if
    there are no runs. The two SHA-256 digests fingerprint the run list and the collapsed text.
    """
    sortable_runs = F.transform(
        "runs",
        lambda run: F.struct((-run["length"]).alias("shortness"), run.alias("run")),
    )
    lines = F.transform(
        "runs",
        lambda run: F.concat(
            F.concat_ws(",", *(run[f] for f in _RUN_FIELDS)), F.lit("\n")
        ),
    )
    longest = F.col("longest")
    return runs_df.withColumn("longest", F.array_min(sortable_runs)["run"]).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.call_function("div", 1000 * longest["length"], longest["period"]).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def _find_runs_by_factor_length(
    words: pa.Array, doc_indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield run starts, lengths and periods, including every run with at least three repeats.

    ``doc_indices`` maps each word to its document. Factors never cross document boundaries.
    """
    length = 1
    positions = np.arange(len(words))
    factors = words
    while len(positions):
        ids = pc.dictionary_encode(factors).indices.to_numpy().astype(np.int64)
        ids, positions = np.divmod(np.sort(ids << 32 | positions), 1 << 32)
        has_successor = (ids[1:] == ids[:-1]) & (
            doc_indices[positions[1:]] == doc_indices[positions[:-1]]
        )
        yield _merge_progressions(
            *_find_progressions(positions, np.diff(positions) * has_successor, length)
        )

        is_repeated = np.append(has_successor, False) | np.append(False, has_successor)
        id_by_position = np.full(len(words), -1)
        id_by_position[positions[is_repeated]] = ids[is_repeated]
        left_ids = id_by_position[:-length]
        right_ids = id_by_position[length:]
        is_same_doc = doc_indices[:-length] == doc_indices[length:]
        positions = np.flatnonzero((left_ids >= 0) & (right_ids >= 0) & is_same_doc)
        length = 2 * length
        factors = left_ids[positions] << 32 | right_ids[positions]


def _find_progressions(positions: np.ndarray, gaps: np.ndarray, length: int):
    """Return the start, end and step of each maximal progression of a factor's occurrences.

    ``gaps`` holds the distance to each next occurrence, or 0 if there is none. Steps of up to half
    of ``length`` were already found by shorter factors, so each period is handled at one length.
    """
    first_idx = arrays.find_run_starts(gaps)
    last_idx = np.append(first_idx[1:], len(gaps))[: len(first_idx)]
    in_range = (2 * gaps[first_idx] > length) & (gaps[first_idx] <= length)
    return (
        positions[first_idx[in_range]],
        positions[last_idx[in_range]] + length,
        gaps[first_idx[in_range]],
    )


def _merge_progressions(
    starts: np.ndarray, ends: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Merge progressions with the same period and consecutive start positions into runs."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = ends[order]
    periods = periods[order]
    continues_run = (np.diff(starts, prepend=-2) == 1) & (
        np.diff(periods, prepend=0) == 0
    )
    first_idx = np.flatnonzero(~continues_run)
    lengths = np.maximum.reduceat(ends, first_idx) - starts[first_idx]
    return np.stack([starts[first_idx], lengths, periods[first_idx]])


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return deltas[:size].cumsum() > 0
