"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import bisect
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np

# License names that must always be detected, mapped to their labels.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


def named_in(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (pos, label)
        for name, label in LICENSE_NAMES.items()
        for pos in range(len(words))
        if words[pos : pos + len(name.split())] == name.split()
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def cluster_texts(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[i : i + shingle_size]) for i in starts})
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = find_connected_components(range(len(shingle_sets)), edges)
    return [
        (n, len(shingles), roots[n], roots[n] == n)
        for n, shingles in enumerate(shingle_sets)
    ]


def unit(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cluster_vectors(vectors):
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    np.fill_diagonal(adjacency, False)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in range(len(vectors))
    ]


def find_duplicate_positions(texts, window):
    tokenized = [split_words(text) for text in texts]
    doc_ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    return [
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        for ngrams in doc_ngrams
    ]


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_contiguous_packing(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def collapse_repeated_runs(words, min_length=6, min_repeats=4):
    """Try every period and return each run's (start, length, period) and the retained words."""
    min_periods = {}
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    for period in range(1, len(words) // min_repeats + 1):
        repeats = np.concatenate([[0], word_ids[period:] == word_ids[:-period], [0]])
        spans = np.flatnonzero(np.diff(repeats)).reshape(-1, 2) + [0, period]
        long_enough = np.diff(spans).ravel() >= max(min_length, min_repeats * period)
        for start, end in spans[long_enough].tolist():
            min_periods.setdefault((start, end), period)
    runs = sorted((start, period, end) for (start, end), period in min_periods.items())
    dropped_positions = {
        pos for start, period, end in runs for pos in range(start + period, end)
    }
    retained_words = [
        word for pos, word in enumerate(words) if pos not in dropped_positions
    ]
    return [(start, end - start, period) for start, period, end in runs], retained_words
