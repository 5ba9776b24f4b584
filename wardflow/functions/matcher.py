"""Single-pass matching of multiple literal keywords, executed in the JVM.

Keywords are compiled into a trie-based regex that finds the longest match at each position.
Shorter matches at the same position are prefixes of that keyword, so they can be precomputed.
Matching cost scales with text length and is largely independent of the number of keywords.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.functions.values import collection_literal, let

# Up to this many keywords, one substring search per keyword is faster than the trie regex.
SMALL_KEYWORD_SET_SIZE = 48

# The JVM compiles nested regex groups recursively, so deeper trie branches use a flat alternation.
_MAX_NESTING = 32


def match_keyword_labels(
    text: Column, labels_by_keyword: Mapping[str, Collection[int]]
) -> Column:
    """Return the labels of all keywords found in ``text``, possibly with duplicates.

    Keywords must be non-empty and ``text`` must be non-null.
    """
    if len(labels_by_keyword) <= SMALL_KEYWORD_SET_SIZE:
        records = [
            {"keyword": keyword, "labels": sorted(labels)}
            for keyword, labels in labels_by_keyword.items()
        ]
        entries = collection_literal(
            records, "array<struct<keyword: string, labels: array<int>>>"
        )
        matches = let(
            text,
            lambda value: F.filter(
                entries, lambda entry: value.contains(entry["keyword"])
            ),
        )
        return F.flatten(matches["labels"])

    # Spark map lookups are linear scans, so hash the keywords into buckets by CRC32.
    buckets = [{} for _ in labels_by_keyword]
    for keyword in labels_by_keyword:
        prefixes = (keyword[:length] for length in range(1, len(keyword) + 1))
        prefix_labels = {
            label for prefix in prefixes for label in labels_by_keyword.get(prefix, ())
        }
        buckets[zlib.crc32(keyword.encode()) % len(buckets)][keyword] = sorted(
            prefix_labels
        )
    hash_table = collection_literal(buckets, "array<map<string, array<int>>>")

    def look_up_labels(keyword: Column) -> Column:
        return hash_table[(F.crc32(keyword) % len(buckets)).cast("int")][keyword]

    longest_matches = F.regexp_extract_all(
        text, F.lit(f"(?=({_build_trie_regex(sorted(labels_by_keyword))}))"), 1
    )
    return F.flatten(F.transform(F.array_distinct(longest_matches), look_up_labels))


def _build_trie_regex(keywords: Sequence[str], depth: int = 0) -> str:
    """Build a regex that matches the longest possible keyword. ``keywords`` must be sorted."""
    if depth == _MAX_NESTING or len(keywords) == 1:
        return "|".join(map(_escape_regex, sorted(keywords, key=len, reverse=True)))
    branches = []
    for _, group in groupby(filter(None, keywords), itemgetter(0)):
        prefix = commonprefix(group := list(group))
        suffix_pattern = _build_trie_regex(
            [keyword[len(prefix) :] for keyword in group], depth + 1
        )
        branches.append(
            _escape_regex(prefix) + (suffix_pattern and f"(?:{suffix_pattern})")
        )
    return "|".join(branches + [""] * ("" in keywords))


def _escape_regex(text: str) -> str:
    return "".join(
        c if c.isascii() and c.isalnum() else rf"\x{{{ord(c):x}}}" for c in text
    )
