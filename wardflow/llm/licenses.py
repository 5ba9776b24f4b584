"""License detection with a positional index of rare words, using only Spark built-in functions.

The first pass computes the document frequency of each license word. Each template is then indexed
by just enough of its highest-IDF words that the remaining words cannot reach the required coverage,
so no match is missed. The second pass looks up every occurrence of an indexed word. Subtracting the
posting's position from the word's position gives a candidate start offset, and the template's other
words are compared with the text at the same relative positions. Key phrases are verified last.

The index size depends on the templates rather than the corpus, and the index is embedded in the
query plan as a literal. Documents are never shuffled.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Java and Python patterns for digits, lowercase ASCII letters and all non-ASCII characters. The JVM
# matches these ranges several times faster than a negated character class of separators.
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
_WORD = re.compile(r"[a-z0-9\x80-\U0010FFFF]+")

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TEMPLATE_SCHEMA = """struct<label: string, is_name: boolean, slack: int, words: array<string>,
    weights: array<double>, key_phrases: array<string>>"""


@dataclass(frozen=True)
class LicenseTemplate:
    """A template that assigns ``label`` to documents with most of ``text`` and every key phrase."""

    label: str
    text: str
    key_phrases: Sequence[str]


# Maps license names, matched as exact word sequences, to their labels.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The standard notices and opening sentences of common licenses.
TEMPLATES = (
    LicenseTemplate(
        "agpl",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation",
        ["affero general public license"],
    ),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved", ["all rights reserved"]
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ["apache", "2.0"],
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ["source and binary forms", "are permitted"],
    ),
    LicenseTemplate(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ["creative commons attribution"],
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC", ["cc by nc"]),
    LicenseTemplate(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial",
        ["attribution noncommercial"],
    ),
    LicenseTemplate("cc-by-nd", "CC BY-ND", ["cc by nd"]),
    LicenseTemplate(
        "cc-by-nd",
        "Creative Commons Attribution-NoDerivatives",
        ["attribution noderivatives"],
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA", ["cc by sa"]),
    LicenseTemplate(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        ["attribution sharealike"],
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication", ["cc0"]),
    LicenseTemplate(
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
        ["gnu general public"],
    ),
    LicenseTemplate(
        "gpl-2.0", "GNU General Public License, version 2", ["gnu general", "version 2"]
    ),
    LicenseTemplate(
        "gpl-2.0",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
        ["gnu general", "version 2"],
    ),
    LicenseTemplate(
        "gpl-3.0", "GNU General Public License, version 3", ["gnu general", "version 3"]
    ),
    LicenseTemplate(
        "gpl-3.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
        ["gnu general", "version 3"],
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
        ["with or without fee", "hereby granted"],
    ),
    LicenseTemplate(
        "lgpl",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation",
        ["lesser general public"],
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        ["free of charge", "without restriction"],
    ),
    LicenseTemplate(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ["mozilla public", "2.0"],
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ["unencumbered", "public domain"],
    ),
)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named or quoted by each document in ``data_dir``."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    names: Mapping[str, str] = LICENSE_NAMES,
    min_coverage: float = 0.7,
    slack: int = 3,
) -> DataFrame:
    """Find the licenses named or quoted anywhere in each text.

    A *name* matches as an exact word sequence. Name matches populate ``n_base`` (the match count),
    ``first_word`` and ``last_word`` (the first and last zero-based start offsets, or null if there
    are none) and ``base_labels``. A *template* matches if words making up at least ``min_coverage``
    of its IDF weight occur within ``slack`` words of their expected positions and all key phrases
    are present. ``labels`` lists both kinds of match, deduplicated, sorted and comma-separated, so
    no tie-breaking is needed. ``score`` is the highest coverage, or 0 if nothing matches. The first
    two output columns are ``doc_id`` and ``n_words``.

    Only A-Z is lowercased. Null or empty texts have no words and empty labels. Duplicate rows and
    rows with a null ID are scanned as usual. Empty input returns no rows.
    """
    if not 0 < min_coverage <= 1 or not (names or templates):
        raise ValueError("a scan needs a name or template, and a coverage in (0, 1]")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lowercase_text = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0)
    docs = docs.select(F.col("doc_id").cast("long"), words.alias("words"))
    all_templates = [
        LicenseTemplate(label, name, [name]) for name, label in names.items()
    ] + list(templates)
    idf = _compute_idf(
        docs, {word for t in all_templates for word in tokenize_template(t.text)}
    )
    index, postings = [], defaultdict(list)
    for template_id, template in enumerate(all_templates):
        is_name = template_id < len(names)
        index.append(
            _build_index_entry(template, idf, is_name, 0 if is_name else slack)
        )
        for position in _rarest_positions(
            index[-1]["weights"], 1 if is_name else min_coverage
        ):
            postings[index[-1]["words"][position]].append(
                template_id - position * len(all_templates)
            )
    matches = _match_templates(index, postings, min_coverage)
    matches_df = docs.select(
        "doc_id", F.size("words").alias("n_words"), matches.alias("found")
    )
    return matches_df.withColumn(
        "named", F.filter("found", lambda match: match["is_name"])
    ).select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.start").alias("first_word"),
        F.array_max("named.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("named.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(F.array_sort(F.array_distinct("found.label")), ",").alias(
            "labels"
        ),
        F.coalesce(F.array_max("found.coverage"), F.lit(0.0)).alias("score"),
    )


def tokenize_template(text: str) -> list[str]:
    """Tokenize template text using the same rules as for documents."""
    return _WORD.findall(text.translate(_LOWER_CASE))


def _compute_idf(docs: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute smoothed IDF. An empty-string sentinel added to each document gives the total count."""
    license_words = F.split(F.lit(" ".join(sorted(vocabulary))), " ")
    doc_terms = F.array_append(F.array_intersect("words", license_words), "")
    doc_freqs = dict(
        docs.select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    num_docs = doc_freqs.get("", 0)
    return {
        word: 1 + math.log((1 + num_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _build_index_entry(
    template: LicenseTemplate, idf: Mapping[str, float], is_name: bool, slack: int
) -> dict:
    words = tokenize_template(template.text)
    if not words:
        raise ValueError(f"a wording of {template.label} has no words")
    total_idf = sum(idf[word] for word in words)
    return {
        "label": template.label,
        "is_name": is_name,
        "slack": slack,
        "words": words,
        "weights": [idf[word] / total_idf for word in words],
        "key_phrases": [
            f" {' '.join(tokenize_template(phrase))} "
            for phrase in template.key_phrases
        ],
    }


def _rarest_positions(weights: Sequence[float], min_coverage: float) -> list[int]:
    """Return just enough of the highest-weight positions that every match includes at least one."""
    positions, remaining_weight = [], 1.0
    for position in sorted(range(len(weights)), key=lambda i: -weights[i]):
        if remaining_weight < min_coverage - 1e-6:
            break
        positions.append(position)
        remaining_weight -= weights[position]
    return positions


def _match_templates(
    index: list[dict], postings: Mapping[str, list[int]], min_coverage: float
) -> Column:
    """Build an array expression of the template matches in the ``words`` column.

    Each alignment is encoded as one integer, ``start * len(index) + template_id``, so alignments
    are deduplicated with a hash set instead of pairwise struct comparisons.
    """
    num_templates = len(index)
    postings_map = F.from_json(
        F.lit(json.dumps(postings)), "map<string, array<bigint>>"
    )
    templates = F.from_json(F.lit(json.dumps(index)), f"array<{_TEMPLATE_SCHEMA}>")

    def get_alignments(word: Column, position: Column) -> Column:
        shifted = F.transform(
            postings_map[word],
            lambda posting: position.cast("long") * num_templates + posting,
        )
        return F.when(word.isin(list(postings)), shifted)

    def decode_alignment(alignment: Column) -> Column:
        template = templates[F.pmod(alignment, F.lit(num_templates)).cast("int")]
        return F.struct(
            template.alias("template"),
            F.floor(alignment / num_templates).alias("start"),
        )

    def slice_words(start: Column, length: Column | int, slack: Column) -> Column:
        slice_start = F.greatest(start - slack, F.lit(0))
        slice_end = F.greatest(start + length + slack, F.lit(0))
        return F.slice(
            "words", slice_start.cast("int") + 1, (slice_end - slice_start).cast("int")
        )

    def with_coverage(match: Column) -> Column:
        template = match["template"]
        start = match["start"]

        def get_matched_weight(word: Column, position: Column) -> Column:
            is_present = F.array_contains(
                slice_words(start + position, 1, template["slack"]), word
            )
            return F.when(is_present, template["weights"][position]).otherwise(0.0)

        weights = F.transform(template["words"], get_matched_weight)
        coverage = F.round(F.aggregate(weights, F.lit(0.0), lambda acc, x: acc + x), 6)
        return F.struct(
            template.alias("template"), start.alias("start"), coverage.alias("coverage")
        )

    def is_valid_match(match: Column) -> Column:
        template = match["template"]
        passage_words = slice_words(
            match["start"], F.size(template["words"]), template["slack"]
        )
        passage = F.concat(F.lit(" "), F.array_join(passage_words, " "), F.lit(" "))
        has_phrases = F.forall(
            template["key_phrases"], lambda phrase: passage.contains(phrase)
        )
        return (match["coverage"] >= min_coverage) & has_phrases

    def summarize_match(match: Column) -> Column:
        return F.struct(
            match["template"]["label"].alias("label"),
            match["template"]["is_name"].alias("is_name"),
            match["start"].alias("start"),
            match["coverage"].alias("coverage"),
        )

    alignments = F.array_distinct(
        F.flatten(F.array_compact(F.transform("words", get_alignments)))
    )
    scored_candidates = F.transform(
        F.transform(alignments, decode_alignment), with_coverage
    )
    return F.transform(F.filter(scored_candidates, is_valid_match), summarize_match)
