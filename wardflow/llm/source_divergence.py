"""Audit how term distributions differ between the sources of each language.

Texts are tokenized with one ``bytes.translate``, which lowercases letters and replaces separators
with spaces, and one ``bytes.split``. A ``Counter`` per document then gives both term frequency and
document frequency. Only nonzero counts are shuffled, after partial aggregation within each task.

Distributions are smoothed and stored as fixed-point integers scaled by 1e9, so results do not
depend on summation order. They are compared by triangular discrimination, the sum of
``(p - q)^2 / (p + q)``: 0 for identical sources and about two billion for disjoint vocabularies.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm import arrays
from wardflow.llm.frames import ARROW_BATCH_SETTING, ARROW_BATCH_SIZE, stored
from wardflow.operators.joins import join_lookup
from wardflow.sources.readers import ensure_min_parallelism

# Fixed-point scale for probabilities, and the additive smoothing count for each retained term.
SCALE = 1_000_000_000
PSEUDO_COUNT = 2

# Lowercase A-Z, preserve a-z and non-ASCII bytes, and replace everything else with spaces.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalpha())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

_GROUP_KEYS = ("lang", "source")
_TERM_COUNTS_SCHEMA = (
    "lang string, source string, term string, occurrences long, documents long"
)

# A task flushes its partial aggregates once it has buffered more than this many rows.
_HELD_ROWS = 500_000

SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), terms AS MATERIALIZED (
    SELECT doc, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, coalesce(n, 0)::HUGEINT AS n
    FROM groups
    JOIN (SELECT lang, term FROM terms GROUP BY ALL HAVING count(DISTINCT doc) >= 10) USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM terms GROUP BY ALL)
        USING (lang, source, term)
), own AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM counts
), pooled AS (
    SELECT lang, term, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang) AS q
    FROM (SELECT lang, term, sum(n) AS n FROM counts GROUP BY ALL)
), sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM own a JOIN own b USING (lang, term) GROUP BY ALL
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT lang, a.source, b.source AS item FROM groups a JOIN groups b USING (lang))
    LEFT JOIN sums USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM own JOIN pooled USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise source divergences per language and each source's distinctive terms."""
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)
    )
    return compute_source_divergences(
        ensure_min_parallelism(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )


def compute_source_divergences(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    tile_sources: int = 32,
    tile_terms: int = 4096,
) -> DataFrame:
    """Compare sources per ``lang`` over terms found in at least ``min_documents`` of its documents.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair``, the
    items are the language's other sources and the value is the divergence from each (0 if no terms
    are retained). In part ``term``, they are the ``top_terms`` terms most overrepresented in the
    source relative to its language. Items are ranked by descending value, then by byte order.

    A null text, language or source is treated as an empty string. A source with no terms gets a
    uniform distribution. Duplicate rows are all counted, long texts are not truncated, and empty
    input returns no rows. The tile sizes bound each task's matrix and do not affect the result.
    """
    docs = docs.select(*map(_text_or_empty, (*_GROUP_KEYS, "text")))
    term_window = Window.partitionBy("lang", "term")
    counts = stored(
        count_terms(docs)
        .withColumn("pooled", F.sum("occurrences").over(term_window))
        .withColumn("documents", F.sum("documents").over(term_window))
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )
    groups = stored(_compute_group_totals(docs, counts))
    probs = join_lookup(counts, groups, _GROUP_KEYS, "inner").withColumns(
        {
            "p": _share(F.col("occurrences"), "total"),
            "q": _share(F.col("pooled"), "pooled_total"),
        }
    )

    p, q = F.col("p"), F.col("q")
    value = F.call_function("div", (p - q) * (p - q), p + q).alias("value")
    overrepresented = probs.filter(p > q).select(
        *_GROUP_KEYS, F.col("term").alias("item"), value
    )
    pairs = _rank_items(
        _compute_pairwise_divergences(probs, groups, tile_sources, tile_terms), "pair"
    )
    return pairs.unionByName(
        _rank_items(overrepresented, "term").filter(F.col("rank") <= top_terms)
    )


def count_terms(docs: DataFrame) -> DataFrame:
    """Count ``occurrences`` and ``documents`` per ``lang``, ``source`` and ``term``.

    A term is a run of ASCII letters (lowercased) and non-ASCII characters (unchanged). Nulls are
    treated as empty strings.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in arrays.slice_batches(batches):
            buffer.append(_merge_term_counts([_count_document_terms(batch)]))
            if sum(map(len, buffer)) > _HELD_ROWS:
                yield from _merge_term_counts(buffer).to_batches()
                buffer = []
        if buffer:
            yield from _merge_term_counts(buffer).to_batches()

    partial_counts = docs.select(
        *map(_text_or_empty, (*_GROUP_KEYS, "text"))
    ).mapInArrow(count_partition, _TERM_COUNTS_SCHEMA)
    sums = (F.sum(name).alias(name) for name in ("occurrences", "documents"))
    return partial_counts.groupBy(*_GROUP_KEYS, "term").agg(*sums)


def _text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def _count_document_terms(batch: pa.RecordBatch) -> pa.Table:
    """Return term counts with one row per document and distinct term."""
    terms, occurrences, terms_per_doc = [], [], []
    for text in batch["text"].cast(pa.large_binary()).to_pylist():
        counter = Counter(text.translate(_NORMALIZATION_TABLE).split())
        terms += counter
        occurrences += counter.values()
        terms_per_doc.append(len(counter))
    doc_indices = arrays.offsets_to_parent_indices(
        arrays.lengths_to_offsets(terms_per_doc)
    )
    return pa.table(
        {
            **{name: batch[name].take(doc_indices) for name in _GROUP_KEYS},
            "term": pa.array(terms, pa.binary()).view(pa.string()),
            "occurrences": np.array(occurrences, np.int64),
            "documents": np.ones(len(terms), np.int64),
        }
    )


def _merge_term_counts(tables: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(tables).group_by(
        [*_GROUP_KEYS, "term"], use_threads=False
    )
    sums = grouped.aggregate([("occurrences", "sum"), ("documents", "sum")])
    return sums.rename_columns(
        [name.removesuffix("_sum") for name in sums.column_names]
    )


def _compute_group_totals(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each group's ``total`` occurrences of retained terms, with language-level totals."""
    zero_counts = docs.select(*_GROUP_KEYS, F.lit(0).alias("occurrences"))
    groups = (
        zero_counts.unionByName(counts.select(zero_counts.columns))
        .groupBy(*_GROUP_KEYS)
        .agg(F.sum("occurrences").alias("total"))
    )
    lang_totals = groups.groupBy("lang").agg(
        F.count("*").alias("sources"), F.sum("total").alias("pooled_total")
    )
    vocab_sizes = counts.groupBy("lang").agg(
        F.count_distinct("term").alias("vocabulary")
    )
    return join_lookup(
        groups, lang_totals.join(vocab_sizes, "lang", "left").fillna(0), ["lang"]
    )


def _share(occurrences: Column, total: str) -> Column:
    """Return a term's smoothed fixed-point probability (at least 1). Decimals prevent overflow."""
    numerator = (occurrences + PSEUDO_COUNT).cast("decimal(20, 0)") * SCALE
    denominator = F.greatest(
        F.col(total) + PSEUDO_COUNT * F.col("vocabulary"), F.lit(PSEUDO_COUNT)
    )
    return 1 + F.call_function("div", numerator, denominator)


def _compute_pairwise_divergences(
    probs: DataFrame, groups: DataFrame, tile_sources: int, tile_terms: int
) -> DataFrame:
    """Compute the divergence between each ``source`` and every other source (``item``) in tiles.

    Each tile compares two bands of a language's sources over one block of its terms, so a large
    source or language is never fully loaded into memory. Each source also sends every tile of its
    band a null-term row with its default probability for unseen terms.
    """
    num_blocks = F.greatest(F.ceil(F.col("vocabulary") / tile_terms), F.lit(1))
    num_bands = F.ceil(F.col("sources") / tile_sources)
    observed = probs.withColumn("block", F.pmod(F.xxhash64("term"), num_blocks))
    defaults = groups.select(
        "*",
        _share(F.lit(0), "total").alias("p"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
    )
    band = F.pmod(F.xxhash64("source"), num_bands)
    other_band = F.col("other")
    band_pair = F.least(band, other_band).alias("low"), F.greatest(
        band, other_band
    ).alias("high")
    return (
        observed.unionByName(defaults, allowMissingColumns=True)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_bands - 1)))
        .select(
            "lang",
            "block",
            *band_pair,
            band.alias("band"),
            "source",
            "term",
            "p",
            "vocabulary",
        )
        .groupBy("lang", "block", "low", "high")
        .applyInArrow(
            _compute_tile_divergences,
            "lang string, source string, item string, value long",
        )
        .groupBy(*_GROUP_KEYS, "item")
        .agg(F.sum("value").alias("value"))
    )


def _compute_tile_divergences(key, rows):
    """Compute one term block's contribution to the divergences between two bands of sources.

    Block 0 adds a baseline for every pair, as if neither source contained any of the language's
    terms. Each block then corrects the baseline for the terms observed in the tile.
    """
    lang, block, low_band, high_band = (part.as_py() for part in key)
    sources, observed = (
        rows.filter(predicate(rows["term"])) for predicate in (pc.is_null, pc.is_valid)
    )
    default_probs = sources["p"].to_numpy()
    bands = sources["band"].to_numpy()
    terms = pc.dictionary_encode(arrays.whole(observed["term"]))
    matrix = np.repeat(default_probs[:, None], len(terms.dictionary), axis=1)
    source_indices = pc.index_in(observed["source"], sources["source"]).to_numpy()
    matrix[source_indices, terms.indices.to_numpy()] = observed["p"].to_numpy()

    left, right = np.triu_indices(len(sources), 1)
    if low_band != high_band:
        is_cross_band = bands[left] != bands[right]
        left = left[is_cross_band]
        right = right[is_cross_band]
    baseline_weight = (
        rows["vocabulary"][0].as_py() if block == 0 else 0
    ) - matrix.shape[1]
    values = baseline_weight * _triangular_discrimination(
        default_probs[left], default_probs[right]
    )
    for pair_idx, (i, j) in enumerate(zip(left, right)):
        values[pair_idx] += _triangular_discrimination(matrix[i], matrix[j]).sum()
    return pa.table(
        {
            "lang": pa.repeat(lang, 2 * len(values)),
            "source": sources["source"].take(np.append(left, right)),
            "item": sources["source"].take(np.append(right, left)),
            "value": np.tile(values, 2),
        }
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "item")
    )
    return items.select(
        *_GROUP_KEYS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
