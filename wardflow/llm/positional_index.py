"""Positional inverted index and phrase search, using only built-in Spark functions.

The index is a table of (term, document, position) postings. Each task indexes its own documents
into a segment clustered by term. Building the index needs no shuffle, and the posting list of the
most frequent term is spread across all segments.

A search subtracts each term's phrase offset from its positions, then intersects the posting lists,
rarest term first. The long lists of frequent terms are read only near candidate matches of the two
rarest terms, and are shuffled once regardless of how many phrases use them.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.frames import stored
from wardflow.operators.joins import join_lookup, bloom_filter_by_keys

# Words consist of digits, ASCII letters and any non-ASCII characters.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())

# End-of-document sentinel, safe because no word is empty. Its position is the document's length.
_END_MARKER = ""

# Bucket positions into blocks to avoid a quadratic join when one word dominates a document.
_BLOCK_SIZE = 32


def extract_terms(text_col: str) -> Column:
    """Split a text column into words, lowercasing A-Z. Null text yields an empty array."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    normalized = F.translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


@dataclass(frozen=True)
class PositionalIndex:
    """A materialized index. ``doc`` is a surrogate key per input row, independent of ``doc_id``."""

    table: DataFrame

    @property
    def postings(self) -> DataFrame:
        """The ``term``, ``doc`` and zero-based ``position`` of every word."""
        return self.table.filter(F.col("term") != _END_MARKER).select(
            "term", "doc", "position"
        )

    @property
    def documents(self) -> DataFrame:
        """The ``doc``, ``doc_id`` and ``n_words`` of every indexed row."""
        end_markers = self.table.filter(F.col("term") == _END_MARKER)
        return end_markers.select(
            "doc", "doc_id", F.col("position").cast("long").alias("n_words")
        )


def build_index(docs: DataFrame, location: str | None = None) -> PositionalIndex:
    """Index every word of ``text`` and write to a new ``location`` (default: the shared folder).

    Each row is a separate document, even if its ``doc_id`` is null or duplicated. A null or empty
    text is indexed as a document with no words, and empty input produces an empty index.
    """
    keyed_docs = docs.select(
        F.monotonically_increasing_id().alias("doc"),
        F.col("doc_id").cast("long"),
        "text",
    )
    terms = F.concat(extract_terms("text"), F.array(F.lit(_END_MARKER)))
    words = keyed_docs.select(
        "doc", "doc_id", F.posexplode(terms).alias("position", "term")
    )
    doc_id = F.when(F.col("term") == _END_MARKER, F.col("doc_id")).alias("doc_id")
    # Sorting by hash clusters each term's postings and only needs a radix sort.
    segments = words.select("term", "doc", "position", doc_id).sortWithinPartitions(
        F.hash("term")
    )
    return PositionalIndex(stored(segments, location))


def read_index(spark: SparkSession, location: str) -> PositionalIndex:
    """Load an index written by :func:`build_index` for further searches."""
    return PositionalIndex(spark.read.parquet(location))


def find_phrases(
    index: PositionalIndex, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Find all exact and proximity matches of ``phrases`` (a unique ``phrase`` and its ``words``).

    A phrase matches at ``start`` if each word occurs at its expected offset or up to ``slop``
    positions later, and at least one word is exactly at its offset. This allows up to ``slop``
    inserted words, and a ``slop`` of 2 allows adjacent words to be transposed. Each word matches
    its earliest valid position, and identical words may match the same position.

    Returns ``doc``, ``phrase``, ``start`` and ``delay``, the maximum displacement of any word (0
    for an exact match). A phrase with no words matches nothing.
    """
    if slop < 0:
        raise ValueError("slop cannot be negative")
    terms = _rank_terms_by_rarity(index, phrases)
    anchor, offset = F.col("anchor"), F.col("offset")

    rarest = terms.filter(F.col("rarity") == 1)
    anchors = (
        bloom_filter_by_keys(index.postings, rarest, ["term"])
        .join(rarest, "term")
        .select("doc", "phrase", (F.col("position") - offset).alias("anchor"))
    )
    second_rarest = terms.filter(F.col("rarity") == F.least("length", F.lit(2)))
    matched_anchors = _join_postings_in_range(
        anchors.join(second_rarest, "phrase"),
        bloom_filter_by_keys(index.postings, second_rarest, ["term"]),
        anchor + offset - slop,
        anchor + offset + slop,
    )
    starts = F.explode(F.sequence(anchor - slop, anchor)).alias("start")
    candidates = stored(matched_anchors.select("doc", "phrase", starts).distinct())

    def get_displacement(word: Column, word_offset: Column) -> Column:
        return F.array_position(F.slice("nearby", word_offset + 1, slop + 1), word) - 1

    window_size = (terms.agg(F.max("length")).first()[0] or 1) + slop
    candidate_windows = _with_nearby_terms(candidates, index.postings, window_size)
    return (
        join_lookup(
            candidate_windows, phrases.select("phrase", "words"), ["phrase"], "inner"
        )
        .withColumn("late", F.transform("words", get_displacement))
        # Missing words yield -1, so a minimum of 0 means all matched and one is not displaced.
        .filter(F.array_min("late") == 0)
        .select(
            "doc", "phrase", "start", F.array_max("late").cast("int").alias("delay")
        )
    )


def _rank_terms_by_rarity(index: PositionalIndex, phrases: DataFrame) -> DataFrame:
    """Return each phrase's terms with their ``offset`` and ``rarity`` rank (1 is the rarest)."""
    terms = phrases.select(
        "phrase",
        F.size("words").alias("length"),
        F.posexplode("words").alias("offset", "term"),
    )
    frequencies = (
        bloom_filter_by_keys(index.postings, terms, ["term"]).groupBy("term").count()
    )
    rarity_window = Window.partitionBy("phrase").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    joined = join_lookup(terms, frequencies, ["term"])
    return stored(
        joined.withColumn("rarity", F.row_number().over(rarity_window)).drop("count")
    )


def _join_postings_in_range(
    terms: DataFrame, postings: DataFrame, low: Column, high: Column
) -> DataFrame:
    """Range join each document's ``terms`` to their postings at positions ``[low, high]``."""
    blocks = F.sequence(F.floor(low / _BLOCK_SIZE), F.floor(high / _BLOCK_SIZE))
    bucketed = postings.withColumn("block", F.floor(F.col("position") / _BLOCK_SIZE))
    joined = terms.withColumn("block", F.explode(blocks)).join(
        bucketed, ["doc", "block", "term"]
    )
    return joined.filter(F.col("position").between(low, high))


def _with_nearby_terms(
    starts: DataFrame, postings: DataFrame, window_size: int
) -> DataFrame:
    """Add a ``nearby`` column with the ``window_size`` terms from each ``start`` in a ``doc``.

    Postings are grouped into overlapping blocks so that one small row covers all starts in a block.
    """
    block_size = max(_BLOCK_SIZE, window_size)
    start = F.col("start")
    position = F.col("position")
    block = F.col("block")

    def explode_blocks(first: Column, last: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(first / block_size), F.floor(last / block_size))
        )

    required_blocks = starts.withColumn(
        "block", explode_blocks(start, start + window_size - 1)
    )
    bucketed = postings.withColumn("block", F.floor(position / block_size))
    padding = F.array_repeat(
        F.lit(_END_MARKER), (F.min(position) - block * block_size).cast("int")
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("position", "term")))["term"]
    block_terms = (
        bloom_filter_by_keys(bucketed, required_blocks, ["doc", "block"])
        .withColumn("block", explode_blocks(position - window_size + 1, position))
        .groupBy("doc", "block")
        .agg(F.concat(padding, sorted_terms).alias("stretch"))
    )
    nearby = F.slice(
        "stretch", F.pmod(start, F.lit(block_size)) + 1, window_size
    ).alias("nearby")
    joined = starts.withColumn("block", F.floor(start / block_size)).join(
        block_terms, ["doc", "block"]
    )
    return joined.select(*starts.columns, nearby)
