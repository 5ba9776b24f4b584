"""Benchmark decontamination: locate text from test items in training documents.

Test items are split into sliding word windows (n-grams), and each distinct window is run as a
phrase query against the corpus's positional index. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.values import let
from wardflow.llm.frames import stored
from wardflow.llm.positional_index import (
    PositionalIndex,
    build_index,
    find_phrases,
    extract_terms,
)
from wardflow.operators.joins import join_lookup
from wardflow.sources.readers import ensure_min_parallelism

EXACT_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS MATERIALIZED (
    SELECT item, least(len(words), 10) AS width,
        unnest([array_to_string(words[i:i + 9], ' ')
                FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM worded WHERE item IS NOT NULL AND len(words) > 0
), stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ')
                FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + width)) AS place
          FROM stretches JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and number of matching benchmark items."""
    index = build_index(
        ensure_min_parallelism(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    contamination = find_contamination(
        index, spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def find_contamination(
    index: PositionalIndex, items: DataFrame, window_size: int = 10, slop: int = 2
) -> DataFrame:
    """Match every indexed document against the test ``items`` (``item_id``, ``text``).

    A window is ``window_size`` consecutive words of an item, or the whole item if it is shorter.
    The result has ``doc_id``, ``n_words``, the word ``spans`` (``start``, ``length``) covered by
    exact window matches, their total length ``n_hit`` and the matching ``item_ids``.
    ``near_item_ids`` lists additional items that match only when words may occur up to ``slop``
    positions later, as in a lightly edited quotation. Ids are deduplicated and sorted as strings.

    Returns one row per indexed row, including duplicate and null ids, and no rows for an empty
    index. Items that share a window are all listed. Items with null or empty text match nothing;
    items with a null id contribute to spans but are not listed. If ``items`` is empty, no document
    is contaminated.
    """
    if window_size < 1:
        raise ValueError("a window has at least one word")
    windows = _extract_windows(items, window_size)
    distinct_windows = windows.select("words").distinct()
    phrases = stored(
        distinct_windows.withColumn("phrase", F.monotonically_increasing_id())
    )
    matches = stored(find_phrases(index, phrases, slop))

    phrase_lengths = phrases.select("phrase", F.size("words").alias("length"))
    exact_matches = join_lookup(
        matches.filter(F.col("delay") == 0), phrase_lengths, ["phrase"], "inner"
    )
    phrase_items = join_lookup(windows, phrases, ["words"], "inner").select(
        "phrase", "item_id"
    )
    documents = index.documents.join(_merge_spans(exact_matches), "doc", "left")
    array_columns = ("spans", "item_ids", "near_item_ids")
    return documents.join(
        _count_quoted_items(matches, phrase_items), "doc", "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in array_columns),
    )


def _extract_windows(items: DataFrame, window_size: int) -> DataFrame:
    """Split items into sliding windows and return the distinct (``item_id``, ``words``) pairs."""
    window_array = let(
        extract_terms("text"),
        lambda words: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(words) - window_size + 1, F.lit(1))),
            lambda start: F.slice(words, start, window_size),
        ),
    )
    windows = items.select(
        F.col("item_id").cast("string"), F.explode(window_array).alias("words")
    )
    return windows.filter(F.size("words") > 0).distinct()


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent matches into spans per ``doc`` and count the words covered."""
    start, end = F.col("start"), F.col("end")
    window_spec = Window.partitionBy("doc").orderBy(start)
    previous_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.groupBy("doc", start)
        .agg(F.max(start + F.col("length")).alias("end"))
        .withColumn("opens", start > previous_max_end)
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy("doc", "span")
        .agg(F.min(start).alias("start"), (F.max(end) - F.min(start)).alias("length"))
        .groupBy("doc")
        .agg(
            F.sum("length").alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans"),
        )
    )


def _count_quoted_items(matches: DataFrame, phrase_items: DataFrame) -> DataFrame:
    """Collect item ids per ``doc``, split into exact matches and items with only near matches."""
    min_delay = F.min("delay").alias("delay")
    is_exact = F.col("delay") == 0
    item_id = F.col("item_id")
    return (
        matches.groupBy("doc", "phrase")
        .agg(min_delay)
        .join(phrase_items, "phrase")
        .groupBy("doc", item_id)
        .agg(min_delay)
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.when(is_exact, item_id))).alias("item_ids"),
            F.sort_array(F.collect_list(F.when(~is_exact, item_id))).alias(
                "near_item_ids"
            ),
        )
    )
