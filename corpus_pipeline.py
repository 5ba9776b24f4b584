"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve their input columns, including any extra ones. ``sf_dir`` is the data
directory, whose ``labels`` table identifies the trusted documents. Every stage accepts an empty
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.frames import (
    ARROW_BATCH_SETTING,
    ARROW_BATCH_SIZE,
    trigger_executor_gc,
    split_by_ids,
    stored,
)
from wardflow.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from wardflow.llm.minhash import find_near_duplicate_texts
from wardflow.llm.packing import tokenize_and_split, pack_pieces
from wardflow.llm.quality import score_document_quality
from wardflow.llm.substring_dedup import remove_repeated_passages
from wardflow.session import scratch_space, work_folder
from wardflow.sources.readers import ensure_min_parallelism

MIN_LANGUAGE_SCORE = 0.4
REPEATED_WORDS = 50


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop perplexity outliers, relative to trusted documents in the same language.

    Rows with a null id or a null or blank text are also dropped. Rows with a null language use the
    global perplexity range, and duplicate rows are kept or dropped together. Long texts are scored
    without truncation, and the thresholds are inclusive.
    """
    _free_worker_memory(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    trusted = labels.filter((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
    return _exclude_ids(
        docs, score_document_quality(docs, trusted).filter(~F.col("keep"))
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents without a confident language prediction and set ``lang`` to the prediction.

    The model is trained on rows with a language label; if there are none, all rows are dropped.
    Texts that are null, empty or have no letters are dropped, and duplicate rows are kept. Long
    texts are not truncated, and ties between languages are broken alphabetically.
    """
    _free_worker_memory(spark)
    predictions = identify_languages(_pack_row(docs), train_language_model(docs))
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _unpack_row(predictions.filter(is_confident), lang=F.col("lang_pred"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Near-duplicates share at least 80% of their five-word shingles. Long texts are not truncated.
    Rows with a null id are dropped; null and blank texts are all kept. At most one row is kept per
    id, and never one that duplicates another document. Ties are broken by the lowest text hash.
    """
    _free_worker_memory(spark)
    by_id = find_near_duplicate_texts(docs, with_text_hash=True).groupBy("doc_id")
    min_kept_hash = F.min(F.when(F.col("kept"), F.col("text_hash"))).alias("text_hash")
    id_summary = by_id.agg(min_kept_hash, F.count("*").alias("copies"))
    flagged_ids = stored(
        id_summary.filter(F.col("text_hash").isNull() | (F.col("copies") > 1))
    )
    unique_docs = _exclude_ids(docs, flagged_ids)
    duplicate_ids = flagged_ids.dropna()
    if duplicate_ids.isEmpty():
        return unique_docs
    hashed = _pack_row(docs).withColumn(
        "text_hash", F.xxhash64(F.col("text").cast("string"))
    )
    deduped = hashed.join(
        duplicate_ids, ["doc_id", "text_hash"], "left_semi"
    ).dropDuplicates(["doc_id"])
    return unique_docs.unionByName(_unpack_row(deduped))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 50 or more words and update ``n_chars``.

    Documents that lose all their words are dropped, including duplicate rows of 50 or more words.
    All other rows are kept, even with a null id or a null or empty text, and are unchanged if
    nothing was removed. Long texts are searched without truncation. Every occurrence is removed,
    so no tie-breaking is needed.
    """
    _free_worker_memory(spark)
    cleaned = remove_repeated_passages(_pack_row(docs), REPEATED_WORDS, carry=["row"])
    retained = cleaned.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return _unpack_row(retained.withColumnRenamed("kept_text", "text"), n_chars=n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its pieces, with their ids, into 2,048-token sequences.

    A null or empty text yields a single end-of-text token, and long texts are split into multiple
    pieces. Duplicate rows are packed separately, and pieces of equal length are interchangeable.
    Only ``doc_id`` and ``text`` are read.
    """
    _free_worker_memory(spark)
    return pack_pieces(tokenize_and_split(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output as Parquet.

    A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = ensure_min_parallelism(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    for name, stage in STAGES:
        output_path = work_folder(spark, name)
        with scratch_space(spark):
            docs = stored(stage(spark, docs, sf_dir), output_path)
    return docs


def _free_worker_memory(spark: SparkSession) -> None:
    """Free memory for Python workers: default to small Arrow batches and trigger executor GC."""
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)
    )
    trigger_executor_gc(spark)


def _exclude_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is non-null and not in ``excluded_ids``."""
    packed_df = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct("*").alias("row")
    )
    _, retained = split_by_ids(packed_df, stored(excluded_ids.select("doc_id")))
    return retained.select("row.*")


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the rest in a ``row`` struct to avoid name collisions."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unpack_row(packed_df: DataFrame, **updates) -> DataFrame:
    row = F.col("row")
    for name, value in {"text": F.col("text"), **updates}.items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")
