"""Filter documents by perplexity under a Kneser-Ney model trained on trusted text.

Each language's threshold is calibrated on a quantile of its held-out *trusted* documents. The
filter therefore does not drop a fixed fraction of the input: a clean corpus passes in full.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.frames import (
    ARROW_BATCH_SETTING,
    ARROW_BATCH_SIZE,
    split_by_ids,
    stored,
)
from wardflow.llm.kneser_ney import score_texts, train_ngram_model
from wardflow.operators.joins import join_lookup
from wardflow.sources.readers import ensure_min_parallelism

# Hold out one in this many distinct trusted texts to estimate scores on unseen text.
HOLDOUT_MODULUS = 5


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, trusting good, non-toxic documents."""
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)
    )
    docs = ensure_min_parallelism(spark.read.parquet(f"{data_dir}/documents.parquet"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    trusted = labels.filter((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
    return score_document_quality(docs, trusted)


def score_document_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    quantile: float = 0.95,
    clean_loss: float = 0.0001,
    min_trusted: int = 8,
) -> DataFrame:
    """Score each text with a Kneser-Ney model trained on the documents in ``trusted_ids``.

    ``docs`` must have ``doc_id``, ``text`` and ``lang``. Returns ``doc_id``, ``lang``,
    ``n_tokens``, ``perplexity``, the threshold ``max_perplexity`` and ``keep`` for each row. The
    threshold is inclusive.

    In log space, the threshold is the ``quantile`` of the language's held-out trusted scores plus a
    margin estimated from them. Their ``noise`` is the same quantile of
    ``(score - median) * sqrt(length)``, scaled because short texts have higher variance. The margin
    is that noise rescaled to the document's length and extrapolated to a false rejection rate of
    ``clean_loss`` on clean text. The tail is assumed to be normal, because a score is the mean of
    many bounded per-token losses. The margin stops shrinking at the same quantile of the held-out
    lengths, since there is little calibration data beyond it.

    A null language, or one with fewer than ``min_trusted`` held-out documents, falls back to the
    global threshold across all languages. If there are too few overall, no threshold applies and
    every text with at least one word is kept. A row with a null id, or a null or blank text, has no
    perplexity and is rejected. Rows that share an id are scored as one document, long texts are not
    truncated, and empty input returns no rows.
    """
    if not 0 < clean_loss <= 1 - quantile < 0.5:
        raise ValueError(
            "quantile must exceed 0.5, and clean_loss lie in (0, 1 - quantile]"
        )
    docs = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), "lang"
    )
    ids = stored(trusted_ids.select(F.col("doc_id").cast("long")).distinct())
    is_holdout = F.xxhash64("text") % HOLDOUT_MODULUS == 0
    trusted, _ = split_by_ids(docs, ids)
    scores = score_texts(docs, train_ngram_model(trusted.filter(~is_holdout), order))
    holdout_ids = (
        trusted.filter(is_holdout)
        .select("doc_id", F.lit(True).alias("held_out"))
        .distinct()
    )
    scored = stored(
        docs.select("doc_id", F.col("lang").cast("string"))
        .join(scores, "doc_id", "left")
        .join(holdout_ids, "doc_id", "left")
        .withColumn("entropy", -F.col("log_probability") / F.col("n_tokens"))
    )

    # Round the values to bound the size of the histogram behind each exact percentile.
    entropy = F.round("entropy", 3)
    sqrt_length = F.sqrt("n_tokens")
    holdout = scored.filter(F.col("held_out") & F.col("entropy").isNotNull())
    medians = holdout.groupBy("lang").agg(F.median(entropy).alias("median"))
    holdout = join_lookup(holdout, medians, ["lang"], nulls_match=True)
    scaled_residual = F.round((entropy - F.col("median")) * sqrt_length, 2)
    stats = F.struct(
        F.percentile(entropy, quantile).alias("usual"),
        F.percentile(scaled_residual, quantile).alias("noise"),
        F.percentile(F.round(sqrt_length, 1), quantile).alias("root_length"),
    )
    # Each held-out score counts toward its language and toward the global group (null language).
    lang_stats = stored(
        holdout.filter(F.col("lang").isNotNull())
        .unionByName(holdout.withColumn("lang", F.lit(None).cast("string")))
        .groupBy("lang")
        .agg(F.when(F.count("*") >= min_trusted, stats).alias("band"))
    )
    global_stats = lang_stats.filter(F.col("lang").isNull()).select("band").scalar()
    joined = join_lookup(scored, lang_stats, ["lang"]).withColumn(
        "band", F.coalesce("band", global_stats)
    )

    # Quantile-to-threshold distance, as a multiple of the median-to-quantile distance.
    tail_factor = (
        NormalDist().inv_cdf(1 - clean_loss) / NormalDist().inv_cdf(quantile) - 1
    )
    margin = (
        tail_factor
        * F.col("band.noise")
        / F.least(sqrt_length, F.col("band.root_length"))
    )
    threshold = F.when(F.col("n_tokens").isNotNull(), F.col("band.usual") + margin)
    return joined.select(
        "doc_id",
        "lang",
        F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
        F.exp("entropy").alias("perplexity"),
        F.exp(threshold).alias("max_perplexity"),
        F.coalesce(F.col("entropy") <= threshold, F.col("entropy").isNotNull()).alias(
            "keep"
        ),
    )
