"""Language identification with string kernels (Ionescu, Popescu and Cahill 2014).

The kernel counts the distinct byte n-grams of length 1 to 4 shared by two texts, normalized by the
geometric mean of their n-gram counts. One-vs-rest kernel ridge regression is fitted on a small set
of landmark texts (the Nystroem method). Because the kernel is a dot product of presence vectors,
the landmark coefficients reduce to one weight per n-gram and language, so scoring a batch of texts
takes a single matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm import arrays
from wardflow.llm.frames import (
    ARROW_BATCH_SETTING,
    ARROW_BATCH_SIZE,
    num_partitions_for,
    split_by_ids,
    stored,
)
from wardflow.sources.readers import ensure_min_parallelism

UNDETERMINED = "und"

# N-grams are hashed to this many bits.
FEATURE_BITS = 22

# An 8 KB cost per row limits each slice to 128 texts, which bounds the presence matrix size.
_ROW_COST = arrays.SLICE_BYTES // 128
_LETTERS_ONLY = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    """``weights[i, j]`` is the weight of hashed n-gram ``features[i]`` for ``languages[j]``."""

    languages: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out about a quarter from training."""
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    texts_df = ensure_min_parallelism(docs.select("doc_id", "held_out", "text"))
    return identify_languages(texts_df, model).drop("text")


def train_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 1000,
    landmarks: int = 256,
    ridge: float = 1e-4,
) -> LanguageModel:
    """Train a model that predicts ``lang`` from ``text``. No other columns are read.

    Training samples up to ``texts_per_language`` distinct, untruncated texts from every language,
    however rare, taking those with the lowest hashes. About ``landmarks`` of them are used as
    landmarks, split evenly across languages with at least one each. Rows with a null language or
    no letters are ignored. Returns an empty model if no rows remain.
    """
    sample_df = stored(_sample_training_texts(labelled_df, texts_per_language))
    languages = tuple(
        sorted(row.lang for row in sample_df.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel((), np.empty(0, np.int32), np.empty((0, 0), np.float32))
    landmarks_df = sample_df.filter(
        F.col("place") <= num_partitions_for(landmarks, len(languages))
    )
    spectra = _collect_landmark_spectra(landmarks_df)
    gram, targets = _compute_normal_equations(sample_df, spectra, languages)
    penalty = ridge * sample_df.count() * presence_kernel(spectra, spectra)
    coefficients = np.linalg.lstsq(gram + penalty, targets, rcond=1e-10)[0]

    features = np.unique(np.concatenate(spectra))
    weights = np.zeros((len(features), len(languages)))
    for spectrum, row in zip(spectra, coefficients):
        weights[np.searchsorted(features, spectrum)] += row / np.sqrt(len(spectrum))
    return LanguageModel(languages, features, weights.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, computed from each row's full ``text`` without a shuffle.

    The score is the predicted language's share of all positive regression outputs. Ties are broken
    by language name. Texts that are null, empty or have no letters get ``und`` with score 0, as do
    all texts if the model is empty. All rows, including duplicates, and other columns are preserved;
    existing ``lang_pred`` and ``score`` columns are replaced. Empty input returns no rows.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )
    labels = [*model.languages, UNDETERMINED]

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features, weights = model_broadcast.value
        feature_index = _build_feature_index(features)
        for texts in batches:
            slices = arrays.slice_batches(
                [pa.record_batch({"text": texts})], row_cost=_ROW_COST
            )
            outputs = np.vstack(
                [
                    _project_spectra(extract_spectra(s["text"]), feature_index, weights)
                    for s in slices
                ]
            )
            label_indices, scores = _predict_from_outputs(outputs, _has_letter(texts))
            predictions = pa.record_batch(
                {"lang_pred": pc.take(labels, label_indices), "score": scores}
            )
            yield predictions.to_struct_array()

    # Wrap the UDF in a generator expression so downstream filters do not evaluate it again.
    prediction = F.inline(F.array(predict(F.col("text").cast("string"))))
    return docs.drop("lang_pred", "score").select("*", prediction)


def extract_spectra(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's hashed n-grams after lowercasing and mapping ASCII non-letters to spaces."""
    padded_texts = pc.binary_join_element_wise(" ", pc.utf8_lower(texts), "    ", "")
    data, offsets = arrays.flatten_bytes(padded_texts)
    padded_bytes = np.concatenate([_LETTERS_ONLY[data], np.zeros(3, np.uint8)])
    fourgrams = np.ndarray(len(data), ">u4", padded_bytes, strides=(1,)).astype(
        np.uint32
    )
    sorted_ngrams = (
        np.sort(fourgrams[start:end][:-3]) for start, end in pairwise(offsets.tolist())
    )
    distinct_ngrams = [
        values[arrays.find_run_starts(values)] for values in sorted_ngrams
    ]
    text_indices = np.repeat(
        np.arange(len(texts)), [len(values) for values in distinct_ngrams]
    )
    ngrams = text_indices << 32 | np.concatenate(distinct_ngrams)
    hashes_by_length = []
    for length in (4, 3, 2, 1):
        # Prefixes of sorted n-grams are also sorted, so shorter lengths need no extra sort.
        ngrams = ngrams & -(1 << 8 * (4 - length))
        ngrams = ngrams[arrays.find_run_starts(ngrams)]
        hashes = ngrams.astype(np.uint32).astype(np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        )
        hashes = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
        hashes_by_length.append(
            np.split(hashes, np.searchsorted(ngrams, np.arange(1, len(texts)) << 32))
        )
    return [np.concatenate(parts) for parts in zip(*hashes_by_length)]


def presence_kernel(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the normalized presence kernel between two lists of spectra."""
    blocks = []
    for start in range(0, len(right), 64):
        block = right[start : start + 64]
        feature_index = _build_feature_index(np.unique(np.concatenate(block)))
        presence, _ = _build_presence_vectors(block, feature_index)
        parts = [
            _project_spectra(left[i : i + 128], feature_index, presence.T)
            for i in range(0, len(left), 128)
        ]
        blocks.append(np.vstack(parts))
    return np.hstack(blocks).astype(float)


def _build_feature_index(features: np.ndarray) -> np.ndarray:
    feature_index = np.full(1 << FEATURE_BITS, -1, np.int32)
    feature_index[features] = np.arange(len(features))
    return feature_index


def _build_presence_vectors(
    spectra: list[np.ndarray], feature_index: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized presence vectors over the known features in ``spectra``, and their indices."""
    sizes = np.array([len(spectrum) for spectrum in spectra])
    feature_ids = feature_index[np.concatenate(spectra)] + 1
    is_active = np.zeros(feature_ids.max(initial=0) + 1, bool)
    is_active[feature_ids] = is_active[0] = True
    presence = np.zeros((len(spectra), is_active.sum()), np.float32)
    columns_per_text = np.split(
        (np.cumsum(is_active) - 1)[feature_ids], np.cumsum(sizes)[:-1]
    )
    for vector, columns in zip(presence, columns_per_text):
        vector[columns] = max(len(columns), 1) ** -0.5
    return presence[:, 1:], np.flatnonzero(is_active[1:])


def _project_spectra(
    spectra: list[np.ndarray], feature_index: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    presence, active_features = _build_presence_vectors(spectra, feature_index)
    return presence @ matrix[active_features]


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _predict_from_outputs(
    outputs: np.ndarray, has_letter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    num_languages = outputs.shape[1]
    if not num_languages:
        return np.zeros(len(outputs), int), np.zeros(len(outputs))
    clipped_outputs = np.maximum(outputs.astype(float), 1e-9)
    scores = (clipped_outputs.max(1) / clipped_outputs.sum(1)).round(4)
    return np.where(has_letter, outputs.argmax(1), num_languages), np.where(
        has_letter, scores, 0.0
    )


def _sample_training_texts(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample texts per language by ranking only their hashes, then fetch them in a second scan."""
    valid_df = (
        labelled_df.select(F.col("lang").cast("string"), F.col("text").cast("string"))
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("key", F.xxhash64("text"))
    )
    keys_df = stored(valid_df.select("lang", "key").distinct())
    with_counts_df = keys_df.join(F.broadcast(keys_df.groupBy("lang").count()), "lang")
    # Hashes are uniform, so this prefilter leaves a wide margin over `sample_size` despite language skew.
    candidates_df = with_counts_df.filter(
        (F.col("key") / 2.0**64 + 0.5) * F.col("count") <= 2 * sample_size + 100
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    ranked_df = candidates_df.select("lang", "key", rank.alias("place"))
    sampled_keys_df = stored(ranked_df.filter(F.col("place") <= sample_size))
    texts_df, _ = split_by_ids(valid_df, sampled_keys_df.select("key"))
    return texts_df.dropDuplicates(["lang", "key"]).join(
        sampled_keys_df, ["lang", "key"]
    )


def _collect_landmark_spectra(landmarks: DataFrame) -> list[np.ndarray]:
    @F.arrow_udf("array<int>")
    def compute_spectra(texts: pa.Array) -> pa.Array:
        return pa.array(extract_spectra(texts), pa.list_(pa.int32()))

    table = landmarks.select(
        "lang", "place", compute_spectra("text").alias("spectrum")
    ).toArrow()
    table = table.sort_by([("lang", "ascending"), ("place", "ascending")])
    return [row.values.to_numpy() for row in table["spectrum"]]


def _compute_normal_equations(
    sample_df: DataFrame, landmarks: list[np.ndarray], languages: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate ``K.T @ K`` and ``K.T @ Y`` in Spark, where ``K`` is the sample-landmark kernel."""
    landmarks_broadcast = sample_df.sparkSession.sparkContext.broadcast(landmarks)
    num_landmarks = len(landmarks)
    num_columns = len(landmarks) + len(languages)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_landmarks, num_columns))
        for batch in arrays.slice_batches(batches, limit=2 * arrays.SLICE_BYTES):
            similarities = presence_kernel(
                extract_spectra(batch["text"]), landmarks_broadcast.value
            )
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            sums += similarities.T @ np.hstack(
                [similarities, np.eye(len(languages))[labels]]
            )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": sums.ravel()[nonzero_indices]}
        )

    partial_sums_df = sample_df.select("lang", "text").mapInArrow(
        compute_partial_sums, "cell long, value double"
    )
    totals = partial_sums_df.groupBy("cell").sum("value").toArrow()
    sums = np.zeros((num_landmarks, num_columns))
    sums.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    return sums[:, :num_landmarks], sums[:, num_landmarks:]
