"""A sharded, interpolated modified Kneser-Ney language model (Chen and Goodman 1999).

Training partitions n-grams by context, so most estimates can be computed from shard-local counts.
The exceptions are the *shared* counts: unigrams, and bigrams whose context word is split across
shards. Their partial counts are summed by token and joined back to the shards that need them. Only
the discounts and the totals of the split words are collected to the driver.

Scoring joins each text's n-grams to the shards. A probability is a product of factors, one per
known context and n-gram, and each factor is contributed by the shard that stores it. A task builds
one shard and streams lookup requests through it, and the responses are regrouped by source
partition. Unigrams back off to a uniform distribution over the vocabulary, whose size includes an
estimate of the number of unseen words. This penalizes out-of-vocabulary words while keeping the
penalty for any single token bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm import arrays
from wardflow.llm.frames import (
    bind_to_session,
    num_partitions_for,
    clone_session_with_shuffle_cleanup,
    stored,
)
from wardflow.llm.ngrams import (
    BOUNDARY,
    MARKS,
    NOTHING,
    REPEAT,
    ShardLayout,
    compute_ngram_keys,
    tokenize,
)
from wardflow.llm.parcels import (
    PARCEL_SCHEMA,
    UINT16_MAX,
    pack_by_shard,
    pack,
    iter_rows,
    unpack,
)

MIN_SHARDS = 8

# Lookup requests are larger than the corpus itself, so scoring runs in up to this many passes.
SCORING_PARTS = 5

# Fraction of texts sampled to estimate the load on each shard. Only affects task sizing.
SIZING_SHARE = 0.01
_MAX_TRACKED_SHARDS = 1024

_SLICE_BYTES = 2 << 20
_RECORDS_PER_BATCH = 200_000

# Log probabilities are summed as integers, so totals do not depend on how rows are partitioned.
_LOG_PROB_SCALE = 100_000

# Parcel (packed payload) kinds, in the order a scoring task reads them.
_COUNTS, _SHARED, _REQUESTS = range(3)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class GlobalEstimates:
    """Model parameters shared by all shards.

    ``discounts[n]`` holds the discounts for order ``n``. For each split context, ``withheld`` is
    the count mass removed by discounting and ``left_over`` is the resulting backoff weight.
    """

    discounts: dict[int, np.ndarray]
    withheld: np.ndarray
    left_over: np.ndarray
    vocabulary: int


@dataclass(frozen=True)
class NgramModel:
    """A trained model. ``parcels`` stores the local and shared counts each ``shard`` needs."""

    order: int
    layout: ShardLayout
    estimates: GlobalEstimates
    parcels: DataFrame


def train_ngram_model(
    texts_df: DataFrame, order: int = 3, shard_tokens: int = 500_000
) -> NgramModel:
    """Train a model on all n-grams in the ``text`` column, ignoring null and blank texts.

    An empty corpus gives a model with only the unknown token. ``shard_tokens`` sets the shard size,
    so the shard count grows with the corpus. It does not affect probabilities; a worker needs about
    200 bytes per token in a shard.
    """
    if order < 2:
        raise ValueError("the order is at least 2")
    texts_df = bind_to_session(
        texts_df.select(_valid_text()),
        clone_session_with_shuffle_cleanup(texts_df.sparkSession),
    )
    layout = _build_layout(texts_df, shard_tokens)

    def compute_partial_counts(df: DataFrame) -> DataFrame:
        return df.mapInArrow(partial(_count_ngrams, layout, order), PARCEL_SCHEMA)

    parcels_df = compute_partial_counts(texts_df)
    allocation = _ShardTaskAllocation(layout.shards)
    if layout.shards > MIN_SHARDS:
        salted = _ShardTaskAllocation.for_loads(
            layout.shards,
            _estimate_shard_loads(texts_df, compute_partial_counts),
            8 * shard_tokens,
        )
        if salted != allocation:
            parcels_df = salted.gather(salted.to_one(parcels_df)).mapInArrow(
                _merge_shard_counts, PARCEL_SCHEMA
            )
    placeholders_df = texts_df.sparkSession.range(
        layout.shards, numPartitions=1
    ).select(F.col("id").cast("int"), F.lit(0), F.lit(pack(np.empty((order + 1, 0)))))
    counts_df = stored(
        allocation.gather(
            allocation.to_one(parcels_df.union(placeholders_df))
        ).mapInArrow(_merge_shard_counts, PARCEL_SCHEMA)
    )

    partial_shared_df = counts_df.mapInArrow(
        partial(_emit_partial_shared_counts, layout), PARCEL_SCHEMA
    )
    shared_df = allocation.gather(allocation.to_one(partial_shared_df)).mapInArrow(
        partial(_sum_shared_counts, layout), PARCEL_SCHEMA
    )
    parcels_df = _with_kind(counts_df, _COUNTS).union(
        _with_kind(stored(shared_df), _SHARED)
    )
    return NgramModel(
        order, layout, _compute_global_estimates(parcels_df, layout, order), parcels_df
    )


def score_texts(
    docs_df: DataFrame, model: NgramModel, task_tokens: int = 2_000_000
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` (including the end marker) and natural ``log_probability``.

    Documents with a null id or no words are dropped. Rows with the same id are summed. A shard that
    receives more than ``task_tokens`` lookups is replicated across several tasks.
    """
    caller_session = docs_df.sparkSession
    layout = model.layout
    docs_df = docs_df.select(F.col("doc_id").cast("long"), _valid_text()).dropna()
    docs_df = bind_to_session(docs_df, model.parcels.sparkSession)

    def build_requests(df: DataFrame) -> DataFrame:
        return _with_kind(
            df.mapInArrow(
                partial(_emit_lookup_requests, layout, model.order), PARCEL_SCHEMA
            ),
            _REQUESTS,
        )

    loads = _estimate_shard_loads(docs_df, build_requests)
    num_passes = min(
        SCORING_PARTS, num_partitions_for(sum(loads.values()), 4 * task_tokens)
    )
    allocation = _ShardTaskAllocation.for_loads(
        layout.shards, loads, num_passes * task_tokens
    )
    handle_requests = partial(_answer_lookup_requests, layout, model.estimates)
    score_dfs = []
    sum_exprs = [F.sum(name).alias(name) for name in ("n_tokens", "ticks")]
    for pass_idx in range(num_passes):
        requests_df = build_requests(
            docs_df.where(F.pmod(F.xxhash64("doc_id"), F.lit(num_passes)) == pass_idx)
        )
        requests_df = allocation.to_one(requests_df).withColumn(
            "sender", F.spark_partition_id()
        )
        combined_df = allocation.to_all(model.parcels).unionByName(
            requests_df, allowMissingColumns=True
        )
        partial_scores_df = (
            allocation.gather(combined_df)
            .mapInArrow(handle_requests, "sender long, records long, parcel binary")
            .repartition("sender")
            .sortWithinPartitions("sender")
            .mapInArrow(_aggregate_responses, "doc_id long, n_tokens long, ticks long")
        )
        score_dfs.append(stored(partial_scores_df.groupBy("doc_id").agg(*sum_exprs)))
    log_probability = (F.col("ticks") / _LOG_PROB_SCALE).alias("log_probability")
    result_df = reduce(DataFrame.union, score_dfs).select(
        "doc_id", "n_tokens", log_probability
    )
    return bind_to_session(result_df, caller_session)


def compute_modified_discounts(*counts_of_counts: int) -> np.ndarray:
    """Return discounts for counts of 0, 1, 2 and 3+, given how many n-grams occur 1 to 4 times."""
    if all(counts_of_counts):
        counts = np.arange(1, 4)
        frequencies = np.array(counts_of_counts)
        base = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
        discounts = counts - (counts + 1) * base * frequencies[1:] / frequencies[:-1]
        if discounts.min() > 0:
            return np.append(0.0, discounts)
    # Fall back to defaults when the corpus is too small to estimate valid discounts.
    return np.array([0.0, 0.5, 1.0, 1.5])


def estimate_unseen_words(singletons: int, doubletons: int) -> int:
    """Estimate the number of unseen words from those seen once and twice (Chao 1987), plus 1."""
    return 1 + singletons * (singletons - 1) // (2 * (doubletons + 1))


@dataclass(frozen=True)
class _ShardTaskAllocation:
    """Task counts for a salted join: ``usual`` per shard, with ``heavy`` overrides for skew."""

    shards: int
    usual: int = 1
    heavy: tuple[tuple[int, int], ...] = ()

    @classmethod
    def for_loads(
        cls, num_shards: int, loads: dict[int, int], records_per_task: int
    ) -> _ShardTaskAllocation:
        replicas = {
            shard: num_partitions_for(load, records_per_task)
            for shard, load in loads.items()
        }
        default_replicas = (
            min(replicas.values())
            if len(replicas) == min(num_shards, _MAX_TRACKED_SHARDS)
            else 1
        )
        return cls(
            num_shards,
            default_replicas,
            tuple(item for item in replicas.items() if item[1] > default_replicas),
        )

    def to_one(self, parcels_df: DataFrame) -> DataFrame:
        """Salt by source partition id, so a retry picks the same task even if batching changes."""
        return parcels_df.withColumn("salt", F.spark_partition_id() % self._copies())

    def to_all(self, parcels_df: DataFrame) -> DataFrame:
        return parcels_df.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), self._copies() - 1))
        )

    def gather(self, parcels_df: DataFrame) -> DataFrame:
        num_partitions = self.shards * self.usual + sum(
            replicas - self.usual for _, replicas in self.heavy
        )
        partition_id = (
            F.col("shard") + F.col("salt").cast("long") * self.shards
        ) % num_partitions
        sort_keys = [
            name
            for name in ("shard", "salt", "kind", "sender")
            if name in parcels_df.columns
        ]
        return parcels_df.repartitionById(
            num_partitions, partition_id.cast("int")
        ).sortWithinPartitions(sort_keys)

    def _copies(self) -> Column:
        if not self.heavy:
            return F.lit(self.usual)
        overrides = F.map_from_arrays(
            *(F.lit(list(values)) for values in zip(*self.heavy))
        )
        return F.coalesce(overrides[F.col("shard")], F.lit(self.usual))


def _estimate_shard_loads(
    texts_df: DataFrame, build_parcels: Callable[[DataFrame], DataFrame]
) -> dict[int, int]:
    """Sample ``texts_df`` to estimate how many records each of the busiest shards will receive."""
    loads_df = (
        build_parcels(texts_df.sample(SIZING_SHARE, seed=0))
        .groupBy("shard")
        .sum("records")
    )
    top_shards = loads_df.orderBy(F.desc("sum(records)")).take(_MAX_TRACKED_SHARDS)
    return {
        shard: round(num_records / SIZING_SHARE) for shard, num_records in top_shards
    }


def _valid_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def _with_kind(parcels_df: DataFrame, kind: int) -> DataFrame:
    return parcels_df.withColumn("kind", F.lit(kind))


def _build_layout(texts_df: DataFrame, shard_tokens: int) -> ShardLayout:
    """Build the shard layout from token counts. ``NOTHING`` holds the total, so it sorts first."""

    def count_tokens(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches, limit=_SLICE_BYTES):
            hashes, token_idx, _ = tokenize(batch["text"])
            (tokens,), counts = _sum_by_ngram(
                hashes[None], np.bincount(token_idx, minlength=len(hashes))
            )
            counts[tokens == NOTHING] = len(token_idx)
            yield pa.record_batch(
                {"token": tokens.view(np.int64), "times": counts.view(np.int64)}
            )

    counts_df = (
        texts_df.mapInArrow(count_tokens, "token long, times long")
        .groupBy("token")
        .sum("times")
    )
    top_tokens_df = counts_df.orderBy(F.desc("sum(times)"), "token").limit(
        UINT16_MAX - len(MARKS)
    )
    token_counts = dict(stored(top_tokens_df).collect())
    token_counts = dict(sorted(token_counts.items(), key=lambda item: -item[1]))
    total = token_counts.get(NOTHING, 0)
    return ShardLayout.of(
        token_counts, total, max(MIN_SHARDS, num_partitions_for(total, shard_tokens))
    )


def _count_ngrams(layout: ShardLayout, order: int, batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches, limit=_SLICE_BYTES):
        ngrams, _ = layout.ngrams(batch["text"], order)
        count_table = np.vstack(
            _sum_by_ngram(ngrams.compress(ngrams[-1] != REPEAT, axis=1))
        )
        yield pack_by_shard(
            layout.shard_of(*count_table[:2]), partial(count_table.take, axis=1)
        )


def _merge_shard_counts(batches: Batches) -> Batches:
    """Merge counts into one parcel per shard and salt, compacting whenever the buffer doubles."""
    for (shard, _), rows in groupby(iter_rows(batches), itemgetter("shard", "salt")):
        buffer = []
        for columns in _unpack_in_batches(rows):
            buffer.append(np.stack(columns))
            if sum(table.shape[1] for table in buffer) > 2 * buffer[0].shape[1]:
                buffer = [_sum_count_tables(buffer)]
        table = _sum_count_tables(buffer)
        table = table.take(np.argsort(table[0]), axis=1)
        yield pa.record_batch(
            [pa.array([shard], "int32"), [table.shape[1]], [pack(table)]],
            ["shard", "records", "parcel"],
        )


def _unpack_in_batches(rows: Iterable[dict]) -> Iterator[list[np.ndarray]]:
    """Unpack consecutive parcels into column batches large enough for vectorized processing."""
    buffer, num_records = [], 0
    for row in rows:
        buffer.append(row["parcel"])
        if (num_records := num_records + row["records"]) >= _RECORDS_PER_BATCH:
            yield unpack(buffer)
            buffer, num_records = [], 0
    if buffer:
        yield unpack(buffer)


def _sum_count_tables(tables: list[np.ndarray]) -> np.ndarray:
    table = np.hstack(tables)
    return np.vstack(_sum_by_ngram(table[:-1], table[-1]))


def _sum_by_ngram(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their total counts."""
    group_ids, keys = pd.factorize(compute_ngram_keys(ngrams))
    unique_idx = np.empty(len(keys), np.int64)
    unique_idx[group_ids] = np.arange(len(group_ids))
    return ngrams.take(unique_idx, axis=1), np.bincount(group_ids, counts).astype(
        np.uint64
    )


def _adjusted_counts(parcel: bytes) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a shard's n-grams and adjusted counts for each order, starting with bigrams.

    Lower orders use continuation counts (distinct preceding tokens), except at the start of a text.
    """
    *rows, counts = unpack([parcel])
    counts_by_order = [(np.stack(rows), counts)]
    while len(counts_by_order[-1][0]) > 2:
        ngrams, counts = counts_by_order[-1]
        lower_ngrams = np.delete(ngrams, -2, axis=0)
        counts_by_order.append(
            _sum_by_ngram(
                lower_ngrams, np.where(lower_ngrams[-2] == BOUNDARY, counts, 1)
            )
        )
    return counts_by_order[::-1]


def _emit_partial_shared_counts(layout: ShardLayout, batches: Batches) -> Batches:
    """Emit each shard's contribution to the shared counts it needs, partitioned by token."""
    split_words = np.flatnonzero(layout.splits > 1).astype(np.uint64)
    for row in iter_rows(batches):
        bigrams, counts = _adjusted_counts(row["parcel"])[0]
        is_split = layout.splits_of(bigrams[0]) > 1
        words = np.concatenate([bigrams[1], bigrams[0], split_words])
        continuation_counts = np.pad(~is_split, (0, len(words) - len(is_split)))
        unigrams = _sum_by_ngram(
            np.stack([np.full_like(words, NOTHING), words]), continuation_counts
        )
        partial_counts = np.hstack(
            [np.vstack(unigrams), np.vstack([bigrams, counts])[:, is_split]]
        )
        partial_counts = np.vstack(
            [partial_counts, np.full_like(partial_counts[0], row["shard"])]
        )
        shards = layout.shard_of(
            np.full_like(partial_counts[1], NOTHING), partial_counts[1]
        )
        yield pack_by_shard(shards, partial(partial_counts.take, axis=1))


def _sum_shared_counts(layout: ShardLayout, batches: Batches) -> Batches:
    """Send each total, with its token's unigram count, to its source shards and owning shard."""
    for _, rows in groupby(iter_rows(batches), itemgetter("shard")):
        contexts, tokens, counts, source_shards = unpack(row["parcel"] for row in rows)
        ngrams, totals = _sum_by_ngram(np.stack([contexts, tokens]), counts)
        word_idx = pd.factorize(ngrams[1])[0]
        is_unigram = ngrams[0] == NOTHING
        continuation_counts = np.bincount(
            word_idx, np.where(is_unigram, totals, 1)
        ).astype(np.uint64)[word_idx]
        responses = np.vstack(
            [
                ngrams,
                np.where(is_unigram, continuation_counts, totals),
                continuation_counts,
            ]
        )

        is_remote = layout.shard_of(contexts, tokens) != source_shards
        remote_idx = pd.Index(compute_ngram_keys(ngrams)).get_indexer(
            compute_ngram_keys([contexts[is_remote], tokens[is_remote]])
        )
        responses = np.hstack([responses, responses.take(remote_idx, axis=1)])
        yield pack_by_shard(
            np.append(layout.shard_of(*ngrams), source_shards[is_remote]),
            partial(responses.take, axis=1),
        )


def _compute_global_estimates(
    parcels_df: DataFrame, layout: ShardLayout, order: int
) -> GlobalEstimates:
    """Compute the global estimates from a histogram of counts by order and split context."""

    def iter_counts(
        row: dict,
    ) -> Iterator[tuple[int | np.ndarray, int | np.ndarray, np.ndarray]]:
        if row["kind"] == _SHARED:
            contexts, tokens, counts, _ = unpack([row["parcel"]])
            is_owned = (layout.shard_of(contexts, tokens) == row["shard"]) & (
                counts > 0
            )
            yield 1 + (contexts[is_owned] != NOTHING), contexts[is_owned], counts[
                is_owned
            ]
            return
        for ngrams, counts in _adjusted_counts(row["parcel"]):
            yield len(ngrams), -1, counts[
                (layout.splits_of(ngrams[0]) == 1) | (len(ngrams) > 2)
            ]

    def build_histogram(batches: Batches) -> Batches:
        names = ["order", "context", "seen"]
        for batch in arrays.slice_batches(batches, "parcel"):
            entries = (entry for row in batch.to_pylist() for entry in iter_counts(row))
            columns = np.hstack(
                [np.array(np.broadcast_arrays(*entry), np.int64) for entry in entries]
            )
            table = pa.table(list(columns), names)
            batch_histogram = table.group_by(names, use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from batch_histogram.to_batches()

    histogram = (
        parcels_df.mapInArrow(
            build_histogram, "order long, context long, seen long, count_all long"
        )
        .groupBy("order", "context", F.least("seen", F.lit(5)))
        .agg(F.sum("count_all"), F.sum(F.col("seen") * F.col("count_all")))
        .collect()
    )
    counts_of_counts = np.zeros((order + 1, 6), np.int64)
    for n, _, count, num_ngrams, _ in histogram:
        counts_of_counts[n, count] += num_ngrams
    discounts = {
        n: compute_modified_discounts(*counts_of_counts[n, 1:5])
        for n in range(1, order + 1)
    }
    discount_mass, totals = np.zeros((2, len(layout.splits)))
    for n, context, count, num_ngrams, total in sorted(histogram):
        if context >= 0:
            discount_mass[context] += discounts[n][min(count, 3)] * num_ngrams
            totals[context] += total
    discount_mass[totals == 0] = totals[totals == 0] = 1
    unigram_histogram = counts_of_counts[1].tolist()
    return GlobalEstimates(
        discounts,
        discount_mass,
        discount_mass / totals,
        sum(unigram_histogram) + estimate_unseen_words(*unigram_histogram[1:3]),
    )


def _emit_lookup_requests(layout: ShardLayout, order: int, batches: Batches) -> Batches:
    """Emit a request per n-gram, plus one for its bigram if a split puts it on another shard."""
    for batch in arrays.slice_batches(batches, limit=_SLICE_BYTES):
        ngrams, doc_idx = layout.ngrams(batch["text"], order)
        shards = np.column_stack(
            [layout.shard_of(ngrams[0], ngrams[position]) for position in (1, -1)]
        )
        should_send = np.ones(shards.shape, bool)
        should_send[:, 1] = shards[:, 0] != shards[:, 1]
        request_idx = np.flatnonzero(should_send)
        ids = batch["doc_id"].to_numpy()[doc_idx]
        yield pack_by_shard(
            shards.ravel()[request_idx],
            lambda idx: _encode_request(ids, ngrams, request_idx[idx]),
        )


def _encode_request(
    ids: np.ndarray, ngrams: np.ndarray, request_idx: np.ndarray
) -> list[np.ndarray]:
    """Return the delta-encoded document ids, the n-gram count per id, and the n-grams.

    Each ``request_idx`` entry is twice the n-gram's index, plus one for a bigram-only lookup.
    """
    ids = ids[request_idx >> 1]
    ngrams = ngrams.take(request_idx >> 1, axis=1)
    ngrams[1:-1, request_idx & 1 == 1] = NOTHING
    starts = arrays.find_run_starts(ids)
    # The final delta resets the running id to 0, so concatenated parcels decode correctly.
    id_deltas = np.diff(ids[starts], prepend=0, append=0)
    return [id_deltas, np.diff(starts, append=[len(ids)] * 2), *ngrams]


def _answer_lookup_requests(
    layout: ShardLayout, estimates: GlobalEstimates, batches: Batches
) -> Batches:
    for (shard_id, _), rows in groupby(iter_rows(batches), itemgetter("shard", "salt")):
        tables, shard_model = {}, None
        for (kind, sender), parcels in groupby(rows, itemgetter("kind", "sender")):
            if kind != _REQUESTS:
                tables[kind] = [row["parcel"] for row in parcels]
                continue
            shard_model = shard_model or _ShardModel(
                layout, estimates, shard_id, *tables[_COUNTS], tables[_SHARED]
            )
            for id_deltas, lengths, *ngrams in _unpack_in_batches(parcels):
                sums = np.zeros((2, len(id_deltas)), np.int64)
                starts = arrays.lengths_to_offsets(lengths)[:-1]
                scores = np.stack(shard_model.charge(ngrams))
                has_requests = lengths > 0
                sums[:, has_requests] = np.add.reduceat(
                    scores, starts[has_requests], axis=1, dtype=np.int64
                )
                response = {
                    "sender": sender,
                    "records": len(id_deltas),
                    "parcel": pack([id_deltas, *sums]),
                }
                yield pa.RecordBatch.from_pylist([response])


def _aggregate_responses(batches: Batches) -> Batches:
    for _, parcels in groupby(iter_rows(batches), itemgetter("sender")):
        for columns in _unpack_in_batches(parcels):
            id_deltas, token_counts, log_probs = (
                column.view(np.int64) for column in columns
            )
            scores = pa.table(
                {
                    "doc_id": id_deltas.cumsum(),
                    "tokens": token_counts,
                    "ticks": log_probs,
                }
            )
            by_id = scores.filter((token_counts | log_probs) != 0).group_by(
                "doc_id", use_threads=False
            )
            yield from by_id.aggregate(
                [("tokens", "sum"), ("ticks", "sum")]
            ).to_batches()


class _LookupTable:
    """Vectorized lookup by 64-bit key, built from (keys, values) pairs. Missing keys return 0."""

    def __init__(self, *parts: tuple[np.ndarray, np.ndarray]):
        keys, values = map(np.concatenate, zip(*parts))
        self._keys = pd.Index(keys)
        self._values = np.pad(values, (0, 1))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]


class _ShardModel:
    """The probability factors stored in one shard.

    Interpolation is factored as ``P = lower_prob * backoff * gain``: the lower-order probability,
    the context's backoff weight, and the gain from having observed the n-gram itself.
    """

    def __init__(
        self,
        layout: ShardLayout,
        estimates: GlobalEstimates,
        number: int,
        local_parcel: bytes,
        shared_parcels: list[bytes],
    ):
        def compute_gain(
            order: int, counts: np.ndarray, discount_mass: np.ndarray, lower_prob
        ) -> np.ndarray:
            return 1 + (counts - estimates.discounts[order][np.minimum(counts, 3)]) / (
                discount_mass * lower_prob
            )

        self._layout, self._number = layout, number
        contexts, tokens, counts, continuation_counts = unpack(shared_parcels)
        is_unigram = contexts == NOTHING
        unknown_prob = estimates.left_over[NOTHING] / estimates.vocabulary
        unigram_probs = unknown_prob * compute_gain(
            1,
            continuation_counts,
            estimates.withheld[NOTHING],
            1 / estimates.vocabulary,
        )
        self._unknown = _to_fixed_point_log(unknown_prob)
        self._words = _LookupTable(
            (
                tokens[is_unigram],
                _to_fixed_point_log(unigram_probs[is_unigram] / unknown_prob),
            )
        )
        probabilities = _LookupTable((tokens[is_unigram], unigram_probs[is_unigram]))

        keys = compute_ngram_keys([contexts, tokens])[~is_unigram]
        gains = compute_gain(2, counts, estimates.withheld[contexts], unigram_probs)
        split_bigrams = (
            keys,
            (unigram_probs * estimates.left_over[contexts] * gains)[~is_unigram],
        )
        split_words = np.flatnonzero(layout.splits > 1).astype(np.uint64)
        factors = [
            (~split_words, _to_fixed_point_log(estimates.left_over[split_words])),
            (keys, _to_fixed_point_log(gains[~is_unigram])),
        ]

        for ngrams, counts in _adjusted_counts(local_parcel):
            if len(ngrams) == 2:
                is_unsplit = layout.splits_of(ngrams[0]) == 1
                ngrams, counts = ngrams.compress(is_unsplit, axis=1), counts[is_unsplit]
            context_idx, contexts = pd.factorize(compute_ngram_keys(ngrams[:-1]))
            discount_mass = np.bincount(
                context_idx, estimates.discounts[len(ngrams)][np.minimum(counts, 3)]
            )
            backoff = discount_mass / np.bincount(context_idx, counts)
            lower_prob = probabilities[compute_ngram_keys([*ngrams[:-2], ngrams[-1]])]
            keys = compute_ngram_keys(ngrams)
            gains = compute_gain(
                len(ngrams), counts, discount_mass[context_idx], lower_prob
            )
            factors += [
                (~contexts, _to_fixed_point_log(backoff)),
                (keys, _to_fixed_point_log(gains)),
            ]
            probabilities = _LookupTable(
                (keys, lower_prob * backoff[context_idx] * gains), split_bigrams
            )
        self._factors = _LookupTable(*factors)

    def charge(self, ngrams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return whether this shard owns each n-gram's bigram, and its partial log probability.

        A shard has the unigrams of its context words, but not of every token that may follow them.
        Each unigram is therefore scored one position later, and the end marker's at the text start.
        """
        context, token = ngrams[0], ngrams[-1]
        is_local = self._layout.shard_of(context, token) == self._number
        log_probs = is_local * (
            self._unknown + self._words[context] + self._after(context, token)
        )
        for row in ngrams[1:-1]:
            context = compute_ngram_keys([context, row])
            log_probs += self._after(context, token)
        return is_local, log_probs

    def _after(self, context: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Sum the log backoff and gain. Context keys are bit-inverted to avoid n-gram collisions."""
        return (
            self._factors[~context]
            + self._factors[compute_ngram_keys([context, token])]
        )


def _to_fixed_point_log(factors: np.ndarray) -> np.ndarray:
    return np.rint(np.log(factors) * _LOG_PROB_SCALE).astype(np.int32)
