"""Pack tokenized documents into training sequences, splitting only those that exceed capacity.

Only the length histogram is collected to the driver. The packing plan built from it defines a
numbered slot for every piece, and a distributed ranking assigns pieces to slots.

The plan comes from the configuration linear program (LP) for bin packing over that histogram.

A configuration is a multiset of lengths that fits in one sequence (Gilmore and Gomory 1961). The
LP minimizes the fractional number of configurations needed to cover the histogram. Its size
depends only on the capacity, not on the number of pieces.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm import arrays
from wardflow.llm.frames import (
    ARROW_BATCH_SETTING,
    ARROW_BATCH_SIZE,
    PARTITIONS_SETTING,
    num_partitions_for,
    stored,
)
from wardflow.llm.tokenizer import TOKEN_DTYPE, get_codec, broadcast_vocabulary
from wardflow.sources.readers import ensure_min_parallelism

_ENCODE_BYTES = 4 << 20

# (length, count) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

PHASES = 48
# Covering a length's full demand multiplies its price by exp(-PRICE_DECAY).
PRICE_DECAY = 8.0


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents in ``data_dir`` into 2,048-token sequences and return piece placements."""
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)
    )
    pieces = tokenize_and_split(
        ensure_min_parallelism(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids`` (little-endian uint32).
    Every piece after a document's first has exactly ``capacity`` tokens. A null or empty text
    yields one piece containing only ``end_id``. Duplicate rows and rows with a null id are
    processed normally, and empty input returns no rows.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, limit=_ENCODE_BYTES):
            codec = get_codec(vocabulary)
            token_bytes, offsets = arrays.flatten_bytes(codec.encode(batch["text"]))
            offsets = offsets // TOKEN_DTYPE.itemsize
            ids = np.insert(token_bytes.view(TOKEN_DTYPE), offsets[1:], end_id)
            num_full, remainder = np.divmod(np.diff(offsets), capacity)
            doc_indices = np.repeat(np.arange(len(batch)), num_full + 1)
            piece = arrays.concat_ranges(np.zeros_like(num_full), num_full + 1)
            length = np.where(piece == 0, remainder[doc_indices] + 1, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece.astype(np.int32),
                    "start": remainder[doc_indices] + 1 + piece * capacity - length,
                    "length": length,
                    "token_ids": arrays.to_binary_column(
                        ids, arrays.lengths_to_offsets(length)
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(tokenize_batches, schema)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` by approximate bin packing.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Other columns pass through, but existing ``sequence_id`` and
    ``offset`` columns are overwritten. Pieces of equal length are placed based on their ids,
    duplicate rows each get their own slot, and empty input returns no rows.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        demand[length] = count
    if demand[0]:
        raise ValueError(f"{demand[0]} pieces have no length from 1 to {capacity}")
    plan = plan_sequences(demand)
    slots = pieces.sparkSession.sparkContext.broadcast(
        _build_slot_table(plan, capacity)
    )

    @F.arrow_udf("long")
    def rank_to_position(ranks: pa.Array) -> pa.Array:
        first_rank, length, counts, first_position = slots.value
        run = np.searchsorted(first_rank, ranks.to_numpy(), "right") - 1
        sequence, slot_index = np.divmod(
            ranks.to_numpy() - first_rank[run], counts[run]
        )
        return pa.array(
            first_position[run] + sequence * capacity + slot_index * length[run]
        )

    placed = _rank_by_length(pieces, demand).select(
        "row", rank_to_position("rank").alias("position")
    )
    return placed.select(
        "row.*",
        F.floor(F.col("position") / capacity).alias("sequence_id"),
        (F.col("position") % capacity).alias("offset"),
    )


def _build_slot_table(plan: Counter[Configuration], capacity: int):
    """Build a lookup table with one run of slots per configuration and length, sorted by length.

    A slot's position is ``sequence_id * capacity + offset``.
    """
    runs, sequence_id = [], 0
    for config, num_sequences in plan.items():
        position = sequence_id * capacity
        for length, count in config:
            runs.append((length, position, count, num_sequences))
            position += length * count
        sequence_id += num_sequences
    length, position, count, num_sequences = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    return (
        arrays.lengths_to_offsets(count * num_sequences)[:-1],
        length,
        count,
        position,
    )


def _rank_by_length(pieces: DataFrame, demand: np.ndarray) -> DataFrame:
    """Return each ``row`` with a unique, zero-based ``rank`` ordered by length.

    To avoid skew, frequent lengths are salted into buckets (``lane``). Each bucket is ranked
    separately, then offset by the number of rows that precede it.
    """
    num_partitions = int(pieces.sparkSession.conf.get(PARTITIONS_SETTING))
    bucket_size = num_partitions_for(int(demand.sum()), 8 * num_partitions)

    def get_by_length(values: np.ndarray):
        return F.from_json(F.lit(str(values.tolist())), "array<long>")[
            F.col("length").cast("int")
        ]

    salt = F.pmod(
        F.xxhash64("doc_id", "piece"), get_by_length(demand // bucket_size + 1)
    )
    salted = pieces.select(F.struct("*").alias("row"), "length", salt.alias("lane"))
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("lane")) - F.col(
        "count"
    )
    buckets = salted.groupBy("length", "lane").count()
    buckets = buckets.withColumn(
        "first_rank", offset + get_by_length(arrays.lengths_to_offsets(demand))
    )
    sort_keys = ["row.doc_id", "row.piece", F.xxhash64("row")]
    row_number = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy(*sort_keys)
    )
    joined = salted.join(buckets.hint("shuffle_hash"), ["length", "lane"])
    return joined.select("row", (F.col("first_rank") + row_number - 1).alias("rank"))


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return configuration counts that pack exactly ``demand[length]`` pieces of each length.

    The capacity is ``len(demand) - 1``. The fractional solution is rounded twice, with and
    without the configurations that leave unused space, and the plan with fewer sequences is used.
    """
    solution = solve_fractional(demand)
    exact_fits = {
        config: weight
        for config, weight in solution.items()
        if _used_capacity(config) == len(demand) - 1
    }
    return min(
        (_round_solution(exact_fits, demand), _round_solution(solution, demand)),
        key=Counter.total,
    )


def solve_fractional(demand: np.ndarray) -> dict[Configuration, float]:
    """Approximate the configuration LP with multiplicative weights (Garg and Könemann 1998).

    Each length has a price. Each phase solves the knapsack at the current prices, then covers
    another fraction of every length's demand with the highest-value configuration containing it.
    Covering a length decays its price, so later configurations favor under-covered lengths.
    """
    prices = np.arange(len(demand), dtype=float) * (demand > 0)
    required = demand.tolist()
    coverage = [0.0] * len(demand)
    solution: dict[Configuration, float] = defaultdict(float)
    for phase in range(1, PHASES + 1):
        dp = solve_knapsack(prices)
        for length in np.flatnonzero(prices)[::-1].tolist():
            while coverage[length] < phase / PHASES - 1e-9:
                config = _backtrack_knapsack(length, prices, dp, required)
                step = min(
                    min(1 / PHASES, 1 - coverage[size]) * required[size] / count
                    for size, count in config
                )
                solution[config] += step
                for size, count in config:
                    delta = step * count / required[size]
                    coverage[size] += delta
                    prices[size] *= math.exp(-PRICE_DECAY * delta) * (
                        coverage[size] < 1 - 1e-9
                    )
    return solution


def solve_knapsack(prices: np.ndarray) -> np.ndarray:
    """Return the unbounded knapsack DP table: the maximum total price for each capacity."""
    dp = np.zeros(len(prices))
    for capacity in range(1, len(prices)):
        dp[capacity] = (prices[1 : capacity + 1] + dp[capacity - 1 :: -1]).max()
    return dp


def _backtrack_knapsack(
    length: int, prices: np.ndarray, dp: np.ndarray, demand: list[int]
):
    """Reconstruct a configuration containing ``length`` from the DP table, capped by demand."""
    counts = {length: 1}
    free_space = len(prices) - 1 - length
    item_values = np.where(
        prices[: free_space + 1] > 0, prices[: free_space + 1], -np.inf
    )
    while free_space:
        if length <= free_space and counts[length] == demand[length]:
            item_values[length] = -np.inf
        length = int((item_values[: free_space + 1] + dp[free_space::-1]).argmax())
        if not length:
            break
        counts[length] = counts.get(length, 0) + 1
        item_values[length] *= math.exp(-PRICE_DECAY / PHASES)
        free_space -= length
    return tuple(sorted(counts.items(), reverse=True))


def _round_solution(
    solution: dict[Configuration, float], demand: np.ndarray
) -> Counter[Configuration]:
    """Round to integer counts, longest pieces first, and pack the remainder with best fit.

    Rounding error carries over to the next, similar configuration, so small fractions accumulate.
    """
    remaining, plan = demand.copy(), Counter()
    configs_by_max_length = defaultdict(list)
    carry = 0.0
    for config in sorted(solution, reverse=True):
        carry += solution[config]
        if uses := round(carry):
            configs_by_max_length[config[0][0]].append((uses, config))
            carry -= uses

    def add_to_plan(config: Configuration, max_uses: float) -> None:
        if uses := int(
            min(max_uses, *(remaining[size] // count for size, count in config))
        ):
            plan[config] += uses
            for size, count in config:
                remaining[size] -= uses * count

    for length in np.flatnonzero(demand)[::-1].tolist():
        for uses, config in sorted(configs_by_max_length[length], reverse=True):
            add_to_plan(config, uses)
        while remaining[length]:
            add_to_plan(_best_fit(length, remaining), math.inf)
    return plan


def _best_fit(length: int, remaining: np.ndarray) -> Configuration:
    """Return the fullest available configuration containing ``length``, preferring long pieces."""
    free_space = len(remaining) - 1 - length
    gap_bitset, history = 1 << free_space, []
    for size in np.flatnonzero(remaining[: free_space + 1])[::-1].tolist():
        for _ in range(
            min(int(remaining[size]) - (size == length), free_space // size)
        ):
            history.append((size, gap_bitset))
            gap_bitset |= gap_bitset >> size
        if gap_bitset & 1:
            break
    gap = (gap_bitset & -gap_bitset).bit_length() - 1
    counts = Counter([length])
    for size, previous_bitset in reversed(history):
        if not previous_bitset >> gap & 1:
            counts[size] += 1
            gap += size
    return tuple(sorted(counts.items(), reverse=True))


def _used_capacity(config: Configuration) -> int:
    return sum(size * count for size, count in config)
