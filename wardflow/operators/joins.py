"""Skew-tolerant joins, Bloom filters that reduce shuffling, and connected components."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.values import identifier
from wardflow.session import materialize

# Maximum Bloom filter size in 64-bit words (16 MB), selective up to tens of millions of keys.
MAX_FILTER_WORDS = 2**21


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key. The columns of ``df`` come first.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle, which is not the case for a lookup just grouped by the join keys.
    Also joining on a hash of the keys forces a separate shuffle of the small grouped side, so skew
    join optimization still applies. Spark decides whether a side is small enough to broadcast.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    left_keys = [F.col(identifier(key)) for key in keys]
    right_keys = [F.col(identifier(key)) for key in key_aliases.values()]
    condition = F.xxhash64(*left_keys) == F.xxhash64(*right_keys)
    for left, right in zip(left_keys, right_keys):
        condition &= left.eqNullSafe(right) if nulls_match else left == right
    joined_df = df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how)
    return joined_df.drop(*key_aliases.values())


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key may be in ``keys_df``, without shuffling ``df``.

    Uses a Bloom filter with three bits per key in one word, so there are no false negatives. The
    filter has at most ``MAX_FILTER_WORDS`` rows regardless of the size of ``keys_df``, so it is
    safe to broadcast. More keys only add false positives, which the subsequent exact join resolves.
    A semi join is used because the optimizer would reorder that exact join ahead of an inner join.
    """
    return _apply_bloom_filter(df, keys_df, keys, "left_semi")


def bloom_exclude_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows that :func:`bloom_filter_by_keys` drops, which can bypass the join."""
    return _apply_bloom_filter(df, keys_df, keys, "left_anti")


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*map(identifier, keys)).alias("_hash")
    word_index = F.pmod("_hash", F.lit(MAX_FILTER_WORDS))
    bit_positions = (
        F.shiftright("_hash", shift).bitwiseAND(63).cast("int")
        for shift in (32, 40, 48)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_df = (
        keys_df.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(key_mask).alias("_set"))
    )
    might_contain = (word_index == F.col("_word")) & (
        key_mask.bitwiseAND(F.bitwise_not("_set")) == 0
    )
    return (
        df.select("*", key_hash)
        .join(F.broadcast(bloom_df), might_contain, how)
        .drop("_hash")
    )


def semi_join_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join a large table to the distinct keys in ``keys_df``, optimized for few matches."""
    return join_lookup(
        bloom_filter_by_keys(df, keys_df, keys), keys_df, keys, "left_semi"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its connected component.

    ``edges`` must point from a higher node to a lower one. Implements the alternating large-star
    and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which needs a polylogarithmic number of passes and never collects a node's neighbours.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = join_lookup(edges, min_neighbours, ["root"])
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined_df = join_lookup(edges, _find_min_neighbours(edges), ["node"], "inner")
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(source_node.alias("node"), F.col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node has exactly one outgoing edge and no incoming edges."""
    endpoints_df = edges.unpivot([], ["node", "root"], "end", "vertex")
    is_non_leaf_source = F.bool_or(F.col("end") == "node") & (F.count("*") > 1)
    vertices_df = endpoints_df.groupBy("vertex").agg(
        is_non_leaf_source.alias("unsettled")
    )
    return vertices_df.filter(F.col("unsettled")).isEmpty()
