"""Connected components of similarity graphs with too many edges to materialize."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.arrays import iter_sorted_groups
from wardflow.llm.frames import PARTITIONS_SETTING, stored
from wardflow.operators.joins import (
    connected_components,
    join_lookup,
    bloom_filter_by_keys,
)

# Takes a tile's payloads and returns a predicate that tests one row for similarity to other rows.
Comparer = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_EDGE_SCHEMA = "node long, root long"


def find_local_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map nodes ``0 .. n_nodes - 1`` to their component's lowest node, given in-memory edges."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the lowest node in its component.

    Each batch of edges is reduced to a spanning forest, and the forests are then merged by
    distributed star contraction.
    """
    forests = edges.select("node", "root").mapInArrow(
        lambda batches: map(_to_star_edges, batches), _EDGE_SCHEMA
    )
    return connected_components(forests)


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[
        find_local_component_roots(
            len(nodes), indices[: len(edges)], indices[len(edges) :]
        )
    ]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
    )


def connect_within_groups(
    members: DataFrame, payloads: DataFrame, comparer: Comparer, block_weight: int
) -> DataFrame:
    """Link similar nodes within each group and return the components as (``node``, ``root``).

    ``members`` has ``group``, ``node``, ``weight`` and ``overlap``, the minimum number of groups
    the node shares with any similar node. ``payloads`` has ``node`` and ``payload``. Each node is
    excluded from its ``overlap - 1`` largest groups, since a similar pair is still compared in its
    smallest shared group (prefix filtering, Chaudhuri et al. 2006).

    Each task compares one tile at a time, skips pairs that are already connected and emits only a
    spanning forest. A group whose weight exceeds ``block_weight`` is split into blocks, with its
    lowest node replicated to each, which connects a large cluster of near-duplicates in linear
    time. A second pass compares nodes outside the group's largest component against every block,
    so no connection is missed.
    """
    members_with_stats = members.join(
        _deduplicate_groups(members, block_weight), "group"
    )
    cumulative_groups = F.sum("repeats").over(
        Window.partitionBy("node").orderBy(F.desc("nodes"), "group")
    )
    candidates = members_with_stats.withColumn("larger", cumulative_groups).filter(
        F.col("larger") >= F.col("overlap")
    )
    candidates = stored(candidates.select("group", "node", "weight", "hub", "blocks"))
    first_pass_edges = _compare_tiles(
        _assign_blocks(candidates),
        bloom_filter_by_keys(payloads, candidates, ["node"]),
        comparer,
    )
    roots = find_component_roots(first_pass_edges)
    multi_block_members = candidates.filter(F.col("blocks") > 1)
    if multi_block_members.isEmpty():
        return roots
    labelled = multi_block_members.join(roots, "node", "left")
    labelled = labelled.select(
        "group", "node", "weight", F.coalesce("root", "node").alias("root")
    )
    tile_assignments = _assign_remaining_tiles(stored(labelled), block_weight)
    second_pass_edges = _compare_tiles(
        tile_assignments,
        bloom_filter_by_keys(payloads, multi_block_members, ["node"]),
        comparer,
    )
    return find_component_roots(roots.unionByName(second_pass_edges))


def _deduplicate_groups(members: DataFrame, block_weight: int) -> DataFrame:
    """Deduplicate groups of two or more nodes by membership, counting the copies in ``repeats``."""
    groups = members.groupBy("group").agg(
        F.min("node").alias("hub"),
        F.count("*").alias("nodes"),
        F.sum(F.shiftright(F.xxhash64("node"), 24)).alias("roster"),
        F.ceil(F.sum("weight") / block_weight).alias("blocks"),
    )
    return (
        groups.filter(F.col("nodes") > 1)
        .groupBy("hub", "nodes", "roster", "blocks")
        .agg(F.min("group").alias("group"), F.count("*").alias("repeats"))
        .drop("roster")
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each group's nodes into blocks, replicating its hub to every block."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    hashed_block = F.array(F.pmod(F.xxhash64("group", "node"), F.col("blocks")))
    blocks = F.when(F.col("node") == F.col("hub"), all_blocks).otherwise(hashed_block)
    return members.withColumn("block", F.explode(blocks)).select(
        F.xxhash64("group", "block").alias("tile"), "node", F.col("node").alias("root")
    )


def _assign_remaining_tiles(labelled: DataFrame, block_weight: int) -> DataFrame:
    """Assign tiles that compare nodes outside a group's largest component with the whole group."""
    component_weights = labelled.groupBy("group", "root").agg(
        F.sum("weight").alias("weight")
    )
    layout = component_weights.groupBy("group").agg(
        F.max(F.struct("weight", "root"))["root"].alias("core"),
        F.ceil(F.max("weight") / block_weight).alias("core_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "other_blocks"
        ),
    )
    members = join_lookup(
        labelled, layout.filter(F.col("other_blocks") > 0), ["group"], "inner"
    )
    return assign_tiles_around_core(members, F.col("root") == F.col("core")).select(
        "tile", "node", "root"
    )


def assign_tiles_around_core(members: DataFrame, in_core: Column) -> DataFrame:
    """Assign the nodes of each ``group`` to tiles (block pairs), skipping core-to-core pairs.

    ``members`` provides each group's block counts in ``core_blocks`` and ``other_blocks``. Each
    non-core block forms a ``tile`` with every block, including itself. ``side`` identifies which of
    the tile's two blocks a node belongs to.
    """
    core_blocks = F.col("core_blocks")
    other_blocks = F.col("other_blocks")
    core_block = other_blocks + F.pmod(F.xxhash64("node"), core_blocks)
    other_block = F.pmod(F.xxhash64("node"), other_blocks)
    n_partners = other_blocks + F.when(in_core, 0).otherwise(core_blocks)
    block_pair = F.least("block", "partner"), F.greatest("block", "partner")
    return (
        members.withColumn("block", F.when(in_core, core_block).otherwise(other_block))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumn("tile", F.xxhash64("group", *block_pair))
        .withColumn("side", F.signum(F.col("block") - F.col("partner")).cast("int"))
    )


def _compare_tiles(
    tile_assignments: DataFrame, payloads: DataFrame, comparer: Comparer
) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges: set[tuple[int, int]] = set()
        for tile in iter_sorted_groups(batches, "tile"):
            labels = tile["root"].to_numpy()
            merged = _merge_labels(labels.copy(), comparer(tile["payload"]))
            edges.update(
                zip(
                    labels[labels != merged].tolist(), merged[labels != merged].tolist()
                )
            )
            if len(edges) > 50_000:
                yield _to_edge_batch(edges)
                edges = set()
        yield _to_edge_batch(edges)

    n_partitions = int(tile_assignments.sparkSession.conf.get(PARTITIONS_SETTING))
    tiles = tile_assignments.join(payloads, "node").repartition(n_partitions, "tile")
    return (
        tiles.sortWithinPartitions("tile", "node")
        .drop("node")
        .mapInArrow(find_edges, _EDGE_SCHEMA)
    )


def _to_edge_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
    nodes, roots = np.array(list(edges), np.int64).reshape(-1, 2).T
    return pa.record_batch({"node": nodes, "root": roots})


def _merge_labels(
    labels: np.ndarray, is_similar: Callable[[int, np.ndarray], np.ndarray]
):
    for row in range(len(labels) - 1):
        candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
        if not len(candidates):
            break
        matched_labels = labels[candidates[is_similar(row, candidates)]]
        labels[(labels[:, None] == matched_labels).any(1)] = labels[row]
    return labels
