"""Near-duplicate embedding detection using a forest of random-projection spill trees.

Each tree node splits its vectors along a random direction; vectors close to the split go to both
children (Dasgupta and Sinha 2013). A tree is defined by its seed and the corpus mean, so any task
can route any vector without fitting on a sample. Vectors that share a leaf are compared by exact
cosine similarity.

Each vector is replicated to many leaves, so it is quantized to four bits per component and shuffled
with its quantization error. Full vectors are joined back only for candidates that may still match.
For a large corpus, trees are processed in groups, with shuffle files cleaned up between groups.

A pair is counted only in the first leaf it shares, so tasks can emit degrees and a spanning forest
instead of pairs. Identical vectors are deduplicated into one weighted row, and oversized leaves are
compared in tiles of bounded size. Vectors within half the threshold angle of an oversized leaf's
centroid form a clique: they all match each other, so their edges are counted without comparison.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import arrays
from wardflow.llm.components import (
    find_component_roots,
    find_local_component_roots,
    assign_tiles_around_core,
)
from wardflow.llm.frames import (
    ARROW_BATCH_SETTING,
    ARROW_BATCH_SIZE,
    PARTITIONS_SETTING,
    bind_to_session,
    num_partitions_for,
    clone_session_with_shuffle_cleanup,
    stored,
)
from wardflow.operators.joins import join_lookup, bloom_filter_by_keys

# Number of projection directions shared by the nodes of one tree level.
_DIRECTIONS_PER_LEVEL = 4

# Maximum number of leaves searched for cliques, largest first. The rest use tiled comparison only.
MAX_CLIQUES = 256

# Each tree group shuffles roughly the size of the input vectors or this many bytes, if larger.
MIN_GROUP_BYTES = 32 << 20

# Size of a tile assignment row, excluding its quantized vector.
_ASSIGNMENT_BYTES = 24


@dataclass(frozen=True)
class SpillForest:
    """Spill trees of equal depth whose splits pass through ``centre`` and overlap by ``margin``.

    Each vector is routed to about ``leaves_each`` leaves per tree.
    """

    trees: int
    depth: int
    margin: float
    centre: np.ndarray
    seed: int
    leaves_each: float = 1.0

    @cached_property
    def _directions(self) -> np.ndarray:
        shape = (self.trees, len(self.centre), self.depth * _DIRECTIONS_PER_LEVEL)
        return np.random.default_rng(self.seed).standard_normal(shape)

    def leaves(
        self, unit_vectors: np.ndarray, tree_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and leaf ids. Later trees have higher leaf ids."""
        projections = (unit_vectors - self.centre) @ self._directions[tree_id]
        rows = np.arange(len(unit_vectors))
        nodes = np.full(len(unit_vectors), tree_id)
        for level in range(self.depth):
            direction_idx = arrays.mix64(nodes.astype(np.uint64)) % np.uint64(
                _DIRECTIONS_PER_LEVEL
            )
            projection = projections[
                rows, level * _DIRECTIONS_PER_LEVEL + direction_idx.astype(int)
            ]
            left = projection <= self.margin
            right = projection > -self.margin
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
        return rows, nodes


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings in ``data_dir`` using a cosine similarity threshold of 0.9."""
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)
    )
    return find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.9999,
    spill: float = 0.1,
    leaf_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the lowest id in the connected component,
    also the tie-breaker) and ``kept`` for each row. There are no false positives. The forest has
    enough trees to find a pair exactly at the threshold with probability ``recall``; closer pairs
    have higher recall. ``spill`` is the half-width of a split's overlap, in standard deviations.
    If the spread of the corpus around its mean is within the match distance, splitting is
    ineffective and all pairs outside its clique are compared in tiles.

    Vectors that are null, empty or zero, or have a null or non-finite component, never match.
    Shorter vectors are zero-padded. Rows with a null id are dropped, duplicate rows match each
    other, and empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall lie between 0 and 1")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    digest = F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    hashed_df = vectors_df.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.when(is_valid, digest).alias("digest"),
    ).filter(F.col("vec_id").isNotNull())
    distinct_df = stored(
        hashed_df.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    forest = _plan_forest(distinct_df, threshold, recall, spill, leaf_size, seed)
    distinct_df = _with_cliques(distinct_df, forest, threshold, leaf_size)
    assignments_df = _find_candidate_assignments(
        distinct_df, forest, threshold, leaf_size
    )
    candidates_df = bloom_filter_by_keys(
        distinct_df.drop("digest"), assignments_df, ["node"]
    )
    tile_links_df = _compare_tiles(
        assignments_df.join(candidates_df, "node"), forest, threshold
    )
    links_df = stored(tile_links_df.unionByName(_clique_links(distinct_df)))
    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    roots_df = find_component_roots(links_df.filter(F.col("node") != F.col("root")))
    nodes_df = (
        distinct_df.drop("embedding")
        .join(degrees_df, "node", "left")
        .join(roots_df, "node", "left")
    )
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    component_id = F.coalesce("root", "node", "vec_id")
    return (
        join_lookup(hashed_df.drop("embedding"), nodes_df, ["digest"])
        .select("vec_id", n_links.alias("n_links"), component_id.alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _to_unit_vectors(embeddings: pa.Array, dim: int) -> np.ndarray:
    matrix = arrays.to_padded_matrix(embeddings, dim, float)
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _plan_forest(
    distinct_df: DataFrame,
    threshold: float,
    recall: float,
    spill: float,
    leaf_size: int,
    seed: int,
) -> SpillForest:
    """Choose the tree depth for the target ``leaf_size`` and the tree count for ``recall``."""
    num_vectors, dim = distinct_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if num_vectors <= leaf_size:
        return SpillForest(1, 0, 0.0, np.zeros(dim or 0), seed)
    centroid = _sum_over_batches(
        distinct_df, (1, dim), lambda unit_vectors: unit_vectors.sum(0)
    )[0]
    centroid = (centroid / num_vectors).round(6)
    # If the corpus spread is within the match distance, splits are ineffective: use one tiled leaf.
    deviation = math.sqrt(max(1 - centroid @ centroid, 1e-12))
    distance = math.sqrt(2 - 2 * threshold) / deviation
    if distance >= 1:
        return SpillForest(1, 0, 0.0, centroid, seed)
    normal = NormalDist()
    depth = math.ceil(math.log(leaf_size / num_vectors) / math.log(normal.cdf(spill)))
    overlap = 2 * spill / distance
    split_prob = (
        2
        * normal.pdf(0)
        * distance
        * (normal.pdf(overlap) - overlap * normal.cdf(-overlap))
    )
    tree_recall = (1 - split_prob / math.sqrt(1 - distance**2 / 4)) ** depth
    num_trees = math.ceil(math.log(1 - recall) / math.log(max(1 - tree_recall, 1e-12)))
    return SpillForest(
        num_trees,
        depth,
        spill * deviation,
        centroid,
        seed,
        (2 * normal.cdf(spill)) ** depth,
    )


def _sum_over_batches(
    vectors_df: DataFrame, shape: tuple[int, int], batch_fn: Callable
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch of unit vectors and sum the resulting small matrices."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (batch_fn(_to_unit_vectors(batch[0], shape[1])) for batch in batches),
            np.zeros(shape),
        )
        yield pa.record_batch({"cell": np.arange(total.size), "sum": total.ravel()})

    partial_sums_df = vectors_df.select("embedding").mapInArrow(
        sum_partition, "cell long, sum double"
    )
    return (
        partial_sums_df.groupBy("cell")
        .sum("sum")
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
        .reshape(shape)
    )


def _route_to_leaves(
    distinct_df: DataFrame, forest: SpillForest, tree_ids: Sequence[int]
) -> DataFrame:
    """Return ``node``, ``clique`` and ``group`` (leaf id) per leaf reached in the given trees."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = _to_unit_vectors(batch["embedding"], len(forest.centre))
            for tree_id in tree_ids:
                rows, leaves = forest.leaves(unit_vectors, tree_id)
                yield batch.select(["node", "clique"]).take(rows).append_column(
                    "group", leaves
                )

    vectors_df = distinct_df.select("node", "clique", "embedding")
    return vectors_df.mapInArrow(route, "node long, clique int, group long")


def _with_cliques(
    distinct_df: DataFrame, forest: SpillForest, threshold: float, leaf_size: int
):
    """Add ``clique``: the index of the first oversized leaf with a close enough centroid, or -1."""
    distinct_df = distinct_df.withColumn("clique", F.lit(-1))
    sizes_df = _route_to_leaves(distinct_df, forest, [0]).groupBy("group").count()
    sizes_df = sizes_df.filter(F.col("count") > 2 * leaf_size)
    oversized_leaves = [
        row.group
        for row in sizes_df.orderBy(F.desc("count"), "group").take(MAX_CLIQUES)
    ]
    if not oversized_leaves:
        return distinct_df

    def sum_by_leaf(unit_vectors: np.ndarray) -> np.ndarray:
        rows, leaves = forest.leaves(unit_vectors, 0)
        return np.equal.outer(oversized_leaves, leaves) @ unit_vectors[rows]

    leaf_sums = _sum_over_batches(
        distinct_df, (len(oversized_leaves), len(forest.centre)), sum_by_leaf
    )
    dot_thresholds = (math.sqrt((1 + threshold) / 2) + 1e-9) * np.linalg.norm(
        leaf_sums, axis=1
    )

    @F.arrow_udf("int")
    def assign_clique(embeddings: pa.Array) -> pa.Array:
        is_member = (
            _to_unit_vectors(embeddings, len(forest.centre)) @ leaf_sums.T
            > dot_thresholds
        )
        return pa.array(np.where(is_member.any(1), is_member.argmax(1), -1), pa.int32())

    return stored(distinct_df.withColumn("clique", assign_clique("embedding")))


def _clique_links(distinct_df: DataFrame) -> DataFrame:
    members_df = distinct_df.filter(F.col("clique") >= 0).select(
        "node", "clique", "copies"
    )
    cliques_df = members_df.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    joined_df = join_lookup(members_df, cliques_df, ["clique"], "inner")
    return joined_df.select(
        "node", (F.col("total") - F.col("copies")).alias("links"), "root"
    )


def _find_candidate_assignments(
    distinct_df: DataFrame, forest: SpillForest, threshold: float, leaf_size: int
):
    """Return the tile assignments where a vector may match, allowing for quantization error."""
    caller_session = distinct_df.sparkSession
    dim = len(forest.centre)
    distinct_df = bind_to_session(
        distinct_df, clone_session_with_shuffle_cleanup(caller_session)
    )
    max_distance = math.sqrt(2 - 2 * threshold) + 1e-6

    @F.arrow_udf("binary")
    def encode(embeddings: pa.Array) -> pa.Array:
        return _quantize(_to_unit_vectors(embeddings, dim) - forest.centre)

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in arrays.iter_sorted_groups(batches, "tile"):
            points, errors = _dequantize(tile["code"])
            side = tile["side"].to_numpy()
            radii = errors + max_distance / 2
            left_idx = np.flatnonzero(side <= 0)
            right_idx = np.flatnonzero(side >= 0)
            # Two balls intersect if |a - b|^2 <= (r + s)^2, i.e. if dot(a, b) + rs is large enough.
            augmented = np.column_stack([points, radii])
            offsets = (np.square(points).sum(1) - np.square(radii)) / 2
            intersects = (
                augmented[left_idx] @ augmented[right_idx].T
                >= offsets[left_idx, None] + offsets[right_idx]
            )
            if not side.any():
                np.fill_diagonal(intersects, False)
            candidate_idx = np.union1d(
                left_idx[intersects.any(1)], right_idx[intersects.any(0)]
            )
            yield tile.drop_columns("code").take(candidate_idx)

    num_vectors = distinct_df.count()
    num_partitions = int(caller_session.conf.get(PARTITIONS_SETTING))
    shuffle_bytes = round(
        num_vectors * forest.trees * forest.leaves_each * (dim / 2 + _ASSIGNMENT_BYTES)
    )
    num_groups = min(
        forest.trees,
        num_partitions_for(shuffle_bytes, max(4 * dim * num_vectors, MIN_GROUP_BYTES)),
    )
    codes_df = distinct_df.select("node", encode("embedding").alias("code"))
    candidate_dfs = []
    for group in range(num_groups):
        assignments_df = _assign_tiles(
            _route_to_leaves(
                distinct_df, forest, range(group, forest.trees, num_groups)
            ),
            leaf_size,
        )
        tiles_df = (
            assignments_df.join(codes_df, "node")
            .repartition(num_partitions, "tile")
            .sortWithinPartitions("tile")
        )
        candidate_dfs.append(
            stored(tiles_df.mapInArrow(filter_candidates, tiles_df.drop("code").schema))
        )
    return bind_to_session(reduce(DataFrame.union, candidate_dfs), caller_session)


def _quantize(points: np.ndarray) -> pa.Array:
    """Encode each row as its scale and quantization error, followed by four bits per component."""
    points = np.pad(points, [(0, 0), (0, points.shape[1] % 2)])
    scales = np.maximum(np.abs(points).max(1, keepdims=True) / 7.5, 1e-30).astype("<f4")
    levels = np.clip(np.floor(points / scales + 8), 0, 15)
    errors = np.linalg.norm(points - (levels - 7.5) * scales, axis=1, keepdims=True)
    header = np.hstack([scales, errors * (1 + 1e-6)]).astype("<f4").view(np.uint8)
    rows = np.hstack([header, (16 * levels[:, ::2] + levels[:, 1::2]).astype(np.uint8)])
    return arrays.to_binary_column(
        rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1]
    )


def _dequantize(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoded points, with their components permuted, and their quantization errors."""
    rows = arrays.flatten_bytes(codes)[0].reshape(len(codes), -1)
    scales, errors = rows[:, :8].copy().view("<f4").astype(float).T
    return (np.hstack(np.divmod(rows[:, 8:], 16)) - 7.5) * scales[:, None], errors


def _assign_tiles(routed_df: DataFrame, leaf_size: int) -> DataFrame:
    """Assign nodes to tiles per leaf. A leaf's core is its largest clique above ``leaf_size``."""
    block_size = 2 * leaf_size
    is_big_clique = (F.col("clique") >= 0) & (F.col("count") > leaf_size)
    core = F.max(F.when(is_big_clique, F.struct("count", "clique")))
    core_size = F.coalesce(core["count"], F.lit(0))
    layout_df = (
        routed_df.groupBy("group", "clique")
        .count()
        .groupBy("group")
        .agg(
            core["clique"].alias("core"),
            F.ceil(core_size / block_size).alias("core_blocks"),
            F.ceil((F.sum("count") - core_size) / block_size).alias("other_blocks"),
        )
    )
    members_df = join_lookup(
        routed_df, layout_df.filter(F.col("other_blocks") > 0), ["group"], "inner"
    )
    assignments_df = assign_tiles_around_core(
        members_df, F.col("clique") == F.col("core")
    )
    return assignments_df.select("tile", "group", "side", "node")


def _compare_tiles(
    assignments_df: DataFrame, forest: SpillForest, threshold: float
) -> DataFrame:
    """Return the count of new ``links`` and the local ``root`` of each matched vector per tile."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in arrays.iter_sorted_groups(batches, "tile"):
            left, right = _find_new_pairs(tile, forest, threshold)
            if len(left):
                nodes = tile["node"].to_numpy()
                copies = tile["copies"].to_numpy()
                degrees = np.bincount(left, copies[right], len(tile)).astype(np.int64)
                degrees += np.bincount(right, copies[left], len(tile)).astype(np.int64)
                roots = nodes[find_local_component_roots(len(tile), left, right)]
                result = pa.record_batch(
                    {"node": nodes, "links": degrees, "root": roots}
                )
                yield result.filter(degrees > 0)

    num_partitions = int(assignments_df.sparkSession.conf.get(PARTITIONS_SETTING))
    tiles_df = assignments_df.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile"
    )
    return tiles_df.mapInArrow(compare, "node long, links long, root long")


def _find_new_pairs(tile: pa.RecordBatch, forest: SpillForest, threshold: float):
    """Return the matching row pairs across a tile's two blocks, or within its single block.

    To avoid double counting, exclude pairs in the same clique and pairs that share a leaf with a
    lower id. The latter are detected by routing both vectors through the forest again.
    """
    unit_vectors = _to_unit_vectors(tile["embedding"], len(forest.centre))
    leaf_id = tile["group"][0].as_py()
    side = tile["side"].to_numpy()
    clique = tile["clique"].to_numpy()
    left_idx = np.flatnonzero(side <= 0)
    right_idx = np.flatnonzero(side >= 0)
    is_match = unit_vectors[left_idx] @ unit_vectors[right_idx].T >= threshold
    is_match = is_match if side.any() else np.triu(is_match, 1)
    rows, cols = is_match.any(1), is_match.any(0)
    left_idx = left_idx[rows]
    right_idx = right_idx[cols]
    is_match = is_match[rows][:, cols]
    is_match &= (clique[left_idx, None] != clique[right_idx]) | (clique[right_idx] < 0)
    for tree_id in range((leaf_id >> forest.depth) + 1):
        if not is_match.any():
            break
        rows, leaves = forest.leaves(
            unit_vectors[np.concatenate([left_idx, right_idx])], tree_id
        )
        earlier_leaves, leaf_idx = np.unique(
            leaves[leaves < leaf_id], return_inverse=True
        )
        membership = np.zeros(
            (len(left_idx) + len(right_idx), len(earlier_leaves)), np.float32
        )
        membership[rows[leaves < leaf_id], leaf_idx] = 1
        is_match &= membership[: len(left_idx)] @ membership[len(left_idx) :].T == 0
    left, right = np.nonzero(is_match)
    return left_idx[left], right_idx[right]
