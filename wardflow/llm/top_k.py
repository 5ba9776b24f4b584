"""Exact top-k inner-product search with pivot-table pruning (Micó, Oncina and Vidal 1994).

Each vector's distances to a shared set of pivots are computed once. By the triangle inequality, the
largest difference between two vectors' pivot distances is a lower bound on the distance between
them, which gives an upper bound on their inner product. Each query evaluates candidates in
descending order of this bound and stops when none of the rest can beat or tie its k-th best score.

The same bound applies to a whole region of candidates, using its minimum and maximum distance to
each pivot. Candidates are range-partitioned into regions by nearest pivot and norm. A query first
searches its closest (home) region, then uses the k-th score found there as a threshold to prune the
other regions. The unit of work is a tile: a bounded block of a region's candidates paired with a
bounded block of the queries routed to that region.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.values import collection_literal
from wardflow.llm import arrays
from wardflow.llm.frames import (
    ARROW_BATCH_SETTING,
    ARROW_BATCH_SIZE,
    PARTITIONS_SETTING,
    num_partitions_for,
    stored,
)

# Region bounds are sent to every task, so the region count is capped. Very large tables have
# several blocks per region instead.
MAX_REGIONS = 4096

# Relative tolerance on the bounds, so floating-point error never prunes a true top-k result.
_ROUNDING_TOLERANCE = 1e-9

_INT64_INFO = np.iinfo(np.int64)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 matches by inner product for each embedding whose id is divisible by 50."""
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)
    )
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_inner_products(embeddings.filter(F.col("vec_id") % 50 == 0), embeddings)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: int = 256,
    pivots: int = 32,
    pivot_sample: int = 1024,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each component ``x`` is quantized to the
    integer ``floor(scale * x)``, so scores are exact. A query never matches its own id, ties go to
    the lower id, and a query with fewer than ``k`` candidates returns them all. Vectors of any
    magnitude are ranked exactly; overflow is an error only if a returned score exceeds 64 bits.

    Shorter vectors, including empty ones, are zero-padded. Rows with a null id or vector, or a null
    or non-finite component, are dropped. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Empty input returns no rows.

    Up to ``pivots`` pivots are selected from a sample of at most ``pivot_sample`` candidates. They
    affect only how early the search stops.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    queries, candidates = (_quantize_vectors(df, scale) for df in (queries, candidates))
    sizes = queries.select(F.size("point").alias("width"), F.lit(0).alias("offered"))
    sizes = sizes.union(candidates.select(F.size("point"), F.lit(1)))
    dim, num_candidates = sizes.agg(F.max("width"), F.sum("offered")).first()
    sample = (
        candidates.orderBy(F.xxhash64("vec_id")).limit(pivot_sample).toArrow()["point"]
    )
    pivot_matrix = _select_farthest_first_pivots(
        arrays.to_padded_matrix(sample, dim or 1, float), pivots
    )
    index = RegionIndex.of(
        _with_pivot_distances(candidates, pivot_matrix),
        num_partitions_for(num_candidates, block_rows),
    )

    routed_queries = stored(
        _with_pivot_distances(queries, pivot_matrix).withColumn(
            "home", index.most_alike()
        )
    )
    home_probes = routed_queries.withColumns(
        {"region": F.col("home"), "floor": F.lit(-math.inf)}
    )
    matches = index.search(home_probes, k, block_rows, pivot_matrix.shape)
    if len(index.numbers) > 1:
        matches = stored(_rank_top_k(matches, k))
        kth_matches = matches.filter((F.col("rank") == k) & (F.col("excess") == 0))
        thresholds = kth_matches.select(
            F.col("query_id").alias("vec_id"), F.col("score").alias("floor")
        )
        probes = (
            routed_queries.join(thresholds, "vec_id", "left")
            .withColumn(
                "floor", F.coalesce(F.col("floor").cast("double"), F.lit(-math.inf))
            )
            .withColumn("regions", index.reaching("floor"))
        )
        probes = (
            stored(probes).withColumn("region", F.explode("regions")).drop("regions")
        )
        remaining_probes = probes.filter(F.col("region") != F.col("home"))
        matches = matches.drop("rank").unionByName(
            index.search(remaining_probes, k, block_rows, pivot_matrix.shape)
        )
    overflow = F.raise_error(
        F.format_string("a score of query %d exceeds 64 bits", "query_id")
    )
    score = (
        F.when(F.col("excess") == 0, F.col("score")).otherwise(overflow).alias("score")
    )
    return _rank_top_k(matches, k).select("query_id", "rank", "vec_id", score)


@dataclass(frozen=True)
class RegionIndex:
    """Candidates partitioned by ``region``, with each region's min and max distance per pivot."""

    candidates: DataFrame
    blocks_each: int
    numbers: np.ndarray
    lows: np.ndarray | None = None
    highs: np.ndarray | None = None

    @classmethod
    def of(cls, candidates: DataFrame, num_blocks: int) -> RegionIndex:
        if num_blocks == 1:
            return cls(
                candidates.withColumn("region", F.lit(0)), 1, np.zeros(1, np.int32)
            )
        num_regions = min(num_blocks, MAX_REGIONS)
        norm = F.col("distances")[0]
        nearest_pivot = F.array_position("distances", F.array_min("distances"))
        partitioned = candidates.repartitionByRange(
            num_regions, nearest_pivot, norm, "vec_id"
        )
        candidates = stored(partitioned.withColumn("region", F.spark_partition_id()))
        bounds = (
            candidates.select(
                "region", F.posexplode("distances").alias("pivot", "distance")
            )
            .groupBy("region", "pivot")
            .agg(F.min("distance"), F.max("distance"))
            .toArrow()
            .sort_by([("pivot", "ascending"), ("region", "ascending")])
        )
        region_ids = np.unique(bounds["region"])
        lows, highs = (
            col.to_numpy().reshape(-1, len(region_ids)) for col in bounds.columns[2:]
        )
        return cls(
            candidates,
            num_partitions_for(num_blocks, num_regions),
            region_ids,
            lows,
            highs,
        )

    def most_alike(self) -> Column:
        """Return the region whose pivot-distance midpoints are closest to each row's distances."""
        if len(self.numbers) == 1:
            return F.lit(int(self.numbers[0]))
        region_ids = self.numbers
        midpoints = (self.lows + self.highs) / 2

        @F.arrow_udf("int")
        def find_closest_region(distances: pa.Array) -> pa.Array:
            table = arrays.to_padded_matrix(distances, len(midpoints), float)
            return pa.array(
                region_ids[[np.abs(midpoints.T - row).sum(1).argmin() for row in table]]
            )

        return find_closest_region("distances")

    def reaching(self, floor: str) -> Column:
        """Return the regions whose score upper bound meets each row's ``floor`` threshold."""
        region_ids = self.numbers
        lows = self.lows
        highs = self.highs

        def prune_regions(query_distances: np.ndarray, threshold: float) -> np.ndarray:
            min_distances = compute_distance_lower_bounds(
                query_distances, np.clip(query_distances[:, None], lows, highs)
            )
            return region_ids[
                compute_score_upper_bounds(query_distances[0], highs[0], min_distances)
                >= threshold
            ]

        @F.arrow_udf("array<int>")
        def find_regions_to_probe(
            distances: pa.Array, thresholds: pa.Array
        ) -> pa.Array:
            table = arrays.to_padded_matrix(distances, len(lows), float)
            return pa.array(
                map(prune_regions, table, thresholds.to_pylist()), pa.list_(pa.int32())
            )

        return find_regions_to_probe("distances", floor)

    def search(
        self, probes: DataFrame, k: int, block_rows: int, pivot_shape: tuple[int, int]
    ):
        """Return each query's top ``k`` matches from every block of each ``region`` it probes.

        Candidates are replicated once per query block, so unprobed regions are skipped.
        """

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile in arrays.iter_sorted_groups(batches, "tile"):
                is_query = tile["floor"].is_valid().to_numpy(zero_copy_only=False)
                if is_query.any() and not is_query.all():
                    blocks = (
                        _VectorBlock(tile.filter(mask), *pivot_shape)
                        for mask in (is_query, ~is_query)
                    )
                    yield _search_block(*blocks, k)

        query_block_counts = np.zeros(self.numbers.max() + 1, np.int64)
        for region, count in probes.groupBy("region").count().collect():
            query_block_counts[region] = num_partitions_for(count, block_rows)
        num_query_blocks, query_block_offset = (
            collection_literal(values.tolist(), "array<bigint>")[F.col("region")]
            for values in (
                query_block_counts,
                arrays.lengths_to_offsets(query_block_counts),
            )
        )
        tiled_queries = probes.drop("home").select(
            "*",
            F.pmod(F.xxhash64("vec_id"), num_query_blocks).alias("row"),
            F.explode(F.sequence(F.lit(0), F.lit(self.blocks_each - 1))).alias("block"),
        )
        tiled_candidates = self.candidates.filter(num_query_blocks > 0).select(
            "*",
            F.explode(F.sequence(F.lit(0), num_query_blocks - 1)).alias("row"),
            F.pmod(F.xxhash64("vec_id"), F.lit(self.blocks_each)).alias("block"),
        )
        tile_id = (query_block_offset + F.col("row")) * self.blocks_each + F.col(
            "block"
        )
        num_partitions = int(probes.sparkSession.conf.get(PARTITIONS_SETTING))
        num_tasks = (
            min(num_partitions, int(query_block_counts.sum()) * self.blocks_each) or 1
        )
        return (
            tiled_queries.unionByName(tiled_candidates, allowMissingColumns=True)
            .withColumn("tile", tile_id)
            .repartitionById(num_tasks, (F.col("tile") % num_tasks).cast("int"))
            .sortWithinPartitions("tile", "vec_id")
            .mapInArrow(
                search_tiles, "query_id long, vec_id long, score long, excess long"
            )
        )


def _rank_top_k(found: DataFrame, k: int) -> DataFrame:
    """Rank each query's matches and keep the top ``k``.

    ``excess`` is 1 for a score above the int64 range and -1 for a score below it.
    """
    window = Window.partitionBy("query_id").orderBy(
        F.desc("excess"), F.desc("score"), "vec_id"
    )
    return found.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _quantize_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantize valid vectors to integer-valued doubles and deduplicate them by id.

    Doubles of magnitude 2^52 or more have no fractional part, so they need no rounding.
    """

    def quantize(component: Column) -> Column:
        scaled = scale * component.cast("double")
        return F.when(
            F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    valid_vectors = vectors.filter(F.forall("embedding", lambda x: F.abs(x) < math.inf))
    point = F.transform("embedding", quantize).alias("point")
    points = valid_vectors.select(F.col("vec_id").cast("long"), point)
    return stored(points.dropna().groupBy("vec_id").agg(F.min("point").alias("point")))


def _select_farthest_first_pivots(points: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin."""
    pivots = [np.zeros(points.shape[1])]
    min_distances = np.full(len(points), np.inf)
    for _ in range(min(num_pivots - 1, len(points))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
        pivots.append(points[min_distances.argmax()])
    return np.array(pivots)


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<double>")
    def compute_distances(points: pa.Array) -> pa.Array:
        matrix = arrays.to_padded_matrix(points, pivots.shape[1], float)
        table = np.stack(
            [np.linalg.norm(matrix - pivot, axis=1) for pivot in pivots], axis=1
        )
        return arrays.to_list_column(
            table.ravel(), np.arange(len(table) + 1) * len(pivots)
        )

    return vectors.withColumn("distances", compute_distances("point"))


class _VectorBlock:
    """The query or candidate vectors of a tile, sorted by id.

    The first pivot is the origin, so the distances to it are the vector norms.
    """

    def __init__(self, batch: pa.RecordBatch, num_pivots: int, dim: int):
        self.ids = batch["vec_id"].to_numpy()
        self.floors = batch["floor"].to_pylist()
        self.points = arrays.to_padded_matrix(batch["point"], dim, float)
        self.distances = arrays.to_padded_matrix(
            batch["distances"], num_pivots, float
        ).T.copy()
        self.norms = self.distances[0]


def _search_block(
    queries: _VectorBlock, candidates: _VectorBlock, k: int
) -> pa.RecordBatch:
    fits_float32 = max(queries.norms.max(), candidates.norms.max()) < 2**11.5
    dtype = np.float32 if fits_float32 else np.float64
    matches = []
    query_points = queries.points.astype(dtype)
    candidate_points = candidates.points.astype(dtype)
    for i, (query_id, threshold) in enumerate(zip(queries.ids, queries.floors)):
        min_distances = compute_distance_lower_bounds(
            queries.distances[:, i], candidates.distances
        )
        upper_bounds = compute_score_upper_bounds(
            queries.norms[i], candidates.norms, min_distances
        )
        eligible_rows = np.flatnonzero(
            (candidates.ids != query_id) & (upper_bounds >= threshold)
        )
        norm_products = None if fits_float32 else queries.norms[i] * candidates.norms
        top_rows, scores, _ = best_first_search(
            query_points[i],
            candidate_points,
            eligible_rows,
            upper_bounds,
            k,
            norm_products,
        )
        clipped_scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max)
        columns = (
            np.full(len(top_rows), query_id),
            candidates.ids[top_rows],
            clipped_scores,
        )
        matches.append(np.array([*columns, np.sign(scores - clipped_scores)], np.int64))
    return pa.record_batch(
        list(np.hstack(matches)), ["query_id", "vec_id", "score", "excess"]
    )


def compute_score_upper_bounds(
    query_norm: float, norms: np.ndarray, min_distances: np.ndarray
) -> np.ndarray:
    """Compute upper bounds on inner products from vector norms and distance lower bounds."""
    with np.errstate(over="ignore", invalid="ignore"):
        sum_squares = (np.square(query_norm) + np.square(norms)) * (
            1 + _ROUNDING_TOLERANCE
        )
        bounds = np.minimum(
            (sum_squares - np.square(min_distances)) / 2,
            query_norm * norms * (1 + _ROUNDING_TOLERANCE),
        )
    return np.where(np.isnan(bounds), np.inf, bounds)


def compute_distance_lower_bounds(query: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute the tightest pivot-based lower bound on each candidate's distance to the query.

    ``query`` holds the query's pivot distances and ``table`` the candidates', one row per pivot.
    """
    bounds = np.zeros(table.shape[1])
    for query_distance, candidate_distances in zip(query, table):
        np.maximum(bounds, np.abs(candidate_distances - query_distance), out=bounds)
    return np.maximum(bounds - _ROUNDING_TOLERANCE * (bounds + query.max()), 0)


def best_first_search(
    query: np.ndarray,
    points: np.ndarray,
    rows: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
    norm_products: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top ``k`` of ``rows``, their scores, and the number of candidates scored.

    Candidates are scored in descending order of upper bound, in batches that double in size. Where
    ``norm_products`` is too large for exact double arithmetic, scores use Python integers.
    """
    order = rows[np.argsort(-upper_bounds[rows])]
    top_rows = order[:0]
    scores = np.empty(0, np.int64)
    num_scored, batch_size = 0, 4 * k
    while num_scored < len(order) and (
        len(top_rows) < k or float(upper_bounds[order[num_scored]]) >= scores[-1]
    ):
        batch = order[num_scored : num_scored + batch_size]
        products = _compute_exact_inner_products(
            query,
            points[batch],
            None if norm_products is None else norm_products[batch],
        )
        meets_threshold = products >= scores[-1] if len(top_rows) == k else slice(None)
        top_rows = np.concatenate([top_rows, batch[meets_threshold]])
        scores = np.concatenate([scores, products[meets_threshold]])
        row_order = np.argsort(top_rows)
        top_k = row_order[np.argsort(-scores[row_order], kind="stable")[:k]]
        top_rows = top_rows[top_k]
        scores = scores[top_k]
        num_scored = num_scored + len(batch)
        batch_size = 2 * batch_size
    return top_rows, scores, num_scored


def _compute_exact_inner_products(
    query: np.ndarray, points: np.ndarray, norm_products: np.ndarray | None
) -> np.ndarray:
    if norm_products is None or (is_exact := norm_products < 2**52).all():
        return (points @ query).astype(np.int64)
    products = np.empty(len(points), object)
    to_python_int = np.frompyfunc(int, 1, 1)
    products[is_exact] = (points[is_exact] @ query).astype(np.int64)
    products[~is_exact] = to_python_int(points[~is_exact]) @ to_python_int(query)
    return products


# Brute-force DuckDB reference query for `nearest_embeddings`.
NEAREST_EMBEDDINGS_SQL = """
WITH points AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS point
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.point, c.point)::BIGINT AS score
    FROM points AS q JOIN points AS c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 5
"""
