"""Test vector deduplication and search against brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import unit, cluster_vectors
from tests.llm.corpus import embeddings, collect_sorted_rows
from wardflow.llm import embedding_dedup, top_k
from wardflow.llm.embedding_dedup import find_near_duplicate_vectors
from wardflow.llm.top_k import (
    best_first_search,
    compute_distance_lower_bounds,
    top_inner_products,
)

INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [1.0, math.inf],
    [-math.inf, 1.0],
]


def make_vectors_with_similarity(rng, unit_vectors, cosine):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = unit(
        noise - (noise * unit_vectors).sum(1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("leaf_size", [24, 5_000])
def test_links_are_counted_once_in_dense_clusters_chains_and_duplicates(
    spark, monkeypatch, leaf_size
):
    monkeypatch.setattr(embedding_dedup, "MIN_GROUP_BYTES", 300_000)
    rng = np.random.default_rng(0)
    base = unit(rng.standard_normal((300, 32)))
    neighbors = make_vectors_with_similarity(rng, base[:60], 0.94)
    dense_cluster = np.vstack(
        [
            make_vectors_with_similarity(rng, base[[70] * 100], cosine)
            for cosine in (0.999, 0.98, 0.97)
        ]
    )
    parts = [
        base,
        neighbors,
        make_vectors_with_similarity(rng, neighbors, 0.94),
        make_vectors_with_similarity(rng, base[100:160], 0.899),
    ]
    points = np.vstack(
        [*parts, dense_cluster, dense_cluster[[0] * 30], 1e150 * base[200:205]]
    )
    vectors = embeddings(spark, enumerate(points.tolist()))
    result_df = find_near_duplicate_vectors(vectors, leaf_size=leaf_size)
    assert sorted(map(tuple, result_df.collect())) == cluster_vectors(points)


@pytest.mark.parametrize("offset", [0.0, 0.7])
def test_recall_is_high_at_similarity_threshold(spark, offset):
    rng = np.random.default_rng(1)
    base = unit(rng.standard_normal((1_500, 64)) + offset)
    points = np.vstack([base, make_vectors_with_similarity(rng, base, 0.9001)])
    result_df = find_near_duplicate_vectors(
        embeddings(spark, enumerate(points.tolist())), leaf_size=64
    )
    link_counts = [row.n_links for row in result_df.collect()]
    assert max(link_counts) == 1 and np.mean(link_counts) >= 0.99


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(spark):
    clustered_expr = "transform(sequence(1, 32), at -> 1 + xxhash64(id, at) / 1e20)"
    random_expr = "transform(sequence(1, 32), at -> xxhash64(id, at) / 1e19)"
    embedding_expr = f"IF(id % 3 = 0, {clustered_expr}, {random_expr}) AS embedding"
    result_df = find_near_duplicate_vectors(
        spark.range(30_000).selectExpr("id AS vec_id", embedding_expr)
    )
    outcomes = result_df.selectExpr(
        "vec_id % 3 = 0", "n_links", "component_id = 0"
    ).distinct()
    assert collect_sorted_rows(outcomes) == [(False, 0, False), (True, 9_999, True)]


def test_quantization_preserves_distances_within_reported_error():
    points = np.vstack(
        [unit(np.random.default_rng(4).standard_normal((200, 63))), np.zeros(63)]
    )
    dequantized, errors = embedding_dedup._dequantize(embedding_dedup._quantize(points))
    exact_dists, approx_dists = (
        np.linalg.norm(rows[:, None] - rows, axis=2) for rows in (points, dequantized)
    )
    assert (
        np.abs(exact_dists - approx_dists) <= errors[:, None] + errors
    ).all() and errors.max() < 0.2


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [*INVALID_VECTORS, [], [0.0, -0.0]] * 2
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0]),
        (50, [1.0]),
        (50, [1.0]),
        (51, [2.0, 0.0]),
    ]
    singletons = [(n, 0, n, True) for n in range(len(invalid_vectors))]
    actual = sorted(
        map(tuple, find_near_duplicate_vectors(embeddings(spark, rows)).collect())
    )
    assert actual == [
        *singletons,
        (50, 2, 50, True),
        (50, 2, 50, True),
        (51, 2, 50, False),
    ]


@pytest.mark.parametrize(
    ("width", "block_rows", "size"),
    [(2, 8192, 1), (3, 40, 1), (64, 150, 1), (8, 8192, 10_007), (8, 8192, 100_000_007)],
)
def test_search_matches_brute_force(spark, width, block_rows, size):
    points = np.random.default_rng(2).integers(-9, 9, (400, width)) * size / 700
    vectors = embeddings(spark, enumerate(points.tolist()))
    quantized = np.floor(256 * points).astype(int)
    expected = []
    for query_id in range(0, 400, 5):
        scores = sorted(
            (-(quantized[n] @ quantized[query_id]), n)
            for n in range(400)
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scores[:5], 1)
        ]
    result_df = top_inner_products(
        vectors.filter("vec_id % 5 = 0"), vectors, block_rows=block_rows
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_bounds_prune_most_candidates_in_low_dimensions():
    points = np.random.default_rng(3).integers(-256, 256, (5_000, 4))
    pivot_dists = np.linalg.norm(points[:16, None] - points, axis=2)
    squared_norms = np.square(points).sum(1)
    bounds = (
        squared_norms[99]
        + squared_norms
        - compute_distance_lower_bounds(pivot_dists[:, 99], pivot_dists) ** 2
    ) / 2
    _, scores, n_evaluated = best_first_search(
        points[99], points, np.arange(5_000), bounds, 5
    )
    assert scores.tolist() == sorted(points @ points[99])[:-6:-1] and n_evaluated < 500


def test_search_skips_invalid_rows_and_may_return_fewer_than_k(spark):
    valid_rows = [(10, [1.0, 1.0]), (11, [-1.0]), (11, [-1.0]), (12, [])]
    vectors = embeddings(
        spark, [*enumerate(INVALID_VECTORS), (None, [1.0]), *valid_rows]
    )
    actual = collect_sorted_rows(
        top_inner_products(vectors.filter("vec_id <= 10"), vectors)
    )
    assert actual == [(10, 1, 12, 0), (10, 2, 11, -65536)]


def test_ranks_large_magnitudes_exactly_and_raises_only_if_returned_score_overflows(
    spark,
):
    rows = [
        (0, [1.0, 0.0]),
        (1, [1e7, 0.0]),
        (2, [0.5, 1e30]),
        (3, [-1e30, 0.0]),
        (4, [0.0, 1e7]),
    ]
    rows += [(5, [1e13 + 1 / 256, -1e200]), (6, [1e13, 1e200])]
    vectors = embeddings(spark, rows)
    result_df = top_inner_products(vectors.filter("vec_id = 0"), vectors)
    scores = {
        5: 65536 * 10**13 + 256,
        6: 65536 * 10**13,
        1: 65536 * 10**7,
        2: 32768,
        4: 0,
    }
    assert collect_sorted_rows(result_df) == [
        (0, rank, *entry) for rank, entry in enumerate(scores.items(), 1)
    ]
    with pytest.raises(Exception, match="a score of query 4 exceeds 64 bits"):
        top_inner_products(vectors.filter("vec_id = 4"), vectors).collect()


@pytest.mark.parametrize("most_regions", [4096, 10])
def test_search_prunes_regions_of_other_clusters(spark, monkeypatch, most_regions):
    rng = np.random.default_rng(5)
    original_search = top_k.RegionIndex.search
    queries_per_region = []
    points = make_vectors_with_similarity(
        rng, unit(rng.standard_normal((20, 64))).repeat(100, axis=0), 0.99
    )

    def search_spy(index, queries_df, *args):
        queries_per_region.append(queries_df.count() / len(index.numbers))
        return original_search(index, queries_df, *args)

    monkeypatch.setattr(top_k.RegionIndex, "search", search_spy)
    monkeypatch.setattr(top_k, "MAX_REGIONS", most_regions)
    vectors = embeddings(spark, enumerate(points.tolist()))
    quantized = np.floor(256 * points)
    result_df = top_inner_products(
        vectors.filter("vec_id % 10 = 0"), vectors, block_rows=50
    )
    scores = quantized[::10] @ quantized.T - 1e9 * np.eye(2000)[::10]
    expected_ids = np.argsort(-scores, kind="stable")[:, :5]
    assert [
        row.vec_id for row in sorted(result_df.collect())
    ] == expected_ids.ravel().tolist()
    assert sum(queries_per_region) < 200 / 2


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert find_near_duplicate_vectors(empty_df).collect() == []
    assert top_inner_products(single_row_df, empty_df).collect() == []
    assert top_inner_products(empty_df, single_row_df).collect() == []


@pytest.mark.parametrize("step", [1, -1], ids=["forwards", "backwards"])
def test_search_deduplicates_ids_regardless_of_row_order(spark, step):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 1.0]), (1, [0.25, 1.0]), (1, [1.0, 1.0])][::step]
    vectors = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>"
    ).coalesce(1)
    result_df = top_inner_products(vectors.filter(F.col("vec_id") == 0), vectors)
    assert list(map(tuple, result_df.collect())) == [(0, 1, 1, 256 * 64)]
