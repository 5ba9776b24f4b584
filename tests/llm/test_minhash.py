"""Test near-duplicate clustering against brute-force pairwise Jaccard similarity."""

from unittest import mock

import numpy as np
import pytest

from tests.llm.brute_force import find_connected_components, cluster_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    collect_sorted_rows,
)
from wardflow.llm.components import find_component_roots, connect_within_groups
from wardflow.llm.minhash import find_near_duplicate_texts
from wardflow.operators.joins import connected_components


def sample_texts():
    edit_chain = [generate_text(1, 200)]
    for step in range(12):
        edit_chain.append(edited(edit_chain[-1], 3, step))
    letters = "a b c d e f g h i j k".split()
    return [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain[::-1],
        *(edited(generate_text(2, 100), n % 12, n) for n in range(90)),
        *(f"{generate_text(3, 30)} {generate_text(100 + n, n)}" for n in range(25)),
        *(" ".join(letters[:n]) for n in range(1, 12)),
        "A B C D E",
        "É",
        "é",
        *(edited(generate_text(4, 20_000), 200, n) for n in range(2)),
    ]


@pytest.mark.parametrize(("width", "block"), [(2, 1 << 18), (5, 1 << 18), (2, 2_000)])
def test_clusters_match_brute_force(spark, width, block):
    texts = sample_texts()
    result_df = find_near_duplicate_texts(
        documents(spark, texts), width, block_shingles=block
    )
    assert sorted(map(tuple, result_df.collect())) == cluster_texts(texts, width)


def test_duplicate_rows_get_same_result_and_null_ids_are_dropped(spark):
    rows = [(5, "a b", None), (5, "a b", None), (-2, "A  B", None), (None, "a b", None)]
    actual = collect_sorted_rows(find_near_duplicate_texts(documents(spark, [], rows)))
    assert actual == [(-2, 1, -2, True), (5, 1, -2, False), (5, 1, -2, False)]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_texts(documents(spark, [])).collect() == []


def test_finds_edges_across_blocks_of_large_group(spark):
    def differ_by_two(payloads):
        values = payloads.to_numpy()
        return lambda row, candidates: np.abs(values[candidates] - values[row]) == 2

    payloads = spark.range(60).selectExpr("id AS node", "id AS payload")
    members = payloads.selectExpr("node", "0L AS group", "1 AS weight", "1 AS overlap")
    roots = connect_within_groups(members, payloads, differ_by_two, block_weight=7)
    assert dict(roots.collect()) == {node: node % 2 for node in range(2, 60)}


def test_nodes_sharing_only_an_oversized_group_are_not_compared(spark):
    def match_all(payloads):
        return lambda row, candidates: np.ones(len(candidates), bool)

    payloads = spark.range(60).selectExpr("id AS node", "id AS payload")
    group_expr = "explode(array(-1, node DIV 2)) AS group"
    members = payloads.selectExpr("node", group_expr, "1 AS weight", "2 AS overlap")
    roots = connect_within_groups(members, payloads, match_all, block_weight=7)
    assert dict(roots.collect()) == {node: node - 1 for node in range(1, 60, 2)}


@pytest.mark.parametrize("partitions", [1, 8])
def test_components_are_independent_of_edge_partitioning(spark, partitions):
    edges = np.random.default_rng(0).integers(-60, 60, (80, 2)).tolist()
    roots = find_connected_components(range(-60, 60), edges)
    edges_df = spark.createDataFrame(edges, "node long, root long")
    result_df = find_component_roots(edges_df.repartition(partitions))
    assert dict(result_df.collect()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_small_graph_also_uses_star_contraction(spark):
    chain_df = spark.createDataFrame(
        [(n, n + 1) for n in range(12)], "node long, root long"
    )
    target = "wardflow.llm.components.connected_components"
    with mock.patch(target, wraps=connected_components) as contraction_spy:
        assert dict(find_component_roots(chain_df).collect()) == dict.fromkeys(
            range(1, 13), 0
        )
    contraction_spy.assert_called_once()
