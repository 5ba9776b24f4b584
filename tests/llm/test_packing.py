"""Test that packing is lossless, contiguous and at least as efficient as best-fit decreasing."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.brute_force import assert_contiguous_packing, best_fit_decreasing
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from wardflow.llm.packing import (
    tokenize_and_split,
    solve_knapsack,
    pack_pieces,
    plan_sequences,
    solve_fractional,
)
from wardflow.llm.tokenizer import DEFAULT_VOCABULARY


def get_packed_lengths(plan, capacity):
    length_counts = np.zeros(capacity + 1)
    for pattern, n_sequences in plan.items():
        assert sum(length * count for length, count in pattern) <= capacity
        for length, count in pattern:
            length_counts[length] += count * n_sequences
    return length_counts


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**11), min_size=1, max_size=16))
def test_plan_satisfies_demand_exactly(counts):
    demand = np.array([0, *counts])
    assert (
        get_packed_lengths(plan_sequences(demand), len(counts)).tolist()
        == demand.tolist()
    )


@pytest.mark.parametrize(
    ("typical", "pieces"), [(4.0, 300), (4.0, 20_000), (4.8, 20_000)]
)
def test_plan_uses_no_more_sequences_than_best_fit_decreasing(typical, pieces):
    lengths = (
        np.random.default_rng(1).lognormal(typical, 0.6, pieces).astype(int) % 256 + 1
    )
    plan = plan_sequences(np.bincount(lengths, minlength=257))
    assert (
        math.ceil(lengths.sum() / 256)
        <= plan.total()
        <= best_fit_decreasing(lengths, 256)
    )


def test_linear_program_finds_optimum_missed_by_greedy_packing():
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    demand = np.bincount(lengths, minlength=101)
    fractional_plan = solve_fractional(demand)
    assert get_packed_lengths(fractional_plan, 100) == pytest.approx(demand)
    assert (plan_sequences(demand).total(), best_fit_decreasing(lengths, 100)) == (
        900,
        1100,
    )


def test_plan_outperforms_best_fit_on_medium_length_pieces():
    lengths = np.random.default_rng(2).integers(62, 138, 20_000)
    plan = plan_sequences(np.bincount(lengths, minlength=257))
    assert plan.total() < 0.97 * best_fit_decreasing(lengths, 256)


def test_knapsack_maximizes_value():
    assert solve_knapsack(np.array([0, 0, 3, 5, 0, 0, 0, 0.0])).tolist()[4:] == [
        6,
        8,
        10,
        11,
    ]


def test_pieces_reconstruct_documents_and_pack_contiguously(spark):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    boundary_texts = [" a" * n_words for n_words in (62, 63, 64, 127, 128)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *["a hot length"] * 200,
        *(generate_text(n, n) for n in range(60)),
    ]
    rows = pack_pieces(tokenize_and_split(documents(spark, texts), 64), 64).collect()
    pieces_by_doc = defaultdict(list)
    for row in sorted(rows):
        pieces_by_doc[row.doc_id].append(row)
    for doc_id, text in enumerate(texts):
        ids, pieces = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ], pieces_by_doc[doc_id]
        assert [row.piece for row in pieces] == list(range(math.ceil(len(ids) / 64)))
        assert all(row.length == 64 for row in pieces[1:])
        assert sum(row.length for row in pieces) == len(ids)
        for row in pieces:
            assert (
                np.frombuffer(row.token_ids, "<u4").tolist()
                == ids[row.start :][: row.length]
            )
    assert assert_contiguous_packing(rows, 64) <= best_fit_decreasing(
        [row.length for row in rows], 64
    )


def test_duplicate_rows_and_null_ids_get_distinct_positions(spark):
    schema = (
        "doc_id long, piece int, length long, offset string, lane string, rank string"
    )
    pieces = spark.createDataFrame(
        [(1, 0, 3, "x", "y", "z"), (None, 0, 5, *"xyz")] * 4, schema
    )
    rows = pack_pieces(pieces, 8).collect()
    assert (len(rows), assert_contiguous_packing(rows, 8), rows[0].lane) == (8, 4, "y")


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(tokenize_and_split(documents(spark, []))).collect() == []


def optimal_sequence_count(lengths, capacity, free_space=()):
    """Return the minimum sequence count, trying each piece in every open sequence and a new one."""
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    candidates = {
        space: i for i, space in enumerate((*free_space, capacity)) if space >= first
    }
    return min(
        optimal_sequence_count(
            rest, capacity, (*free_space[:i], space - first, *free_space[i + 1 :])
        )
        for space, i in candidates.items()
    )


def test_small_plans_are_usually_optimal_and_use_at_most_one_extra_sequence():
    rng = np.random.default_rng(2)
    optimality_gaps = []
    for _ in range(60):
        lengths = rng.integers(3, 14, 9)
        n_sequences = plan_sequences(np.bincount(lengths, minlength=21)).total()
        optimality_gaps.append(
            n_sequences - optimal_sequence_count(sorted(lengths, reverse=True), 20)
        )
    assert set(optimality_gaps) <= {0, 1} and sum(optimality_gaps) <= 3
