"""Tests for sequence packing: each piece is assigned once, sequences are contiguous, and utilization is high."""

import zlib
from collections import defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    sort_rows,
    edge_case_rows,
    read_column_by_doc_id,
    collect_sorted_tuples,
)
from tickloom.llm import queries
from tickloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tickloom.llm.patterns import (
    best_fit,
    exact_patterns,
    fit_repeats,
    plan_sequences,
    round_repeats,
)

HISTOGRAMS = st.lists(
    st.sampled_from([0, 0, 1, 2, 7, 40]), min_size=1, max_size=24
).map(lambda h: np.array([0, *h]))


def count_sequences(plan) -> int:
    return sum(pattern.repeats for pattern in plan)


def assert_contiguous(rows, capacity: int) -> int:
    """Assert that offsets and sequence IDs have no gaps and sequences fit ``capacity``. Return the sequence count."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def reference_pieces(doc_id: int | None, ids: list[int], capacity: int) -> list[tuple]:
    pieces = [
        np.array(ids[start : start + capacity], "<u4")
        for start in range(0, len(ids), capacity)
    ]
    return [
        (doc_id, index, index * capacity, len(piece), piece.tobytes())
        for index, piece in enumerate(pieces)
    ]


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(histogram=HISTOGRAMS)
def test_plan_allocates_exactly_one_slot_per_piece(histogram):
    slot_counts = np.zeros_like(histogram)
    for runs, repeats in plan_sequences(histogram):
        assert repeats > 0 and 0 < sum(length * count for length, count in runs) < len(
            histogram
        )
        for length, count in runs:
            slot_counts[length] += count * repeats
    assert slot_counts.tolist() == histogram.tolist()


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(histogram=HISTOGRAMS)
def test_exact_patterns_and_best_fit_match_brute_force(histogram):
    capacity = len(histogram) - 1
    remaining_capacities = []
    triples = combinations_with_replacement([*np.flatnonzero(histogram)[::-1], 0], 3)
    assert sorted(map(tuple, exact_patterns(histogram).T)) == sorted(
        t for t in triples if sum(t) == capacity
    )
    for length in np.repeat(np.arange(len(histogram)), histogram)[::-1]:
        if candidates := [
            remaining for remaining in remaining_capacities if remaining >= length
        ]:
            remaining_capacities[remaining_capacities.index(min(candidates))] -= length
        else:
            remaining_capacities.append(capacity - length)
    assert count_sequences(best_fit(histogram)) == len(remaining_capacities)


def test_fit_repeats_satisfies_least_squares_optimality_conditions():
    histogram = np.append(
        0, np.random.default_rng(1).integers(0, 10_000, 48) // np.arange(1, 49)
    )
    patterns = exact_patterns(histogram)
    matrix = np.array(
        [np.bincount(pattern, minlength=49)[1:] for pattern in patterns.T]
    )
    repeats = fit_repeats(patterns, histogram)
    neg_gradient = matrix @ (histogram[1:] - repeats @ matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 10
        and np.abs(neg_gradient[repeats > 0]).max() < 10
    )


@pytest.mark.parametrize("copies", [1, 10**6])
def test_plan_is_near_optimal_and_mostly_uses_fitted_patterns(copies):
    lengths = (
        np.random.default_rng(1).lognormal(6.4, 1.1, 60_000).astype(int) % 2048 + 1
    )
    histogram = np.bincount(lengths, minlength=2049) * copies
    lower_bound = lengths.sum() * copies / 2048
    patterns = exact_patterns(histogram)
    assert (
        count_sequences(
            round_repeats(patterns, fit_repeats(patterns, histogram), histogram)[0]
        )
        > 0.9 * lower_bound
    )
    assert count_sequences(plan_sequences(histogram)) < 1.001 * lower_bound


def test_split_pack_and_assemble_are_lossless_for_edge_cases(odd_docs, library_ids):
    packed_df = pack_pieces(
        tokenize_and_split(odd_docs, queries.TRAINING_TOKENIZER, 0, 64), 64
    )
    rows = packed_df.collect()
    assert_contiguous(rows, 64)
    encoded = [
        (doc_id, [*library_ids(queries.TRAINING_TOKENIZER, text), 0])
        for doc_id, text in edge_case_rows()
    ]
    expected = [
        piece for doc_id, ids in encoded for piece in reference_pieces(doc_id, ids, 64)
    ]
    assert sort_rows(row[:5] for row in rows) == sort_rows(expected)
    sequences = dict(
        collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_skewed_lengths_are_distributed_across_partitions(spark, configured):
    pieces = spark.range(9000).selectExpr(
        "if(id < 6000, 3, id % 10 + 1) AS length", "'x' AS offset", "7 AS rank"
    )
    with configured("spark.sql.adaptive.coalescePartitions.enabled", False):
        rows = (
            pack_pieces(pieces, 10).withColumn("task", F.spark_partition_id()).collect()
        )
    assert_contiguous(rows, 10)
    assert len(rows) == 9000 and np.bincount([row.task for row in rows]).max() < 4500


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(
            spark.range(1).select(F.lit(length).cast("int").alias("length")), 10
        )


def test_empty_input_produces_no_pieces(no_docs):
    assert (
        pack_pieces(
            tokenize_and_split(no_docs, queries.TRAINING_TOKENIZER, 0, 64), 64
        ).collect()
        == []
    )


def test_query_packs_all_documents_near_optimally(spark, sample_dir, library_ids):
    rows = queries.packed_pieces(spark, sample_dir).collect()
    expected = []
    for doc_id, text in read_column_by_doc_id(sample_dir, "documents", "text").items():
        pieces = reference_pieces(
            doc_id, [*library_ids(queries.TRAINING_TOKENIZER, text), 0], 2048
        )
        expected += [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert sort_rows(row[:5] for row in rows) == sort_rows(expected)
    assert assert_contiguous(rows, 2048) <= sum(row.length for row in rows) / 2048 + 2
