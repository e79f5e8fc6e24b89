"""Tests for the quality classifier: FTRL updates, held-out accuracy and edge cases."""

import math
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_docs_df,
    create_labels_df,
    enumerate_texts,
    edge_case_rows,
    generate_text,
    read_column_by_doc_id,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.examples import sample_labelled_examples
from tickloom.llm.quality import Ftrl, NgramFeatures, fit_quality, with_quality


def good_or_junk(number: int) -> str:
    """Generate prose for even numbers and low-quality text (menu-like, all-caps or repetitive) for odd numbers."""
    words = generate_text(60, number).split()
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[:10] for _ in range(6)),
    ]
    return low_quality_texts[number % 3] if number % 2 else " ".join(words)


def test_ftrl_matches_published_update_rule():
    optimizer = Ftrl(alpha=0.5, beta=1.0, l1=0.4, l2=0.2)
    rng = np.random.default_rng(1)
    examples = [
        (rng.choice(12, 4, replace=False), rng.random(4), index % 2)
        for index in range(60)
    ]
    z, n = [0.0] * 12, [0.0] * 12

    def compute_weight(i: int) -> float:
        denominator = (
            optimizer.beta + math.sqrt(n[i])
        ) / optimizer.alpha + optimizer.l2
        return (
            0.0
            if abs(z[i]) <= optimizer.l1
            else -(z[i] - math.copysign(optimizer.l1, z[i])) / denominator
        )

    for features, values, label in examples:
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(compute_weight(i) * x for i, x in zip(features, values))
                )
            )
            - label
        )
        for i, x in zip(features, values):
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / optimizer.alpha * compute_weight(i)
            n[i] += (error * x) ** 2
    expected = list(map(compute_weight, range(12)))
    assert 0 < expected.count(0.0) < 12
    assert optimizer.fit(examples, 12) == pytest.approx(expected)


def test_feature_extraction_is_independent_of_batching():
    texts = [b"a b b, c", b"", b"c", b"c a"]
    rows, features, values = NgramFeatures(order=3).extract(texts)
    for row, text in enumerate(texts):
        _, expected_features, expected_values = NgramFeatures(order=3).extract([text])
        assert (features[rows == row].tolist(), values[rows == row].tolist()) == (
            expected_features.tolist(),
            expected_values.tolist(),
        )


def test_classifies_unseen_documents_regardless_of_partitioning(spark):
    docs = create_docs_df(
        spark, enumerate_texts(map(good_or_junk, range(240)), first=0)
    )
    labels = create_labels_df(
        spark, "quality", [(doc_id, 1 - doc_id % 2) for doc_id in range(120)]
    )
    model, repartitioned_model = (
        fit_quality(docs.repartition(num_partitions), labels)
        for num_partitions in (1, 5)
    )
    assert (
        model.weights.tolist() == repartitioned_model.weights.tolist()
        and len(model.weights) < 100
    )
    scores = dict(
        collect_sorted_tuples(
            with_quality(docs.filter("doc_id >= 120"), model), "doc_id", "score"
        )
    )
    assert all((score >= 0.7) == (doc_id % 2 == 0) for doc_id, score in scores.items())


def test_sampling_handles_edge_case_labels_and_respects_max_examples(spark):
    docs = create_docs_df(
        spark,
        [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, None), (5, "e"), (None, "f")],
    )
    labels = create_labels_df(
        spark,
        "quality",
        [(1, 1), (1, 0), (2, 1), (2, None), (3, 7), (4, 1), (5, 0), (9, 1), (None, 1)],
    )
    assert collect_sorted_tuples(sample_labelled_examples(docs, labels, "quality")) == [
        (1, "b", 0.5),
        (2, "c", 1.0),
        (5, "e", 0.0),
    ]
    assert (
        sample_labelled_examples(
            docs.dropna(), labels, "quality", max_examples=2
        ).count()
        == 2
    )


def test_edge_case_scores_depend_only_on_text(spark, odd_docs):
    labels = with_conflicting_columns(
        create_labels_df(
            spark, "quality", [(doc_id, doc_id % 2) for doc_id in range(9)]
        )
    )
    scored_df = with_quality(odd_docs, fit_quality(odd_docs, labels))
    assert scored_df.columns == odd_docs.columns
    scores = collect_sorted_tuples(
        scored_df.select(F.ifnull("text", F.lit("")), "score")
    )
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len(set(scores)) == len(dict(scores))


def test_empty_training_set_produces_neutral_scores(spark, odd_docs, no_docs):
    model = fit_quality(no_docs, create_labels_df(spark, "quality", []))
    assert set(collect_sorted_tuples(with_quality(odd_docs, model), "score")) == {
        (0.5,)
    }
    assert with_quality(no_docs, model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.01"))
    labels = read_column_by_doc_id(data_dir, "labels", "quality")
    rows = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.97
