"""A quality classifier: logistic regression on hashed word n-grams.

It is trained with FTRL-Proximal, the follow-the-regularised-leader optimizer of McMahan et al. (2013). The L1
penalty leaves most weights at zero, so the model is small and scoring is a sparse dot product.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import map_texts, cache_per_worker
from tickloom.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from tickloom.llm.hashing import hash_columns, hash_words, group_indices, windows
from tickloom.sources.scratch import clearing_intermediates, materialize

# Keep case, punctuation and newlines: they distinguish prose from all-caps text, navigation menus and noise.
_TOKEN_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+|\n")
_INTERCEPT = 0


@dataclass(frozen=True)
class NgramFeatures:
    """Feature extractor that hashes n-grams of 1 to ``order`` tokens into ``2 ** bits`` features.

    A feature's value is the square root of its relative frequency, which normalizes for text length.
    All n-grams made of a single repeated token map to feature ``n``. Feature 0 is the intercept.
    """

    order: int = 2
    bits: int = 20

    def __post_init__(self):
        if not 1 <= self.order <= 8 or not 8 <= self.bits <= 24:
            raise ValueError("Need an order of 1 to 8 and 8 to 24 bits.")

    def extract(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format (row, feature, value), sorted by row and feature."""
        hashes, lengths = hash_words(list(map(_TOKEN_PATTERN.findall, texts)))
        token_rows = group_indices(lengths)
        packed_indices = [np.arange(len(texts)) << self.bits | _INTERCEPT]
        for ngram_size in range(1, self.order + 1):
            tokens, rows = windows(hashes, ngram_size), windows(token_rows, ngram_size)
            features = np.maximum(
                (hash_columns(tokens) >> 64 - self.bits).view(np.int64), self.order + 1
            )
            if ngram_size > 1:
                features[
                    np.logical_and.reduce([token == tokens[0] for token in tokens[1:]])
                ] = ngram_size
            packed_indices.append(
                (rows[0] << self.bits | features)[rows[0] == rows[-1]]
            )
        packed_indices, counts = np.unique(
            np.concatenate(packed_indices), return_counts=True
        )
        rows = packed_indices >> self.bits
        features = packed_indices & (1 << self.bits) - 1
        values = np.sqrt(counts / np.bincount(rows, counts)[rows])
        return rows, features, np.where(features == _INTERCEPT, 1.0, values)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-feature learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 20.0
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.001

    def fit(
        self,
        examples: Iterable[tuple[np.ndarray, np.ndarray, float]],
        num_features: int,
    ) -> np.ndarray:
        """Apply one update per (features, values, label) example and return ``num_features`` weights."""
        z = np.zeros(num_features)
        grad_sq_sums = np.zeros(num_features)
        for features, values, label in examples:
            prev_sums = grad_sq_sums[features]
            weights = self._weights(z[features], prev_sums)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            grad_sq_sums[features] = new_sums = prev_sums + gradient**2
            z[features] += (
                gradient
                - (np.sqrt(new_sums) - np.sqrt(prev_sums)) / self.alpha * weights
            )
        return self._weights(z, grad_sq_sums)

    def _weights(self, z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A sparse model storing the nonzero weights and their feature indices."""

    ngrams: NgramFeatures
    features: np.ndarray
    weights: np.ndarray

    def dense_weights(self) -> np.ndarray:
        """Return a dense vector with one weight per feature."""
        return np.bincount(self.features, self.weights, 1 << self.ngrams.bits)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    epochs: int = 4,
    ngrams: NgramFeatures = NgramFeatures(),
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a classifier for ``label_col`` on at most ``max_examples`` documents; see ``sample_labelled_examples``.

    Features are extracted in parallel. Updates are sequential, so a single task streams the sample ``epochs``
    times in a deterministic hash order, making the model independent of partitioning. If there are no
    examples, all weights are zero.
    """

    def extract_sparse_rows(texts: list[bytes]) -> list[tuple[bytes, bytes]]:
        rows, features, values = ngrams.extract(texts)
        row_boundaries = np.flatnonzero(np.diff(rows)) + 1
        pairs = zip(
            np.split(features.astype(np.int32), row_boundaries),
            np.split(values.astype(np.float32), row_boundaries),
        )
        return [(features.tobytes(), values.tobytes()) for features, values in pairs]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        example_stream = (
            (
                np.frombuffer(features.as_py(), np.int32),
                np.frombuffer(values.as_py(), np.float32),
                target.as_py(),
            )
            for batch in batches
            for features, values, target in zip(
                batch["features"], batch["values"], batch["label"]
            )
        )
        weights = optimizer.fit(example_stream, 1 << ngrams.bits)
        yield pa.record_batch(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    sample = sample_labelled_examples(docs, labels, label_col, max_examples)
    sample = sample.withColumn(
        "row", map_texts(extract_sparse_rows, "features binary, values binary", "text")
    )
    with clearing_intermediates():
        examples = materialize(
            sample.select("doc_id", "label", "row.*"), "examples"
        ).coalesce(1)
        epoch_dfs = [
            examples.sortWithinPartitions(F.xxhash64("doc_id", F.lit(epoch)))
            for epoch in range(epochs)
        ]
        training_df = reduce(lambda acc, df: acc.union(df), epoch_dfs).coalesce(1)
        fitted = training_df.mapInArrow(train, "feature long, weight double").toArrow()
    return QualityModel(
        ngrams, fitted["feature"].to_numpy(), fitted["weight"].to_numpy()
    )


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite ``score``, the predicted probability that the label is 1.

    The score depends only on the text. Null or empty texts are scored using only the intercept. Preserves all
    rows and does not shuffle. The broadcast model has at most one weight per feature.
    """
    ngrams = model.ngrams
    get_weights = cache_per_worker(docs.sparkSession, model.dense_weights)

    def score_batch(texts: list[bytes]) -> list[float]:
        rows, features, values = ngrams.extract(texts)
        return list(map(_sigmoid, np.bincount(rows, get_weights()[features] * values)))

    return docs.withColumn("score", map_texts(score_batch, "double", "text"))


def _sigmoid(margin: float) -> float:
    return math.exp(min(margin, 0)) / (1 + math.exp(-abs(margin)))
