"""A character n-gram language model of the words in a corpus.

The n-grams of all alphabetic words are counted in a fixed-size hash table, so the model's size is
independent of the corpus and it can be broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import map_partitions, to_utf8
from tickloom.llm.hashing import GOLDEN_GAMMA

BOUNDARY = " "

_SLICE_BYTES = 4 << 20
_CLOSING_PUNCTUATION = ".,;:?!"
_UNSEEN_PROBABILITY = 0.01  # Base probability of a character before interpolation
_INTERPOLATION_WEIGHT = 0.8  # Weight of a context relative to all shorter contexts


@dataclass(frozen=True)
class CharacterModel:
    """Counts of n-grams of up to ``order`` characters. Words are padded with ``BOUNDARY`` on both sides."""

    counts: np.ndarray
    order: int

    def cost(self, ngram: str) -> float:
        """Return the negative natural log probability of the last character given the preceding ones."""
        probability = _UNSEEN_PROBABILITY
        for start in reversed(range(len(ngram))):
            if context_count := self._count(ngram[start:-1]):
                probability = (
                    _INTERPOLATION_WEIGHT
                    * min(self._count(ngram[start:]) / context_count, 1)
                    + (1 - _INTERPOLATION_WEIGHT) * probability
                )
        return -math.log(probability)

    def _count(self, ngram: str) -> float:
        ngram_hash = 0
        for character in ngram:
            ngram_hash = (ngram_hash + ord(character)) * GOLDEN_GAMMA % 2**64
        return self.counts.item(ngram_hash * len(self.counts) >> 64)


def fit_character_model(
    docs: DataFrame, order: int = 5, hash_bits: int = 22
) -> CharacterModel:
    """Fit a model by counting the n-grams of lowercased alphabetic words in ``2 ** hash_bits`` buckets.

    Null and empty texts are ignored. If there are no alphabetic words, all characters are equally likely.
    """
    if order < 2:
        raise ValueError("The order is at least 2.")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << hash_bits, np.int64)
        for batch in batches:
            add_ngrams(counts, *count_alphabetic_words(batch["text"]), order)
        buckets = np.flatnonzero(counts)
        yield pa.record_batch({"cell": buckets, "count": counts[buckets]})

    texts = docs.select(F.make_valid_utf8(to_utf8("text").cast("string")).alias("text"))
    partial_counts = map_partitions(
        texts, count_partition, "cell long, count long", _SLICE_BYTES
    )
    bucket_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(1 << hash_bits, np.float32)
    counts[bucket_counts["cell"].to_numpy()] = bucket_counts["count"].to_numpy()
    return CharacterModel(counts, order)


def count_alphabetic_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the alphabetic words and their frequencies, after lowercasing and stripping trailing punctuation."""
    tokens, frequencies = pc.value_counts(
        pc.ascii_split_whitespace(texts).flatten()
    ).flatten()
    words = pc.ascii_rtrim(pc.utf8_lower(tokens), _CLOSING_PUNCTUATION)
    alphabetic = pa.table({"word": words, "frequency": frequencies}).filter(
        pc.utf8_is_alpha(words)
    )
    word_counts = alphabetic.group_by("word", use_threads=False).aggregate(
        [("frequency", "sum")]
    )
    return word_counts["word"].combine_chunks(), word_counts["frequency_sum"].to_numpy()


def add_ngrams(
    counts: np.ndarray, words: pa.Array, frequencies: np.ndarray, order: int
) -> None:
    """Add frequency-weighted n-gram counts, including the empty n-gram, to a hash table of 2 ** k buckets."""
    lengths = pc.utf8_length(words).to_numpy() + 2
    padded_text = (
        BOUNDARY + (2 * BOUNDARY).join(words.to_numpy(zero_copy_only=False)) + BOUNDARY
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")[
        : lengths.sum()
    ].astype(np.uint64)
    positions = np.arange(len(code_points)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    weights = np.repeat(frequencies, lengths) * (positions > 0)
    counts[0] += weights.sum()
    hashes = np.zeros_like(code_points)
    for width in range(1, order + 1):
        hashes = (np.roll(hashes, 1) + code_points) * GOLDEN_GAMMA
        buckets = (hashes >> 65 - len(counts).bit_length()).view(np.int64)
        np.add.at(counts, buckets, weights * (positions >= width - 1))
