"""One-permutation MinHash fingerprints for estimating the Jaccard similarity of documents.

Each shingle is hashed once and assigned to a bin, and each bin keeps its minimum hash (Li, Owen and Zhang, 2012).
An empty bin is filled from the first non-empty bin in its own probe sequence (optimal densification;
Shrivastava, 2017). Only a few low bits of each bin are stored (b-bit MinHash; Li and König, 2010).
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import map_texts
from tickloom.llm.hashing import hash_columns, hash_words, mix64, group_indices, windows

_EMPTY_BIN = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class MinHash:
    """Computes fingerprints of ``bins * bits`` bits over shingles of ``shingle_words`` words.

    Text is ASCII-lowercased and split on ASCII whitespace. Shorter texts are padded to a single shingle,
    so null, empty and blank texts share one fingerprint that is dissimilar to all others.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if self.bins < 1 or not 1 <= self.bits <= 8 or self.shingle_words < 1:
            raise ValueError(
                "Need at least one bin, 1 to 8 bits per bin, and at least one word per shingle."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return a binary column with the packed fingerprint of each text."""
        return map_texts(self.fingerprints_of, "binary", text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprint columns. Null if either input is null."""

        def estimate_jaccard(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
            match_rate = (
                (self._unpack(left_batch) == self._unpack(right_batch))
                .all(axis=1)
                .mean(axis=1)
            )
            collision_prob = (
                2.0**-self.bits
            )  # probability that different hashes have the same low bits
            null_mask = pc.or_(left_batch.is_null(), right_batch.is_null()).to_numpy(
                zero_copy_only=False
            )
            return pa.array(
                np.maximum((match_rate - collision_prob) / (1 - collision_prob), 0),
                mask=null_mask,
            )

        return F.arrow_udf(estimate_jaccard, "double")(left, right)

    def fingerprints_of(self, texts: list[bytes]) -> list[bytes]:
        """Compute fingerprints of UTF-8 texts, packed by bit plane starting with the lowest bit of every bin."""
        min_hashes = self._densify(self._least_hashes(texts))
        # Mix in the bin index so that hashes copied during densification get independent low bits.
        low_bytes = mix64(min_hashes + np.arange(self.bins, dtype=np.uint64)).astype(
            np.uint8
        )
        bits = (
            low_bytes[:, None, :] >> np.arange(self.bits, dtype=np.uint8)[:, None] & 1
        )
        return [
            row.tobytes() for row in np.packbits(bits.reshape(len(texts), -1), axis=1)
        ]

    def _least_hashes(self, texts: list[bytes]) -> np.ndarray:
        tokenized_texts = [text.lower().split() for text in texts]
        for words in tokenized_texts:
            words += [b""] * (self.shingle_words - len(words))
        hashes, lengths = hash_words(tokenized_texts)
        text_ids = windows(group_indices(lengths), self.shingle_words)
        within_text = text_ids[0] == text_ids[-1]
        shingles = hash_columns(windows(hashes, self.shingle_words))[within_text]
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN)
        np.minimum.at(
            min_hashes,
            text_ids[0][within_text] * self.bins + self._bin_of(shingles),
            shingles,
        )
        return min_hashes.reshape(len(texts), self.bins)

    def _densify(self, min_hashes: np.ndarray) -> np.ndarray:
        dense = min_hashes.copy()
        rows, bins = np.nonzero(min_hashes == _EMPTY_BIN)
        for attempt in count():
            if not len(rows):
                return dense
            probe_bins = self._bin_of(mix64(np.arange(self.bins) + attempt * self.bins))
            dense[rows, bins] = probed_hashes = min_hashes[rows, probe_bins[bins]]
            rows = rows[probed_hashes == _EMPTY_BIN]
            bins = bins[probed_hashes == _EMPTY_BIN]

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.bins >> 32).view(np.int64)

    def _unpack(self, fingerprints: pa.Array) -> np.ndarray:
        num_bytes = -(-self.bins * self.bits // 8)
        packed = np.frombuffer(
            b"".join(fingerprints.fill_null(bytes(num_bytes)).to_pylist()), np.uint8
        )
        bits = np.unpackbits(
            packed.reshape(len(fingerprints), num_bytes),
            axis=1,
            count=self.bins * self.bits,
        )
        return bits.reshape(len(fingerprints), self.bits, self.bins)


def with_fingerprint(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add or replace the binary ``fingerprint`` column without a shuffle.

    All rows are preserved, and identical texts get identical fingerprints. Null text is treated as empty.
    """
    return docs.withColumn("fingerprint", minhash.fingerprint("text"))
