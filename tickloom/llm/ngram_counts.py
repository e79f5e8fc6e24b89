"""Count all words and n-grams in a corpus for Kneser-Ney smoothing, and store them as sorted hash arrays.

Tasks pre-aggregate the n-grams in each text slice and shuffle them to shards in compressed blocks. Shards are
keyed by the hash of the whole n-gram, so frequent words and contexts cannot cause data skew.

Below the highest order, smoothing needs each n-gram's number of distinct preceding words (its *adjusted*
count) and the distribution of its extensions' adjusted counts. If every longer n-gram occurred only once,
both could be derived from the raw count. Orders are therefore counted from highest to lowest, and only the
few repeated n-grams emit corrections for the next lower order.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.batches import map_partitions, cache_per_worker
from tickloom.llm.hash_arrays import (
    HashArrays,
    distinct_hashes,
    entry_ids,
    group_hashes,
    shard_ranges,
    write_shard,
)
from tickloom.llm.hashing import hash_columns, hash_words, group_indices, windows
from tickloom.llm.word_hashes import split_and_hash
from tickloom.sources.scratch import materialize

SLICE_BYTES = 4 << 20

_BEGIN, _END = (
    b"\xffbegin",
    b"\xffend",
)  # BOS and EOS tokens; 0xFF never occurs in valid UTF-8
_NUM_COUNT_FIELDS = 5  # adjusted count, total count of extensions, and number of extensions with counts 1, 2 and 3+
_SPECTRUM_BINS = 6
_SHARDS_PER_TASK = (
    4  # merged sequentially; task startup costs as much as merging a small shard
)

_Records = Sequence[np.ndarray]  # one array of 64-bit integers per field

# Each row is either a block of records for a shard or the summary of a written shard.
_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "corrects": pa.bool_(),
        "records": pa.int64(),
        "planes": pa.binary(),
        "block": pa.binary(),
        "file": pa.string(),
        "total": pa.int64(),
        "spectrum": pa.list_(pa.int64()),
    }
)


class CountTable(NamedTuple):
    """A stored table with the sum and histogram (0, 1, 2, 3, 4 and 5+) of its first count field."""

    table: HashArrays
    total: int
    spectrum: tuple[int, ...]


class _ReduceResult(NamedTuple):
    hashes: np.ndarray
    counts: np.ndarray
    passed_on: list[dict]


class Tokens(NamedTuple):
    """The concatenated, dictionary-encoded tokens of a batch of texts, with BOS and EOS around each text."""

    words: np.ndarray  # distinct tokens, as sorted keys into the word count table
    codes: np.ndarray  # index of each token in ``words``
    lengths: np.ndarray  # number of tokens in each text

    @classmethod
    def of(cls, texts: list[bytes]) -> "Tokens":
        """Tokenize UTF-8 texts."""
        hashes, lengths = _token_hashes(texts)
        return cls(*distinct_hashes(hash_columns([hashes])), lengths)


def count_ngrams(
    texts: DataFrame, folder: str, order: int, shard_bits: int
) -> tuple[CountTable, list[CountTable]]:
    """Build the raw token count table and the tables for orders 1 to ``order`` from the binary ``text`` column.

    The token table is keyed by ``hash_columns`` of the token hash, and the n-gram tables by ``hash_columns`` of
    their tokens' IDs in that table. Each is written under the URI ``folder``, in up to ``2 ** shard_bits`` files.
    """
    blocks = _map_to_blocks(texts, _word_records, 1, shard_bits)
    words, unigrams = _reduce_to_shards(
        blocks, partial(_merge_words, shard_bits), f"{folder}/words", shard_bits, 1
    )
    vocabulary = cache_per_worker(texts.sparkSession, lambda: words.table)
    levels, corrections = [], unigrams.limit(0)
    for width in range(order, 0, -1):
        blocks = (
            _map_to_blocks(
                texts, partial(_ngram_records, vocabulary, width), width, shard_bits
            )
            if width > 1
            else unigrams
        )
        merge_fn = partial(_merge_ngrams, shard_bits, width)
        num_counts = 1 if width == order else _NUM_COUNT_FIELDS
        level, corrections = _reduce_to_shards(
            blocks.union(corrections),
            merge_fn,
            f"{folder}/order-{width}",
            shard_bits,
            num_counts,
        )
        levels.insert(0, level)
    return words, levels


def _map_to_blocks(
    texts: DataFrame,
    extract_fn: Callable[[list[bytes]], _Records],
    width: int,
    shard_bits: int,
) -> DataFrame:
    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                _pack_blocks(extract_fn(batch["text"].to_pylist()), width, shard_bits),
                _BLOCK_SCHEMA,
            )

    return map_partitions(
        texts, to_blocks, from_arrow_schema(_BLOCK_SCHEMA), SLICE_BYTES
    )


def _reduce_to_shards(
    blocks: DataFrame, merge_fn: Callable, folder: str, shard_bits: int, num_counts: int
) -> tuple[CountTable, DataFrame]:
    """Write a table's shards with ``num_counts`` counts per entry. Return the table and the next stage's blocks."""

    def merge_and_write(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        hashes, counts, downstream_blocks = merge_fn(shard, rows.to_pylist())
        summary = {
            "shard": shard,
            "file": write_shard(folder, shard, shard_bits, hashes, counts[:num_counts]),
            "total": counts[0].sum(),
            "spectrum": np.bincount(
                np.minimum(counts[0], _SPECTRUM_BINS - 1), minlength=_SPECTRUM_BINS
            ),
        }
        return pa.Table.from_pylist([summary, *downstream_blocks], _BLOCK_SCHEMA)

    num_partitions = max(
        (1 << shard_bits) // _SHARDS_PER_TASK,
        blocks.sparkSession.sparkContext.defaultParallelism,
    )
    blocks_by_shard = blocks.repartitionById(num_partitions, "shard").groupBy("shard")
    output_df = materialize(
        blocks_by_shard.applyInArrow(merge_and_write, from_arrow_schema(_BLOCK_SCHEMA)),
        "ngram-shards",
    )
    summaries = (
        output_df.where(F.col("file").isNotNull())
        .select("shard", "file", "total", "spectrum")
        .collect()
    )
    table = HashArrays(
        folder,
        {summary.shard: summary.file for summary in summaries},
        shard_bits,
        num_counts,
    )
    spectrum = tuple(
        sum(summary.spectrum[count] for summary in summaries)
        for count in range(_SPECTRUM_BINS)
    )
    return CountTable(
        table, sum(summary.total for summary in summaries), spectrum
    ), output_df.where(F.col("file").isNull())


def _token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return split_and_hash([b" ".join([_BEGIN, text.lower(), _END]) for text in texts])


def _word_records(texts: list[bytes]) -> _Records:
    return np.unique(_token_hashes(texts)[0].view(np.int64), return_counts=True)


def _ngram_records(
    vocabulary: Callable[[], HashArrays], width: int, texts: list[bytes]
) -> _Records:
    words, codes, lengths = Tokens.of(texts)
    ids = vocabulary().find_sorted(words)[0].take(codes)
    text_ids = windows(group_indices(lengths), width)
    within_text = text_ids[0] == text_ids[-1]
    return [column[within_text] for column in windows(ids, width)]


def _merge_words(shard_bits: int, shard: int, blocks: list[dict]) -> _ReduceResult:
    """Merge a shard's word counts, assign word IDs, and emit each word as a unigram keyed by its ID.

    The BOS token is never predicted, so a correction cancels its unigram count.
    """
    hashes, (words, counts) = _aggregate_records(_unpack_blocks(blocks, False, 2), 1)
    ids = entry_ids(np.arange(len(words)), shard, shard_bits)
    is_bos = words.view(np.uint64) == hash_words([[_BEGIN]])[0]
    correction = np.pad(
        np.stack([ids[is_bos], -counts[is_bos]]), ((0, _NUM_COUNT_FIELDS - 1), (0, 0))
    )
    downstream_blocks = _pack_blocks([ids, counts], 1, shard_bits) + _pack_blocks(
        correction, 1, shard_bits, corrects=True
    )
    return _ReduceResult(hashes, counts[None], downstream_blocks)


def _merge_ngrams(
    shard_bits: int, width: int, _shard: int, blocks: list[dict]
) -> _ReduceResult:
    """Merge a shard's n-gram counts, apply the higher order's corrections, and emit those for the lower order."""
    hashes, records = _aggregate_records(
        _unpack_blocks(blocks, False, width + 1), width
    )
    correction_hashes, corrections = _aggregate_records(
        _unpack_blocks(blocks, True, width + _NUM_COUNT_FIELDS), width
    )
    counts = np.zeros((_NUM_COUNT_FIELDS, len(hashes)), np.int64)
    counts[:3] = records[width]
    positions = np.searchsorted(hashes, correction_hashes)
    for count, correction in zip(counts, corrections[width:]):
        count[positions] += correction
    if width == 1:
        return _ReduceResult(hashes, counts, [])

    repeated = np.flatnonzero(records[width] > 1)
    *ids, raw, adjusted = (field.take(repeated) for field in (*records, counts[0]))
    zeros = np.zeros_like(raw)
    suffix_deltas = [*ids[1:], 1 - raw, zeros, zeros, zeros, zeros]
    context_deltas = [
        *ids[:-1],
        zeros,
        adjusted - raw,
        (adjusted == 1) - raw,
        adjusted == 2,
        adjusted > 2,
    ]
    return _ReduceResult(
        hashes,
        counts,
        _pack_blocks(
            np.hstack([suffix_deltas, context_deltas]),
            width - 1,
            shard_bits,
            corrects=True,
        ),
    )


def _pack_blocks(
    records: _Records, width: int, shard_bits: int, corrects: bool = False
) -> list[dict]:
    """Aggregate records by key and pack them into one compressed block per shard.

    Each field is split into *byte planes*, one per byte position. Most planes are all zeros and are omitted.
    """
    hashes, records = _aggregate_records(records, width)
    if corrects:
        records = [
            field << 1 ^ field >> 63 for field in records
        ]  # zigzag-encode so small negatives also have zero high bytes
    plane_mask = (
        np.array([np.bitwise_or.reduce(field) for field in records]).view(np.uint8) > 0
    )
    planes = [
        _byte_plane(records, plane_index) for plane_index in np.flatnonzero(plane_mask)
    ]
    planes = np.array(planes, np.uint8).reshape(len(planes), len(hashes))
    return [
        {
            "shard": shard,
            "corrects": corrects,
            "records": shard_slice.stop - shard_slice.start,
            "planes": plane_mask.tobytes(),
            "block": pa.compress(planes[:, shard_slice].ravel(), "zstd", asbytes=True),
        }
        for shard, shard_slice in shard_ranges(hashes, shard_bits)
    ]


def _unpack_blocks(blocks: list[dict], corrects: bool, num_fields: int) -> _Records:
    """Decode the correction blocks if ``corrects`` is true, otherwise the count blocks."""
    blocks = [block for block in blocks if block["corrects"] == corrects]
    plane_masks = np.frombuffer(
        b"".join(block["planes"] for block in blocks), bool
    ).reshape(-1, num_fields * 8)
    plane_indices = np.flatnonzero(plane_masks.any(axis=0))
    offsets = [0, *accumulate(block["records"] for block in blocks)]
    planes = np.zeros((len(plane_indices), offsets[-1]), np.uint8)
    for block, plane_mask, (start, stop) in zip(
        blocks, plane_masks[:, plane_indices], pairwise(offsets)
    ):
        content = pa.decompress(
            block["block"],
            np.count_nonzero(plane_mask) * (stop - start),
            "zstd",
            asbytes=True,
        )
        planes[plane_mask, start:stop] = np.frombuffer(content, np.uint8).reshape(
            -1, stop - start
        )
    records = [np.zeros(offsets[-1], np.uint64) for _ in range(num_fields)]
    for plane_index, plane in zip(plane_indices, planes):
        _byte_plane(records, plane_index)[:] = plane
    if corrects:
        records = [field >> 1 ^ -(field & 1) for field in records]
    return [field.view(np.int64) for field in records]


def _byte_plane(records: _Records, plane_index: int) -> np.ndarray:
    return records[plane_index // 8].view(np.uint8)[plane_index % 8 :: 8]


def _aggregate_records(records: _Records, width: int) -> tuple[np.ndarray, _Records]:
    """Group records by their first ``width`` fields, and return the key hashes and merged records in hash order.

    The remaining fields are summed. If there are none, the group size is appended as a count field.
    """
    hashes, order, group_starts = group_hashes(hash_columns(records[:width]))
    first_indices = order.take(group_starts)
    sums = [
        np.add.reduceat(field.take(order), group_starts) for field in records[width:]
    ]
    return hashes, [field.take(first_indices) for field in records[:width]] + (
        sums or [np.diff(group_starts, append=len(order))]
    )
