"""Correctness and efficiency tests for n-gram tokenization, counting and lookup. All text is synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import generate_text
from tickloom.llm import hash_arrays, hashing, ngram_counts
from tickloom.llm.hashing import hash_columns, hash_words, mix64
from tickloom.llm.ngram_counts import Tokens


@pytest.fixture
def calls(monkeypatch):
    """Return a helper that spies on a module's function and records the positional arguments of each call."""

    def spy(module, name: str) -> list[tuple]:
        recorded_args = []
        original_func = getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda *args, **kwargs: recorded_args.append(args)
            or original_func(*args, **kwargs),
        )
        return recorded_args

    return spy


def build_hash_arrays(shard_dir, hashes: np.ndarray) -> hash_arrays.HashArrays:
    """Build a single-shard table from sorted hashes below 2 ** 63, with counts cycling from 1 to 7."""
    shard_file = hash_arrays.write_shard(
        shard_dir.as_uri(), 0, 1, hashes, np.arange(len(hashes))[None] % 7 + 1
    )
    return hash_arrays.HashArrays(shard_dir.as_uri(), {0: shard_file}, 1, 1)


def test_large_shard_lookups_rarely_fall_back_to_binary_search(tmp_path, calls):
    hashes = np.sort(mix64(np.arange(200_000)) >> 1)
    table = build_hash_arrays(tmp_path, hashes)
    search_calls = calls(np, "searchsorted")
    assert (table.find(hashes[::10])[0] >> 1).tolist() == list(range(0, 200_000, 10))
    assert sum(len(keys) for _, keys in search_calls) < 200


@pytest.mark.parametrize(
    "shifts", [[1], [20], [1, 9, 17]], ids=["even", "crowded", "mixed"]
)
def test_lookups_are_exact_for_uniform_and_skewed_hashes(tmp_path, shifts):
    hashes = (
        mix64(np.arange(1, 120_001))
        >> np.resize(np.array(shifts, np.uint64), 120_000)
        >> 4
        << 4
    )
    stored_hashes = np.unique(hashes[:100_000])
    lookup_keys = np.concatenate(
        [hashes, hashes[:500], np.array([0, 2**63 - 1, 2**64 - 1], np.uint64)]
    )
    positions = {
        value: position for position, value in enumerate(stored_hashes.tolist())
    }
    expected = [positions.get(value, -1) for value in lookup_keys.tolist()]
    ids, counts = build_hash_arrays(tmp_path, stored_hashes).find(lookup_keys)
    assert (ids >> 1).tolist() == expected
    assert counts[:, 0].tolist() == [
        position % 7 + 1 if position >= 0 else 0 for position in expected
    ]


@pytest.mark.parametrize(
    "values",
    [[], [7], [3, 2, 3, 0, 1, 2], [2**64 - 1, 5, 2**63, 2**64 - 2, 5, 2**64 - 1]],
)
def test_distinct_hashes_preserves_low_bit_differences(values):
    distinct, inverse_indices = hash_arrays.distinct_hashes(np.array(values, np.uint64))
    assert (distinct.tolist(), distinct[inverse_indices].tolist()) == (
        sorted(set(values)),
        values,
    )


def test_hash_columns_matches_reference_on_large_arrays():
    first = np.arange(50_001)
    second = np.arange(50_001) * -3
    assert np.array_equal(
        hash_columns([first, second]), mix64(mix64(first) + second.view(np.uint64))
    )


def test_only_long_words_use_scalar_hashing(calls):
    hash_calls = calls(hashing, "xxh3_64_intdigest")
    Tokens.of([generate_text(2000, seed=1).encode(), b"x" * 16, b"y" * 17])
    assert hash_calls == [(b"y" * 17,)]


def test_token_hashes_match_xxhash_for_arbitrary_bytes():
    rng = random.Random(1)
    # Synthetic random bytes that cover every kind of whitespace and are not valid UTF-8.
    random_texts = [
        b" ".join(rng.randbytes(size) for size in range(40)) for _ in range(1000)
    ]
    texts = [
        b"",
        b" \t\n\x0b\x0c\r",
        *random_texts,
        b"\n".join(random_texts),
        b"\x00 \x00\x00 A a",
        b"",
    ]
    hashes, lengths = hash_words(
        [
            [ngram_counts._BEGIN, *text.lower().split(), ngram_counts._END]
            for text in texts
        ]
    )
    tokens = Tokens.of(texts)
    assert np.array_equal(tokens.words[tokens.codes], hash_columns([hashes]))
    assert np.array_equal(tokens.lengths, lengths)


def test_compression_skips_all_zero_byte_planes(calls):
    compress_calls = calls(pa, "compress")
    ngram_counts._pack_blocks(
        np.stack([np.arange(1000), np.ones(1000, np.int64)]), 1, 2
    )
    assert sum(len(payload) for payload, _ in compress_calls) == 3 * 1000


@pytest.mark.parametrize("corrects", [False, True])
def test_blocks_with_mixed_integer_widths_round_trip(corrects):
    batches = [
        [(0, 0)],
        [(1, 2), (3, 4)],
        [(2**63 - 1, 1 << 40), (-(2**63), 256)],
        [],
        [(65_536, -1), (7, -300)],
    ]
    matrices = [np.array(records, np.int64).reshape(-1, 2).T for records in batches]
    blocks = [
        block
        for matrix in matrices
        for block in ngram_counts._pack_blocks(matrix, 1, 1, corrects)
    ]
    fields = ngram_counts._unpack_blocks(blocks, corrects, 2)
    assert Counter(zip(*(field.tolist() for field in fields))) == Counter(
        row for rows in batches for row in rows
    )
