"""Near-duplicate detection with SimHash (Charikar, 2002): fingerprints within a small Hamming distance match.

The search is exact and uses pivot distance tables. A fingerprint's row holds its Hamming distance to each
of many fixed pivot fingerprints. By the triangle inequality, the maximum difference between two rows is a lower
bound on the distance between their fingerprints. This prunes most pairs; the remaining candidates are verified.

A single table for the whole corpus would still be quadratic, so fingerprints are first assigned to *buckets*:
two that differ in at most ``d`` bits agree on one of any ``d + 1`` disjoint bit groups. Oversized buckets are
split on their remaining bits until each fits in one table. Identical fingerprints are deduplicated up front.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickloom.llm.batches import map_texts, split_ranges_by_size, temp_column_name
from tickloom.llm.components import connected_components
from tickloom.llm.hashing import mix64, group_indices
from tickloom.operators.joins import join_salted
from tickloom.sources.scratch import materialize

_SEED = 42
_BUCKET_KEYS = ["mask", "bits"]
_FINGERPRINTS_PER_SLICE = 1 << 16
_PIVOTS_PER_BAND = (
    8  # each distance takes one byte, so a band is read as a single 64-bit word
)


@dataclass(frozen=True)
class SimHash:
    """SimHash over shingles of ``shingle_words`` words, matching within a Hamming distance of ``max_distance``.

    ``pivots`` and ``cell_limit`` (the maximum bucket size) affect performance but not the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    pivots: int = 32
    cell_limit: int = 2048

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or self.cell_limit < 2**self.max_distance
        ):
            raise ValueError(
                "Need shingle_words >= 1, max_distance >= 0 and cell_limit >= 2 ** max_distance."
            )
        if self.pivots < 1 or self.pivots % _PIVOTS_PER_BAND:
            raise ValueError(
                f"The number of pivots is a positive multiple of {_PIVOTS_PER_BAND}."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute a 64-bit SimHash as a signed bigint, by strict bitwise majority over the shingles' XXH64 hashes.

        Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words`` forms a
        single shingle. Null texts and texts without words have fingerprint 0.
        """
        return map_texts(
            lambda texts: list(map(self._fingerprint_of, texts)), "bigint", text
        )

    def close_pairs(
        self, fingerprints: np.ndarray, bucket_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for unsigned fingerprints in the same bucket and within ``max_distance``."""
        pivots = mix64(np.arange(self.pivots)).reshape(-1, 1, _PIVOTS_PER_BAND)
        # Sort by bucket and distance to the first pivot to prune out-of-range pairs without enumerating them.
        sort_keys = bucket_ids * 256 + np.bitwise_count(fingerprints ^ pivots.flat[0])
        order = np.argsort(sort_keys)
        sort_keys = sort_keys[order]
        fingerprints = fingerprints[order]
        window_ends = np.searchsorted(
            sort_keys, sort_keys + self.max_distance, side="right"
        )
        bands = np.bitwise_count(fingerprints[:, None] ^ pivots).view(np.uint64)[
            :, :, 0
        ]
        active_rows = np.arange(len(order))
        for offset in count(1):
            rows = active_rows = active_rows[
                active_rows + offset < window_ends[active_rows]
            ]
            if not len(rows):
                return
            for band in bands:
                differences = np.abs(
                    band[rows].view(np.int8) - band[rows + offset].view(np.int8)
                )
                rows = rows[(differences > self.max_distance).view(np.uint64) == 0]
            rows = rows[
                np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + offset])
                <= self.max_distance
            ]
            yield order[rows], order[rows + offset]

    def _fingerprint_of(self, text: bytes) -> int:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            ),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
        )


def near_duplicate_classes(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Null texts and texts without words have fingerprint 0 and are matched like any other. Rows with null or
    duplicate ids are still matched on their text; ``component_id`` is null only if every id in the component is
    null. All other columns are dropped, so no text is shuffled.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash.fingerprint("text").alias("fingerprint")),
        "simhash",
    )
    components = materialize(
        _fingerprint_components(fingerprints, F.col("doc_id"), simhash), "classes"
    )
    labels = join_salted(
        components,
        components.groupBy("root").agg(F.min("least").alias("component_id")),
        ["root"],
    )
    labelled = join_salted(
        fingerprints, labels.select("fingerprint", "component_id"), ["fingerprint"]
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per near-duplicate component, unchanged: the row with the minimum ``doc_id``.

    Null ids sort last. Ties are broken by a hash of the text, then by a hash of the remaining columns.
    """
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    fingerprints = materialize(
        docs.select(
            sort_key.alias("rank"), simhash.fingerprint("text").alias("fingerprint")
        ),
        "simhash",
    )
    canonical_keys = (
        _fingerprint_components(fingerprints, F.col("rank"), simhash)
        .groupBy("root")
        .agg(F.min("least").alias(key_col))
    )
    # Spark drops most duplicates before the shuffle, and matching the join key type exactly avoids a second shuffle.
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.struct("*").dropFields("text").cast("string"))
    )
    keyed = docs.withColumn(
        key_col, sort_key.cast(canonical_keys.schema[key_col].dataType)
    )
    deduplicated = keyed.withColumn(
        row_number_col, F.row_number().over(dedup_window)
    ).filter(F.col(row_number_col) == 1)
    return deduplicated.join(
        canonical_keys.select(key_col).hint("merge"), key_col
    ).drop(key_col, row_number_col)


def find_component_roots(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Map distinct ``fingerprint`` values to their ``root``, the component's minimum. Roots themselves are omitted."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for start, stop in split_ranges_by_size(sizes, _FINGERPRINTS_PER_SLICE):
                members = batch["members"][start:stop].flatten().to_numpy()
                yield _spanning_edges(
                    members,
                    simhash.close_pairs(
                        members.view(np.uint64), group_indices(sizes[start:stop])
                    ),
                )

    buckets = reduce(
        lambda acc, df: acc.union(df), _candidate_buckets(fingerprints, simhash)
    )
    # Spanning edges depend on bucket order. Materialize them so a shuffle never mixes different task attempts.
    edges = materialize(
        buckets.mapInArrow(find_edges, "node long, other long"), "spanning-links"
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _fingerprint_components(
    fingerprints: DataFrame, sort_key: Column, simhash: SimHash
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum sort key (``least``) and its component's ``root``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("least")),
        "distinct-simhash",
    )
    roots = find_component_roots(distinct.select("fingerprint"), simhash).hint("merge")
    return distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _candidate_buckets(
    fingerprints: DataFrame, simhash: SimHash
) -> Iterator[DataFrame]:
    """Yield DataFrames of buckets with 2 to ``cell_limit`` ``members`` each. Every matching pair shares a bucket."""

    def assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
        exploded = df.select("fingerprint", F.explode(masks).alias("mask"))
        return exploded.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )

    def aggregate_buckets(df: DataFrame) -> DataFrame:
        buckets = df.groupBy(*_BUCKET_KEYS).agg(
            F.collect_list("fingerprint").alias("members")
        )
        return buckets.filter(F.size("members") > 1).select("members")

    num_groups = simhash.max_distance + 1
    initial_masks = np.array(
        [
            sum(1 << bit for bit in range(group, 64, num_groups))
            for group in range(num_groups)
        ],
        np.uint64,
    )
    members = assign_buckets(fingerprints, F.lit(initial_masks.view(np.int64)))
    while True:
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        oversized = members.groupBy(*_BUCKET_KEYS).agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = oversized.filter(F.col("size") > simhash.cell_limit)
        oversized = materialize(
            oversized.select(
                *_BUCKET_KEYS,
                _refine_masks(F.col("varying"), num_groups).alias("masks"),
            ),
            "cells",
        )
        if oversized.isEmpty():
            yield aggregate_buckets(members)
            return
        members_with_masks = materialize(
            join_salted(members, oversized, _BUCKET_KEYS, "left"), "cell-members"
        )
        yield aggregate_buckets(members_with_masks.filter(F.col("masks").isNull()))
        members = assign_buckets(members_with_masks, F.col("masks")).distinct()


def _refine_masks(varying_bits: Column, num_groups: int) -> Column:
    """Build masks that split a bucket. Each covers the bucket's constant bits plus one group of its varying bits."""
    bits = F.filter(
        F.lit(1 << np.arange(64)), lambda bit: bit.bitwiseAND(varying_bits) != 0
    )

    def build_mask(group: Column) -> Column:
        group_bits = F.filter(bits, lambda _, index: index % num_groups == group)
        return F.aggregate(
            group_bits, F.bitwise_not(varying_bits), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_groups - 1)), build_mask)


def _spanning_edges(
    members: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Use union-find to reduce the pairs to at most one edge per fingerprint, preserving connected components."""
    nodes, node_indices = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in pairs:
        endpoints = node_indices[np.stack([left, right])]
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[roots][is_non_root]}
    )
