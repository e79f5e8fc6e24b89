"""Test SimHash clustering against an all-pairs reference, including oversized buckets and long chains."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    create_docs_df,
    sort_rows,
    enumerate_texts,
    edge_case_rows,
    generate_text,
    read_column_by_doc_id,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.batches import create_local_relation
from tickloom.llm.components import connected_components
from tickloom.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    find_component_roots,
    near_duplicate_classes,
)
from tickloom.operators.joins import SALT_ROWS_SETTING


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(
    fingerprints: list[int], max_distance: int = 4
) -> dict[int, frozenset[int]]:
    clusters = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(clusters, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in clusters[left]:
            clusters.update(
                dict.fromkeys(merged := clusters[left] | clusters[right], merged)
            )
    return clusters


def reference_cluster_rows(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    clusters = reference_clusters([value for _, value in fingerprints])
    with_ids = [(doc_id, value) for doc_id, value in fingerprints if doc_id is not None]
    min_ids = {
        key: min((i for i, value in with_ids if value in members), default=None)
        for key, members in clusters.items()
    }
    return [(doc_id, value, min_ids[value]) for doc_id, value in fingerprints]


def clustered_fingerprints() -> np.ndarray:
    """Generate a dense cluster, a sparse cluster and isolated fingerprints."""
    rng = random.Random(1)

    def sample_neighbors(
        center: int, bits: range, max_flips: int, count: int
    ) -> set[int]:
        return {
            center
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips)))
            for _ in range(count)
        }

    clustered = sample_neighbors(2**64 - 1, range(50, 64), 7, 300) | sample_neighbors(
        rng.getrandbits(64), range(64), 7, 300
    )
    return np.array(
        sorted(clustered | {rng.getrandbits(64) for _ in range(200)}), np.uint64
    )


def rows_with_near_duplicates() -> list[tuple]:
    texts = [generate_text(600, seed) for seed in range(4)]
    return edge_case_rows() + enumerate_texts(
        [
            *texts,
            *(f"{text} extra{n}" for text in texts for n in range(3)),
            *[texts[0]] * 30,
        ]
    )


def test_close_pairs_match_brute_force():
    fingerprints = clustered_fingerprints()
    buckets = np.arange(len(fingerprints)) % 2
    actual = [
        tuple(sorted(pair))
        for batch in SimHash().close_pairs(fingerprints, buckets)
        for pair in zip(*batch)
    ]
    is_close = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4) & (
        buckets[:, None] == buckets
    )
    assert sorted(actual) == list(zip(*np.nonzero(np.triu(is_close, 1))))


@pytest.mark.parametrize(
    "simhash",
    [SimHash(), SimHash(cell_limit=40), SimHash(max_distance=1, cell_limit=50)],
)
def test_splitting_oversized_buckets_preserves_components(spark, simhash):
    fingerprints = clustered_fingerprints().view(np.int64).tolist()
    clusters = reference_clusters(fingerprints, simhash.max_distance)
    roots_df = find_component_roots(
        create_local_relation(spark, fingerprints, ["fingerprint"]), simhash
    )
    assert collect_sorted_tuples(roots_df) == sort_rows(
        (value, min(clusters[value]))
        for value in fingerprints
        if value != min(clusters[value])
    )


def test_connected_components_handles_long_paths_and_hubs(spark, configured):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *pairwise(path),
        *pairwise(range(1000, 1200)),
        *((9999, leaf) for leaf in range(5000, 5200)),
        (7000, 7000),
    ]
    with configured(SALT_ROWS_SETTING, 50):
        roots = collect_sorted_tuples(
            connected_components(
                create_local_relation(spark, edges * 2, ["node", "other"])
            )
        )
    expected = [
        (root + offset, root) for root in (0, 1000, 5000) for offset in range(1, 200)
    ]
    assert roots == sort_rows([*expected, (9999, 5000)])


def test_clusters_edge_case_rows_and_skewed_duplicates_with_salting(spark, configured):
    rows = rows_with_near_duplicates()
    with configured(SALT_ROWS_SETTING, 5):
        actual = collect_sorted_tuples(
            near_duplicate_classes(
                with_conflicting_columns(create_docs_df(spark, rows))
            )
        )
    assert sort_rows(
        (doc_id, value % 2**64, min_id) for doc_id, value, min_id in actual
    ) == sort_rows(reference_cluster_rows(rows))
    assert len({value for _, value, min_id in actual if min_id in range(100, 104)}) > 4


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, rows_with_near_duplicates())
    ).withColumn("tags", F.create_map(F.lit("a"), F.lit(1)))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    dropped_rows = [
        (2, ""),
        (3, " \t\r\n "),
        (None, None),
        (2**63 - 1, generate_text(40, seed=8)),
    ]
    expected = {
        *edge_case_rows(),
        *enumerate_texts(generate_text(600, seed) for seed in range(4)),
    }.difference(dropped_rows)
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        near_duplicate_classes(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_simhash_query_matches_brute_force(spark, sample_dir):
    rows = reference_cluster_rows(
        list(read_column_by_doc_id(sample_dir, "documents", "text").items())
    )
    expected = [(doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in rows]
    assert collect_sorted_tuples(
        queries.simhash_classes(spark, sample_dir)
    ) == sort_rows(expected)
