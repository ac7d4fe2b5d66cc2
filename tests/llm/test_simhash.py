"""Test SimHash against a Python reference, and the index against an all-pairs comparison."""

import itertools
import random
from collections.abc import Iterable

import pytest
import xxhash

from kerbline.llm import byte_index
from kerbline.llm.byte_index import cluster_fingerprints, shard_masks
from kerbline.llm.datasets import read_text_dataset
from kerbline.llm.queries import near_duplicate_groups
from kerbline.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.comparing import to_multiset


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def cluster_brute_force(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset]:
    pairs = itertools.combinations(fingerprints, 2)
    return find_connected_components(
        fingerprints,
        (p for p in pairs if ((p[0] ^ p[1]) % 2**64).bit_count() <= max_distance),
    )


def compute_expected_clusters(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    clusters = cluster_brute_force({fp for _, fp in doc_fingerprints}, 4)
    return [
        (
            doc_id,
            fp,
            min(
                {
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_fp in clusters[fp]
                }
                - {None},
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


@pytest.mark.parametrize(
    ("distance", "shard_bytes", "block_rows"),
    [(4, None, 256), (4, 1, 16), (4, 2, 16), (4, 4, 256), (7, 3, 256), (1, 3, 8)],
)
def test_index_clusters_match_brute_force(
    frame, workspace, distance, shard_bytes, block_rows
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(60)] + [0, 2**64 - 1]
    for _ in range(500):
        changed_bytes = rng.sample(range(8), rng.randint(1, 8))
        flipped_bits = [8 * byte + rng.randrange(8) for byte in changed_bytes]
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    dense_cluster = [fingerprints[0] ^ rng.getrandbits(14) << 20 for _ in range(250)]
    distinct_fingerprints = set(map(signed, fingerprints + dense_cluster))
    fingerprints_df = frame(
        "fingerprint BIGINT", *((fp,) for fp in distinct_fingerprints)
    )
    clusters_df = cluster_fingerprints(
        fingerprints_df, distance, workspace, shard_bytes, block_rows
    )
    expected = cluster_brute_force(distinct_fingerprints, distance)
    assert to_multiset(clusters_df) == to_multiset(
        (fp, min(cluster)) for fp, cluster in expected.items()
    )


def test_dense_cluster_cost_is_linear_in_cluster_size(frame, workspace, monkeypatch):
    tile_row_counts = []
    original_spanning_links = byte_index._spanning_links

    def spanning_links_spy(tiles_df, distance):
        tile_row_counts.append(tiles_df.count())
        return original_spanning_links(tiles_df, distance)

    monkeypatch.setattr(byte_index, "_spanning_links", spanning_links_spy)
    dense_cluster = [i << 52 for i in range(2000)]
    outliers = [0xFF << 40, 0xFF << 32]
    fingerprints_df = frame(
        "fingerprint BIGINT", *((fp,) for fp in dense_cluster + outliers)
    )
    clusters_df = cluster_fingerprints(
        fingerprints_df, 4, workspace, shard_bytes=1, block_rows=16
    )
    assert dict(clusters_df.collect()) == dict.fromkeys(dense_cluster, 0) | dict(
        zip(outliers, outliers)
    )
    assert sum(tile_row_counts) < 3 * len(shard_masks(4, 1)) * len(dense_cluster)


def test_empty_input_returns_no_clusters(no_docs, workspace):
    assert find_near_duplicates(no_docs, workspace).isEmpty()


@pytest.mark.parametrize("shard_bytes", [1, 2, 3, 4])
def test_fingerprints_with_any_four_equal_bytes_share_a_shard(shard_bytes):
    masks = shard_masks(4, shard_bytes)
    for differing_bytes in itertools.combinations(range(8), 4):
        assert any(
            mask & sum(0xFF << 8 * byte for byte in differing_bytes) == 0
            for mask in masks
        )


def test_clusters_and_deduplicates_edge_case_corpus(corpus, corpus_rows, workspace):
    clusters_df = find_near_duplicates(corpus, workspace)
    expected = compute_expected_clusters(corpus_rows)
    assert to_multiset(
        clusters_df.select("doc_id", "fingerprint", "component_id")
    ) == to_multiset(
        (doc_id, signed(fp), component_id) for doc_id, fp, component_id in expected
    )
    deduplicated_df = drop_near_duplicates(corpus, clusters_df, workspace)
    representatives = {
        (doc_id, fp) for doc_id, fp, component_id in expected if doc_id == component_id
    }
    assert deduplicated_df.columns == corpus.columns
    assert to_multiset(
        (row.doc_id, fingerprint(row.text)) for row in deduplicated_df.collect()
    ) == to_multiset(representatives)


def test_query_formats_fingerprints_as_hex(spark, small_data):
    docs_df = read_text_dataset(spark, small_data, "documents")
    expected = compute_expected_clusters(docs_df.select("doc_id", "text").collect())
    assert to_multiset(
        near_duplicate_groups(spark, small_data).drop("component_size")
    ) == to_multiset(
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    )
