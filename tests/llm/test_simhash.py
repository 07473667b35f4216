import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.helpers import sorted_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, by_id, replace_random_words, generate_text
from tillhouse.llm import components
from tillhouse.llm.components import EDGES_SCHEMA, connected_components, contract_edges
from tillhouse.llm.gray_index import GrayIndex, gray_rank
from tillhouse.llm.simhash import find_near_duplicates, link_fingerprints


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_roots(edges) -> dict[int, int]:
    """Map each non-root node to its root, the smallest node in its connected component."""
    parent = {}

    def find_root(node: int) -> int:
        while node in parent:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parent[high] = low
    return {node: find_root(node) for node in parent}


def find_pairs_within_distance(codes: np.ndarray, max_distance: int) -> np.ndarray:
    return np.argwhere(np.bitwise_count(codes[:, None] ^ codes) <= max_distance)


def generate_clustered_codes(n_codes: int) -> np.ndarray:
    """Generate codes within a small Hamming distance of random centres, with about half in one cluster."""
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(60)]
    centres += centres[:1] * 60
    noise_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(n_codes)
    )
    return np.array([rng.choice(centres) ^ mask for mask in noise_masks], np.uint64)


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 1000, 2**64 - 1], np.uint64)
    assert np.array_equal(gray_rank(ranks ^ (ranks >> 1)), ranks)


@pytest.mark.parametrize(
    ("n_codes", "max_distance"),
    [(0, 3), (1, 3), (5, 3), (1500, 0), (1500, 3), (1500, 8)],
)
def test_gray_index_search_matches_brute_force(n_codes, max_distance):
    codes = generate_clustered_codes(n_codes)
    codes = codes[np.argsort(gray_rank(codes))]
    blocks = GrayIndex(codes, codes).search(codes, max_distance)
    actual_pairs = [
        pair for block in blocks for pair in np.column_stack(block).tolist()
    ]
    assert (
        sorted(actual_pairs) == find_pairs_within_distance(codes, max_distance).tolist()
    )


@pytest.mark.parametrize("max_distance", [2, 3])
def test_splitting_skewed_block_into_ranges_preserves_components(frame, max_distance):
    # Random codes that share all but 22 bits, so that many are connected by only one edge.
    skewed_codes = (
        np.random.default_rng(0).integers(0, 2**22, 1000).astype(np.uint64) << 13
    )
    codes = np.concatenate([generate_clustered_codes(600), skewed_codes])
    signed_codes = codes.view(np.int64)
    fingerprints_df = frame(
        "fingerprint long", [(code,) for code in signed_codes.tolist()]
    )
    edges = link_fingerprints(
        fingerprints_df, max_distance, range_entries=300
    ).collect()
    assert reference_component_roots(edges) == reference_component_roots(
        signed_codes[find_pairs_within_distance(codes, max_distance)].tolist()
    )


def test_bounded_memory_edge_contraction_preserves_components(monkeypatch):
    monkeypatch.setattr(components, "_EDGES_AT_ONCE", 100)
    edges = np.random.default_rng(0).integers(0, 1500, (20, 2, 40))
    contracted = np.concatenate(list(contract_edges(edges)), axis=1)
    assert reference_component_roots(
        contracted.T.tolist()
    ) == reference_component_roots(np.concatenate(edges, axis=1).T.tolist())


def test_components_span_partitions(frame, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(100, 400)),
        (2001, 2000),
        (2001, 2000),
    ]
    roots_df = connected_components(
        frame(EDGES_SCHEMA, [(max(edge), min(edge)) for edge in edges])
    )
    assert collect_sorted_rows(roots_df) == sorted(
        reference_component_roots(edges).items()
    )


def test_near_duplicate_groups_match_brute_force(documents):
    rng = random.Random(1)
    originals = [generate_text(rng, 400) for _ in range(10)]
    near_duplicates = [
        replace_random_words(rng, rng.choice(originals), 0.003) for _ in range(80)
    ]
    rows = sorted(
        [
            *EDGE_CASE_ROWS,
            *enumerate([*near_duplicates, "TWO words", "two  WORDS"], start=100),
        ],
        key=by_id,
    )

    codes = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    roots = reference_component_roots(find_pairs_within_distance(codes, 3).tolist())
    assert any(codes[index] != codes[root] for index, root in roots.items())
    expected = [
        (rows[index][0], code, rows[roots.get(index, index)][0])
        for index, code in enumerate(codes.view(np.int64).tolist())
    ]
    result_df = find_near_duplicates(documents(rows))
    assert collect_sorted_rows(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == sorted_rows(expected)


def test_empty_input_returns_no_groups(documents):
    assert find_near_duplicates(documents([])).collect() == []
