"""Tests for SimHash and the Gray code index against brute-force reference implementations."""

import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ductflow.llm import simhash
from ductflow.llm.gray_index import GrayIndex, gray_rank
from ductflow.llm.queries import simhash_groups
from tests.llm.support import EDGE_CASE_ROWS, make_prose, find_component_roots


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_component_roots(fingerprints, edges)


def generate_near_duplicate_codes(count: int) -> np.ndarray:
    """Generate distinct 64-bit codes by flipping a few bits of previously generated codes."""
    rng = np.random.default_rng(count)
    codes = [0, (1 << 64) - 1, 0x0123456789ABCDEF]
    while len(set(codes)) < count:
        bits_to_flip = rng.choice(64, rng.integers(1, 6), replace=False).tolist()
        codes.append(
            codes[rng.integers(len(codes))] ^ sum(1 << bit for bit in bits_to_flip)
        )
    return np.array(list(dict.fromkeys(codes))[:count], np.uint64)


def test_adjacent_gray_codes_differ_by_one_bit():
    order = np.argsort(gray_rank(np.arange(1024, dtype=np.uint64)))
    assert set(np.bitwise_count(order[1:] ^ order[:-1])) == {1}


@pytest.mark.parametrize(
    "count, distance", [(1, 3), (5, 0), (17, 3), (1500, 3), (1500, 20)]
)
def test_index_returns_each_pair_within_hamming_distance_once(count, distance):
    codes = generate_near_duplicate_codes(count)
    actual = [
        pair
        for pairs in GrayIndex(codes).within(codes, distance)
        for pair in zip(*pairs)
    ]
    within_distance = np.bitwise_count(codes[:, None] ^ codes) <= distance
    assert sorted(actual) == list(zip(*within_distance.nonzero()))


def test_fingerprints_match_reference_for_length_and_whitespace_edge_cases():
    padded_text = (" " * 600_000).join("ABCD")
    for text in (
        "",
        " ",
        "One",
        "É b",
        "a\xa0b\x1cc\x0bd e",
        make_prose(1, 120_000),
        padded_text,
    ):
        assert simhash.simhash(text.encode()) == reference_fingerprint(text)


def test_corpus_groups_match_brute_force(spark, corpus_dir, corpus):
    fingerprints = {
        doc_id: reference_fingerprint(row["text"]) for doc_id, row in corpus.items()
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in brute_force_components(fingerprints).items()
    ]
    assert sorted(simhash_groups(spark, corpus_dir).collect()) == sorted(expected)


@pytest.mark.parametrize("distance", [2, 3])
def test_splitting_oversized_shards_preserves_connected_components(spark, distance):
    codes = generate_near_duplicate_codes(600)
    rows = list(enumerate(codes.view(np.int64).tolist()))
    fingerprints_df = spark.createDataFrame(rows, "id long, fingerprint long")
    edges = simhash.find_spanning_links(
        fingerprints_df, distance, shard_rows=25
    ).collect()
    expected = brute_force_components(dict(enumerate(codes.tolist())), distance)
    assert find_component_roots(range(600), edges) == expected


def test_handles_edge_case_rows(awkward):
    groups_df = simhash.find_near_duplicate_groups(awkward).select(
        "doc_id", "component_id"
    )
    expected = [
        (row[0], 1 if row[0] <= 3 else row[0]) for row in EDGE_CASE_ROWS if row[0]
    ]
    assert sorted(groups_df.collect()) == expected
    deduped_df = simhash.drop_near_duplicates(awkward)
    assert deduped_df.columns == awkward.columns
    assert sorted(row.doc_id for row in deduped_df.select("doc_id").collect()) == [
        1,
        4,
        5,
        6,
        7,
        8,
        9,
    ]


def test_deduplicating_empty_input_returns_no_rows(awkward):
    assert simhash.drop_near_duplicates(awkward.limit(0)).collect() == []
