"""Tests for near-duplicate embedding detection against a brute-force reference."""

import math
import re

import numpy as np
import pytest

from ductflow.llm import proximity_graph
from ductflow.llm.embedding_dedup import (
    GraphSettings,
    find_near_duplicate_vectors,
    search_shards,
)
from ductflow.llm.links import replicate_to_tiles
from ductflow.llm.queries import embedding_groups
from ductflow.llm.tables import read_table
from ductflow.llm.vector_crowds import build_shard_layout
from tests.llm.support import embeddings, get_executed_plan, find_component_roots


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_test_vectors(num_base: int, num_pairs: int, cluster_size: int) -> np.ndarray:
    """Generate random vectors, neighbours around the similarity threshold and a dense cluster."""
    rng = np.random.default_rng(0)
    base = unit(rng.normal(size=(num_base, 64)))
    neighbours = base[:num_pairs] + 0.044 * rng.normal(size=(num_pairs, 64))
    cluster = base[-1] + 0.01 * rng.normal(size=(cluster_size, 64))
    return unit(np.vstack([base, neighbours, cluster])).astype(np.float32).astype(float)


def make_pairs_with_dense_cluster(spark, num_pairs: int, cluster_size: int):
    """Build a single-label embeddings DataFrame of pairs followed by a dense cluster.

    The first ``2 * num_pairs`` rows form pairs with a cosine similarity of 0.935.
    """
    rng = np.random.default_rng(2)
    base = unit(rng.normal(size=(num_pairs, 64)))
    orthogonal = rng.normal(size=(num_pairs, 64))
    orthogonal = unit(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    cluster = unit(rng.normal(size=(1, 64))) + 0.005 * rng.normal(
        size=(cluster_size, 64)
    )
    vectors = np.vstack(
        [base, 0.935 * base + math.sqrt(1 - 0.935**2) * orthogonal, cluster]
    )
    return embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )


def brute_force_dedup(
    vectors: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    roots = find_component_roots(
        range(len(vectors)), zip(*np.tril(adjacency).nonzero())
    )
    return adjacency.sum(axis=1) - 1, np.array(
        [roots[row] for row in range(len(vectors))]
    )


def test_robust_prune_drops_candidate_occluded_by_closer_neighbour():
    angles = np.radians([0, 10, 20, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = proximity_graph.robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 0, -1]]), 3, 1.2
    )
    assert neighbours.tolist() == [[1, 3, proximity_graph.NO_NODE]]


def test_range_search_from_medoids_maintains_recall_with_dense_cluster():
    vectors = unit(make_test_vectors(1200, 300, 800))
    points = np.delete(vectors, np.s_[1200:1500], axis=0)
    queries = vectors[1200:1500]
    graph = proximity_graph.build_graph(points, 0.93, 16, 24, 1.2)
    result_batches = proximity_graph.range_search(points, graph, queries, 0.93, 24)
    actual = {pair for pairs in result_batches for pair in zip(*pairs)}
    expected = set(zip(*np.nonzero(queries @ points.T >= 0.93)))
    assert actual <= expected and len(actual) >= 0.97 * len(expected)


def test_small_shards_have_high_recall_without_double_counting_links(spark):
    vectors = make_test_vectors(900, 200, 600)
    vectors = np.vstack([vectors, vectors[:30], vectors[-20:]])
    labels = (np.arange(len(vectors)) % 50 == 7).astype(int)
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    result = find_near_duplicate_vectors(
        embeddings(spark, rows), 0.93, GraphSettings(shard_rows=200)
    )
    ids, links, roots, keep_flags = np.array(sorted(result.rows.collect())).T
    true_links, true_roots = brute_force_dedup(vectors, labels)
    has_few_links = (0 < true_links) & (true_links < 5)
    assert np.all(links <= true_links) and np.all(true_roots[roots] == true_roots)
    assert links.sum() >= 0.99 * true_links.sum() and result.recall >= 0.99
    assert np.mean(roots[has_few_links] == true_roots[has_few_links]) >= 0.95
    assert np.array_equal(keep_flags, ids == roots)


def test_dense_cluster_is_compared_only_with_rest_of_shard(spark):
    vectors = make_test_vectors(40, 0, 2000)
    df = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    shard = df.selectExpr("'only' AS shard", "vec_id AS id", "embedding AS vector")
    members, cluster_links = build_shard_layout(
        shard, shard.selectExpr("id", "3L AS copies"), 0.93, 50
    )
    assert sorted(cluster_links.collect()) == [
        (n, 2000, 6000, 39) for n in range(39, 2040)
    ]
    tiles = replicate_to_tiles(members).groupBy("low", "high").count().collect()
    assert {tile.low for tile in tiles} == {0} and max(
        tile["count"] for tile in tiles
    ) < 150
    assert sum(tile["count"] for tile in tiles) < 2 * len(vectors)


def test_graph_build_and_search_reuse_vector_shuffle(spark):
    vectors = make_test_vectors(100, 50, 0)
    df = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    shard = df.selectExpr(
        "string(label) AS shard", "vec_id AS id", "embedding AS vector"
    )
    copy_counts = shard.selectExpr("id", "1L AS copies")
    result = search_shards(
        build_shard_layout(shard, copy_counts, 0.93, 200).members,
        copy_counts,
        0.93,
        GraphSettings(),
    )
    true_links, _ = brute_force_dedup(vectors, np.zeros(len(vectors)))
    assert sum(row.partners for row in result.collect()) == true_links.sum()
    assert re.search(r"ReusedExchange \[[^]]*vector", get_executed_plan(result))


def test_dense_clusters_with_and_without_outliers_match_brute_force(spark):
    rng = np.random.default_rng(1)
    noise = np.concatenate([rng.uniform(0, 0.04, 700), np.full(400, 0.005)])[:, None]
    vectors = unit(rng.normal(size=(1, 64))) + noise * rng.normal(size=(1100, 64))
    vectors = np.vstack([vectors, vectors[:50]]).astype(np.float32).astype(float)
    labels = np.repeat([0, 1, 0], [700, 400, 50])
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    result = find_near_duplicate_vectors(
        embeddings(spark, rows), 0.93, GraphSettings(shard_rows=150)
    )
    _, links, roots, _ = np.array(sorted(result.rows.collect())).T
    true_links, true_roots = brute_force_dedup(vectors, labels)
    assert np.array_equal(links, true_links) and np.array_equal(roots, true_roots)


def test_retries_with_wider_search_when_recall_audit_fails(spark):
    vectors = make_test_vectors(400, 400, 0)
    df = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    narrow_settings = {"shard_rows": 100, "overlap": 1, "min_recall": 0.995}
    with pytest.raises(RuntimeError, match="recall of only"):
        find_near_duplicate_vectors(
            df, 0.93, GraphSettings(**narrow_settings, attempts=1)
        )
    result = find_near_duplicate_vectors(df, 0.93, GraphSettings(**narrow_settings))
    true_links, _ = brute_force_dedup(vectors, np.zeros(len(vectors)))
    recall = sum(row.n_links for row in result.rows.collect()) / true_links.sum()
    assert result.recall == pytest.approx(recall) and recall >= 0.995


def test_finds_pairs_outside_dense_cluster_with_many_centroids(spark, monkeypatch):
    # Simulate a large label, where most vectors are not in the sample used to choose centroids.
    monkeypatch.setattr("ductflow.llm.vector_shards.SAMPLE_ROWS", 400)
    df = make_pairs_with_dense_cluster(spark, 2000, 1000)
    result = find_near_duplicate_vectors(
        df, 0.93, GraphSettings(shard_rows=200, attempts=1)
    )
    pair_recall = result.rows.filter("vec_id < 4000 AND n_links = 1").count() / 4000
    assert pair_recall >= 0.98 and result.recall == pytest.approx(pair_recall, abs=0.01)


def test_recall_audit_detects_missed_pairs_despite_dense_cluster(spark, monkeypatch):
    def split_pairs_across_shards(vectors, *_):
        return vectors.selectExpr("string(id < 5) AS shard", "id", "vector")

    monkeypatch.setattr(
        "ductflow.llm.embedding_dedup.overlapping_shards", split_pairs_across_shards
    )
    df = make_pairs_with_dense_cluster(spark, 5, 300)
    with pytest.raises(RuntimeError, match="recall of only 0.000"):
        find_near_duplicate_vectors(df, 0.93, GraphSettings(audit_rows=4, attempts=1))


def test_recall_is_none_without_links(spark):
    df = embeddings(spark, [(0, [1.0, 0.0], 0), (1, [0.0, 1.0], 0)])
    assert find_near_duplicate_vectors(df, 0.93).recall is None


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2]
    singletons += [
        ([1.0, 0.0], None),
        ([1.0, 0.0], None),
        ([1.0, 0.0], 2),
        ([1.0] + [0.0] * 5000, 1),
    ]
    chain = [[1.0, 0.0], [1e30, 0.0], [0.95, 0.31], [0.81, 0.59]]
    rows = [(n, vector, 1) for n, vector in enumerate(chain)] + [(3, chain[3], 1)]
    rows += [(n, *row) for n, row in enumerate(singletons, start=10)] + [
        (None, chain[0], 1)
    ]
    actual = (
        find_near_duplicate_vectors(embeddings(spark, rows), 0.93)
        .rows.orderBy("vec_id")
        .collect()
    )
    assert actual == [
        (None, 0, None, True),
        *(
            (n, links, 0, n == 0)
            for n, links in [(0, 2), (1, 2), (2, 4), (3, 2), (3, 2)]
        ),
        *((n, 0, n, True) for n in range(10, 10 + len(singletons))),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, []), 0.93).rows.collect() == []


def test_embedding_groups_report_matches_brute_force(spark, corpus_dir):
    ids, vectors, labels = zip(
        *sorted(read_table(spark, corpus_dir, "embeddings").collect())
    )
    links, roots = brute_force_dedup(np.array(vectors), np.array(labels))
    report = embedding_groups(spark, corpus_dir).select(
        "vec_id", "n_links", "component_id"
    )
    assert sorted(report.collect()) == list(zip(ids, links, np.array(ids)[roots]))
