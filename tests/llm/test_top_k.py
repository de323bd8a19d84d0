"""Tests for exact top-k search against SQL and brute-force reference implementations."""

import math
import random

import duckdb
import pytest

from ductflow.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from ductflow.llm.top_k import top_k_by_inner_product
from tests.llm.support import embeddings, get_executed_plan

INT64_MAX = 2**63 - 1
INVALID_VECTORS = [None, [1.0, None], [math.nan], [-math.inf, 1.0]]


def brute_force_top_k(rows, k: int) -> list[tuple]:
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    scores_by_query = {}
    for query_id, query_vec in quantized:
        for candidate_id, candidate_vec in quantized:
            if query_id % 10 == 0 and candidate_id != query_id:
                score = max(
                    min(
                        sum(a * b for a, b in zip(query_vec, candidate_vec)), INT64_MAX
                    ),
                    -INT64_MAX,
                )
                scores = scores_by_query.setdefault(query_id, {})
                scores[candidate_id] = max(score, scores.get(candidate_id, score))
    return [
        (query_id, rank, candidate_id, scores[candidate_id])
        for query_id, scores in sorted(scores_by_query.items())
        for rank, candidate_id in enumerate(
            sorted(scores, key=lambda n: (-scores[n], n))[:k], start=1
        )
    ]


def run_top_k_search(spark, rows, k: int, **options) -> list:
    vectors_df = embeddings(spark, rows)
    top_k_df = top_k_by_inner_product(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, k, **options
    )
    return sorted(top_k_df.collect())


def test_report_matches_reference_sql_without_join(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    report_df = nearest_embeddings(spark, corpus_dir)
    assert "Join" not in get_executed_plan(
        report_df
    ) and "WindowGroupLimit" in get_executed_plan(report_df)
    assert sorted(report_df.collect()) == sorted(
        connection.sql(NEAREST_EMBEDDINGS_SQL).fetchall()
    )


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_handles_sparse_ragged_tied_and_duplicate_vectors(spark, block_rows):
    rng = random.Random(0)
    values = [0.0, 0.0, 0.0, 0.5, -0.25, -1 / 1024]
    rows = [(n, rng.choices(values, k=rng.randint(0, 8))) for n in range(-50, 750)]
    rows += [rows[50], (0, [4.0]), (3, [2.0, 2.0]), (3, [0.0] * 5000 + [1.0])]
    invalid_rows = [(None, [9.0]), *zip(range(1000, 1040, 10), INVALID_VECTORS)]
    assert run_top_k_search(
        spark, rows + invalid_rows, 5, block_rows=block_rows
    ) == brute_force_top_k(rows, 5)


@pytest.mark.parametrize("size", [2.0**10, 2.0**23, 2.0**100])
def test_large_components_do_not_overflow(spark, size):
    rows = [(0, [size, 1.0]), (1, [size, 0.5]), (2, [-size, 0.0]), (3, [0.0, 3.0])]
    assert run_top_k_search(spark, rows, 5) == brute_force_top_k(rows, 5)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0])], [(0, []), (1, [])]])
def test_handles_fewer_than_k_rows(spark, rows):
    assert run_top_k_search(spark, rows, 5) == brute_force_top_k(rows, 5)
