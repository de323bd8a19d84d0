"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are hash-partitioned into bounded blocks, so neither side is broadcast. Each
task builds an inverted index over one candidate block, scores one query block against it, and emits
its local top k per query. A ranking window merges the partial results.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, row_number, sequence

from ductflow.llm.vectors import is_finite, flatten_lists
from ductflow.operators.skew import get_shuffle_partitions

BLOCK_ROWS = 8192

_QUERY_BATCH_SIZE = 64
_INT64_MAX = np.iinfo(np.int64).max
_HITS_SCHEMA = pa.schema(dict.fromkeys(("query_id", "id", "score"), pa.int64()))


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    scale: int = 256,
    block_rows: int = BLOCK_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, 1-based ``rank``, id and ``score``.

    Each component x is quantized to ``floor(scale * x)``, so scores are exact integers, clipped to
    64 bits. Ties are broken by the smaller id, and a query never matches its own id. Shorter or
    empty vectors are treated as zero-padded. Rows with a null id, a null vector, or a null or
    non-finite component are ignored. Duplicate ids count once, with their highest score. If there
    are fewer than ``k`` candidates, all are returned; a query with none produces no rows.
    """

    def prepare_blocks(df: DataFrame) -> tuple[DataFrame, Column, Column]:
        num_blocks = max(math.ceil(df.count() / block_rows), 1)
        valid_df = df.filter(
            col(id_col).isNotNull() & is_finite(col(vector_col))
        ).select(col(id_col).cast("long").alias("id"), col(vector_col).alias("vector"))
        all_blocks = explode(sequence(lit(0), lit(num_blocks - 1)))
        return valid_df, pmod(F.hash("id"), num_blocks), all_blocks

    def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        hits = _search_tile(left, right, k, scale) if len(left) and len(right) else []
        return pa.Table.from_batches(hits, _HITS_SCHEMA)

    def group_by_tile(df: DataFrame, row_block: Column, column_block: Column):
        keyed = df.select("*", row_block.alias("row"), column_block.alias("column"))
        num_partitions = get_shuffle_partitions(df.sparkSession)
        return keyed.repartition(num_partitions, "row", "column").groupBy(
            "row", "column"
        )

    valid_queries, query_block, all_query_blocks = prepare_blocks(queries)
    valid_candidates, candidate_block, all_candidate_blocks = prepare_blocks(candidates)
    hits = (
        group_by_tile(valid_queries, query_block, all_candidate_blocks)
        .cogroup(group_by_tile(valid_candidates, all_query_blocks, candidate_block))
        .applyInArrow(search_tile, "query_id long, id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = hits.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "score"
    )
    return ranked.filter(col("rank") <= k)


class _SparseRows:
    """An inverted index of non-zero quantized vector weights, sorted by term and then by row."""

    def __init__(self, vectors: pa.ChunkedArray, scale: int):
        rows, terms, components = flatten_lists(vectors)
        limit = np.finfo(float).max / scale
        weights = np.floor(scale * components.astype(float).clip(-limit, limit))
        nonzero = np.flatnonzero(weights)
        nonzero = nonzero[np.argsort(terms[nonzero], kind="stable")]
        self.size = len(vectors)
        self.heaviest = int(np.abs(weights).max(initial=0))
        self._rows = rows[nonzero]
        self._weights = weights[nonzero]
        unique_terms, starts = np.unique(terms[nonzero], return_index=True)
        self.terms = dict(
            zip(unique_terms.tolist(), map(slice, starts, [*starts[1:], None]))
        )

    def postings(self, term: int, dtype: type) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and weights in the posting list for ``term``."""
        rows = self._rows[self.terms[term]]
        weights = self._weights[self.terms[term]]
        if dtype is object:
            return rows, np.array([int(weight) for weight in weights], object)
        return rows, weights.astype(dtype)


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, scale: int
) -> Iterator[pa.RecordBatch]:
    queries = queries.sort_by("id")
    candidates = candidates.sort_by("id")
    index = _SparseRows(candidates["vector"], scale)
    ids, id_starts = np.unique(candidates["id"].to_numpy(), return_index=True)
    query_ids, query_starts = np.unique(queries["id"].to_numpy(), return_index=True)
    query_starts = np.append(query_starts, len(queries))
    for offset in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        starts = query_starts[offset : offset + _QUERY_BATCH_SIZE + 1]
        scores = _accumulate_scores(
            _SparseRows(queries["vector"][starts[0] : starts[-1]], scale), index
        )
        scores = np.maximum.reduceat(scores.T, starts[:-1] - starts[0])
        if len(ids) < len(candidates):
            scores = np.maximum.reduceat(scores, id_starts, axis=1)
        for query_id, row in zip(query_ids[offset:], scores):
            not_self = ids != query_id
            top_k = _top_k_indices(row[not_self], k)
            columns = [
                np.full(len(top_k), query_id),
                ids[not_self][top_k],
                row[not_self][top_k],
            ]
            yield pa.record_batch(columns, _HITS_SCHEMA)


def _accumulate_scores(queries: _SparseRows, index: _SparseRows) -> np.ndarray:
    """Compute the candidate-by-query score matrix, using a dtype wide enough to avoid overflow."""
    terms = queries.terms.keys() & index.terms.keys()
    bound = len(terms) * queries.heaviest * index.heaviest
    dtype = np.int32 if bound < 1 << 31 else np.int64 if bound <= _INT64_MAX else object
    scores = np.zeros((index.size, queries.size), dtype)
    for term in terms:
        query_rows, query_weights = queries.postings(term, dtype)
        dense_query_weights = np.zeros(queries.size, dtype)
        dense_query_weights[query_rows] = query_weights
        rows, weights = index.postings(term, dtype)
        scores[rows] = (
            scores.take(rows, axis=0) + weights[:, None] * dense_query_weights
        )
    return (scores.clip(-_INT64_MAX, _INT64_MAX) if dtype is object else scores).astype(
        np.int64
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores without sorting, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > cutoff)
    return np.concatenate([above, np.flatnonzero(scores == cutoff)[: k - len(above)]])
