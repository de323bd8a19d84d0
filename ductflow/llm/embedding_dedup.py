"""Near-duplicate embedding detection using a sharded, robust-pruned proximity graph.

1. Deduplicate identical vectors into one row with a copy count.
2. Partition each label's vectors into overlapping clusters and build a proximity graph for each.
3. Merge each vector's adjacency lists across its shards.
4. Run a range search for every vector in its shards. Matches are verified in double precision and
   counted locally, so no pair table is ever materialized. For a dense cluster of near-duplicates
   (a crowd) that exceeds the shard size, internal link counts are derived from the cluster size.
5. Audit recall by comparing sampled probes with all other vectors until enough probes are in small
   groups. If recall is too low, overall or in those groups, retry the search with more overlap and
   a wider beam.
"""

import logging
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    flatten,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from ductflow.llm.links import UnionFind, replicate_to_tiles
from ductflow.llm.proximity_graph import NO_NODE, build_graph, range_search
from ductflow.llm.sampling import hash_uniform
from ductflow.llm.vector_crowds import build_shard_layout
from ductflow.llm.vector_shards import overlapping_shards
from ductflow.llm.vectors import is_finite, flatten_lists, normalise_rows
from ductflow.operators.components import connected_components
from ductflow.operators.skew import (
    lookup_join,
    get_shuffle_partitions,
    with_shuffle_hint,
)
from ductflow.sources.scratch import materialize_to_parquet

_LOG = logging.getLogger(__name__)
_TILE_KEY = ("shard", "low", "high")
_ADJACENCY_SCHEMA = pa.schema({"id": pa.int64(), "neighbours": pa.list_(pa.int64())})
# A vector with at most this many links counts as a member of a small group.
_SMALL_GROUP_MAX_LINKS = 8
_MAX_PROBES_PER_PASS = 16384
_PROBE_BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphSettings:
    """Settings for the graph index and its brute-force recall audit.

    The audit starts with about ``audit_rows`` probes and samples more until ``audit_linked_rows``
    of them are in small groups or all vectors are sampled. It costs more when such groups are rare.
    """

    shard_rows: int = 4096
    overlap: int = 2
    degree: int = 16
    beam: int = 24
    alpha: float = 1.2
    audit_rows: int = 1000
    min_recall: float = 0.95
    attempts: int = 4
    audit_linked_rows: int = 400


class NearDuplicateResult(NamedTuple):
    """One row per vector, plus the audited recall (None if there are no links to find).

    Recall is the lower of the fraction of all audited links found and the mean recall of probes in
    small groups.
    """

    rows: DataFrame
    recall: float | None


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    settings: GraphSettings = GraphSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> NearDuplicateResult:
    """Link vectors with the same label and dimension whose cosine similarity is >= ``threshold``.

    Each row gets ``n_links``, the number of other rows directly linked to it; ``component_id``, the
    smallest id in its connected component; and ``kept``, whether that id is its own. A row has no
    links if its id or label is null, or its vector is null, empty, zero or contains a null or
    non-finite element. Repeated rows count as duplicates of each other. Raises ``RuntimeError`` if
    no attempt reaches the minimum recall.
    """
    vector = col(vector_col)
    label = col(label_col)
    is_valid = is_finite(vector) & exists(vector, lambda x: x != 0)
    is_valid &= col(id_col).isNotNull() & label.isNotNull()
    content_json = to_json(struct(label.alias("label"), vector.alias("vector")))
    hashed_df = vectors.select(
        col(id_col).cast("long").alias("row_id"),
        when(is_valid, unhex(sha2(content_json, 256))).alias("digest"),
        to_json(array(label.cast("string"), size(vector).cast("string"))).alias(
            "shard"
        ),
        vector.alias("vector"),
    )
    distinct_df = materialize_to_parquet(
        hashed_df.filter("digest IS NOT NULL")
        .groupBy("digest", "shard", "vector")
        .agg(F.min("row_id").alias("id"), F.count("*").alias("copies"))
    )
    matches_df, recall = _search_with_recall_audit(distinct_df, threshold, settings)

    roots_df = connected_components(matches_df.select("id", "first")).withColumnRenamed(
        "vertex", "id"
    )
    link_counts_df = matches_df.groupBy("id").agg(
        F.sum("partner_rows").alias("partner_rows")
    )
    linked_df = materialize_to_parquet(
        distinct_df.join(with_shuffle_hint(link_counts_df), "id", "left")
        .filter("copies > 1 OR partner_rows > 0")
        .join(with_shuffle_hint(roots_df), "id", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(partner_rows, 0) AS n_links",
            "coalesce(root, id) AS root",
        )
    )
    component_id = coalesce("root", "row_id")
    result_df = lookup_join(
        hashed_df, linked_df, ["digest"], spread_by="row_id"
    ).select(
        col("row_id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("row_id")).alias("kept"),
    )
    return NearDuplicateResult(result_df, recall)


def _search_with_recall_audit(
    distinct_df: DataFrame, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, float | None]:
    expected = _count_probe_links(distinct_df, threshold, settings)
    probes = pa.table({"id": pa.array(list(expected), pa.int64())})
    probe_ids_df = distinct_df.sparkSession.createDataFrame(probes)
    for _ in range(settings.attempts):
        matches_df = materialize_to_parquet(
            _search_links(distinct_df, threshold, settings)
        )
        if not expected:
            return matches_df, None
        audit_df = (
            matches_df.join(with_shuffle_hint(probe_ids_df), "id", "left_semi")
            .groupBy("id")
            .sum("partners")
        )
        recall = _compute_recall(Counter(dict(audit_df.collect())), expected)
        _LOG.info(
            "the graph search has a recall of %.4f on %d probes", recall, len(expected)
        )
        if recall >= settings.min_recall:
            return matches_df, recall
        overrides = {"degree": 2 * settings.degree, "beam": 2 * settings.beam}
        settings = replace(settings, overlap=settings.overlap + 1, **overrides)
    raise RuntimeError(f"the graph search reached a recall of only {recall:.3f}")


def _count_probe_links(
    distinct_df: DataFrame, threshold: float, settings: GraphSettings
) -> Counter[int]:
    """Return exact link counts by id for sampled probes that have at least one link.

    Once ``audit_rows`` linked probes are known, further passes add only those in small groups.
    """
    vectors = distinct_df.select("shard", "id", "vector")
    sample_key = hash_uniform("id")
    total = vectors.count()
    n_sampled = 0
    step = max(settings.audit_rows, 1)
    expected, n_small_group_probes = Counter(), 0
    while n_sampled < total and (
        not expected or n_small_group_probes < settings.audit_linked_rows
    ):
        probes_df = vectors.filter(
            (sample_key >= n_sampled / total)
            & (sample_key < (n_sampled + step) / total)
        )
        link_counts = _count_links_exactly(vectors, probes_df.toArrow(), threshold)
        small_group_counts = {
            probe: count
            for probe, count in link_counts.items()
            if count <= _SMALL_GROUP_MAX_LINKS
        }
        expected.update(
            small_group_counts if len(expected) > settings.audit_rows else link_counts
        )
        n_small_group_probes += len(small_group_counts)
        n_sampled = n_sampled + step
        step = min(4 * step, _MAX_PROBES_PER_PASS)
    return expected


def _compute_recall(actual: Counter[int], expected: Counter[int]) -> float:
    """Return the lower of overall and small-group recall, as one dense cluster can dominate."""
    overall = actual.total() / expected.total()
    probe_recalls = [
        actual[probe] / count
        for probe, count in expected.items()
        if count <= _SMALL_GROUP_MAX_LINKS
    ]
    return min(overall, fmean(probe_recalls)) if probe_recalls else overall


def _search_links(
    distinct_df: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Return distinct match counts, matched row counts and component roots per tile and ``id``."""
    shards_df = overlapping_shards(
        distinct_df, threshold, settings.shard_rows, settings.overlap
    )
    copies_df = distinct_df.groupBy("id").agg(F.max("copies").alias("copies"))
    members_df, known_links_df = build_shard_layout(
        shards_df, copies_df, threshold, settings.shard_rows
    )
    matches_df = search_shards(members_df, copies_df, threshold, settings)
    return (
        matches_df if known_links_df is None else matches_df.unionByName(known_links_df)
    )


def search_shards(
    members_df: DataFrame,
    copies_df: DataFrame,
    threshold: float,
    settings: GraphSettings,
) -> DataFrame:
    """Build the graphs for a shard layout, merge their adjacency lists, and count links per tile.

    The build and search stages reuse the same shuffle of the vectors. Only ids and their lists are
    shuffled between the two stages.
    """

    def build_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        _, low, high = key
        if low != high:
            return _ADJACENCY_SCHEMA.empty_table()
        tile = tile.sort_by("id")
        points = normalise_rows(tile["vector"])
        graph = build_graph(
            points, threshold, settings.degree, settings.beam, settings.alpha
        )
        offsets = np.cumsum([0, *(graph != NO_NODE).sum(axis=1)], dtype=np.int32)
        adjacency = pa.ListArray.from_arrays(
            offsets, tile["id"].to_numpy()[graph[graph != NO_NODE]]
        )
        return pa.table([tile["id"], adjacency], schema=_ADJACENCY_SCHEMA)

    def search_tile(
        key: tuple[pa.Scalar, ...], tile: pa.Table, adjacency: pa.Table
    ) -> pa.Table:
        shard, low, high = (scalar.as_py() for scalar in key)
        tile = tile.sort_by("id")
        adjacency = adjacency.sort_by("id")
        for name in ("shards", "edges", "copies"):
            tile = tile.append_column(name, adjacency[name])
        return _count_tile_links(tile, shard, low, high, threshold, settings.beam)

    adjacency_df = (
        _group_by_tile(members_df)
        .applyInArrow(build_tile, "id long, neighbours array<long>")
        .unionByName(members_df.select("id", "shard"), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            collect_set("shard").alias("shards"),
            sort_array(array_distinct(flatten(collect_list("neighbours")))).alias(
                "edges"
            ),
        )
        .join(with_shuffle_hint(copies_df), "id")
    )
    adjacency_by_tile = _group_by_tile(
        members_df.select("id", "shard", "part", "parts").join(
            with_shuffle_hint(adjacency_df), "id"
        )
    )
    schema = "id long, partners long, partner_rows long, first long"
    return (
        _group_by_tile(members_df)
        .cogroup(adjacency_by_tile)
        .applyInArrow(search_tile, schema)
    )


def _group_by_tile(df: DataFrame) -> GroupedData:
    """Group by tile, re-aliasing columns so two groupings of one DataFrame can be cogrouped."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    return (
        replicate_to_tiles(df.toDF(*df.columns))
        .repartition(n_partitions, *_TILE_KEY)
        .groupBy(*_TILE_KEY)
    )


def _count_tile_links(
    tile: pa.Table, shard: str, low: int, high: int, threshold: float, beam_width: int
) -> pa.Table:
    """Count a tile's links by querying the graph of part ``low`` with the rows of part ``high``."""
    ids, copies, part, cluster_ids = (
        tile[name].to_numpy() for name in ("id", "copies", "part", "crowd")
    )
    points = normalise_rows(tile["vector"])
    index_rows = np.flatnonzero(part == low)
    query_rows = np.flatnonzero(part == high)
    links = np.zeros((len(query_rows), len(index_rows)), bool)
    if links.size:
        graph = _build_local_graph(ids[index_rows], tile["edges"].take(index_rows))
        queries = None if low == high else points[query_rows]
        for pairs in range_search(
            points[index_rows], graph, queries, threshold, beam_width
        ):
            links[pairs] = True
    if low == high:
        links = np.tril(links | links.T, -1)
    links &= cluster_ids[query_rows, None] != cluster_ids[index_rows]

    earlier_shards = _earlier_shard_bitmasks(tile["shards"], shard)
    union_find, (partners, partner_rows) = UnionFind(len(ids)), np.zeros(
        (2, len(ids)), np.int64
    )
    for row in np.flatnonzero(links.any(axis=1)):
        query = query_rows[row]
        matches = index_rows[links[row]]
        union_find.link(np.full(len(matches), query), matches)
        # A pair may occur in several shards; count its link only in the first one they share.
        matches = matches[
            ~(earlier_shards[matches] & earlier_shards[query]).any(axis=1)
        ]
        partners[query] += len(matches)
        partners[matches] += 1
        partner_rows[query] += copies[matches].sum()
        partner_rows[matches] += copies[query]
    root_ids = ids[union_find.first]
    counts = {
        "id": ids,
        "partners": partners,
        "partner_rows": partner_rows,
        "first": root_ids,
    }
    return pa.table(counts).filter((partners > 0) | (root_ids != ids))


def _build_local_graph(ids: np.ndarray, edges: pa.ChunkedArray) -> np.ndarray:
    """Restrict the merged adjacency lists to the sorted ``ids``, mapping ids to positions."""
    rows, _, targets = flatten_lists(edges)
    positions = np.searchsorted(ids, targets).clip(max=len(ids) - 1)
    is_local = ids[positions] == targets
    rows = rows[is_local]
    positions = positions[is_local]
    slots = np.arange(len(rows)) - np.searchsorted(rows, rows)
    graph = np.full((len(ids), slots.max(initial=0) + 1), NO_NODE)
    graph[rows, slots] = positions
    return graph


def _earlier_shard_bitmasks(shards: pa.ChunkedArray, current_shard: str) -> np.ndarray:
    """Return each row's membership bitmask for the shards that sort before ``current_shard``."""
    rows, _, names = flatten_lists(shards)
    names, shard_indices = np.unique(names, return_inverse=True)
    membership = np.zeros((len(shards), len(names)), bool)
    membership[rows, shard_indices] = True
    return np.packbits(membership[:, names < current_shard], axis=1)


def _count_links_exactly(
    vectors: DataFrame, probes: pa.Table, threshold: float
) -> dict[int, int]:
    """Count each probe's links by brute force against ``vectors``, omitting probes with none."""
    probes_by_shard = {}
    probe_ids = probes["id"].to_numpy()
    for shard in probes["shard"].unique():
        probe_indices = np.flatnonzero(pc.equal(probes["shard"], shard))
        probes_by_shard[shard.as_py()] = probe_indices, normalise_rows(
            probes["vector"].take(probe_indices)
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link_counts = np.zeros(len(probe_ids), np.int64)
        for batch in batches:
            for shard in probes_by_shard.keys() & batch["shard"].unique().to_pylist():
                (probe_indices, points), rows = probes_by_shard[shard], batch.filter(
                    pc.equal(batch["shard"], shard)
                )
                candidates = normalise_rows(rows["vector"]).T
                candidate_ids = rows["id"].to_numpy()
                for start in range(0, len(probe_indices), _PROBE_BATCH_SIZE):
                    chunk = slice(start, start + _PROBE_BATCH_SIZE)
                    is_match = points[chunk] @ candidates >= threshold
                    is_match &= probe_ids[probe_indices[chunk], None] != candidate_ids
                    link_counts[probe_indices[chunk]] += np.count_nonzero(
                        is_match, axis=1
                    )
        yield pa.record_batch(
            {"id": probe_ids[link_counts > 0], "links": link_counts[link_counts > 0]}
        )

    counts_df = vectors.mapInArrow(count_partition, "id long, links long")
    return dict(counts_df.groupBy("id").sum("links").collect())
