"""Count links within dense clusters of near-duplicate vectors without pairwise comparison.

k-means cannot split a shard that consists of one dense cluster, and comparing all of its parts
would take quadratic time. However, any two vectors within half the threshold angle of a common
point are always linked. Links within such a cluster (the ``crowd`` column) are derived from its
size, and its members are only compared with the rest of their shard.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    nanvl,
    pmod,
    sqrt,
    try_add,
    when,
    zip_with,
)

from ductflow.llm.sampling import hash_uniform
from ductflow.llm.vector_shards import SAMPLE_ROWS
from ductflow.llm.vectors import normalise_rows
from ductflow.operators.skew import lookup_join, with_shuffle_hint
from ductflow.sources.scratch import checkpointed, materialize_to_parquet

_CANDIDATE_CENTRES = 64
_ROUNDING_TOLERANCE = 1e-9
# Squares below this lose precision, and an underestimated norm would inflate the cosine.
_MIN_SQUARED_NORM = 1e-200


class ShardLayout(NamedTuple):
    """Shard rows prepared for tiling, and the links that are known without a search.

    ``members`` adds ``crowd`` (the dense cluster id, or the row's own id if it has no cluster),
    ``part``, and ``parts`` (the number of leading parts the row must be compared with).
    ``known_links`` has, for each ``id`` in a dense cluster, the number of other members
    (``partners``), their total row count and the cluster's smallest id (``first``). It is None when
    no shard is oversized.
    """

    members: DataFrame
    known_links: DataFrame | None


def build_shard_layout(
    shards: DataFrame, row_counts: DataFrame, threshold: float, max_rows: int
) -> ShardLayout:
    """Split each ``shard`` into parts of about ``max_rows`` rows.

    ``row_counts`` holds the number of rows per ``id`` in its ``copies`` column.
    """
    sizes = shards.groupBy("shard").agg(count("*").alias("size"))
    oversized = checkpointed(sizes.filter(col("size") > max_rows))
    if oversized.isEmpty():
        return ShardLayout(
            shards.selectExpr("*", "id AS crowd", "0 AS part", "1 AS parts"), None
        )

    known_links = _count_known_links(
        _find_dense_cluster_members(shards, oversized, threshold).join(
            with_shuffle_hint(row_counts), "id"
        )
    )
    clusters = known_links.selectExpr("id", "first AS crowd")
    return ShardLayout(
        _assign_shard_parts(
            lookup_join(shards, clusters, ["id"], spread_by="shard"), max_rows
        ),
        known_links,
    )


def find_densest_direction(points: np.ndarray, threshold: float) -> np.ndarray:
    """Return the mean direction of the largest neighbourhood among the unit vectors in ``points``.

    Only the first ``_CANDIDATE_CENTRES`` rows are tried as neighbourhood centres.
    """
    is_neighbour = (
        points[:_CANDIDATE_CENTRES] @ points.T
        >= max(threshold, 0) - _ROUNDING_TOLERANCE
    )
    total = points[is_neighbour[is_neighbour.sum(axis=1).argmax()]].sum(axis=0)
    return total / np.linalg.norm(total)


def _find_dense_cluster_members(
    shards: DataFrame, oversized: DataFrame, threshold: float
) -> DataFrame:
    """Return each ``id`` near an oversized shard's centre, with the first such shard as ``home``."""

    def fit_centre(sample: pa.Table) -> pa.Table:
        centre = find_densest_direction(
            normalise_rows(sample.sort_by("lot")["vector"]), threshold
        )
        return pa.table({"shard": sample["shard"][:1], "centre": [centre]})

    centres = materialize_to_parquet(
        lookup_join(shards, oversized, ["shard"], spread_by="id")
        .withColumn("lot", hash_uniform("shard", "id"))
        .filter(col("lot") < SAMPLE_ROWS / col("size"))
        .groupBy("shard")
        .applyInArrow(fit_centre, "shard string, centre array<double>")
    )
    min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    return (
        lookup_join(shards, centres, ["shard"], spread_by="id")
        .filter(
            _cosine_similarity(col("vector").cast("array<double>"), col("centre"))
            >= min_cosine
        )
        .groupBy("id")
        .agg(F.min("shard").alias("home"))
    )


def _count_known_links(members: DataFrame) -> DataFrame:
    members = materialize_to_parquet(members)
    totals = members.groupBy("home").agg(
        count("*").alias("size"),
        F.sum("copies").alias("rows"),
        F.min("id").alias("first"),
    )
    return materialize_to_parquet(
        lookup_join(members, checkpointed(totals), ["home"], spread_by="id").selectExpr(
            "id", "size - 1 AS partners", "rows - copies AS partner_rows", "first"
        )
    )


def _assign_shard_parts(df: DataFrame, max_rows: int) -> DataFrame:
    """Assign each row to a part of its shard.

    The largest dense cluster of an oversized shard fills the last parts, which are never compared
    with each other.
    """
    largest = expr(
        "max(named_struct('size', if(crowd IS NULL, 0, count), 'crowd', crowd))"
    )
    split_plans = checkpointed(
        df.groupBy("shard", "crowd")
        .count()
        .groupBy("shard")
        .agg(F.sum("count").alias("size"), largest.alias("largest"))
        .filter(col("size") > max_rows)
        .selectExpr(
            "shard",
            "largest.crowd AS largest_crowd",
            f"int(ceil(largest.size / {max_rows})) AS crowd_parts",
            f"int(ceil((size - largest.size) / {max_rows})) AS other_parts",
        )
    )
    in_cluster = col("crowd") == col("largest_crowd")
    row_hash = F.hash("id", "shard")
    cluster_parts = col("crowd_parts")
    other_parts = col("other_parts")
    part = when(in_cluster, other_parts + pmod(row_hash, cluster_parts))
    return (
        lookup_join(df, split_plans, ["shard"], spread_by="id")
        .fillna({"crowd_parts": 0, "other_parts": 1})
        .select(
            *df.drop("crowd").columns,
            coalesce("crowd", "id").alias("crowd"),
            part.otherwise(pmod(row_hash, other_parts)).alias("part"),
            when(in_cluster, other_parts)
            .otherwise(other_parts + cluster_parts)
            .alias("parts"),
        )
    )


def _cosine_similarity(vector: Column, unit_vector: Column) -> Column:
    """Return the cosine similarity, biased towards zero if the squares overflow or underflow."""

    def dot(left: Column, right: Column) -> Column:
        return aggregate(zip_with(left, right, lambda x, y: x * y), lit(0.0), try_add)

    norm = sqrt(greatest(dot(vector, vector), lit(_MIN_SQUARED_NORM)))
    return nanvl(dot(vector, unit_vector) / norm, lit(0.0))
