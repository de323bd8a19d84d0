"""Partition vectors into overlapping clusters that are small enough for a single task.

Oversized shards are split with hierarchical k-means. Centres are fitted on the executors from a
bounded sample of each shard and joined to the rows with a shuffle, so broadcast size limits neither
the row count nor the shard count.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ductflow.llm.proximity_graph import double_angle_cosine
from ductflow.llm.sampling import hash_uniform
from ductflow.llm.vectors import find_separated_centres, normalise_rows
from ductflow.operators.skew import lookup_join, get_shuffle_partitions
from ductflow.sources.scratch import checkpointed, materialize_to_parquet

SAMPLE_ROWS = 8192
MAX_CENTRES = 256

# A shard that retains this fraction of its parent is one dense cluster that k-means cannot split.
_STALLED_SPLIT_RATIO = 0.8
# Each time the centre count grows by this factor, a vector needs one more cluster to keep recall.
_CENTRES_PER_OVERLAP = 8


def overlapping_shards(
    vectors: DataFrame, threshold: float, max_rows: int, overlap: int
) -> DataFrame:
    """Split each ``shard`` larger than ``max_rows`` into overlapping child shards.

    At each level, an ``id`` and its ``vector`` are assigned to the nearest centre, plus others that
    could be nearest to a neighbour at ``threshold``. A first split with few centres allows up to
    ``overlap`` assignments in total; the limit grows with the centre count and with each level.
    Shards that cannot be split remain oversized.
    """

    def fit_centres(sample: pa.Table) -> pa.Table:
        size = sample["size"][0].as_py()
        level = sample["level"][0].as_py()
        num_centres, max_assignments = plan_split(size, max_rows, overlap, level)
        points = normalise_rows(sample.sort_by("id")["vector"])
        centres = find_separated_centres(
            points, num_centres, double_angle_cosine(threshold)
        )
        model = {
            "size": [size],
            "joins": [max_assignments],
            "centres": [centres.ravel()],
        }
        return pa.table({"shard": sample["shard"][:1], **model})

    def assign_child_shards(batch: pa.Table, model: pa.Table) -> pa.Table:
        if not len(batch) or not len(model):
            return batch.select(["shard", "id", "vector", "size"])
        points = normalise_rows(batch["vector"])
        centres = model["centres"][0].values.to_numpy().reshape(-1, points.shape[1])
        angles = np.arccos((points @ centres.T).clip(-1, 1))
        nearest = np.argsort(angles, axis=1)[:, : model["joins"][0].as_py()]
        angles = np.take_along_axis(angles, nearest, axis=1)
        row, rank = np.nonzero(angles - angles[:, :1] <= 2 * math.acos(threshold))
        assigned = batch.select(["shard", "id", "vector", "size"]).take(row)
        child = pa.array(nearest[row, rank]).cast(pa.string())
        return assigned.set_column(
            0, "shard", pc.binary_join_element_wise(assigned[0], child, "/")
        )

    num_partitions = get_shuffle_partitions(vectors.sparkSession)
    num_salts = ceil(col("size") / max_rows)
    df = vectors.select(
        "shard", "id", "vector", lit(None).cast("long").alias("parent_size")
    )
    leaf_shards, level = df.limit(0), 0
    model_schema = "shard string, size long, joins long, centres array<double>"
    while not (splittable := _find_splittable_shards(df, max_rows)).isEmpty():
        df = lookup_join(df, splittable, ["shard"], spread_by="id")
        leaf_shards = leaf_shards.unionByName(df.filter("size IS NULL").drop("size"))
        to_split = df.filter("size IS NOT NULL").drop("parent_size")
        centres = materialize_to_parquet(
            to_split.filter(hash_uniform("shard", "id") < SAMPLE_ROWS / col("size"))
            .withColumn("level", lit(level))
            .groupBy("shard")
            .applyInArrow(fit_centres, model_schema)
        ).withColumn("portion", explode(sequence(lit(0), num_salts - 1)))
        salted = to_split.withColumn("portion", pmod(xxhash64("id"), num_salts))
        left, right = (
            side.repartition(num_partitions, "shard", "portion").groupBy(
                "shard", "portion"
            )
            for side in (salted, centres)
        )
        children = left.cogroup(right).applyInArrow(
            assign_child_shards, to_split.schema
        )
        df = materialize_to_parquet(children.withColumnRenamed("size", "parent_size"))
        level += 1
    return leaf_shards.unionByName(df).drop("parent_size")


def plan_split(size: int, max_rows: int, overlap: int, level: int) -> tuple[int, int]:
    """Return the centre count and maximum assignments per vector for a shard of ``size`` rows.

    More centres separate more neighbour pairs, and recall loss accumulates across levels, so the
    assignment limit grows with both. An ``overlap`` of 1 requests disjoint shards and never grows.
    """
    max_assignments, centre_limit = (
        (overlap + level, _CENTRES_PER_OVERLAP) if overlap > 1 else (1, MAX_CENTRES)
    )
    while (
        count := min(math.ceil(2 * max_assignments * size / max_rows), MAX_CENTRES)
    ) > centre_limit:
        max_assignments = max_assignments + 1
        centre_limit = centre_limit * _CENTRES_PER_OVERLAP
    return count, max_assignments


def _find_splittable_shards(df: DataFrame, max_rows: int) -> DataFrame:
    sizes = df.groupBy("shard", "parent_size").agg(F.count("*").alias("size"))
    has_shrunk = coalesce(
        col("size") < _STALLED_SPLIT_RATIO * col("parent_size"), lit(True)
    )
    return checkpointed(
        sizes.filter((col("size") > max_rows) & has_shrunk).drop("parent_size")
    )
