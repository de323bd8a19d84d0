"""Shared helpers for near-duplicate search: splitting oversized shards and grouping linked rows."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, greatest, least, pmod

from ductflow.operators.skew import lookup_join
from ductflow.sources.scratch import checkpointed


def assign_parts(df: DataFrame, max_rows: int) -> DataFrame:
    """Hash-partition each shard by ``id`` into ``parts`` of about ``max_rows``, adding ``part``."""
    n_parts = ceil(count("*") / max_rows).cast("int").alias("parts")
    oversized_df = checkpointed(df.groupBy("shard").agg(n_parts).filter("parts > 1"))
    return (
        lookup_join(df, oversized_df, ["shard"], spread_by="id")
        .fillna({"parts": 1})
        .withColumn("part", pmod(F.hash("id", "shard"), "parts"))
    )


def replicate_to_tiles(df: DataFrame) -> DataFrame:
    """Replicate each row to the ``(low, high)`` tiles pairing its part with ``0..parts - 1``."""
    exploded_df = df.filter("parts > 0").withColumn(
        "other", expr("explode(sequence(0, parts - 1))")
    )
    tile_cols = {"low": least("part", "other"), "high": greatest("part", "other")}
    return exploded_df.withColumns(tile_cols).drop("other", "parts")


class UnionFind:
    """Union-find over a task's rows, so the task emits one link per row instead of all pairs."""

    def __init__(self, size: int):
        self.first = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge each pair's sets, updating ``first`` to the smallest index in each row's set."""
        while len(left):
            left, right = self.first[left], self.first[right]
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.first, np.maximum(left, right), np.minimum(left, right))
            while len(left) and not np.array_equal(
                grandparents := self.first[self.first], self.first
            ):
                self.first = grandparents
