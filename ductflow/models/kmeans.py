"""Deterministic k-means that gives the same clusters regardless of partitioning.

MLlib's k-means initialises from a random sample of each partition and runs once, so its result
depends on the file layout and can be a poor local optimum. This implementation runs many attempts
in parallel on all rows, with one shared aggregation per k-means++ draw and per Lloyd iteration.
Sampling is hash-based and sums are exact. Each attempt runs until its assignments stop changing,
and the one with the lowest cost is selected.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    lit,
    log,
    pmod,
    posexplode,
    sqrt,
    struct,
    xxhash64,
)

from ductflow.sources.scratch import checkpointed

ATTEMPTS = 20
# A squared distance below this is rounding noise, not a different point.
_SQUARED_DISTANCE_EPSILON = 1e-18

Centres = tuple[tuple[float, ...], ...]


def assign_clusters(
    points: DataFrame, keys: Sequence[str], features: Sequence[str], k: int
) -> DataFrame:
    """Add each row's 0-based ``cluster`` and its ``distance`` to that cluster's centre.

    All ``k`` clusters are used unless there are fewer distinct points. ``points`` must have unique
    ``keys`` and finite ``features``, which are summed to twelve decimal places. The input is read
    twice.
    """
    points = points.withColumn("_point", array(*features))
    training_df = checkpointed(
        points.select(
            "_point",
            col("_point").cast("array<decimal(28, 12)>").alias("exact"),
            xxhash64(*keys).alias("key"),
        )
    )
    initial_centres = _init_centres(training_df, k)
    if not initial_centres:
        return points.drop("_point").selectExpr("*", "0 AS cluster", "0D AS distance")
    assigned = _with_nearest_cluster(
        points, [_fit_best_centres(training_df, initial_centres, k)], k
    )
    return assigned.withColumn("distance", sqrt("distance")).drop("_point", "_attempt")


def _init_centres(df: DataFrame, k: int) -> list[Centres]:
    """Sample up to ``k`` centres per attempt, weighting rows by squared distance (k-means++)."""
    attempts = defaultdict(tuple)
    attempt_expr = f"explode(sequence(0, {ATTEMPTS - 1})) AS _attempt"
    candidates = df.selectExpr("*", "1D AS distance", attempt_expr)
    for step in range(k):
        uniform = (pmod(xxhash64("key", "_attempt", lit(step)), 2**52) + 0.5) / 2**52
        next_centre = F.max(struct(col("distance") / -log(uniform), "_point"))["_point"]
        sampled = (
            candidates.filter(col("distance") > _SQUARED_DISTANCE_EPSILON)
            .groupBy("_attempt")
            .agg(next_centre)
        )
        for attempt, point in sampled.collect():
            attempts[attempt] += (tuple(point),)
        if not attempts:
            return []
        candidates = _with_nearest_cluster(
            df, [attempts[i] for i in range(ATTEMPTS)], k
        )
    return [_sort_centres(centres) for centres in attempts.values()]


def _fit_best_centres(
    df: DataFrame, initial_centres: Sequence[Centres], k: int
) -> Centres:
    """Run Lloyd's algorithm from each initialisation and return the lowest-cost centres.

    Attempts that reach the same centres are deduplicated.
    """
    scores, pending = {}, set(initial_centres)
    while attempts := sorted(pending - scores.keys()):
        pending = set()
        for centres, clusters in zip(attempts, _lloyd_step(df, attempts, k)):
            means = [
                tuple(float(total / row.rows) for total in row.sums) for row in clusters
            ]
            distance, furthest = max(row.furthest for row in clusters)
            if len(means) < k and distance > _SQUARED_DISTANCE_EPSILON:
                means.append(tuple(furthest))
            pending.add(_sort_centres(means))
            # The cost is a constant minus this sum, and the sum never decreases between iterations.
            explained = sum(
                Fraction(s) ** 2 / row.rows for row in clusters for s in row.sums
            )
            scores[centres] = (explained, _sort_centres(means) == centres, centres)
    return max(scores, key=scores.get)


def _lloyd_step(df: DataFrame, attempts: Sequence[Centres], k: int) -> list[list[Row]]:
    """Collect the row count, coordinate sums and furthest point for each attempt and cluster."""
    sums = ", ".join(f"sum(exact[{axis}])" for axis in range(len(attempts[0][0])))
    agg_exprs = (
        "count(*) rows",
        f"array({sums}) sums",
        "max(struct(distance, _point)) furthest",
    )
    grouped = _with_nearest_cluster(df, attempts, k).groupBy("_attempt", "cluster")
    clusters = [[] for _ in attempts]
    for row in grouped.agg(*map(expr, agg_exprs)).collect():
        clusters[row["_attempt"]].append(row)
    return clusters


def _with_nearest_cluster(
    df: DataFrame, attempts: Sequence[Centres], k: int
) -> DataFrame:
    """Return each row once per attempt, with its nearest ``cluster`` and squared ``distance``.

    Centres are passed as data rather than inlined in the expression, so all iterations reuse the
    same generated code.
    """
    all_centres = from_json(lit(json.dumps(attempts)), "array<array<array<double>>>")
    axes = range(len(attempts[0][0]))
    distances = (
        " + ".join(
            f"pow(_point[{axis}] - get(_centres, {cluster})[{axis}], 2)"
            for axis in axes
        )
        for cluster in range(k)
    )
    return (
        df.select("*", posexplode(all_centres).alias("_attempt", "_centres"))
        .selectExpr("*", f"array({', '.join(distances)}) AS _distances")
        .selectExpr(
            "* EXCEPT (_centres, _distances)",
            "int(array_position(_distances, array_min(_distances))) - 1 AS cluster",
            "array_min(_distances) AS distance",
        )
    )


def _sort_centres(centres: Sequence[tuple[float, ...]]) -> Centres:
    return tuple(sorted(centres, key=lambda centre: (sum(centre), centre)))
