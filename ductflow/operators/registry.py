"""Incrementally update the node registry from daily birth and death messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, struct

from ductflow.functions.clock import utc_day
from ductflow.operators.liveness import message_timeline, with_slices
from ductflow.operators.skew import with_shuffle_hint
from ductflow.operators.topics import (
    LIFECYCLE_ROUTES,
    MESSAGE_ORDER,
    NODE_KEYS,
    is_on_route,
)

REGISTRY_SCHEMA = (
    "group_id string, node_id string, birth_id bigint, birth_ts timestamp, births bigint, "
    "registered_since timestamp"
)


def compute_daily_changes(decoded: DataFrame) -> DataFrame:
    """Compute the net registry change per node and UTC ``day``, including whether it ``died``.

    The registry columns summarize the births after the day's last death, if any, and are null if
    the day ends with a death.
    """
    lifecycle_events = with_slices(decoded).filter(is_on_route(*LIFECYCLE_ROUTES))
    runs = message_timeline("day").runs(
        lifecycle_events.withColumn("day", utc_day("arrival_ts")),
        "route",
        last=(F.max, struct(*MESSAGE_ORDER)),
    )
    return (
        runs.groupBy(*NODE_KEYS, "day")
        .agg(
            expr("bool_or(route = 'NDEATH') AS died"),
            expr(
                "max(if(route = 'NBIRTH' AND next_start IS NULL,"
                " struct(last, run_rows, run_start), NULL)) AS born"
            ),
        )
        .selectExpr(
            *(*NODE_KEYS, "day", "died"),
            "born.last.ingest_id AS birth_id",
            "born.last.arrival_ts AS birth_ts",
            "born.run_rows AS births",
            "born.run_start AS registered_since",
        )
    )


def apply_changes(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge one day's ``changes`` into the registry: delete on death, then upsert on birth."""
    retained = registry.join(
        with_shuffle_hint(changes.filter("died")), list(NODE_KEYS), "left_anti"
    )
    upserts = changes.filter("births IS NOT NULL").select(*registry.columns)
    return (
        retained.unionByName(upserts)
        .groupBy(*NODE_KEYS)
        .agg(
            max_by("birth_id", struct("birth_ts", "birth_id")).alias("birth_id"),
            F.max("birth_ts").alias("birth_ts"),
            F.sum("births").alias("births"),
            F.min("registered_since").alias("registered_since"),
        )
    )
