"""Track schema drift, hardware versions and undeclared metrics using birth messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, struct

from ductflow.functions import json_tokens as token
from ductflow.operators.liveness import HEADER_COLUMNS, message_timeline, with_slices
from ductflow.operators.payloads import (
    check_readable,
    extract_first_metric,
    parse_messages,
    validate_payloads,
)
from ductflow.operators.skew import with_shuffle_hint
from ductflow.operators.timeline import Timeline
from ductflow.operators.topics import MESSAGE_ORDER, NODE_KEYS
from ductflow.settings import DEFAULTS, MonitorSettings
from ductflow.sources.scratch import checkpointed

HARDWARE_SCHEMA = (
    "group_id string, node_id string, version int, hardware string, valid_from timestamp, "
    "valid_to timestamp, births bigint, first_birth_id bigint"
)

_MIN_SLICE_SENTINEL = -(2**62)


def detect_birth_schema_changes(messages: DataFrame) -> DataFrame:
    """Return the metrics added, removed or retyped between consecutive valid births of a node.

    If a birth has duplicate metric names, the first entry is used. Most births repeat the previous
    metric list, so they are filtered out before the arrays are exploded.
    """
    entry_sql = f"struct({token.as_string('m.name')} name, {token.as_string('m.dataType')} type)"
    validated = validate_payloads(parse_messages(with_slices(messages), "NBIRTH"))
    births = validated.filter("reason IS NULL").selectExpr(
        *HEADER_COLUMNS, f"transform(metrics, m -> {entry_sql}) AS new"
    )
    entries = (
        message_timeline()
        .neighbours(births, previous={"old": "new"})
        .filter("old != new")
        .selectExpr(
            *("ingest_id", "arrival_ts AS ts", *NODE_KEYS),
            "size(old) AS old_size",
            "old || new AS both",
        )
        .selectExpr("*", "posexplode(both) AS (pos, entry)")
    )
    return (
        entries.groupBy(
            "ingest_id", col("entry.name").alias("metric_name"), "ts", *NODE_KEYS
        )
        .agg(
            expr("min_by(entry.type, if(pos < old_size, pos, NULL)) AS old_type"),
            expr("min_by(entry.type, if(pos >= old_size, pos, NULL)) AS new_type"),
        )
        .filter("NOT old_type <=> new_type")
        .selectExpr(
            *("ingest_id", "metric_name", "ts", *NODE_KEYS),
            "CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed'"
            " ELSE 'retyped' END AS change",
            "old_type",
            "new_type",
        )
    )


def undeclared_metrics(
    device_entries: DataFrame, birth_entries: DataFrame, state: DataFrame
) -> DataFrame:
    """Find device metrics that are missing from the active birth or declared with another type.

    The entries come from :func:`~ductflow.operators.ingest.build_ingest_entries` and ``state`` from
    :func:`~ductflow.operators.liveness.node_state`. Metrics are pre-aggregated by birth and name
    before joining to the declarations, so high-volume nodes do not skew the join.
    """
    active_births = state.filter("route = 'DDATA'").select("ingest_id", "birth_id")
    observed_metrics = (
        device_entries.filter("pos IS NOT NULL")
        .join(with_shuffle_hint(active_births), "ingest_id")
        .groupBy(*NODE_KEYS, "birth_id", "metric_name", "column_type")
        .agg(
            count("*").alias("occurrences"),
            F.min("arrival_ts").alias("first_ts"),
            F.max("arrival_ts").alias("last_ts"),
        )
    )
    births = birth_entries.withColumnRenamed("ingest_id", "birth_id")
    invalid_births = births.filter("reason IS NOT NULL").select("birth_id", "reason")
    declared_metrics = births.groupBy("birth_id", "metric_name").agg(
        min_by("column_type", "pos").alias("announced_type")
    )
    problem = """CASE WHEN birth_id IS NULL THEN 'no_birth'
                      WHEN reason IS NOT NULL THEN 'invalid_birth'
                      WHEN announced_type IS NULL THEN 'not_announced'
                      WHEN announced_type != column_type THEN 'other_type' END"""
    return (
        observed_metrics.join(
            with_shuffle_hint(declared_metrics), ["birth_id", "metric_name"], "left"
        )
        .filter("NOT announced_type <=> column_type")
        .join(with_shuffle_hint(invalid_births), "birth_id", "left")
        .groupBy(*NODE_KEYS, "metric_name", expr(problem).alias("problem"))
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def extract_birth_hardware(
    messages: DataFrame, settings: MonitorSettings = DEFAULTS
) -> DataFrame:
    """Return births with a string-valued hardware metric, using the first match as ``hardware``."""
    births = check_readable(parse_messages(messages, "NBIRTH"))
    hardware_metrics = extract_first_metric(
        births, settings.hardware_words, token.is_string
    )
    return hardware_metrics.withColumnRenamed("value_string", "hardware")


def build_hardware_versions(messages: DataFrame, current: DataFrame) -> DataFrame:
    """Build SCD Type 2 hardware history from each node's ``current`` version and new ``messages``.

    Consecutive births with the same hardware form one version, valid until the next one begins.
    Each current version is represented by its first birth, seeded with its existing birth count
    and version number.
    """
    seed_rows = current.selectExpr(
        *NODE_KEYS,
        "valid_from AS arrival_ts",
        "first_birth_id AS ingest_id",
        f"{_MIN_SLICE_SENTINEL} AS slice",
        "hardware",
        "births",
        "version AS versions",
    )
    new_births = extract_birth_hardware(with_slices(messages)).selectExpr(
        *NODE_KEYS, *MESSAGE_ORDER, "slice", "hardware", "1L AS births", "1 AS versions"
    )
    runs = message_timeline().runs(
        seed_rows.unionByName(new_births),
        "hardware",
        slice=(F.min, "slice"),
        first=(F.min, struct(*MESSAGE_ORDER)),
        births=(F.sum, "births"),
        versions=(F.max, "versions"),
    )
    versioned_runs = Timeline(NODE_KEYS, ["first"], col("slice")).running_total(
        checkpointed(runs), version="versions"
    )
    return versioned_runs.selectExpr(
        *NODE_KEYS,
        "int(version) AS version",
        "hardware",
        "run_start AS valid_from",
        "next_start AS valid_to",
        "births",
        "first.ingest_id AS first_birth_id",
    )
