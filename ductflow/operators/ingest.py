"""Transform parsed messages into readings, quarantine rows and receipts.

Messages are flattened into *entries*: one per metric of a valid message, and one for each message
that is rejected or has no metrics. Every output is derived from the same validated entries, so
each message and metric is accounted for exactly once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, translate, when

from ductflow.functions import json_tokens as token
from ductflow.functions.clock import utc_day, format_utc
from ductflow.functions.values import contains_any
from ductflow.operators.catalog import INPUT_PREFIX, declares_table, type_metrics
from ductflow.operators.payloads import explode_metrics, validate_payloads
from ductflow.operators.skew import lookup_join

# A node metric whose name contains one of these is an alarm signal, regardless of its value.
ALARM_WORDS = ("Alarms", "Emergency")

READINGS_SCHEMA = (
    "ingest_id bigint, pos int, arrival_ts timestamp, ts timestamp, group_id string, "
    "node_id string, device_id string, metric_name string, table_name string, value_double double, "
    "value_long bigint, value_bool boolean, status string, is_alarm boolean, replayed boolean, "
    "scope string, day date"
)

_SENDER_COLUMNS = ("route", "group_id", "node_id", "device_id")


def build_ingest_entries(parsed: DataFrame) -> DataFrame:
    """Validate messages, flatten them into entries and assign metric types.

    Only rejected messages retain their payload, which keeps the staged entries small.
    """
    validated = validate_payloads(parsed).withColumn(
        "payload", expr("if(reason IS NULL, NULL, payload)")
    )
    return type_metrics(explode_metrics(validated, keep_empty=True)).select(
        *(
            "ingest_id",
            "arrival_ts",
            "topic",
            "payload",
            *_SENDER_COLUMNS,
            "reason",
            "ts",
            "seq",
        ),
        *(
            "pos",
            "metric_name",
            "data_type",
            "value_token",
            "table_name",
            "column_type",
        ),
    )


def conform_to_catalog(entries: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Validate each metric independently, adding ``catalog_type``, ``stored_type`` and ``outcome``.

    A device metric must match its table's type: ``wrong_column`` means a string for a non-string
    table or vice versa, and ``bad_value`` means the type cannot represent the value. A node metric
    has no table, so its type is inferred from its value. A birth metric is never stored; it is
    ``ok`` if it declares a table and ``skipped`` if it is not an input. The catalog must already
    contain the tables that the entries declare; it can be None if there is only node data.
    """
    if catalog is None:
        typed = entries.selectExpr("*", "string(NULL) AS catalog_type")
    else:
        catalog_types = catalog.selectExpr("table_name", "column_type AS catalog_type")
        typed = lookup_join(
            entries, catalog_types, ["table_name"], spread_by="ingest_id"
        )
    value = "value_token"
    stored_type = f"""CASE WHEN route = 'DDATA' THEN catalog_type
                           WHEN route != 'NDATA' THEN NULL
                           WHEN {token.is_integer(value)} THEN 'LONG'
                           WHEN {token.is_number(value)} THEN 'DOUBLE'
                           WHEN {token.is_boolean(value)} THEN 'BOOLEAN'
                           ELSE 'STRING' END"""
    value_long = (
        f"if(stored_type IN ('LONG', 'INT'), {token.as_whole_number(value)}, NULL)"
    )
    matches_type = f"""CASE stored_type WHEN 'DOUBLE' THEN {token.is_number(value)}
                                WHEN 'LONG' THEN value_long IS NOT NULL
                                WHEN 'INT' THEN value_long >= {-(2**31)} AND value_long < {2**31}
                                WHEN 'BOOLEAN' THEN {token.is_boolean(value)}
                                WHEN 'STRING' THEN {token.is_string(value)} END"""
    outcome = f"""CASE
        WHEN pos IS NULL THEN NULL
        WHEN route = 'NBIRTH' AND NOT startswith(metric_name, '{INPUT_PREFIX}') THEN 'skipped'
        WHEN route != 'NDATA' AND table_name = '' THEN 'empty_name'
        WHEN route = 'DDATA' AND (column_type = 'STRING') != (catalog_type = 'STRING')
            THEN 'wrong_column'
        WHEN route = 'NBIRTH' OR {matches_type} THEN 'ok'
        ELSE 'bad_value' END"""
    return (
        typed.selectExpr("*", f"{stored_type} AS stored_type").selectExpr(
            "*", f"{value_long} AS value_long"
        )
        # explode() blocks predicate pushdown on outcome, which would inline the expressions above.
        .selectExpr("*", f"explode(array({outcome})) AS outcome")
    )


def to_readings(judged: DataFrame) -> DataFrame:
    """Return the accepted device and node metrics, each with one non-null value column.

    A reading uses its payload's event time, however far in the past or future, and is assigned to
    that UTC ``day``. Readings are not deduplicated.
    """
    is_device = col("route") == "DDATA"
    return judged.filter("outcome = 'ok' AND route != 'NBIRTH'").select(
        *("ingest_id", "pos", "arrival_ts", "ts", "group_id", "node_id"),
        when(is_device, col("device_id")).alias("device_id"),
        "metric_name",
        when(is_device, col("table_name")).alias("table_name"),
        expr(
            f"if(stored_type = 'DOUBLE', {token.as_double('value_token')}, NULL) value_double"
        ),
        "value_long",
        expr(token.as_boolean("value_token")).alias("value_bool"),
        expr(token.as_string("value_token")).alias("status"),
        when(~is_device, contains_any("metric_name", ALARM_WORDS)).alias("is_alarm"),
        lit(False).alias("replayed"),
        when(is_device, "device").otherwise("node").alias("scope"),
        utc_day("ts").alias("day"),
    )


def to_quarantine(judged: DataFrame) -> DataFrame:
    """Return rejected messages and metrics with their ``reason`` and UTC arrival ``day``.

    A rejected message is kept unchanged and has a null ``pos``. A rejected metric has its position,
    name and raw value instead of the payload, plus all other fields needed to revalidate it.
    """
    rejected = judged.filter("reason IS NOT NULL OR outcome NOT IN ('ok', 'skipped')")
    return rejected.selectExpr(
        *("ingest_id", "arrival_ts", "topic", "payload", *_SENDER_COLUMNS),
        *(
            "pos",
            "ts",
            "metric_name",
            "data_type",
            "value_token",
            "table_name",
            "column_type",
        ),
        f"if(pos IS NULL, NULL, {token.kind('value_token')}) AS value_kind",
        f"coalesce({token.as_string('value_token')}, rtrim(value_token)) AS value_sent",
        "coalesce(reason, outcome) AS reason",
    ).withColumn("day", utc_day("arrival_ts"))


def to_receipts(judged: DataFrame) -> DataFrame:
    """Build one receipt per message with counts and a status: ``ok``, ``partial`` or ``rejected``.

    ``tables_created`` counts every input that a birth declares, even if the table already exists.
    """
    counts = judged.groupBy(
        "ingest_id", "arrival_ts", *_SENDER_COLUMNS, "reason", "ts", "seq"
    ).agg(
        expr("count_if(outcome = 'ok') AS accepted"),
        expr("count_if(outcome NOT IN ('ok', 'skipped')) AS refused"),
    )
    return counts.select(
        "ingest_id",
        *_SENDER_COLUMNS,
        expr(
            "if(reason IS NULL, if(refused > 0, 'partial', 'ok'), 'rejected') AS status"
        ),
        "seq",
        translate(format_utc("ts"), " ", "T").alias("iso_time"),
        expr(
            "if(reason IS NULL AND route = 'NBIRTH', accepted, NULL) AS tables_created"
        ),
        expr(
            "if(reason IS NULL AND route != 'NBIRTH', accepted, NULL) AS inserted_metrics"
        ),
        utc_day("arrival_ts").alias("day"),
    )


def extract_birth_declarations(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return tables declared by births; ``created`` flags the metric that added a catalog entry."""
    declarations = entries.filter((col("route") == "NBIRTH") & declares_table())
    first_seen = catalog.select("table_name", "first_ingest_id", "first_pos")
    return lookup_join(
        declarations, first_seen, ["table_name"], spread_by="ingest_id"
    ).selectExpr(
        *("ingest_id", "pos", "group_id", "node_id", "table_name", "column_type"),
        "ingest_id <=> first_ingest_id AND pos <=> first_pos AS created",
    )


def build_reject_report(quarantine: DataFrame) -> DataFrame:
    """Count quarantine rows per day, group and reason, and find the node with the most rejects."""
    node_counts = quarantine.groupBy("day", "group_id", "reason", "node_id").agg(
        count("*").alias("node_rejects"),
        count_distinct("ingest_id").alias("node_messages"),
    )
    return node_counts.groupBy("day", "group_id", "reason").agg(
        F.sum("node_rejects").alias("rejects"),
        F.sum("node_messages").alias("message_count"),
        count("*").alias("node_count"),
        expr("min(struct(-node_rejects, node_id)).node_id AS worst_node"),
        F.max("node_rejects").alias("worst_node_rejects"),
    )
