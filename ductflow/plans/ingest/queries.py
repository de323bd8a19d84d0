"""Queries that ingest messages or report on ingestion results."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ductflow.jobs.corrections import correct_types, replay_quarantine
from ductflow.jobs.ingest import dry_run, extend_catalog
from ductflow.jobs.requests import Request, answer
from ductflow.jobs.subscriber import reconcile_messages, process_messages
from ductflow.operators import dashboard, ingest, views
from ductflow.operators.catalog import DECLARING_ROUTES
from ductflow.operators.payloads import INGESTED_ROUTES, parse_messages
from ductflow.operators.subscriptions import delivered_to
from ductflow.plans.common import REPORT_TIME, ensure_ingested, read_message_entries
from ductflow.sources.inputs import read_input
from ductflow.sources.intake import InputFileTracker
from ductflow.sources.scratch import resolve_output_folder
from ductflow.sources.store import Store

TYPE_CORRECTIONS = {
    "door_open": "BOOLEAN",
    "fan_rpm": "LONG",
    "valve_position": "DOUBLE",
    "zone_5_damper": "DOUBLE",
}


def ingest_device_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest device data as typed readings by day, updating catalog, quarantine and receipts."""
    store = ensure_ingested(spark, data_dir, output, DECLARING_ROUTES)
    readings = store.readings.read().filter("scope = 'device'")
    return readings.drop("arrival_ts", "is_alarm", "replayed", "scope", "day")


def ingest_births(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register a metric table for each input declared in a birth message; no values are stored."""
    store = ensure_ingested(spark, data_dir, output, ["NBIRTH"])
    births = read_message_entries(spark, data_dir, "NBIRTH")
    return ingest.extract_birth_declarations(births, store.catalog.read())


def ingest_node_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest node data as readings partitioned by day, flagging alarm signals."""
    store = ensure_ingested(spark, data_dir, output, ["NDATA"])
    readings = store.readings.read().filter("scope = 'node'")
    return readings.drop(
        "arrival_ts", "device_id", "table_name", "replayed", "scope", "day"
    )


def run_subscriber(
    spark: SparkSession,
    data_dir: str,
    subscriber: str = "fleet",
    output: str | None = None,
) -> DataFrame:
    """Monitor and ingest one subscriber's messages, then reconcile them against the store."""
    subscriptions = read_input(spark, data_dir, "subscriptions")
    known_tables = read_input(spark, data_dir, "known_tables")
    filter_subscribed = partial(
        delivered_to, subscriptions=subscriptions, subscriber=subscriber
    )
    output = resolve_output_folder(spark, output)
    store = Store(spark, output)
    tracker = InputFileTracker(
        spark, data_dir, "messages", output, feed=f"subscriber {subscriber}"
    )
    for messages, batch in tracker.pending("subscriber"):
        process_messages(
            filter_subscribed(messages),
            filter_subscribed(tracker.up_to(batch)),
            store,
            batch,
            known_tables,
        )
    return reconcile_messages(filter_subscribed(tracker.up_to(tracker.latest)), store)


def metric_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge newly declared tables into the stored catalog; the first declaration sets the type."""
    output = resolve_output_folder(spark, output)
    catalog = Store(spark, output).catalog
    known_tables = read_input(spark, data_dir, "known_tables")
    for messages, _ in InputFileTracker(spark, data_dir, "messages", output).pending(
        "catalog"
    ):
        entries = ingest.build_ingest_entries(
            parse_messages(messages, *DECLARING_ROUTES)
        )
        extend_catalog(catalog, entries, known_tables)
    return catalog.read().drop("first_ingest_id", "first_pos")


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    corrections: Mapping[str, str] = TYPE_CORRECTIONS,
) -> DataFrame:
    """Apply table type corrections and replay the quarantined metrics that now conform."""
    store = ensure_ingested(spark, data_dir, output, DECLARING_ROUTES)
    correct_types(store, corrections)
    replay_quarantine(store, corrections)
    metric_columns = (
        "ts",
        "group_id",
        "node_id",
        "device_id",
        "metric_name",
        "table_name",
    )
    stored_df = store.readings.read().filter("scope = 'device'")
    quarantined_df = store.quarantine.read().filter(
        "route = 'DDATA' AND pos IS NOT NULL"
    )
    return stored_df.selectExpr(
        *(
            "ingest_id",
            "pos",
            "if(replayed, 'replayed', 'kept') state",
            "string(NULL) reason",
        ),
        *(*metric_columns, "value_double", "value_long", "value_bool", "status"),
    ).unionByName(
        quarantined_df.selectExpr(
            "ingest_id", "pos", "'quarantined' AS state", "reason", *metric_columns
        ),
        allowMissingColumns=True,
    )


def reading_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all messages and register the ingested_sensor_data and ingested_node_data views."""
    readings = ensure_ingested(spark, data_dir, output).readings.read()
    sensor_view, node_view = views.register_reading_views(readings, prefix="ingested_")
    combined_df = spark.table(sensor_view).unionByName(
        spark.table(node_view), allowMissingColumns=True
    )
    return combined_df.select(
        *("ingest_id", "pos", "scope", "ts", "node_id", "device_id"),
        *("metric_name", "metric_value", "is_alarm"),
    )


def conform_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each device metric against its catalog type, giving the reason for any failure."""
    _, validated_df = _dry_run(spark, data_dir, *DECLARING_ROUTES)
    return validated_df.filter("route = 'DDATA' AND pos IS NOT NULL").selectExpr(
        "ingest_id",
        "pos",
        "table_name",
        "column_type AS sent_type",
        "catalog_type",
        "outcome",
    )


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a receipt with ingestion status and counts for each birth and device message."""
    _, validated_df = _dry_run(spark, data_dir, *DECLARING_ROUTES)
    return ingest.to_receipts(validated_df).drop("day")


def ingest_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages and device metrics by day, group and reason, with the top source."""
    _, validated_df = _dry_run(spark, data_dir, *INGESTED_ROUTES)
    rejects = ingest.to_quarantine(validated_df).filter(
        "pos IS NULL OR route = 'DDATA'"
    )
    return ingest.build_reject_report(rejects)


def table_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the metric tables with their row counts and the total number of tables."""
    return answer(
        ensure_ingested(spark, data_dir, output, DECLARING_ROUTES),
        Request("table_statistics"),
    )


def metric_table(
    spark: SparkSession,
    data_dir: str,
    name: str = " Drive_State!",
    output: str | None = None,
) -> DataFrame:
    """Look up a metric's four-column table by its raw, user-supplied name."""
    store = ensure_ingested(spark, data_dir, output, DECLARING_ROUTES)
    return answer(store, Request("metric_table", name))


def recent_metric_rows(
    spark: SparkSession,
    data_dir: str,
    name: str = "Room_Temp",
    now: datetime = REPORT_TIME,
    hours: float = dashboard.DEFAULT_HOURS,
    limit: int = dashboard.DEFAULT_LIMIT,
    output: str | None = None,
) -> DataFrame:
    """Return the latest rows of a metric table, looking back ``hours`` hours from ``now``."""
    request = Request("recent_metric_rows", name, hours=hours, limit=limit, now=now)
    return answer(ensure_ingested(spark, data_dir, output, DECLARING_ROUTES), request)


def _dry_run(
    spark: SparkSession, data_dir: str, *routes: str
) -> tuple[DataFrame, DataFrame]:
    entries = read_message_entries(spark, data_dir, *routes)
    return dry_run(entries, read_input(spark, data_dir, "known_tables"))
