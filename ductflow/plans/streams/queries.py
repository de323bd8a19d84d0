"""Queries that replay historical input through streaming jobs, restarting between chunks."""

from pyspark.sql import DataFrame, SparkSession

from ductflow.sources.inputs import read_input
from ductflow.sources.scratch import resolve_output_folder
from ductflow.streaming.alerts import AlertStream
from ductflow.streaming.carried import (
    CommandOutcomeStream,
    DeduplicationStream,
    MonitorStream,
    NodeCountStream,
)
from ductflow.streaming.ingest import IngestStream
from ductflow.streaming.job import StreamJob
from ductflow.streaming.replay import replay
from ductflow.streaming.subscriber import SubscriberStream
from ductflow.streaming.upserts import CurrentValueStream, NodeHourlyStream
from ductflow.streaming.windows import RateStream, SilenceStream


def ingest_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest continuously, extending the catalog and appending each reading exactly once."""
    known_tables = read_input(spark, data_dir, "known_tables")
    job = IngestStream(spark, resolve_output_folder(spark, output), known_tables)
    return _replay_input(job, data_dir).select(
        *(
            "ingest_id",
            "pos",
            "scope",
            "ts",
            "group_id",
            "node_id",
            "device_id",
            "metric_name",
        ),
        *(
            "table_name",
            "value_double",
            "value_long",
            "value_bool",
            "status",
            "is_alarm",
        ),
    )


def monitor_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor node liveness: registrations, deaths, unregistered data and stale births."""
    return _replay_input(
        MonitorStream(spark, resolve_output_folder(spark, output)), data_dir
    )


def subscriber_stream(
    spark: SparkSession,
    data_dir: str,
    subscriber: str = "fleet",
    output: str | None = None,
) -> DataFrame:
    """Filter, monitor, log and ingest one subscriber's message stream, with receipts and checks."""
    subscriptions = read_input(spark, data_dir, "subscriptions")
    known_tables = read_input(spark, data_dir, "known_tables")
    output = resolve_output_folder(spark, output)
    job = SubscriberStream(spark, output, subscriptions, subscriber, known_tables)
    return _replay_input(job, data_dir)


def registered_nodes_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain per-minute counts of registered and stale nodes."""
    return _replay_input(
        NodeCountStream(spark, resolve_output_folder(spark, output)), data_dir
    )


def alerts_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise threshold, critical-command and parse alerts as messages arrive."""
    return _replay_input(
        AlertStream(spark, resolve_output_folder(spark, output)), data_dir
    )


def message_rates_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count commands and data messages per minute and flag minutes that exceed the rate limits."""
    return _replay_input(
        RateStream(spark, resolve_output_folder(spark, output)), data_dir
    )


def drop_redeliveries_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate messages, keeping the first delivery and retaining state for ten minutes."""
    job = DeduplicationStream(spark, resolve_output_folder(spark, output))
    return _replay_input(job, data_dir).drop("payload")


def command_outcomes_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each reboot or rebirth command to the resulting birth message, if any."""
    return _replay_input(
        CommandOutcomeStream(spark, resolve_output_folder(spark, output)), data_dir
    )


def silent_nodes_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Warn when a node has sent no messages for over an hour."""
    return _replay_input(
        SilenceStream(spark, resolve_output_folder(spark, output)), data_dir
    )


def current_values_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest value of each series, handling out-of-order rows."""
    return _replay_input(
        CurrentValueStream(spark, resolve_output_folder(spark, output)), data_dir
    )


def node_hourly_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly node aggregates and alarm counts, updating past hours for late data."""
    return _replay_input(
        NodeHourlyStream(spark, resolve_output_folder(spark, output)), data_dir
    )


def _replay_input(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, read_input(job.spark, data_dir, job.input_name))
