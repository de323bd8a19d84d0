"""Queries on raw messages: routing, decoding, validation and delivery quality."""

from pyspark.sql import DataFrame, SparkSession

from ductflow.jobs.loaders import store_validation_results, get_validation_table
from ductflow.operators import catalog, delivery, payloads, subscriptions
from ductflow.operators.topics import DATA_ROUTES
from ductflow.plans.common import read_decoded_messages, read_parsed_messages
from ductflow.sources.inputs import read_input
from ductflow.sources.intake import InputFileTracker
from ductflow.sources.scratch import resolve_output_folder


def filter_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match messages to subscribers and count the matching topic filters for each pair."""
    deliveries = subscriptions.filter_subscriptions(
        read_input(spark, data_dir, "messages"),
        read_input(spark, data_dir, "subscriptions"),
    )
    return deliveries.select("subscriber", "ingest_id", "matching_filters")


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deliveries per topic filter and classify it as malformed, unused, covered or needed."""
    return subscriptions.subscription_coverage(
        read_input(spark, data_dir, "messages"),
        read_input(spark, data_dir, "subscriptions"),
    )


def decode_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's topic into its group, type, node, device and route."""
    return read_decoded_messages(spark, data_dir).drop("arrival_ts", "topic", "payload")


def validate_payloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate birth and data messages for ingestion, quarantining invalid ones unchanged."""
    path = f"{resolve_output_folder(spark, output)}/validation"
    for messages, batch in InputFileTracker(spark, data_dir, "messages", path).pending(
        "validation"
    ):
        store_validation_results(
            payloads.validate_payloads(payloads.parse_messages(messages)), path, batch
        )
    validation_results = get_validation_table(spark, path).read()
    return validation_results.selectExpr(
        "ingest_id", "route", "reason IS NULL AS valid", "reason"
    )


def explode_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode messages the monitor can parse into one row per metric, with values as text."""
    checked_df = payloads.check_readable(
        read_parsed_messages(spark, data_dir, *payloads.MONITORED_ROUTES)
    )
    return payloads.with_value_text(payloads.explode_metrics(checked_df)).select(
        "ingest_id", "pos", "metric_name", "data_type", "value_kind", "value_text"
    )


def type_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the target table name and column type for each declared or reported metric."""
    validated_df = payloads.validate_payloads(
        read_parsed_messages(spark, data_dir, "NBIRTH", "DDATA")
    )
    return catalog.type_metrics(payloads.explode_metrics(validated_df)).select(
        "ingest_id", "pos", "metric_name", "table_name", "column_type", "value_column"
    )


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing, duplicate and out-of-order messages per node from sequence numbers."""
    return delivery.sequence_gaps(read_input(spark, data_dir, "messages"))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival lag per node and day to expose buffering and clock skew."""
    validated_df = payloads.validate_payloads(
        read_parsed_messages(spark, data_dir, *DATA_ROUTES)
    )
    return delivery.arrival_lag(validated_df)


def heavy_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topics that account for at least 0.5% of a day's messages."""
    return delivery.heavy_topics(read_input(spark, data_dir, "messages"))
