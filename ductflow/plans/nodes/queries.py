"""Node lifecycle queries: sessions, uptime, outages and birth declarations."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ductflow.functions.clock import utc_midnight
from ductflow.jobs.inventory import HardwareHistory, NodeRegistry
from ductflow.operators import births, checks, liveness, outages
from ductflow.operators.topics import NODE_KEYS
from ductflow.plans.common import (
    REPORT_DAY,
    REPORT_TIME,
    read_decoded_messages,
    read_message_entries,
)
from ductflow.sources.inputs import read_input
from ductflow.sources.intake import InputFileTracker
from ductflow.sources.scratch import resolve_output_folder


def node_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each message with the birth that was active for its node just before it."""
    state = liveness.node_state(read_decoded_messages(spark, data_dir))
    return state.select("ingest_id", *NODE_KEYS, "route", "birth_id", "birth_ts")


def unregistered_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find node data sent while the node had no active birth."""
    return liveness.unregistered_data(read_decoded_messages(spark, data_dir))


def node_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each node's history into intervals from a birth to the next birth or death."""
    return _sessions(spark, data_dir).drop("end_id", "was_down", "slice")


def node_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each death of a registered node as unexpected or a normal shutdown by uptime."""
    return liveness.build_node_death_events(_sessions(spark, data_dir))


def stale_nodes(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Find registered nodes whose latest birth is over an hour old as of ``now``."""
    return liveness.stale_nodes(read_decoded_messages(spark, data_dir), now=now)


def stale_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the monitor's per-minute stale warnings as one row per session."""
    final_tick = checks.final_tick(read_input(spark, data_dir, "messages"))
    return liveness.stale_periods(_sessions(spark, data_dir), final_tick)


def node_availability(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Compute daily availability (time registered) per node, with birth and death counts."""
    return liveness.node_availability(_sessions(spark, data_dir), now=now)


def node_reliability(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Compute mean time to failure and to recovery per node to identify replacement candidates."""
    return liveness.node_reliability(_sessions(spark, data_dir), now=now)


def crash_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect nodes in a crash loop: several consecutive unexpected deaths."""
    return liveness.crash_loops(_sessions(spark, data_dir))


def outage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group nodes that repeatedly fail together, suggesting a shared power supply or network."""
    return outages.outage_groups(read_decoded_messages(spark, data_dir))


def birth_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect metrics added, removed or retyped between a node's consecutive valid births."""
    return births.detect_birth_schema_changes(read_input(spark, data_dir, "messages"))


def undeclared_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device metrics that the active birth omits or declares with a different type."""
    return births.undeclared_metrics(
        read_message_entries(spark, data_dir, "DDATA"),
        read_message_entries(spark, data_dir, "NBIRTH"),
        liveness.node_state(read_decoded_messages(spark, data_dir)),
    )


def node_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored node registry, one arrival day at a time."""
    registry = NodeRegistry(spark, f"{resolve_output_folder(spark, output)}/registry")
    registry.merge(read_input(spark, data_dir, "messages"))
    return registry.read()


def hardware_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Load each node's hardware version history before ``day``, then merge in later births."""
    path = f"{resolve_output_folder(spark, output)}/hardware"
    history = HardwareHistory(spark, path)
    for messages, batch in InputFileTracker(spark, data_dir, "messages", path).pending(
        "merge"
    ):
        is_before_cutoff = messages.arrival_ts < utc_midnight(day)
        history.merge(
            messages.filter(is_before_cutoff), batch._replace(parts=("earlier",))
        )
        history.merge(
            messages.filter(~is_before_cutoff), batch._replace(parts=("later",))
        )
    return history.read()


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return liveness.node_sessions(read_decoded_messages(spark, data_dir))
