"""Security monitor queries for individual rules and the full rule set."""

from pyspark.sql import DataFrame, SparkSession

from ductflow.jobs.subscriber import monitor_messages
from ductflow.operators import audit, checks, rules
from ductflow.operators.liveness import node_sessions
from ductflow.operators.payloads import MONITORED_ROUTES, check_readable, parse_messages
from ductflow.operators.topics import COMMAND_ROUTES, NODE_KEYS
from ductflow.plans.common import read_decoded_messages, read_parsed_messages
from ductflow.settings import DEFAULTS, MonitorSettings
from ductflow.sources.folder import Folder
from ductflow.sources.inputs import read_input
from ductflow.sources.intake import InputFileTracker
from ductflow.sources.scratch import checkpointed, resolve_output_folder
from ductflow.sources.store import Store
from ductflow.sources.text_logs import read_text_logs, write_text_logs

_EVENT_COLUMNS = ("ts", "channel", "level", "rule", *NODE_KEYS)


def audit_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full monitor and write its events to one table, partitioned by channel and day."""
    output = resolve_output_folder(spark, output)
    store = Store(spark, output)
    tracker = InputFileTracker(spark, data_dir, "messages", output)
    for messages, batch in tracker.pending("monitor"):
        monitor_messages(parse_messages(messages), tracker.up_to(batch), store, batch)
    return store.events.read().select(*rules.EVENT_COLUMNS)


def write_audit_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monitor events as text logs, one folder per channel, and read the lines back.

    A late message can retract an earlier warning, so new input files trigger a full rewrite to a
    new version: ``logs``, then ``logs-1``, and so on. Nothing is written without new files.
    """
    output = resolve_output_folder(spark, output)
    tracker = InputFileTracker(spark, data_dir, "messages", output)
    messages = tracker.up_to(tracker.latest)
    version = tracker.latest.number
    logs_path = Folder(spark, output).make_once(
        f"logs-{version}" if version else "logs",
        lambda staging_path: write_text_logs(
            audit.audit_events(messages), staging_path
        ),
    )
    return read_text_logs(spark, logs_path)


def periodic_checks(
    spark: SparkSession, data_dir: str, settings: MonitorSettings = DEFAULTS
) -> DataFrame:
    """Count registered and stale nodes and check message rates against their limits, per minute."""
    decoded_df = read_decoded_messages(spark, data_dir)
    traffic = checkpointed(checks.count_traffic_per_tick(decoded_df, settings))
    return checks.periodic_checks(traffic, node_sessions(decoded_df), settings)


def rate_alerts(
    spark: SparkSession, data_dir: str, settings: MonitorSettings = DEFAULTS
) -> DataFrame:
    """Find minutes in which the fleet-wide command or data message rate exceeded its limit."""
    traffic = checks.count_traffic_per_tick(
        read_decoded_messages(spark, data_dir), settings
    )
    return checks.rate_alerts(traffic, settings)


def message_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an event for each birth, data, death and unknown message, with its audit channel."""
    events = rules.apply_rules(
        read_decoded_messages(spark, data_dir), rules.audit_trail_rules(), ["topic"]
    )
    return events.select("ingest_id", *_EVENT_COLUMNS, "device_id", "topic")


def birth_audit(
    spark: SparkSession, data_dir: str, settings: MonitorSettings = DEFAULTS
) -> DataFrame:
    """Audit the control metrics, hardware and sequence numbers in node birth messages."""
    events = rules.apply_rules(
        _read_checked_messages(spark, data_dir, "NBIRTH"), rules.birth_rules(settings)
    )
    return events.select(
        "ingest_id", "pos", *_EVENT_COLUMNS, "metric_name", "value_text"
    )


def threshold_alerts(
    spark: SparkSession, data_dir: str, settings: MonitorSettings = DEFAULTS
) -> DataFrame:
    """Flag abnormal temperatures, dangerous CO2 levels and alarm codes in node and device data."""
    events = rules.threshold_alerts(read_input(spark, data_dir, "messages"), settings)
    return events.select(
        "ingest_id", "pos", *_EVENT_COLUMNS, "device_id", "metric_name", "value_num"
    )


def command_audit(
    spark: SparkSession, data_dir: str, settings: MonitorSettings = DEFAULTS
) -> DataFrame:
    """Audit all node and device commands, with an extra event for each that can stop a node."""
    commands = _read_checked_messages(spark, data_dir, *COMMAND_ROUTES)
    events = rules.apply_rules(commands, rules.command_rules(settings))
    return events.select(
        "ingest_id", "pos", *_EVENT_COLUMNS, "device_id", "metric_name", "value_text"
    )


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose payload the monitor cannot parse, with the cause."""
    failed_df = _read_checked_messages(spark, data_dir, *MONITORED_ROUTES).filter(
        "cause IS NOT NULL"
    )
    return failed_df.selectExpr(
        "ingest_id", "arrival_ts AS ts", "route", *NODE_KEYS, "cause"
    )


def _read_checked_messages(
    spark: SparkSession, data_dir: str, *routes: str
) -> DataFrame:
    return check_readable(read_parsed_messages(spark, data_dir, *routes))
