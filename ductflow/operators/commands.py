"""Check whether nodes respond to reboot and rebirth commands with a new birth message."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ductflow.functions import json_tokens as token
from ductflow.functions.clock import micros_between
from ductflow.operators.asof import asof_join
from ductflow.operators.payloads import (
    check_readable,
    extract_first_metric,
    parse_payloads,
)
from ductflow.operators.slices import build_time_slice_column
from ductflow.operators.timeline import Timeline
from ductflow.operators.topics import MESSAGE_ORDER, NODE_KEYS, is_on_route

# A command metric requests a new birth if its name contains one of these and its value is true.
RESTART_WORDS = ("Reboot", "Rebirth")
RESPONSE_WINDOW = timedelta(minutes=5)


def find_restart_commands(decoded: DataFrame) -> DataFrame:
    """Return node restart commands, with the first matching metric name as ``command``."""
    parsed_commands = check_readable(
        parse_payloads(decoded.filter(is_on_route("NCMD")))
    )
    restart_commands = extract_first_metric(
        parsed_commands, RESTART_WORDS, token.as_boolean
    )
    return restart_commands.selectExpr(
        *NODE_KEYS, *MESSAGE_ORDER, "metric_name AS command"
    )


def command_outcomes(
    commands: DataFrame, decoded: DataFrame, window: timedelta = RESPONSE_WINDOW
) -> DataFrame:
    """Match each command to its node's next birth within ``window``, if any."""
    births = decoded.filter(is_on_route("NBIRTH")).selectExpr(
        *NODE_KEYS, *MESSAGE_ORDER, "ingest_id AS birth"
    )
    timeline = Timeline(
        NODE_KEYS, MESSAGE_ORDER, build_time_slice_column(decoded, MESSAGE_ORDER)
    )
    outcomes = asof_join(commands, births, timeline, tolerance=window, forward=True)
    return outcomes.select(
        "ingest_id",
        col("arrival_ts").alias("ts"),
        *NODE_KEYS,
        "command",
        col("birth").alias("birth_id"),
        micros_between("arrival_ts", "birth_ts").alias("delay_micros"),
    )
