"""Parse ``namespace/group/type/node[/device]`` topics into sender identifiers and a route."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, unix_micros

# Message types that have a handler, in match priority order.
ROUTES = ("NBIRTH", "DDATA", "NDATA", "NDEATH", "NCMD", "DCMD")
LIFECYCLE_ROUTES = ("NBIRTH", "NDEATH")
DATA_ROUTES = ("NDATA", "DDATA")
COMMAND_ROUTES = ("NCMD", "DCMD")

# Node names are not unique across sites, so the node key includes the group.
NODE_KEYS = ("group_id", "node_id")
MESSAGE_ORDER = ("arrival_ts", "ingest_id")

_TOPIC_LEVELS = ("group_id", "msg_type", "node_id", "device_id")


def decode_topics(messages: DataFrame) -> DataFrame:
    """Add non-null ``group_id``, ``msg_type``, ``node_id``, ``device_id`` and ``route`` columns.

    One trailing slash is ignored, and topics with fewer than four levels yield empty names. The
    route is the first of ``ROUTES`` found between two slashes anywhere in the topic, or UNKNOWN.
    """
    # A trailing slash adds an empty last level, which matters only when it is the fourth.
    is_complete = "size(_levels) - int(endswith(topic, '/')) >= 4"
    level_exprs = [
        f"if({is_complete}, coalesce(get(_levels, {level}), ''), '') AS {name}"
        for level, name in enumerate(_TOPIC_LEVELS, start=1)
    ]
    route_cases = " ".join(
        f"WHEN contains(topic, '/{route}/') THEN '{route}'" for route in ROUTES
    )
    return (
        messages.selectExpr("*", "split(topic, '/') AS _levels")
        .selectExpr(
            "*", *level_exprs, f"CASE {route_cases} ELSE 'UNKNOWN' END AS route"
        )
        .drop("_levels")
    )


def is_on_route(*routes: str) -> Column:
    """Return a predicate matching decoded messages whose route is in ``routes``."""
    return col("route").isin(*routes)


def message_position() -> Column:
    """Return a message's sort key as two integers that can be recorded in a commit."""
    return array(unix_micros("arrival_ts"), "ingest_id")
