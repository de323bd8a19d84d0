"""Combine all monitor output into a single DataFrame of audit events."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ductflow.operators import checks, liveness
from ductflow.operators.payloads import check_readable, parse_messages
from ductflow.operators.rules import ORIGIN_COLUMNS, all_rules, apply_rules, as_events
from ductflow.operators.topics import NODE_KEYS, decode_topics
from ductflow.settings import DEFAULTS, MonitorSettings
from ductflow.sources.scratch import checkpointed

# Each row holds either a registered node's birth or the partial traffic counts for the next tick.
MONITOR_STATE_SCHEMA = (
    "group_id string, node_id string, ingest_id bigint, arrival_ts timestamp, tick timestamp, "
    "commands bigint, data_messages bigint"
)


def audit_events(
    messages: DataFrame, settings: MonitorSettings = DEFAULTS
) -> DataFrame:
    """Evaluate all audit rules over a message history, tolerating malformed payloads.

    Events raised by a single message include its ``topic``, and parse failures include a ``cause``.
    """
    stateful_events = FleetMonitor(decode_topics(messages), settings).events()
    return build_message_events(parse_messages(messages), settings).unionByName(
        stateful_events
    )


def build_message_events(
    parsed: DataFrame, settings: MonitorSettings = DEFAULTS
) -> DataFrame:
    """Return the events raised by stateless, per-message rules."""
    events = apply_rules(
        check_readable(parsed), all_rules(settings), list(ORIGIN_COLUMNS)
    )
    return events.withColumn("cause", expr("if(rule = 'parse_failure', cause, NULL)"))


class FleetMonitor:
    """Track node sessions and fleet traffic over a batch of messages without reading payloads.

    Pass the previous batch's :meth:`state` as ``earlier`` to resume from that batch's last tick,
    which is emitted again.
    """

    def __init__(
        self,
        decoded: DataFrame,
        settings: MonitorSettings = DEFAULTS,
        earlier: DataFrame | None = None,
    ):
        traffic = checks.count_traffic_per_tick(decoded, settings)
        if earlier is not None:
            previous_traffic = earlier.filter("commands IS NOT NULL").select(
                traffic.columns
            )
            totals = (F.sum(name).alias(name) for name in traffic.columns[1:])
            traffic = traffic.union(previous_traffic).groupBy("tick").agg(*totals)
            births = earlier.filter("ingest_id IS NOT NULL").selectExpr(
                *NODE_KEYS, "ingest_id", "arrival_ts", "'NBIRTH' AS route"
            )
            decoded = decoded.unionByName(births, allowMissingColumns=True)
        self._settings = settings
        self._history = liveness.with_slices(decoded)
        self._sessions = checkpointed(
            liveness.node_sessions(self._history, keep_end=["topic"])
        )
        self._traffic = checkpointed(traffic)

    def periodic_checks(self) -> DataFrame:
        """Return one check per tick, up to and including the first tick after the last message."""
        return checks.periodic_checks(self._traffic, self._sessions, self._settings)

    def events(self) -> DataFrame:
        """Return the stateful events: liveness events, rate alerts and periodic checks.

        The stale warning is emitted once per session, even though it applies at every later tick.
        """
        settings = self._settings
        warning_fields = {"channel": "security", "level": "warning"}
        unregistered = liveness.unregistered_data(self._history, keep=["topic"]).drop(
            "cause"
        )
        deaths = liveness.build_node_death_events(
            self._sessions, settings, keep=["end_topic"]
        )
        stale = liveness.stale_periods(self._sessions, self._tick(F.max), settings)
        newly_stale = stale.filter(col("first_tick") >= self._tick(F.min))
        rate_alerts = checks.rate_alerts(self._traffic, settings)
        events = [
            as_events(unregistered, rule="unregistered_data", **warning_fields),
            as_events(deaths, value_num=col("uptime_minutes"), topic=col("end_topic")),
            as_events(
                newly_stale, rule="stale_node", ts=col("first_tick"), **warning_fields
            ),
            as_events(rate_alerts, value_num=col("message_count")),
            as_events(
                self.periodic_checks(),
                rule="periodic_check",
                channel="system",
                level="info",
                ts=col("tick"),
                value_num=col("registered_nodes"),
            ),
        ]
        return reduce(DataFrame.unionByName, events)

    def state(self) -> DataFrame:
        """Return the state needed by the next batch, matching ``MONITOR_STATE_SCHEMA``."""
        births = self._sessions.filter("end_reason = 'open'").selectExpr(
            *NODE_KEYS, "birth_id AS ingest_id", "birth_ts AS arrival_ts"
        )
        partial_traffic = self._traffic.filter(col("tick") == self._tick(F.max))
        return births.unionByName(partial_traffic, allowMissingColumns=True)

    def _tick(self, agg_func: Callable[[str], Column]) -> Column:
        return self._traffic.agg(agg_func("tick")).scalar()
