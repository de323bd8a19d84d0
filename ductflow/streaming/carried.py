"""Stateful streaming jobs that persist their state in a table between micro-batches.

Keyed state would send all of a high-volume node's messages to one task, which would have to sort
them in memory. These jobs instead union the open state rows with the batch and run the batch
operators, which split hot keys into time slices and can spill to disk. Batches must arrive in
message order; rows within a batch may be unordered.
"""

import logging
from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, least, lit, timestamp_micros
from pyspark.sql.streaming import DataStreamWriter

from ductflow.functions import clock
from ductflow.operators import commands, delivery, liveness
from ductflow.operators.audit import MONITOR_STATE_SCHEMA, FleetMonitor
from ductflow.operators.skew import with_shuffle_hint
from ductflow.operators.topics import NODE_KEYS, decode_topics, message_position
from ductflow.settings import DEFAULTS, MonitorSettings
from ductflow.sources.cases import CaseTable
from ductflow.sources.inputs import SCHEMAS
from ductflow.sources.table import Batch, Table
from ductflow.streaming.job import StreamJob, foreach_named_batch

_log = logging.getLogger(__name__)


class OrderedStatefulJob(StreamJob):
    """Commits finalized rows, open rows and a high-water mark for each micro-batch.

    The high-water mark is the position of the latest message seen. Late messages, positioned
    before it, are routed to the ``late`` table instead of being processed.
    """

    allowed_disorder = timedelta(0)

    def __init__(
        self, spark: SparkSession, output: str, schema: str, timestamp_col: str
    ):
        super().__init__(spark, output)
        self.cases = CaseTable(spark, f"{self.output}/cases", schema, timestamp_col)
        self.late = Table(spark, f"{self.output}/late")

    @abstractmethod
    def advance(self, messages: DataFrame, now: Column, batch: Batch) -> DataFrame:
        """Return output rows with an ``is_open`` flag. ``now`` is the batch's last arrival time."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return foreach_named_batch(stream, self.take)

    def take(self, messages: DataFrame, batch: Batch) -> None:
        """Process one micro-batch, skipping it if already committed."""
        if self.cases.table.holds(batch):
            return
        position = message_position()
        min_position, max_position = messages.agg(
            F.min(position), F.max(position)
        ).first()
        if max_position is None:
            return
        high_water_mark = self.cases.table.note() or min_position
        if min_position < high_water_mark:
            _log.warning(
                "batch %d for %s is out of message order", batch.number, self.output
            )
            is_late = position < lit(high_water_mark).cast("array<bigint>")
            self.late.append(messages.filter(is_late), batch)
            messages = messages.filter(~is_late)
        if max_position >= high_water_mark:
            now = timestamp_micros(lit(max_position[0]))
            self.cases.advance(
                self.advance(messages, now, batch), batch, note=max_position
            )


class SingleTableStatefulJob(OrderedStatefulJob):
    """A job that stores its results and state in a single table."""

    @abstractmethod
    def step(self, messages: DataFrame, state_df: DataFrame, now: Column) -> DataFrame:
        """Return the rows to write, given the previous batch's open rows in ``state_df``."""

    def advance(self, messages: DataFrame, now: Column, batch: Batch) -> DataFrame:
        return self.step(messages, self.cases.open_rows(), now)


class NodeCountStream(SingleTableStatefulJob):
    """Counts registered and stale nodes at every tick, including ticks with no messages.

    The state holds each registered node's birth. A tick is finalized once a message arrives at or
    after it; until then it is an open row.
    """

    _RESULT = ("tick", "registered_nodes", "stale_nodes")

    def __init__(
        self, spark: SparkSession, output: str, settings: MonitorSettings = DEFAULTS
    ):
        schema = f"{MONITOR_STATE_SCHEMA}, registered_nodes bigint, stale_nodes bigint"
        super().__init__(spark, output, schema, "tick")
        self.settings = settings

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return super().writer(stream.drop("payload"))

    def step(self, messages: DataFrame, state_df: DataFrame, now: Column) -> DataFrame:
        monitor = FleetMonitor(decode_topics(messages), self.settings, state_df)
        counts = monitor.periodic_checks().select(*self._RESULT)
        return counts.withColumn("is_open", col("tick") > now).unionByName(
            monitor.state().withColumn("is_open", lit(True)), allowMissingColumns=True
        )

    def results(self) -> DataFrame:
        return (
            self.cases.all_rows()
            .filter("registered_nodes IS NOT NULL")
            .select(*self._RESULT)
        )


class MonitorStream(SingleTableStatefulJob):
    """Emits node liveness events: registrations, deaths, unregistered data and stale births.

    The state holds each registered node's birth. A stale warning due at the next check is stored
    as an open row, because a death message can still arrive before that check.
    """

    def __init__(
        self, spark: SparkSession, output: str, settings: MonitorSettings = DEFAULTS
    ):
        schema = (
            "ts timestamp, rule string, group_id string, node_id string, ingest_id bigint, "
            "minutes bigint, watched_until timestamp"
        )
        super().__init__(spark, output, schema, "ts")
        self.settings = settings

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return super().writer(stream.drop("payload"))

    def step(self, messages: DataFrame, state_df: DataFrame, now: Column) -> DataFrame:
        births = state_df.filter("rule IS NULL").selectExpr(
            *NODE_KEYS,
            "ts AS arrival_ts",
            "ingest_id",
            "'NBIRTH' AS route",
            "watched_until",
        )
        history = liveness.with_slices(
            births.unionByName(decode_topics(messages), allowMissingColumns=True)
        )
        unregistered_df = liveness.unregistered_data(history).selectExpr(
            "ts",
            "'unregistered_data' AS rule",
            *NODE_KEYS,
            "ingest_id",
            "false AS is_open",
        )
        sessions = liveness.node_sessions(history, keep=["watched_until"])
        return self._events(sessions, now).unionByName(
            unregistered_df, allowMissingColumns=True
        )

    def results(self) -> DataFrame:
        return self.cases.all_rows().filter("rule IS NOT NULL").drop("watched_until")

    def _events(self, sessions: DataFrame, now: Column) -> DataFrame:
        """Return unreported events, plus a birth state row (null ``rule``) per open session."""
        stale_tick = liveness.first_stale_tick(self.settings)
        derived_cols = {
            "now": now,
            "last_tick": least(
                "end_ts", clock.period_end(now, self.settings.check_interval)
            ),
            "stale_tick": stale_tick,
            "stale_minutes": clock.minutes_between("birth_ts", stale_tick),
            "death_rule": liveness.death_rule(self.settings),
            "uptime": clock.minutes_between("birth_ts", "end_ts"),
        }
        events_sql = """stack(5,
            was_down AND watched_until IS NULL, birth_ts, 'registered', birth_id, NULL, false,
            end_reason = 'death', end_ts, 'deregistered', end_id, NULL, false,
            end_reason = 'death', end_ts, death_rule, end_id, uptime, false,
            stale_tick <= last_tick AND (stale_tick <= watched_until) IS NOT TRUE,
                stale_tick, 'stale_node', NULL, stale_minutes, stale_tick > now,
            end_reason = 'open', birth_ts, NULL, birth_id, NULL, true
        ) AS (happened, ts, rule, ingest_id, minutes, is_open)"""
        return (
            sessions.withColumns(derived_cols)
            .selectExpr(*NODE_KEYS, "now AS watched_until", events_sql)
            .filter("happened")
            .select(
                "ts",
                "rule",
                *NODE_KEYS,
                "ingest_id",
                "minutes",
                "watched_until",
                "is_open",
            )
        )


class DeduplicationStream(SingleTableStatefulJob):
    """Deduplicates messages by topic and payload within ``window``, emitting new ones immediately.

    The state holds a content digest and last-seen time for each distinct message in that window.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: timedelta = delivery.REDELIVERY_WINDOW,
    ):
        super().__init__(
            spark, output, f"{SCHEMAS['messages']}, digest string", "arrival_ts"
        )
        self.window = window

    def step(self, messages: DataFrame, state_df: DataFrame, now: Column) -> DataFrame:
        deliveries = state_df.unionByName(
            messages.withColumn("digest", delivery.content_digest())
        )
        periods = delivery.aggregate_delivery_periods(deliveries, self.window)
        first_deliveries = delivery.first_deliveries(periods, self.window)
        deduped_df = messages.join(
            with_shuffle_hint(first_deliveries), "ingest_id", "left_semi"
        )
        next_state_df = periods.filter(
            col("last_seen") >= clock.add_duration(now, -self.window)
        )
        return deduped_df.withColumn("is_open", lit(False)).unionByName(
            next_state_df.selectExpr(
                "digest", "last_seen AS arrival_ts", "true AS is_open"
            ),
            allowMissingColumns=True,
        )

    def results(self) -> DataFrame:
        return self.cases.settled_rows().drop("digest")


class CommandOutcomeStream(SingleTableStatefulJob):
    """Matches each reboot or rebirth command to the birth message sent in response.

    The state holds pending commands whose response window has not expired. They are reported as
    unanswered until a response arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: timedelta = commands.RESPONSE_WINDOW,
    ):
        schema = (
            "ingest_id bigint, ts timestamp, group_id string, node_id string, command string, "
            "birth_id bigint, delay_micros bigint"
        )
        super().__init__(spark, output, schema, "ts")
        self.window = window

    def step(self, messages: DataFrame, state_df: DataFrame, now: Column) -> DataFrame:
        decoded_df = decode_topics(messages)
        pending_df = state_df.selectExpr(
            *NODE_KEYS, "ts AS arrival_ts", "ingest_id", "command"
        )
        restart_commands = pending_df.unionByName(
            commands.find_restart_commands(decoded_df)
        )
        is_within_window = clock.add_duration("ts", self.window) >= now
        outcomes = commands.command_outcomes(restart_commands, decoded_df, self.window)
        return outcomes.withColumn("is_open", isnull("birth_id") & is_within_window)

    def results(self) -> DataFrame:
        return self.cases.all_rows()
