"""Node liveness derived from birth (NBIRTH) and death (NDEATH) messages.

State depends only on topics and arrival order: a birth registers its node even with a malformed
payload, a second birth replaces the first, and neither data nor inactivity changes the state.
Payloads are never read, and all operations over a node's history run on a sliced timeline.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    isnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from ductflow.functions import clock
from ductflow.operators.slices import build_time_slice_column
from ductflow.operators.timeline import Timeline
from ductflow.operators.topics import (
    LIFECYCLE_ROUTES,
    MESSAGE_ORDER,
    NODE_KEYS,
    is_on_route,
)
from ductflow.settings import DEFAULTS, MonitorSettings

HEADER_COLUMNS = (*NODE_KEYS, *MESSAGE_ORDER, "route", "slice")


def with_slices(messages: DataFrame) -> DataFrame:
    """Add the ``slice`` column that partitions message and session timelines, if it is missing."""
    if "slice" in messages.columns:
        return messages
    return messages.withColumn(
        "slice", build_time_slice_column(messages, MESSAGE_ORDER)
    )


def message_timeline(*extra_keys: str) -> Timeline:
    """Return a timeline of each node's messages in arrival order."""
    return Timeline((*NODE_KEYS, *extra_keys), MESSAGE_ORDER, col("slice"))


def session_timeline() -> Timeline:
    """Return a timeline of each node's sessions ordered by birth time."""
    return Timeline(NODE_KEYS, ("birth_ts", "birth_id"), col("slice"))


def node_state(decoded: DataFrame) -> DataFrame:
    """Add the node's state immediately before each message.

    ``last_change`` is NBIRTH, NDEATH or null. ``birth_id`` and ``birth_ts`` identify the active
    session, so a birth never references itself and a death references the session that it ends.
    """
    state_change = when(is_on_route(*LIFECYCLE_ROUTES), struct("route", *MESSAGE_ORDER))
    return (
        message_timeline()
        .last_before(
            with_slices(decoded).withColumn("_change", state_change), _before="_change"
        )
        .selectExpr(
            *decoded.columns,
            "_before.route AS last_change",
            "if(_before.route = 'NBIRTH', _before.ingest_id, NULL) AS birth_id",
            "if(_before.route = 'NBIRTH', _before.arrival_ts, NULL) AS birth_ts",
        )
    )


def unregistered_data(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return node data sent before any birth or after a death. Device data is not checked."""
    node_messages = with_slices(decoded).filter(is_on_route("NDATA", *LIFECYCLE_ROUTES))
    return (
        node_state(node_messages.select(*HEADER_COLUMNS, *keep))
        .filter("route = 'NDATA' AND birth_id IS NULL")
        .selectExpr(
            "ingest_id",
            "arrival_ts AS ts",
            *NODE_KEYS,
            "if(last_change IS NULL, 'no_birth', 'after_death') AS cause",
            *keep,
        )
    )


def node_sessions(
    decoded: DataFrame, keep: Sequence[str] = (), keep_end: Sequence[str] = ()
) -> DataFrame:
    """Build one session per birth, ending at the node's next birth or death.

    ``end_reason`` is rebirth, death or open, and ``end_id`` identifies the closing message.
    ``was_down`` is true if the node was unregistered before this birth. ``keep`` lists extra birth
    columns to retain, and ``keep_end`` lists closing message columns to retain as ``end_*``.
    """
    end_columns = {f"end_{name}": name for name in keep_end}
    transitions = message_timeline().neighbours(
        with_slices(decoded)
        .filter(is_on_route(*LIFECYCLE_ROUTES))
        .select(*HEADER_COLUMNS, *keep, *keep_end),
        previous={"previous_route": "route"},
        following={
            "end_ts": "arrival_ts",
            "end_id": "ingest_id",
            "end_route": "route",
            **end_columns,
        },
    )
    return transitions.filter("route = 'NBIRTH'").selectExpr(
        "ingest_id AS birth_id",
        *NODE_KEYS,
        "arrival_ts AS birth_ts",
        "end_ts",
        "CASE end_route WHEN 'NBIRTH' THEN 'rebirth' WHEN 'NDEATH' THEN 'death' ELSE 'open' END"
        " AS end_reason",
        "end_id",
        "NOT previous_route <=> 'NBIRTH' AS was_down",
        "slice",
        *keep,
        *end_columns,
    )


def died_early(settings: MonitorSettings = DEFAULTS) -> Column:
    """Return true for sessions that ended in a death before the minimum expected uptime."""
    uptime = clock.micros_between("birth_ts", "end_ts")
    return (col("end_reason") == "death") & (
        uptime < clock.to_micros(settings.min_uptime)
    )


def death_rule(settings: MonitorSettings = DEFAULTS) -> Column:
    """Return the event name for the death that ended a session."""
    return when(died_early(settings), "unexpected_death").otherwise("normal_shutdown")


def build_node_death_events(
    sessions: DataFrame, settings: MonitorSettings = DEFAULTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Build an unexpected-death or normal-shutdown event for each death of a registered node."""
    is_unexpected = died_early(settings)
    return sessions.filter("end_reason = 'death'").select(
        col("end_id").alias("ingest_id"),
        col("end_ts").alias("ts"),
        when(is_unexpected, "security").otherwise("sparkplug").alias("channel"),
        when(is_unexpected, "error").otherwise("info").alias("level"),
        death_rule(settings).alias("rule"),
        *NODE_KEYS,
        clock.minutes_between("birth_ts", "end_ts").alias("uptime_minutes"),
        *keep,
    )


def stale_nodes(
    decoded: DataFrame,
    settings: MonitorSettings = DEFAULTS,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Return the nodes registered as of ``now`` whose latest birth is stale."""
    now = clock.as_utc(now)
    return (
        decoded.filter(is_on_route(*LIFECYCLE_ROUTES) & (col("arrival_ts") < now))
        .groupBy(*NODE_KEYS)
        .agg(F.max(struct(*MESSAGE_ORDER, "route")).alias("last"))
        .filter("last.route = 'NBIRTH'")
        .select(*NODE_KEYS, col("last.arrival_ts").alias("birth_ts"))
        .filter(col("birth_ts") <= now - settings.stale_age)
        .withColumn("minutes_since_birth", clock.minutes_between("birth_ts", lit(now)))
    )


def first_stale_tick(settings: MonitorSettings = DEFAULTS) -> Column:
    """Return the time of the first periodic check at which the birth at ``birth_ts`` is stale."""
    last_fresh_ts = clock.add_duration(
        "birth_ts", settings.stale_age - clock.MICROSECOND
    )
    return clock.period_end(last_fresh_ts, settings.check_interval)


def stale_periods(
    sessions: DataFrame, until: Column, settings: MonitorSettings = DEFAULTS
) -> DataFrame:
    """Summarize the staleness warnings from checks up to ``until`` in one row per session.

    Warnings are counted arithmetically rather than materialized. A check exactly at a session's
    end still warns, because the closing message is not yet visible to it.
    """
    interval = settings.check_interval
    ticks = {
        "first_tick": first_stale_tick(settings),
        "last_tick": clock.period_start(least("end_ts", until), interval),
    }
    first_period, last_period = (clock.period_number(tick, interval) for tick in ticks)
    return (
        sessions.withColumns(ticks)
        .filter("first_tick <= last_tick")
        .select(
            "birth_id",
            *NODE_KEYS,
            *ticks,
            (last_period - first_period + 1).alias("warnings"),
            clock.minutes_between("birth_ts", "last_tick").alias("max_minutes"),
        )
    )


def crash_loops(
    sessions: DataFrame, settings: MonitorSettings = DEFAULTS, *, min_crashes: int = 2
) -> DataFrame:
    """Find runs of consecutive crashed sessions, regardless of the time between them."""
    runs = session_timeline().runs(
        sessions.withColumn("crashed", died_early(settings)),
        "crashed",
        wanted=col("crashed") & (col("run_rows") >= min_crashes),
        first=(F.min, struct("birth_ts", "birth_id")),
        end_ts=(F.max, "end_ts"),
    )
    return runs.selectExpr(
        "first.birth_id AS first_birth_id",
        *NODE_KEYS,
        "run_start AS start_ts",
        "end_ts",
        "run_rows AS crashes",
    )


def node_availability(sessions: DataFrame, *, now: datetime | None = None) -> DataFrame:
    """Compute each node's uptime, births and deaths per UTC day from its first birth to ``now``."""
    now = clock.as_utc(now)
    last_day = lit((now - clock.MICROSECOND).date())
    uptime_start = greatest("birth_ts", clock.day_start("day"))
    uptime_end = least("end_ts", lit(now), clock.day_start(date_add("day", 1)))
    ended_in_death = (col("end_reason") == "death") & (col("end_ts") < now)

    # A node's sessions do not overlap, so this gives at most one row per session and node-day.
    session_days = sequence(
        clock.utc_day("birth_ts"), least(clock.utc_day("end_ts"), last_day)
    )
    active_days = (
        sessions.filter(col("birth_ts") < now)
        .withColumn("day", explode(session_days))
        .groupBy(*NODE_KEYS, "day")
        .agg(
            F.sum(clock.micros_between(uptime_start, uptime_end)).alias("up_micros"),
            count_if(clock.utc_day("birth_ts") == col("day")).alias("births"),
            count_if(ended_in_death & (clock.utc_day("end_ts") == col("day"))).alias(
                "deaths"
            ),
        )
        .withColumnRenamed("day", "active_day")
    )
    next_active = lead("active_day").over(
        Window.partitionBy(*NODE_KEYS).orderBy("active_day")
    )
    return (
        active_days.withColumn(
            "down_until", coalesce(date_sub(next_active, 1), last_day)
        )
        .withColumn("day", explode(sequence("active_day", "down_until")))
        .selectExpr(
            *NODE_KEYS,
            "day",
            "if(day = active_day, up_micros, 0) AS up_micros",
            f"if(day = active_day, up_micros, 0) / {clock.to_micros(clock.DAY)} AS availability",
            "if(day = active_day, births, 0) AS births",
            "if(day = active_day, deaths, 0) AS deaths",
        )
    )


def node_reliability(
    sessions: DataFrame,
    settings: MonitorSettings = DEFAULTS,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Compute each node's mean uptime per death and its time to recovery.

    Uptime includes all sessions, even those that end in a rebirth or are still open at ``now``.
    An outage lasts from a death to the node's next birth. An ongoing outage is excluded from the
    statistics and sets ``is_down`` to true.
    """
    ended_in_death = col("end_reason") == "death"
    micros_per_minute = clock.to_micros(clock.MINUTE)
    session_end = coalesce("end_ts", greatest("birth_ts", lit(clock.as_utc(now))))
    uptime = F.sum(clock.micros_between("birth_ts", session_end)) / micros_per_minute
    outage = when(
        ended_in_death,
        clock.micros_between("end_ts", "next_birth_ts") / micros_per_minute,
    )
    return (
        session_timeline()
        .neighbours(sessions, following={"next_birth_ts": "birth_ts"})
        .groupBy(*NODE_KEYS)
        .agg(
            count("*").alias("births"),
            count_if(ended_in_death).alias("deaths"),
            count_if(died_early(settings)).alias("unexpected_deaths"),
            try_divide(uptime, count_if(ended_in_death)).alias("mean_uptime_minutes"),
            avg(outage).alias("mean_outage_minutes"),
            F.max(outage).alias("max_outage_minutes"),
            bool_or(ended_in_death & isnull("next_birth_ts")).alias("is_down"),
        )
    )
