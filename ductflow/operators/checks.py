"""Periodic fleet-wide checks of message rates and of registered and stale node counts.

Checks run at *ticks*, the epoch-aligned multiples of the check interval. Each tick covers the
messages that arrived strictly before it. Using arrival times rather than wall-clock time makes
every run deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from ductflow.functions import clock
from ductflow.operators.liveness import first_stale_tick
from ductflow.operators.timeline import Timeline
from ductflow.operators.topics import COMMAND_ROUTES, DATA_ROUTES, is_on_route
from ductflow.settings import DEFAULTS, MonitorSettings
from ductflow.sources.scratch import checkpointed


def final_tick(messages: DataFrame, settings: MonitorSettings = DEFAULTS) -> Column:
    """Return the first tick after the last message, as a scalar subquery."""
    return messages.agg(
        clock.period_end(F.max("arrival_ts"), settings.check_interval)
    ).scalar()


def traffic_counts() -> list[Column]:
    """Return aggregates that count ``commands`` and ``data_messages``, regardless of payload."""
    return [
        count_if(is_on_route(*COMMAND_ROUTES)).alias("commands"),
        count_if(is_on_route(*DATA_ROUTES)).alias("data_messages"),
    ]


def count_traffic_per_tick(
    decoded: DataFrame, settings: MonitorSettings = DEFAULTS
) -> DataFrame:
    """Count fleet traffic in the interval before each ``tick``, omitting empty intervals."""
    tick = clock.period_end("arrival_ts", settings.check_interval).alias("tick")
    return decoded.groupBy(tick).agg(*traffic_counts())


def flag_rates(traffic: DataFrame, settings: MonitorSettings = DEFAULTS) -> DataFrame:
    """Add ``command_alert`` and ``data_alert`` flags for counts that exceed their limits."""
    return traffic.withColumns(
        {
            "command_alert": col("commands") > settings.max_commands,
            "data_alert": col("data_messages") > settings.max_data_messages,
        }
    )


def rate_alerts(traffic: DataFrame, settings: MonitorSettings = DEFAULTS) -> DataFrame:
    """Return one alert per tick and exceeded rate limit."""
    return (
        flag_rates(traffic, settings)
        .selectExpr(
            "tick AS ts",
            """stack(2,
                command_alert, 'command_rate', 'security', 'error', commands,
                data_alert, 'data_rate', 'security', 'warning', data_messages
            ) AS (fired, rule, channel, level, message_count)""",
        )
        .filter("fired")
        .drop("fired")
    )


def periodic_checks(
    traffic: DataFrame, sessions: DataFrame, settings: MonitorSettings = DEFAULTS
) -> DataFrame:
    """Return one row per tick from the first message to the last, including ticks with no traffic.

    Node counts are running totals of +1/-1 deltas emitted when a session enters or leaves a state,
    so the cost is O(sessions + ticks) rather than O(sessions * ticks). ``traffic`` is read twice
    and should be checkpointed. Sessions may start before its first tick.
    """
    interval = settings.check_interval
    deltas = sessions.select(
        clock.period_end("birth_ts", interval).alias("up"),
        first_stale_tick(settings).alias("stale"),
        clock.period_end("end_ts", interval).alias("down"),
    ).selectExpr(
        """stack(3,
            up, 1, 0,
            if(stale >= down, NULL, stale), 0, 1,
            down, -1, if(stale < down, -1, 0)
        ) AS (tick, registered_step, stale_step)"""
    )
    first_micros, last_micros = traffic.agg(
        F.min(unix_micros("tick")), F.max(unix_micros("tick"))
    ).first()
    first_micros, end_micros = (
        (0, 0) if first_micros is None else (first_micros, last_micros + 1)
    )
    ticks = traffic.sparkSession.range(
        first_micros, end_micros, clock.to_micros(interval)
    ).select(timestamp_micros("id").alias("tick"))
    deltas = deltas.filter(unix_micros("tick") < end_micros).withColumn(
        "tick", greatest("tick", timestamp_micros(lit(first_micros)))
    )
    count_cols = ("registered_step", "stale_step", "commands", "data_messages")
    per_tick = (
        ticks.unionByName(traffic, allowMissingColumns=True)
        .unionByName(deltas, allowMissingColumns=True)
        .groupBy("tick")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
    )
    running_totals = Timeline((), ["tick"], clock.utc_day("tick")).running_total(
        checkpointed(per_tick),
        registered_nodes="registered_step",
        stale_nodes="stale_step",
    )
    checks = running_totals.select(
        "tick", "registered_nodes", "stale_nodes", "commands", "data_messages"
    )
    return flag_rates(checks, settings)
