"""Alert episodes, alarm context and hourly summaries derived from stored node readings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from ductflow.functions import clock
from ductflow.functions.values import all_not_null, any_of, contains_any, is_finite
from ductflow.operators import series
from ductflow.operators.asof import asof_join
from ductflow.operators.rules import node_limit_conditions
from ductflow.operators.series import NODE_SERIES_KEYS
from ductflow.operators.timeline import Timeline
from ductflow.settings import DEFAULTS, MonitorSettings

HOURLY_SCHEMA = (
    "node_id string, metric_name string, hour_ts timestamp, day date, row_count bigint, "
    "alarm_rows bigint, value_count bigint, value_sum double, min_value double, max_value double"
)

_NODE_HOUR_KEYS = (*NODE_SERIES_KEYS, "hour_ts", "day")


def alert_episodes(
    node_data: DataFrame, settings: MonitorSettings = DEFAULTS
) -> DataFrame:
    """Group consecutive out-of-range readings into episodes, cleared by the next normal reading."""
    is_abnormal = any_of(node_limit_conditions("metric_value", settings).values())
    monitored_readings = node_data.filter(
        contains_any("metric_name", settings.node_limit_words)
    )
    runs = Timeline.of_readings(node_data, NODE_SERIES_KEYS).runs(
        series.deduplicate_readings(monitored_readings, NODE_SERIES_KEYS).withColumn(
            "abnormal", is_abnormal
        ),
        "abnormal",
        wanted=col("abnormal"),
        min_value=(F.min, "metric_value"),
        max_value=(F.max, "metric_value"),
    )
    return runs.selectExpr(
        *NODE_SERIES_KEYS,
        "run_start AS start_ts",
        "run_end AS last_ts",
        "next_start AS cleared_ts",
        "run_rows AS readings",
        "min_value",
        "max_value",
    )


def alarm_context(
    node_data: DataFrame,
    sensor_data: DataFrame,
    lookback: timedelta = timedelta(minutes=60),
) -> DataFrame:
    """Enrich active alarms with the node's latest room temperature and CO2 within ``lookback``."""
    active_alarms = node_data.filter("is_alarm AND metric_value != 0")
    alarms = series.deduplicate_readings(active_alarms, NODE_SERIES_KEYS)
    climate = series.pivot_metrics(
        sensor_data, ["node_id"], {"room_temp": series.ROOM_TEMP, "co2": series.CO2}
    )
    timestamps = node_data.select("ts").union(sensor_data.select("ts"))
    timeline = Timeline.of_readings(timestamps, ["node_id"])
    enriched_alarms = asof_join(alarms, climate, timeline, tolerance=lookback)
    return enriched_alarms.withColumnRenamed("metric_value", "alarm_value")


def compute_hourly_summaries(node_data: DataFrame) -> DataFrame:
    """Compute mergeable row, alarm and finite-value aggregates per node metric and UTC hour."""
    finite_value = when(is_finite("metric_value"), col("metric_value"))
    return (
        node_data.filter(all_not_null(*NODE_SERIES_KEYS))
        .withColumns(
            {
                "hour_ts": clock.period_start("ts", clock.HOUR),
                "day": clock.utc_day("ts"),
            }
        )
        .groupBy(*_NODE_HOUR_KEYS)
        .agg(
            count("*").alias("row_count"),
            count_if("is_alarm").alias("alarm_rows"),
            count(finite_value).alias("value_count"),
            F.sum(finite_value).alias("value_sum"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )


def merge_summaries(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge two :func:`compute_hourly_summaries` results into a summary of their combined input."""
    additive_cols = ("row_count", "alarm_rows", "value_count", "value_sum")
    return (
        earlier.unionByName(later)
        .groupBy(*_NODE_HOUR_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in additive_cols),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )
