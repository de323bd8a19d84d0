"""Standard dashboard queries.

When a panel issues several requests, their results are unioned and numbered in ``request``.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, timestamp_millis

from ductflow.jobs.requests import Request, answer
from ductflow.operators import dashboard, panels, views
from ductflow.operators.dashboard import TimeRange
from ductflow.operators.series import CO2, ROOM_TEMP
from ductflow.plans.common import REPORT_TIME, ensure_ingested
from ductflow.sources.inputs import read_input

MAIN_NODE = "gw-central"
MAIN_DEVICE = "ahu-main"
BOARD_TEMP = "Inputs/Board_Temperature"

# Time range of the weekly panels in epoch milliseconds: 1 to 8 March 2025.
WEEK_FROM_MS = 1_740_787_200_000
WEEK_TO_MS = 1_741_392_000_000
# Time range of the sample store requests: 5 to 9 March 2025.
FOUR_DAYS = {"from_ms": 1_741_132_800_000, "to_ms": 1_741_478_400_000}

# Shared result schema for all request types: output column -> (data type, *source aliases).
_SHARED_COLUMNS = {
    "rank": ("int",),
    "ts": ("timestamp",),
    "node_id": ("string", "node_name"),
    "device_id": ("string", "device_name"),
    "name": ("string", "table_name", "metric_name"),
    "value": ("double", "readings", "metric_value", "alarm_count"),
}


def sensor_timeseries(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return a week of fleet room temperatures and a day of the main device's CO2 and fan speed."""
    sensor_df = read_input(spark, data_dir, "sensor_data")
    week = TimeRange.requested(WEEK_FROM_MS, WEEK_TO_MS)
    default_start_range = TimeRange.requested(0, WEEK_TO_MS, now=now)
    last_day = TimeRange.requested(now=now)
    return _union_numbered_results(
        dashboard.sensor_timeseries(sensor_df, ROOM_TEMP, week),
        dashboard.sensor_timeseries(
            sensor_df,
            CO2,
            default_start_range,
            node_id=MAIN_NODE,
            device_id=MAIN_DEVICE,
        ),
        dashboard.sensor_timeseries(
            sensor_df, "Inputs/Fan_rpm", last_day, node_id="", device_id=MAIN_DEVICE
        ),
    )


def node_timeseries(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return a week of fleet board temperatures and a day of the main node's plant CO2."""
    node_df = read_input(spark, data_dir, "node_data")
    week = TimeRange.requested(WEEK_FROM_MS, WEEK_TO_MS)
    default_end_range = TimeRange.requested(WEEK_FROM_MS, now=now)
    return _union_numbered_results(
        dashboard.node_timeseries(node_df, BOARD_TEMP, week),
        dashboard.node_timeseries(
            node_df, "Inputs/Plant_CO2", default_end_range, node_id=MAIN_NODE
        ),
    )


def alarm_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alarm rows per exact timestamp over the week."""
    week = TimeRange.requested(WEEK_FROM_MS, WEEK_TO_MS)
    return dashboard.alarm_timeseries(read_input(spark, data_dir, "node_data"), week)


def series_datapoints(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the last day of alarms and per-node temperatures as labelled datapoint arrays."""
    return panels.build_node_datapoints(
        read_input(spark, data_dir, "sensor_data"),
        read_input(spark, data_dir, "node_data"),
        TimeRange.requested(now=now),
        sensor_metric=ROOM_TEMP,
        node_metric=BOARD_TEMP,
    )


def downsampled_series(
    spark: SparkSession, data_dir: str, columns: int = 56
) -> DataFrame:
    """Downsample a week of each series to a bounded-size sparkline, preserving spikes."""
    week = TimeRange.requested(WEEK_FROM_MS, WEEK_TO_MS)
    return panels.downsampled_series(
        read_input(spark, data_dir, "sensor_data"), week, columns
    )


def latest_readings(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the latest 100 device readings for the fleet and for the main node."""
    sensor_df = read_input(spark, data_dir, "sensor_data")
    return _union_numbered_results(
        dashboard.latest_readings(sensor_df, now=now),
        dashboard.latest_readings(sensor_df, node_id=MAIN_NODE, now=now),
    )


def recent_sensor_data(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the latest readings for the fleet (last day) and the main device (last 12 hours)."""
    sensor_df = read_input(spark, data_dir, "sensor_data")
    return _union_numbered_results(
        dashboard.recent_sensor_data(sensor_df, now=now),
        dashboard.recent_sensor_data(
            sensor_df, hours=12, limit=50, device_id=MAIN_DEVICE, now=now
        ),
    )


def available_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available metric names, separately for devices and nodes."""
    return dashboard.available_metrics(
        read_input(spark, data_dir, "sensor_data"),
        read_input(spark, data_dir, "node_data"),
    )


def available_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available nodes."""
    return dashboard.available_nodes(read_input(spark, data_dir, "sensor_data"))


def available_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available devices for the fleet and for the main node."""
    sensor_df = read_input(spark, data_dir, "sensor_data")
    return _union_numbered_results(
        dashboard.available_devices(sensor_df),
        dashboard.available_devices(sensor_df, node_id=MAIN_NODE),
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Ingest messages and build the three standard panels from the last day of stored readings."""
    readings = ensure_ingested(spark, data_dir, output).readings.read()
    return panels.build_standard_panels(
        views.sensor_view(readings),
        views.node_view(readings),
        TimeRange.requested(now=now),
        sensor_metric=ROOM_TEMP,
        node_metric=BOARD_TEMP,
    )


def query_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Populate a store once, run seven request types and union the results in a shared schema."""
    store = ensure_ingested(spark, data_dir, output)
    requests = (
        Request("table_statistics"),
        Request("recent_metric_rows", "Fan_RPM", hours=48, limit=500, now=now),
        Request(
            "sensor_timeseries", "Inputs/Outside_temp", device=MAIN_DEVICE, **FOUR_DAYS
        ),
        Request("node_timeseries", "Inputs/Plant_CO2", **FOUR_DAYS),
        Request("alarm_timeseries", **FOUR_DAYS),
        Request("latest_readings", node=MAIN_NODE, limit=20, now=now),
        Request("available_devices"),
    )
    return _union_numbered_results(
        *(_to_shared_schema(answer(store, request)) for request in requests)
    )


def _to_shared_schema(df: DataFrame) -> DataFrame:
    if "epoch_ms" in df.columns:
        df = df.withColumn("ts", timestamp_millis("epoch_ms"))
    columns = []
    for name, (data_type, *aliases) in _SHARED_COLUMNS.items():
        source_columns = [column for column in (name, *aliases) if column in df.columns]
        columns.append(coalesce(*source_columns, lit(None)).cast(data_type).alias(name))
    return df.select(columns)


def _union_numbered_results(*results: DataFrame) -> DataFrame:
    numbered_results = (
        df.select(lit(request_number).alias("request"), "*")
        for request_number, df in enumerate(results, start=1)
    )
    return reduce(DataFrame.unionByName, numbered_results)
