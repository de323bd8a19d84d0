"""Dashboard queries: time ranges, latest rows, filter options and alarm counts.

The queries accept any DataFrame with the ``sensor_data`` or ``node_data`` schema. If it has a
``day`` column, time bounds are also applied to that column to enable partition pruning.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    lit,
    row_number,
    unix_millis,
)

from ductflow.functions.clock import EPOCH, as_utc
from ductflow.operators.views import get_metric_rows

DEFAULT_HOURS = 24
DEFAULT_LIMIT = 100

_SENSOR_COLUMNS = ("ts", "node_id", "device_id", "metric_name", "metric_value")


class TimeRange(NamedTuple):
    """An inclusive range from ``start`` to ``end``, open-ended when ``end`` is None."""

    start: datetime
    end: datetime | None = None

    @classmethod
    def requested(
        cls,
        from_ms: int | None = None,
        to_ms: int | None = None,
        *,
        now: datetime | None = None,
    ) -> "TimeRange":
        """Build a range from epoch milliseconds, or the last 24 hours if a bound is None or 0."""
        if from_ms and to_ms:
            return cls(
                *(EPOCH + timedelta(milliseconds=bound) for bound in (from_ms, to_ms))
            )
        end = as_utc(now)
        return cls(end - timedelta(hours=DEFAULT_HOURS), end)

    @classmethod
    def lookback(cls, hours: float, *, now: datetime | None = None) -> "TimeRange":
        """Build an open-ended range starting ``hours`` ago, which includes future-dated rows."""
        return cls(as_utc(now) - timedelta(hours=hours))

    def of(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``ts`` is within the range."""
        has_day_column = "day" in df.columns
        start = as_utc(self.start)
        in_range = col("ts") >= start
        if has_day_column:
            in_range &= col("day") >= start.date()
        if self.end is not None:
            end = as_utc(self.end)
            in_range &= col("ts") <= end
            if has_day_column:
                in_range &= col("day") <= end.date()
        return df.filter(in_range)


def sensor_timeseries(
    sensor_data: DataFrame,
    metric_name: str,
    time_range: TimeRange,
    *,
    node_id: str | None = None,
    device_id: str | None = None,
) -> DataFrame:
    """Return a device metric's time series. A None or empty node or device ID matches all."""
    df = _filter_by_values(
        time_range.of(sensor_data), node_id=node_id, device_id=device_id
    )
    return _select_series(df, metric_name)


def node_timeseries(
    node_data: DataFrame,
    metric_name: str,
    time_range: TimeRange,
    *,
    node_id: str | None = None,
) -> DataFrame:
    """Return a node metric's time series. A None or empty ``node_id`` matches all nodes."""
    return _select_series(
        _filter_by_values(time_range.of(node_data), node_id=node_id), metric_name
    )


def count_alarms(node_data: DataFrame, time_range: TimeRange) -> DataFrame:
    """Count alarm rows per exact timestamp, regardless of value. The result is unordered."""
    alarms = time_range.of(node_data).filter("is_alarm")
    return alarms.groupBy("ts").agg(count("*").alias("alarm_count"))


def alarm_timeseries(node_data: DataFrame, time_range: TimeRange) -> DataFrame:
    """Return :func:`count_alarms` ordered by timestamp."""
    return count_alarms(node_data, time_range).orderBy("ts")


def latest_readings(
    sensor_data: DataFrame,
    *,
    node_id: str | None = None,
    limit: int = DEFAULT_LIMIT,
    now: datetime | None = None,
) -> DataFrame:
    """Return the latest device readings overall (not per sensor), with epoch millisecond times.

    ``now`` only narrows the scan and never changes the result. If the 24-hour lookback already has
    ``limit`` rows, older rows cannot qualify and are not read.
    """
    df = _filter_by_values(sensor_data, node_id=node_id)
    recent = TimeRange.lookback(DEFAULT_HOURS, now=now).of(df)
    has_enough_rows = limit > 0 and len(recent.select(lit(1)).take(limit)) == limit
    latest = _newest(recent if has_enough_rows else df, _SENSOR_COLUMNS, limit)
    return latest.select(
        "rank", unix_millis("ts").alias("epoch_ms"), *_SENSOR_COLUMNS[1:]
    )


def recent_sensor_data(
    sensor_data: DataFrame,
    *,
    hours: float = DEFAULT_HOURS,
    limit: int = DEFAULT_LIMIT,
    device_id: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Return the latest readings across all metrics within the lookback window."""
    df = _filter_by_values(
        TimeRange.lookback(hours, now=now).of(sensor_data), device_id=device_id
    )
    return _newest(df, _SENSOR_COLUMNS, limit).select("rank", *_SENSOR_COLUMNS)


def recent_metric_rows(
    readings: DataFrame,
    catalog: DataFrame,
    name: str,
    *,
    hours: float = DEFAULT_HOURS,
    limit: int = DEFAULT_LIMIT,
    now: datetime | None = None,
) -> DataFrame:
    """Return the latest rows of one metric table within the lookback window."""
    df = TimeRange.lookback(hours, now=now).of(get_metric_rows(readings, catalog, name))
    return _newest(df, ("ts", "ingest_id", "pos"), limit).select(
        "rank", *df.columns[:4]
    )


def available_metrics(sensor_data: DataFrame, node_data: DataFrame) -> DataFrame:
    """Return the sorted, distinct metric names for each ``scope`` (sensor or node)."""
    sensor_metrics = sensor_data.select(lit("sensor").alias("scope"), "metric_name")
    node_metrics = node_data.select(lit("node").alias("scope"), "metric_name")
    return (
        sensor_metrics.unionByName(node_metrics)
        .distinct()
        .orderBy("scope", "metric_name")
    )


def available_nodes(sensor_data: DataFrame) -> DataFrame:
    """Return the sorted IDs of nodes that have device readings."""
    return sensor_data.select("node_id").distinct().orderBy("node_id")


def available_devices(
    sensor_data: DataFrame, *, node_id: str | None = None
) -> DataFrame:
    """Return the sorted, non-empty IDs of devices that have readings."""
    device_readings = _filter_by_values(sensor_data, node_id=node_id).filter(
        "device_id != ''"
    )
    return device_readings.select("device_id").distinct().orderBy("device_id")


def _filter_by_values(df: DataFrame, **filters: str | None) -> DataFrame:
    for column, value in filters.items():
        if value:
            df = df.filter(col(column) == value)
    return df


def _select_series(df: DataFrame, metric_name: str) -> DataFrame:
    metric_rows = df.filter(col("metric_name") == metric_name)
    return metric_rows.select("ts", "metric_value").orderBy("ts")


def _newest(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the top rows with a ``rank``. Each task keeps only ``limit`` rows before ranking."""
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    descending = [desc_nulls_last(name) for name in order_by]
    top_rows = df.orderBy(*descending).limit(limit)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*descending)))
