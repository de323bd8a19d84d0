"""Format time series for dashboards as a ``target`` label with values at epoch milliseconds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    nullif,
    sort_array,
    struct,
    unix_millis,
    when,
)

from ductflow.functions import clock
from ductflow.functions.values import is_finite
from ductflow.operators.dashboard import TimeRange, count_alarms
from ductflow.operators.series import SERIES_KEYS, filter_valid_readings

ALARM_TARGET = "Alarms"


def series_label(
    metric_name: str,
    node: Column | str | None = None,
    device: Column | str | None = None,
) -> Column:
    """Build a label of the form ``metric``, ``metric (node)`` or ``metric (node/device)``.

    The device is omitted if there is no node.
    """
    node, device = (
        nullif(lit(name).cast("string"), lit("")) for name in (node, device)
    )
    suffix = concat(lit("("), concat_ws("/", node, device), lit(")"))
    return concat_ws(" ", lit(metric_name), when(node.isNotNull(), suffix))


def build_standard_panels(
    sensor_data: DataFrame,
    node_data: DataFrame,
    time_range: TimeRange,
    *,
    sensor_metric: str,
    node_metric: str,
) -> DataFrame:
    """Return one row per point for the device metric, node metric and alarm count panels."""
    node = col("node_id")
    device = col("device_id")
    device_points = _metric_points(
        time_range.of(sensor_data), sensor_metric, node, device
    )
    node_points = _metric_points(time_range.of(node_data), node_metric, node)
    return (
        device_points.selectExpr("'sensor' AS panel", "*")
        .unionByName(node_points.selectExpr("'node' AS panel", "*"))
        .unionByName(
            _alarm_points(node_data, time_range).selectExpr("'alarms' AS panel", "*")
        )
        .filter("value IS NOT NULL")
    )


def series_datapoints(series: DataFrame, target: Column | str) -> DataFrame:
    """Aggregate a two-column (time, value) DataFrame into one row, even if it is empty."""
    time_col, value_col = series.columns
    label = lit(target).alias("target")
    points = series.select(label, *_point(time_col, value_col))
    return pack_series(points, series.sparkSession.range(1).select(label))


def build_node_datapoints(
    sensor_data: DataFrame,
    node_data: DataFrame,
    time_range: TimeRange,
    *,
    sensor_metric: str,
    node_metric: str,
) -> DataFrame:
    """Build packed device metric and node metric series for each node, plus the alarm series."""
    node = col("node_id")
    points = _alarm_points(node_data, time_range)
    targets = node_data.sparkSession.range(1).select(lit(ALARM_TARGET).alias("target"))
    for df, metric in ((sensor_data, sensor_metric), (node_data, node_metric)):
        valid_df = df.filter(node != "")
        points = points.unionByName(
            _metric_points(time_range.of(valid_df), metric, node)
        )
        targets = targets.union(
            valid_df.select(node).distinct().select(series_label(metric, node))
        )
    return pack_series(points, targets)


def pack_series(points: DataFrame, targets: DataFrame) -> DataFrame:
    """Collect each target's finite points into a time-ordered array, which may be empty.

    Each series becomes a single row, so this is intended for the time range of one chart. For long
    ranges or high-frequency series, use :func:`downsampled_series` or the stored rollups.
    """
    finite_point = when(is_finite("value"), struct("epoch_ms", "value"))
    return (
        points.unionByName(targets, allowMissingColumns=True)
        .groupBy("target")
        .agg(sort_array(collect_list(finite_point)).alias("pairs"))
        .selectExpr(
            "target",
            "bigint(size(pairs)) AS points",
            "transform(pairs, p -> struct(p.value AS value, p.epoch_ms AS epoch_ms)) AS datapoints",
        )
    )


def downsampled_series(
    sensor_data: DataFrame, time_range: TimeRange, num_buckets: int
) -> DataFrame:
    """Downsample each series into ``num_buckets`` time buckets, one per pixel column of a chart.

    M4 aggregation (Jugel et al., VLDB 2014) keeps the first, last, minimum and maximum readings.
    This preserves spikes and gives at most four points per bucket, regardless of sampling rate.
    """
    start = clock.as_utc(time_range.start)
    end = clock.as_utc(time_range.end)
    bucket_micros = clock.to_micros(end - start) // num_buckets + 1
    bucket = call_function(
        "div", clock.micros_between(lit(start), "ts"), lit(bucket_micros)
    )
    reading = "struct(ts, metric_value)"
    extremes = f"""array_distinct(array(
        min({reading}), min_by({reading}, struct(metric_value, ts)),
        max({reading}), max_by({reading}, struct(metric_value, ts))))"""
    return (
        filter_valid_readings(time_range.of(sensor_data))
        .groupBy(bucket, *SERIES_KEYS)
        .agg(expr(extremes).alias("extremes"))
        .selectExpr(*SERIES_KEYS, "inline(extremes)")
    )


def _metric_points(df: DataFrame, metric_name: str, *label_cols: Column) -> DataFrame:
    label = series_label(metric_name, *label_cols).alias("target")
    metric_df = df.filter(col("metric_name") == metric_name)
    return metric_df.select(label, *_point("ts", "metric_value"))


def _alarm_points(node_data: DataFrame, time_range: TimeRange) -> DataFrame:
    label = lit(ALARM_TARGET).alias("target")
    return count_alarms(node_data, time_range).select(
        label, *_point("ts", "alarm_count")
    )


def _point(time_col: str, value_col: str) -> tuple[Column, Column]:
    return unix_millis(time_col).alias("epoch_ms"), col(value_col).cast("double").alias(
        "value"
    )
