"""Dashboard tests for what unordered row comparisons miss: sort order, defaults, labels and errors."""

import math

import pytest

from ductflow.functions.clock import as_utc
from ductflow.operators import dashboard, panels
from ductflow.operators.dashboard import TimeRange
from ductflow.plans.dashboard import queries
from tests.support import START_SECONDS, at, create_dataframe, collect_rows

SORT_KEYS = {
    "sensor_timeseries": ("request", "ts"),
    "node_timeseries": ("request", "ts"),
    "alarm_timeseries": ("ts",),
    "latest_readings": ("request", "rank"),
    "recent_sensor_data": ("request", "rank"),
    "available_metrics": ("scope", "metric_name"),
    "available_nodes": ("node_id",),
    "available_devices": ("request", "device_id"),
}


@pytest.mark.parametrize("name", SORT_KEYS)
def test_rows_are_sorted_with_nulls_first(spark, odd_dir, name):
    result = getattr(queries, name)(spark, odd_dir).toArrow()
    rows = collect_rows(result.select(SORT_KEYS[name]))
    assert len(rows) > 2
    assert rows == sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )


@pytest.mark.parametrize("bounds", [(None, None), (0, 5), (5, 0), (5, None), (None, 5)])
def test_incomplete_time_range_defaults_to_last_24_hours(bounds):
    assert TimeRange.requested(*bounds, now=at()) == (as_utc(at(days=-1)), as_utc(at()))


def test_time_range_bounds_are_inclusive(spark):
    offsets = (-1, 0, 1000, 1001)
    readings = [(at(microseconds=n), "n", "d", "m", float(n)) for n in offsets]
    time_range = TimeRange.requested(START_SECONDS * 1000, START_SECONDS * 1000 + 1)
    series_df = dashboard.sensor_timeseries(
        create_dataframe(spark, readings, "sensor_data"), "m", time_range
    )
    assert collect_rows(series_df, "metric_value") == [(0,), (1000,)]


@pytest.mark.parametrize("days_later", [-9, 1, 2, 9])
def test_latest_readings_are_independent_of_current_time(spark, days_later):
    readings_df = create_dataframe(
        spark,
        [(at(days=n), "n", "d", "m", float(n)) for n in (-1, 0, 1)],
        "sensor_data",
    )
    latest_df = dashboard.latest_readings(readings_df, limit=2, now=at(days=days_later))
    assert collect_rows(latest_df, "rank", "metric_value") == [(1, 1), (2, 0)]


def test_negative_limit_raises_value_error(spark):
    with pytest.raises(ValueError, match="negative"):
        dashboard.latest_readings(create_dataframe(spark, [], "sensor_data"), limit=-1)


def test_series_label_omits_device_without_node(spark):
    node_device_pairs = ((None, None), ("n", None), ("n", "d"), ("", "d"))
    labels_df = spark.range(1).select(
        *(panels.series_label("m", *pair) for pair in node_device_pairs)
    )
    assert collect_rows(labels_df) == [("m", "m (n)", "m (n/d)", "m")]


def test_series_datapoints_sorts_by_timestamp_and_handles_empty_input(spark):
    points = [(at(seconds=1), 1.0), (at(), 2.0), (at(), None), (at(), math.nan)]
    series_df = create_dataframe(spark, points, "ts timestamp, value double")
    start_ms = START_SECONDS * 1000
    expected_points = [
        {"value": 2.0, "epoch_ms": start_ms},
        {"value": 1.0, "epoch_ms": start_ms + 1000},
    ]
    assert collect_rows(panels.series_datapoints(series_df, "m")) == [
        ("m", 2, expected_points)
    ]
    assert collect_rows(panels.series_datapoints(series_df.limit(0), "m")) == [
        ("m", 0, [])
    ]
