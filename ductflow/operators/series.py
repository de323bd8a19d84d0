"""Time series operators for stored readings: rollups, resampling, pivots and CO2 exposure.

A series is identified by node, device and metric name. Unless documented otherwise, rows with a
null key or without a finite value are dropped, and rows with the same timestamp are deduplicated
by keeping the maximum value.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from ductflow.functions import clock
from ductflow.functions.values import all_not_null, any_of, is_finite
from ductflow.operators.timeline import Timeline

DEVICE_KEYS = ("node_id", "device_id")
SERIES_KEYS = (*DEVICE_KEYS, "metric_name")
NODE_SERIES_KEYS = ("node_id", "metric_name")

ROOM_TEMP = "Inputs/Room_temp"
OUTSIDE_TEMP = "Inputs/Outside_temp"
CO2 = "Inputs/CO2_ppm"

# Inclusive range of values that a working sensor can report.
PLAUSIBLE_RANGES = {ROOM_TEMP: (-10, 60), OUTSIDE_TEMP: (-60, 60), CO2: (0, 5000)}

# Maps each pivoted column name to its climate metric.
CLIMATE_COLUMNS = {
    "room_temp": ROOM_TEMP,
    "outside_temp": OUTSIDE_TEMP,
    "co2": CO2,
    "humidity": "Inputs/Humidity",
    "fan_rpm": "Inputs/Fan_rpm",
}


def filter_valid_readings(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Keep rows with non-null ``keys`` and a finite value, without deduplicating."""
    return df.filter(all_not_null(*keys) & is_finite("metric_value"))


def filter_plausible_readings(sensor_data: DataFrame, *metrics: str) -> DataFrame:
    """Keep valid readings of ``metrics`` whose value is within the metric's plausible range."""
    metric_name = col("metric_name")
    value = col("metric_value")
    in_range = any_of(
        (metric_name == metric) & value.between(*PLAUSIBLE_RANGES[metric])
        for metric in metrics
    )
    return filter_valid_readings(sensor_data).filter(in_range)


def deduplicate_readings(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return one reading per series and timestamp, keeping the maximum value."""
    return (
        filter_valid_readings(df, keys)
        .groupBy(*keys, "ts")
        .agg(F.max("metric_value").alias("metric_value"))
    )


def pivot_metrics(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per key and timestamp. ``columns`` maps output columns to metric names."""
    metric_name = col("metric_name")
    agg_exprs = [
        F.max(when(metric_name == metric, col("metric_value"))).alias(column)
        for column, metric in columns.items()
    ]
    return (
        filter_valid_readings(df, keys)
        .filter(metric_name.isin(*columns.values()))
        .groupBy(*keys, "ts")
        .agg(*agg_exprs)
    )


def pivot_device_climate(sensor_data: DataFrame) -> DataFrame:
    """Pivot climate metrics by device and exact timestamp, without forward filling."""
    return pivot_metrics(sensor_data, DEVICE_KEYS, CLIMATE_COLUMNS)


def current_values(sensor_data: DataFrame) -> DataFrame:
    """Return the latest reading for each series."""
    latest_df = (
        filter_valid_readings(sensor_data)
        .groupBy(*SERIES_KEYS)
        .agg(_latest().alias("latest"))
    )
    return latest_df.selectExpr(
        *SERIES_KEYS, "latest.ts", "latest.value AS metric_value"
    )


def compute_sensor_rollups(sensor_data: DataFrame) -> DataFrame:
    """Aggregate each series by UTC hour and day, without deduplicating.

    Daily rollups are derived from the hourly ones, so the raw data is scanned once.
    """
    hourly_df = (
        filter_valid_readings(sensor_data)
        .groupBy(clock.period_start("ts", clock.HOUR).alias("bucket_ts"), *SERIES_KEYS)
        .agg(
            count("*").alias("readings"),
            F.min("metric_value").alias("min_value"),
            F.max("metric_value").alias("max_value"),
            F.sum("metric_value").alias("total"),
            _earliest().alias("earliest"),
            _latest().alias("latest"),
        )
    )
    day_bucket = clock.period_start("bucket_ts", clock.DAY).alias("bucket_ts")
    daily_df = hourly_df.groupBy(day_bucket, *SERIES_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("readings", "total")),
        *(F.min(name).alias(name) for name in ("min_value", "earliest")),
        *(F.max(name).alias(name) for name in ("max_value", "latest")),
    )
    rollups_df = hourly_df.selectExpr("'hour' grain", "*").unionByName(
        daily_df.selectExpr("'day' grain", "*")
    )
    return rollups_df.selectExpr(
        *("grain", *SERIES_KEYS, "bucket_ts", "readings", "min_value", "max_value"),
        "total / readings AS mean_value",
        "-earliest.negated AS first_value",
        "latest.value AS last_value",
    )


def resample_series(
    sensor_data: DataFrame,
    day: date,
    *,
    step: timedelta = timedelta(minutes=15),
    tolerance: timedelta = timedelta(minutes=60),
) -> DataFrame:
    """Resample each series with a reading on the UTC ``day`` to a regular grid for that day.

    ``carried_value`` forward fills the previous reading, and ``interpolated_value`` interpolates
    linearly between it and the next. Only readings within ``tolerance`` of a grid point are used.
    Each time bucket is pre-aggregated to its first and last reading, so the grid size bounds the
    number of rows per series.
    """
    if clock.DAY % step:
        raise ValueError(f"a step of {step} does not divide a day")
    first_point = clock.utc_midnight(day)
    last_point = first_point + clock.DAY - step
    in_time_range = col("ts").between(
        first_point - tolerance, last_point + max(tolerance, step)
    )
    buckets_df = (
        filter_valid_readings(sensor_data.filter(in_time_range))
        .groupBy(clock.period_start("ts", step).alias("cell"), *SERIES_KEYS)
        .agg(_earliest().alias("earliest"), _latest().alias("latest"))
        .withColumn("earliest", expr("struct(earliest.ts, -earliest.negated AS value)"))
    )

    # Each bucket covers the grid points since the previous bucket; the last also covers the rest.
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("cell")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start = greatest(
        clock.add_duration(lag("cell").over(series_window), step), lit(first_point)
    )
    is_last = lead("cell").over(series_window).isNull()
    end = least(when(~is_last, col("cell")), lit(last_point))
    spans_df = buckets_df.withColumns(
        {
            "on_day": bool_or(col("cell").between(first_point, last_point)).over(
                unbounded_window
            ),
            "earlier": lag("latest").over(series_window),
            "start": unix_micros(start),
            "end": unix_micros(end),
        }
    ).filter("on_day AND start <= end")
    grid_df = spans_df.selectExpr(
        "*", f"explode(sequence(start, end, {clock.to_micros(step)}L)) AS point"
    ).selectExpr(
        *SERIES_KEYS,
        "point",
        """CASE WHEN point > unix_micros(cell) THEN latest
                WHEN point = unix_micros(earliest.ts) THEN earliest ELSE earlier END AS previous""",
        "if(point <= unix_micros(cell), earliest, NULL) AS next",
    )

    prev_gap = col("point") - unix_micros("previous.ts")
    next_gap = unix_micros("next.ts") - col("point")
    prev_value = when(prev_gap <= clock.to_micros(tolerance), col("previous.value"))
    next_value = when(next_gap <= clock.to_micros(tolerance), col("next.value"))
    interpolated = prev_value + (next_value - prev_value) * (
        prev_gap / (prev_gap + next_gap)
    )
    return grid_df.select(
        *SERIES_KEYS,
        timestamp_micros("point").alias("grid_ts"),
        prev_value.alias("carried_value"),
        when(prev_gap == 0, prev_value)
        .otherwise(interpolated)
        .alias("interpolated_value"),
    )


def co2_exposure(
    sensor_data: DataFrame,
    limit: float = 1000.0,
    max_hold: timedelta = timedelta(minutes=60),
) -> DataFrame:
    """Compute time above the CO2 ``limit`` and the time-weighted mean per device and UTC day.

    Each reading applies until the next one, for at most ``max_hold``, and its interval is split at
    midnight. Time weighting prevents a burst of readings from outweighing a sparsely sampled hour.
    """
    readings = deduplicate_readings(
        filter_plausible_readings(sensor_data, CO2), DEVICE_KEYS
    )
    end_ts = least("next_ts", clock.add_duration("ts", max_hold))
    days = sequence(
        clock.utc_day("ts"),
        clock.utc_day(clock.add_duration(end_ts, -clock.MICROSECOND)),
    )
    duration_micros = clock.micros_between(
        greatest("ts", clock.day_start("day")),
        least(end_ts, clock.day_start(date_add("day", 1))),
    )
    minutes = col("held") / clock.to_micros(clock.MINUTE)
    ppm = col("metric_value")
    return (
        Timeline.of_readings(sensor_data, DEVICE_KEYS)
        .neighbours(readings, following={"next_ts": "ts"})
        .withColumn("day", explode(days))
        .withColumn("held", duration_micros)
        .groupBy(*DEVICE_KEYS, "day")
        .agg(
            F.sum(minutes).alias("measured_minutes"),
            F.sum(when(ppm > limit, minutes).otherwise(0)).alias("minutes_over_limit"),
            (F.sum(ppm * minutes) / F.sum(minutes)).alias("mean_ppm"),
            F.max(ppm).alias("max_ppm"),
        )
    )


def _earliest() -> Column:
    """Aggregate to the earliest reading. The value is negated so ties resolve to the maximum."""
    return expr("min(struct(ts, -metric_value AS negated))")


def _latest() -> Column:
    return expr("max(struct(ts, metric_value AS value))")
