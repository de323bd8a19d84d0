"""Finding sensors that misbehave: silent, stuck, or far from their own recent values."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    regr_sxx,
    regr_sxy,
    when,
)

from ductflow.functions import clock
from ductflow.functions.values import all_not_null, is_finite
from ductflow.operators import histogram
from ductflow.operators.series import DEVICE_KEYS, SERIES_KEYS, deduplicate_readings
from ductflow.operators.timeline import Timeline


def device_silences(
    sensor_data: DataFrame,
    *,
    now: datetime | None = None,
    min_silence: timedelta = timedelta(minutes=60),
    min_intervals: int = 3,
) -> DataFrame:
    """Gaps in a device's reports longer than ``min_silence`` and ``min_intervals`` usual ones.

    The usual interval is the device's median gap. A silence that lasts until ``now`` has no
    ``resumed_ts``.
    """
    now = clock.as_utc(now)
    reports = sensor_data.filter(all_not_null(*DEVICE_KEYS) & (col("ts") <= now))
    gaps = (
        Timeline.of_readings(sensor_data, DEVICE_KEYS)
        .neighbours(
            reports.select(*DEVICE_KEYS, "ts").distinct(),
            following={"resumed_ts": "ts"},
        )
        .withColumn(
            "length", clock.micros_between("ts", coalesce("resumed_ts", lit(now)))
        )
    )
    # Only long gaps keep their place in time; the others are just counted, for the median. Gaps
    # add up to the time covered, so a year has room for under eight million distinct lengths.
    is_long = col("length") > clock.to_micros(min_silence)
    counted = gaps.groupBy(
        *DEVICE_KEYS,
        "length",
        expr("if(resumed_ts IS NULL, NULL, length) AS gap"),
        when(is_long, col("ts")).alias("last_seen"),
    ).count()
    usual = histogram.percentile("gap", 50).over(Window.partitionBy(*DEVICE_KEYS))
    return (
        histogram.accumulate(counted, DEVICE_KEYS, "gap", "count")
        .withColumn("usual", usual)
        .filter(is_long & (col("length") > min_intervals * col("usual")))
        .selectExpr(
            *DEVICE_KEYS,
            "last_seen",
            "timestamp_micros(unix_micros(last_seen) + gap) AS resumed_ts",
            f"length div {clock.to_micros(clock.MINUTE)} AS silent_minutes",
        )
    )


def find_stuck_sensors(
    sensor_data: DataFrame,
    *,
    min_readings: int = 6,
    min_span: timedelta = timedelta(hours=18),
) -> DataFrame:
    """Long runs of exactly equal values in a series. Silence does not break a run."""
    span = clock.micros_between("run_start", "run_end")
    runs = Timeline.of_readings(sensor_data, SERIES_KEYS).runs(
        deduplicate_readings(sensor_data),
        "metric_value",
        wanted=(col("run_rows") >= min_readings) & (span >= clock.to_micros(min_span)),
    )
    return runs.selectExpr(
        *SERIES_KEYS,
        "run_start AS start_ts",
        "run_end AS end_ts",
        "run_rows AS readings",
        "metric_value AS stuck_value",
    )


def sensor_anomalies(
    sensor_data: DataFrame,
    *,
    hours: int = 24,
    min_readings: int = 8,
    max_z_score: float = 4.0,
) -> DataFrame:
    """Readings too many standard deviations away from their series' previous whole ``hours``.

    Baselines are pooled from hourly moments, and only the hours whose extremes are out of line
    are matched with their readings again.
    """
    readings = (
        deduplicate_readings(sensor_data).withColumn(
            "hour", clock.period_number("ts", clock.HOUR)
        )
        # The join would add this filter to one side only, and the sides could share no shuffle.
        .filter("hour IS NOT NULL")
    )
    hourly = readings.groupBy(*SERIES_KEYS, "hour").agg(
        count("*").alias("count"),
        F.sum("metric_value").alias("total"),
        regr_sxx("metric_value", "metric_value").alias("squares"),
        F.min("metric_value").alias("low"),
        F.max("metric_value").alias("high"),
    )
    widest = expr("greatest(high - baseline_mean, baseline_mean - low)")
    baselines = (
        _with_baselines(hourly, hours)
        .filter(
            (col("baseline_readings") >= min_readings) & (col("baseline_stddev") > 0)
        )
        .filter(
            is_finite("baseline_stddev")
            & (widest > max_z_score * col("baseline_stddev"))
        )
        .select(
            *SERIES_KEYS,
            "hour",
            "baseline_readings",
            "baseline_mean",
            "baseline_stddev",
        )
    )
    return (
        readings.join(baselines.hint("shuffle_hash"), ["hour", *SERIES_KEYS])
        .drop("hour")
        .withColumn(
            "z_score", expr("try_divide(metric_value - baseline_mean, baseline_stddev)")
        )
        .filter(F.abs("z_score") > max_z_score)
    )


def _with_baselines(hourly: DataFrame, hours: int) -> DataFrame:
    """Pool the moments of the ``hours`` before each hour.

    The spread between hours, sum(count * (mean - pooled mean)^2), is written with covariances.
    Unlike a sum of squares, they keep their precision when the values are large and close, and are
    exactly zero when the values are all equal.
    """
    before = Window.partitionBy(*SERIES_KEYS).orderBy("hour").rangeBetween(-hours, -1)
    hour_mean = expr("if(low = high, low, total / count)")
    moments = {
        "baseline_readings": F.sum("count").over(before),
        "baseline_total": F.sum("total").over(before),
        "within": F.sum("squares").over(before),
        "total_by_mean": regr_sxy("total", hour_mean).over(before),
        "count_by_mean": regr_sxy("count", hour_mean).over(before),
    }
    squares = "within + (total_by_mean - baseline_mean * count_by_mean)"
    return (
        hourly.withColumns(moments)
        .selectExpr("*", "baseline_total / baseline_readings AS baseline_mean")
        .selectExpr(
            "*",
            f"sqrt(try_divide({squares}, baseline_readings - 1)) AS baseline_stddev",
        )
    )
