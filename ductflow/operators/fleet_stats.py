"""Daily fleet-wide statistics computed from fixed-size, mergeable sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from ductflow.functions.clock import utc_day
from ductflow.functions.values import all_not_null
from ductflow.operators.series import DEVICE_KEYS, SERIES_KEYS, filter_valid_readings

PERCENTILES = (5, 50, 95, 99)

# A theta sketch of 2^14 entries is exact up to that cardinality, with about 0.8% error above it.
# Unlike HyperLogLog, its estimate does not depend on row order.
_SKETCH_BITS = 14


def compute_sensor_quantiles(
    sensor_data: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute each metric's daily count, min, max and percentiles (within ``rank_error``)."""
    quantiles = [percent / 100 for percent in PERCENTILES]
    daily_stats = (
        filter_valid_readings(sensor_data, ["metric_name"])
        .groupBy("metric_name", utc_day("ts").alias("day"))
        .agg(
            count("*").alias("readings"),
            F.min("metric_value").alias("min_value"),
            F.max("metric_value").alias("max_value"),
            percentile_approx("metric_value", quantiles, round(1 / rank_error)).alias(
                "estimates"
            ),
        )
    )
    columns = {
        f"p{percent:02}": col("estimates")[i] for i, percent in enumerate(PERCENTILES)
    }
    return daily_stats.withColumns(columns).drop("estimates")


def build_activity_sketches(sensor_data: DataFrame) -> DataFrame:
    """Count readings and build sketches of distinct devices and series per UTC day."""
    return (
        sensor_data.filter(all_not_null(*SERIES_KEYS))
        .groupBy(utc_day("ts").alias("day"))
        .agg(
            count("*").alias("readings"),
            theta_sketch_agg(xxhash64(*DEVICE_KEYS), _SKETCH_BITS).alias(
                "device_sketch"
            ),
            theta_sketch_agg(xxhash64(*SERIES_KEYS), _SKETCH_BITS).alias(
                "series_sketch"
            ),
        )
    )


def estimate_daily_activity(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices and series per day, and devices over a trailing 7-day window."""
    windowed = sketches.selectExpr(
        "*", "explode(sequence(day, date_add(day, 6))) AS week_end"
    )
    is_window_end = col("day") == col("week_end")
    return (
        windowed.groupBy("week_end")
        .agg(
            F.sum(when(is_window_end, col("readings"))).alias("readings"),
            _estimate_distinct(when(is_window_end, col("device_sketch"))).alias(
                "devices"
            ),
            _estimate_distinct(when(is_window_end, col("series_sketch"))).alias(
                "series"
            ),
            _estimate_distinct("device_sketch").alias("devices_7d"),
        )
        .filter("readings IS NOT NULL")
        .withColumnRenamed("week_end", "day")
    )


def estimate_activity_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row of reading, device and series counts for an inclusive date range."""
    return sketches.filter(col("day").between(first_day, last_day)).agg(
        expr("coalesce(sum(readings), 0) AS readings"),
        _estimate_distinct("device_sketch").alias("devices"),
        _estimate_distinct("series_sketch").alias("series"),
    )


def _estimate_distinct(sketch_col: Column | str) -> Column:
    return theta_sketch_estimate(theta_union_agg(sketch_col, _SKETCH_BITS))
