"""Baseline mean and standard deviation per series, computed with iterative sigma clipping."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_pop

from ductflow.operators.series import (
    SERIES_KEYS,
    deduplicate_readings,
    filter_valid_readings,
)
from ductflow.operators.skew import HOT_KEY_ROWS, lookup_join
from ductflow.sources.scratch import checkpointed, materialize_to_parquet

# Prevents floating-point error from dropping a value that lies exactly on the threshold.
_EPSILON = 1e-9


def compute_sensor_baselines(
    sensor_data: DataFrame,
    *,
    deviations: float = 3.0,
    max_passes: int = 5,
    long_series_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Compute summary statistics for each series after sigma clipping.

    Each pass drops readings more than ``deviations`` standard deviations from the mean of the
    remaining readings. ``rounds`` counts the passes that dropped at least one reading.

    Series are counted first to detect skew. Short series are shuffled once and run all passes in
    one task. Series with more than ``long_series_rows`` rows stay distributed across partitions,
    and only their moments are exchanged in each pass.
    """
    readings = deduplicate_readings(sensor_data)
    row_counts = filter_valid_readings(sensor_data).groupBy(*SERIES_KEYS).count()
    hot_keys = checkpointed(row_counts.filter(col("count") > long_series_rows))
    if hot_keys.isEmpty():
        return _sigma_clip(readings, _add_moments_by_window, deviations, max_passes)
    flagged = checkpointed(lookup_join(readings, hot_keys, SERIES_KEYS, spread_by="ts"))
    regular_stats = _sigma_clip(
        flagged.filter("count IS NULL"), _add_moments_by_window, deviations, max_passes
    )
    hot_key_stats = _sigma_clip(
        flagged.filter("count IS NOT NULL"),
        _add_moments_by_join,
        deviations,
        max_passes,
    )
    return regular_stats.unionByName(hot_key_stats)


def _sigma_clip(
    readings: DataFrame,
    add_moments: Callable[[DataFrame], DataFrame],
    deviations: float,
    max_passes: int,
) -> DataFrame:
    rows = readings.selectExpr(
        *SERIES_KEYS, "ts", "metric_value AS kept_value", "0 AS dropped_in"
    )
    is_outlier = f"deviation > 0 AND abs(kept_value - mean) > {deviations}D * deviation + {_EPSILON}D"
    for pass_number in range(1, max_passes + 1):
        rows = add_moments(rows).selectExpr(
            *SERIES_KEYS,
            "ts",
            f"if({is_outlier}, NULL, kept_value) AS kept_value",
            f"if({is_outlier}, {pass_number}, dropped_in) AS dropped_in",
        )
    return rows.groupBy(*SERIES_KEYS).agg(
        count("*").alias("readings"),
        count("kept_value").alias("kept"),
        F.max("dropped_in").alias("rounds"),
        avg("kept_value").alias("mean_value"),
        stddev_pop("kept_value").alias("stddev_value"),
        F.min("kept_value").alias("min_value"),
        F.max("kept_value").alias("max_value"),
    )


def _moment_aggregates() -> dict[str, Column]:
    return {"mean": avg("kept_value"), "deviation": stddev_pop("kept_value")}


def _add_moments_by_window(rows: DataFrame) -> DataFrame:
    series_window = Window.partitionBy(*SERIES_KEYS)
    return rows.withColumns(
        {
            name: moment.over(series_window)
            for name, moment in _moment_aggregates().items()
        }
    )


def _add_moments_by_join(rows: DataFrame) -> DataFrame:
    moments = rows.groupBy(*SERIES_KEYS).agg(
        *(moment.alias(name) for name, moment in _moment_aggregates().items())
    )
    return lookup_join(
        rows, materialize_to_parquet(moments), SERIES_KEYS, spread_by="ts"
    )
