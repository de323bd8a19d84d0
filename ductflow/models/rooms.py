"""Room climate and usage models, fitted for all devices at once using aggregations."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    covar_pop,
    expr,
    floor,
    lit,
    map_from_entries,
    regr_intercept,
    regr_slope,
    struct,
    timestamp_seconds,
    try_element_at,
    unix_seconds,
    var_pop,
    weekday,
    when,
)

from ductflow.functions import clock
from ductflow.models.kmeans import assign_clusters
from ductflow.operators.series import (
    CO2,
    DEVICE_KEYS,
    OUTSIDE_TEMP,
    ROOM_TEMP,
    filter_plausible_readings,
    pivot_metrics,
)
from ductflow.sources.scratch import checkpointed

_HOURS_PER_BLOCK = 3
# Weight of the prior, as a pseudo-count of readings, when smoothing a mean towards a coarser one.
_PRIOR_READINGS = 0.1


def device_usage_clusters(sensor_data: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster the devices by their mean CO2 level in each three-hour block of the UTC day.

    Devices missing readings for one or more blocks are excluded.
    """
    block_cols = [f"block_{i}" for i in range(24 // _HOURS_PER_BLOCK)]
    block_means = (
        expr(f"avg(if(block = {i}, metric_value, NULL)) AS {name}")
        for i, name in enumerate(block_cols)
    )
    profiles = (
        filter_plausible_readings(sensor_data, CO2)
        .withColumn("block", floor(clock.utc_hour("ts") / _HOURS_PER_BLOCK))
        .groupBy(*DEVICE_KEYS)
        .agg(*block_means)
        .dropna()
    )
    return assign_clusters(
        checkpointed(profiles), DEVICE_KEYS, block_cols, num_clusters
    ).selectExpr(
        *DEVICE_KEYS,
        f"({' + '.join(block_cols)}) / {len(block_cols)} AS profile_mean",
        "cluster",
        "distance",
    )


def fit_room_temperature_models(
    sensor_data: DataFrame, min_pairs: int = 10
) -> DataFrame:
    """Fit a least-squares regression of room temperature on outside temperature per device."""
    metric_cols = {"room": ROOM_TEMP, "outside": OUTSIDE_TEMP}
    pairs = pivot_metrics(
        filter_plausible_readings(sensor_data, *metric_cols.values()),
        DEVICE_KEYS,
        metric_cols,
    ).dropna()
    return (
        pairs.groupBy(*DEVICE_KEYS)
        .agg(
            F.count("*").alias("pairs"),
            expr("min(outside) < max(outside) AS varies"),
            regr_slope("room", "outside").alias("slope"),
            regr_intercept("room", "outside").alias("intercept"),
            var_pop("room").alias("variance"),
            covar_pop("room", "outside").alias("covariance"),
        )
        .filter((col("pairs") >= min_pairs) & col("varies"))
        .selectExpr(
            *(*DEVICE_KEYS, "pairs", "slope", "intercept"),
            "sqrt(greatest(variance - slope * covariance, 0)) AS rmse",
        )
    )


def co2_forecast(sensor_data: DataFrame, day: date, min_history: int = 24) -> DataFrame:
    """Forecast each device's hourly CO2 level on a UTC ``day`` from earlier readings.

    The prediction is the hour's historical mean for the same day type (weekday or weekend). To
    handle small samples, it is smoothed towards the hour's mean over all days, which is in turn
    smoothed towards the device's overall mean, ``baseline``. ``actual`` holds the observed value
    for evaluating the forecast.
    """
    is_history = clock.utc_day("ts") < day
    sample_filters = {
        "history": is_history,
        "alike": is_history
        & (_is_weekend(clock.utc_day("ts")) == _is_weekend(lit(day))),
        "actual": clock.utc_day("ts") == day,
    }
    value = col("metric_value")
    hourly_stats = (
        filter_plausible_readings(sensor_data, CO2)
        .groupBy(*DEVICE_KEYS, clock.utc_hour("ts").alias("hour"))
        .agg(
            *(
                count_if(condition).alias(f"{name}_count")
                for name, condition in sample_filters.items()
            ),
            *(
                F.sum(when(condition, value)).alias(f"{name}_sum")
                for name, condition in sample_filters.items()
            ),
        )
    )
    device_stats = hourly_stats.groupBy(*DEVICE_KEYS).agg(
        F.sum("history_count").alias("history"),
        expr("try_divide(sum(history_sum), sum(history_count)) AS baseline"),
        map_from_entries(collect_list(struct("hour", struct("*")))).alias("by_hour"),
    )

    def build_smoothed_mean_sql(sample: str, prior: str) -> str:
        total, count = (
            f"coalesce(seen.{sample}_{stat}, 0)" for stat in ("sum", "count")
        )
        return (
            f"({total} + {_PRIOR_READINGS}D * {prior}) / ({count} + {_PRIOR_READINGS}D)"
        )

    midnight = unix_seconds(lit(clock.utc_midnight(day)))
    return (
        device_stats.filter(col("history") >= min_history)
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .withColumn("seen", try_element_at("by_hour", col("hour")))
        .select(
            *DEVICE_KEYS,
            timestamp_seconds(midnight + col("hour") * 3600).alias("hour_ts"),
            expr(
                build_smoothed_mean_sql(
                    "alike", build_smoothed_mean_sql("history", "baseline")
                )
            ).alias("predicted"),
            expr("try_divide(seen.actual_sum, seen.actual_count) AS actual"),
            "baseline",
        )
    )


def _is_weekend(day: Column) -> Column:
    return weekday(day) >= 5
