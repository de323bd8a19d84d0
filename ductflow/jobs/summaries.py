"""Pre-aggregate device readings so that queries over long time ranges avoid scanning raw rows.

Both jobs expect readings for complete UTC days and overwrite only those days' partitions.
"""

from pyspark.sql import DataFrame

from ductflow.functions.clock import utc_day
from ductflow.operators.fleet_stats import build_activity_sketches
from ductflow.operators.series import SERIES_KEYS, compute_sensor_rollups
from ductflow.sources.table import Batch, Table


def store_rollups(sensor_data: DataFrame, path: str, batch: Batch) -> Table:
    """Write hourly and daily rollups of every series to a table partitioned by grain and day."""
    table = Table(
        sensor_data.sparkSession,
        path,
        ("grain", "day"),
        sort_by=(*SERIES_KEYS, "bucket_ts"),
    )
    rollups = compute_sensor_rollups(sensor_data).withColumn(
        "day", utc_day("bucket_ts")
    )
    table.replace_partitions(rollups, batch)
    return table


def store_activity(sensor_data: DataFrame, path: str, batch: Batch) -> Table:
    """Write daily sketches of the active devices and series."""
    table = Table(sensor_data.sparkSession, path, ("day",))
    table.replace_partitions(build_activity_sketches(sensor_data), batch)
    return table
