"""Analytics and table maintenance for stored device and node readings."""

from collections.abc import Iterator
from datetime import date, datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from ductflow.functions.clock import as_utc, utc_day, utc_hour
from ductflow.functions.values import any_of
from ductflow.jobs import summaries
from ductflow.jobs.parallel import run_concurrently
from ductflow.jobs.sensor_table import SensorTable
from ductflow.operators import alarms, baselines, fleet_stats, sensor_health, series
from ductflow.operators.catalog import DECLARING_ROUTES
from ductflow.operators.views import sensor_view
from ductflow.plans.common import REPORT_DAY, REPORT_TIME, ensure_ingested
from ductflow.sources.inputs import read_input
from ductflow.sources.intake import InputFileTracker
from ductflow.sources.scratch import resolve_output_folder
from ductflow.sources.table import Batch, Table

# Inclusive UTC hour range of the readings appended for each shift.
SHIFTS = {"night": (0, 7), "day": (8, 15), "evening": (16, 23)}


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive out-of-range node readings into episodes with their extreme values."""
    return alarms.alert_episodes(read_input(spark, data_dir, "node_data"))


def alarm_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each active alarm with the last known room temperature and CO2 level at its node."""
    node_df = read_input(spark, data_dir, "node_data")
    return alarms.alarm_context(node_df, _read_sensor_data(spark, data_dir))


def sensor_rollups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store hourly and daily rollups per series so long-range queries avoid scanning raw rows."""
    path = f"{resolve_output_folder(spark, output)}/rollups"
    for readings, batch in _iter_changed_day_readings(spark, data_dir, path):
        summaries.store_rollups(readings, path, batch)
    return Table(spark, path).read().drop("day")


def resample_series(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Resample one day of each series to a 15-minute grid with forward fill and interpolation."""
    return series.resample_series(_read_sensor_data(spark, data_dir), day)


def device_climate_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot climate metrics into columns, with one row per device and sample time."""
    return series.pivot_device_climate(_read_sensor_data(spark, data_dir))


def co2_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time above 1000 ppm of CO2 per room and day to identify poor ventilation."""
    return series.co2_exposure(_read_sensor_data(spark, data_dir))


def device_silences(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Find reporting gaps per device, including ongoing ones."""
    return sensor_health.device_silences(_read_sensor_data(spark, data_dir), now=now)


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that report exactly the same value for many hours."""
    return sensor_health.find_stuck_sensors(_read_sensor_data(spark, data_dir))


def sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers relative to each series' previous day, which fixed thresholds can miss."""
    return sensor_health.sensor_anomalies(_read_sensor_data(spark, data_dir))


def sensor_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' baseline level and spread by iteratively removing outliers."""
    return baselines.compute_sensor_baselines(_read_sensor_data(spark, data_dir))


def sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fleet-wide quantiles per metric to help choose alert thresholds."""
    return fleet_stats.compute_sensor_quantiles(_read_sensor_data(spark, data_dir))


def active_device_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate distinct active devices and series."""
    path = f"{resolve_output_folder(spark, output)}/activity"
    for readings, batch in _iter_changed_day_readings(spark, data_dir, path):
        summaries.store_activity(readings, path, batch)
    return fleet_stats.estimate_daily_activity(Table(spark, path).read())


def backfill_sensor_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the day-partitioned sensor table and backfill it with device readings from messages."""
    output = resolve_output_folder(spark, output)
    batch = InputFileTracker(spark, data_dir, "messages", output).latest
    table, store = run_concurrently(
        spark,
        lambda: _ensure_sensor_table(spark, data_dir, output, by_shift=False),
        lambda: ensure_ingested(spark, data_dir, output, DECLARING_ROUTES),
    )
    table.backfill(sensor_view(store.readings.read()), batch)
    return table.backfill_actions(batch)


def compact_sensor_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Load the sensor table shift by shift, then expire old day partitions and compact the rest."""
    table = _ensure_sensor_table(
        spark, data_dir, resolve_output_folder(spark, output), by_shift=True
    )
    return table.compact(Batch("compaction", int(as_utc(now).timestamp())), now=now)


def _ensure_sensor_table(
    spark: SparkSession, data_dir: str, output: str, *, by_shift: bool
) -> SensorTable:
    """Return the sensor table after appending any missing shifts, separately if ``by_shift``."""
    table = SensorTable(spark, f"{output}/sensor_data")
    for readings, batch in InputFileTracker(
        spark, data_dir, "sensor_data", output
    ).pending("append"):
        missing_shifts = table.table.lacks(batch._replace(parts=tuple(SHIFTS)))
        for shifts in batched(missing_shifts, 1 if by_shift else len(SHIFTS)):
            shift_filter = any_of(
                utc_hour("ts").between(*SHIFTS[shift]) for shift in shifts
            )
            table.append(readings.filter(shift_filter), batch._replace(parts=shifts))
    return table


def _iter_changed_day_readings(
    spark: SparkSession, data_dir: str, path: str
) -> Iterator[tuple[DataFrame, Batch]]:
    """For each pending batch, yield all device readings so far for the days it affects."""
    tracker = InputFileTracker(spark, data_dir, "sensor_data", path)
    for readings, batch in tracker.pending("summaries"):
        if batch.number:
            changed_days = [
                day for (day,) in readings.select(utc_day("ts")).distinct().collect()
            ]
            readings = tracker.up_to(batch).filter(utc_day("ts").isin(changed_days))
        yield readings, batch


def _read_sensor_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "sensor_data")
