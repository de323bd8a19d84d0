"""Maintain the device readings table: appends, backfills, retention and compaction."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    desc,
    input_file_name,
    lit,
    row_number,
    when,
)

from ductflow.functions.clock import as_utc, utc_day
from ductflow.functions.values import all_not_null
from ductflow.operators.series import SERIES_KEYS
from ductflow.sources.scratch import checkpointed
from ductflow.sources.table import Batch, Table

RETENTION = timedelta(days=10)

_KEY_COLUMNS = ["ts", *SERIES_KEYS]
_READING_COLUMNS = [*_KEY_COLUMNS, "metric_value"]
_FILE_SORT_ORDER = ("metric_name", "node_id", "ts")
_ARRIVAL_ORDER = ("arrival_ts", "ingest_id", "pos")


class SensorTable:
    """Device readings partitioned by UTC day, with files sorted to cluster rows by metric.

    Each row records the operation that wrote it: a ``backfill`` with its ``action``, or a compaction.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, ("day",), sort_by=_FILE_SORT_ORDER)

    def read(self) -> DataFrame:
        """Return the stored readings, with ``day`` so dashboard queries can prune partitions."""
        return self.table.read().select(*_READING_COLUMNS, "day")

    def append(self, sensor_data: DataFrame, batch: Batch) -> None:
        """Append readings without deduplicating them."""
        self.table.append(_to_storage_schema(sensor_data), batch)

    def backfill(self, readings: DataFrame, batch: Batch) -> None:
        """Upsert ingested readings, rewriting only the affected day partitions.

        ``readings`` come from :func:`~ductflow.operators.views.sensor_view`. For each timestamp and
        series, the latest arrival replaces all stored rows; null keys never match. The input is read
        several times, so it should be materialized.
        """
        if self.table.holds(batch):
            return
        non_null = readings.filter("metric_value IS NOT NULL")
        changes = _to_storage_schema(
            non_null, _format_batch_label(batch), keep=_ARRIVAL_ORDER
        )
        self.table.merge(changes, batch, _upsert, rebalance=False)

    def backfill_actions(self, batch: Batch) -> DataFrame:
        """Return the readings, labelled ``inserted``, ``updated`` or ``kept`` for this backfill."""
        action = when(
            col("backfill") == _format_batch_label(batch), col("action")
        ).otherwise("kept")
        return self.table.read().select(*_READING_COLUMNS, action.alias("action"))

    def compact(
        self,
        batch: Batch,
        *,
        retention: timedelta = RETENTION,
        now: datetime | None = None,
    ) -> DataFrame:
        """Drop partitions older than ``retention`` and rewrite the rest without exact duplicates.

        Partitions with no new rows since the last compaction keep their files. The new files are
        swapped in with a single commit. Returns each day's row counts before and after.
        """
        is_retained = col("day") >= (as_utc(now) - retention).date()
        stats_before = checkpointed(
            self.table.read()
            .groupBy("day")
            .agg(
                count("*").alias("rows_before"),
                bool_and("is_compact").alias("is_compact"),
            )
        )
        pending_days = stats_before.filter(~is_retained | ~col("is_compact"))
        partitions = self.table.partitions_of(pending_days)
        deduped = (
            self.table.read(partitions=partitions)
            .filter(is_retained)
            .select(*_READING_COLUMNS)
            .distinct()
        )
        self.table.append(
            _to_storage_schema(deduped, is_compact=True), batch, replacing=partitions
        )

        stats_after = (
            self.read()
            .withColumn("file", input_file_name())
            .groupBy("day")
            .agg(
                count("*").alias("rows_after"),
                count_distinct("file").alias("files_after"),
            )
        )
        action = when(is_retained, "compacted").otherwise("expired").alias("action")
        return (
            stats_before.select("day", action, "rows_before")
            .join(stats_after, "day", "left")
            .fillna(0)
        )


def _to_storage_schema(
    readings: DataFrame,
    backfill_label: str | None = None,
    *,
    is_compact: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    return readings.select(
        *_READING_COLUMNS,
        utc_day("ts").alias("day"),
        lit(backfill_label).cast("string").alias("backfill"),
        lit(None).cast("string").alias("action"),
        lit(is_compact).alias("is_compact"),
        *keep,
    )


def _format_batch_label(batch: Batch) -> str:
    return f"{batch.source}/{batch.number}"


def _upsert(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes``, using one shuffle and sort to both group by key and order the output files."""
    combined = stored.withColumn("is_change", lit(False)).unionByName(
        changes.withColumn("is_change", lit(True)), allowMissingColumns=True
    )
    newest_first = Window.partitionBy("day", *_FILE_SORT_ORDER, "device_id").orderBy(
        *map(desc, ("is_change", *_ARRIVAL_ORDER, "metric_value"))
    )
    key_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_both_inputs = F.max("is_change").over(key_window) & ~F.min("is_change").over(
        key_window
    )
    action = "if(is_change, if(is_matched, 'updated', 'inserted'), action) AS action"
    return (
        combined.repartitionByRange("day", *_FILE_SORT_ORDER, "device_id")
        .select(
            "*",
            row_number().over(newest_first).alias("place"),
            (in_both_inputs & all_not_null(*_KEY_COLUMNS)).alias("is_matched"),
        )
        .filter("if(is_change, place = 1, NOT is_matched)")
        .selectExpr(*_READING_COLUMNS, "day", "backfill", action, "is_compact")
    )
