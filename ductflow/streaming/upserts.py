"""Streaming upserts for readings that may arrive late, duplicated or out of order.

No watermark could safely evict this state, so it is stored in the target table. Each micro-batch
is pre-aggregated and then merged into only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod
from pyspark.sql.streaming import DataStreamWriter

from ductflow.operators.alarms import (
    HOURLY_SCHEMA,
    compute_hourly_summaries,
    merge_summaries,
)
from ductflow.operators.series import NODE_SERIES_KEYS, current_values
from ductflow.sources.scratch import checkpointed
from ductflow.sources.table import Batch, Table
from ductflow.streaming.job import StreamJob, foreach_named_batch


class CurrentValueStream(StreamJob):
    """Maintains the latest value of each series.

    Rows are hash-partitioned by node into ``buckets``, which cannot change for an existing table.
    """

    input_name = "sensor_data"
    time_column = "ts"

    def __init__(self, spark: SparkSession, output: str, buckets: int = 8):
        super().__init__(spark, output)
        self.table = Table(spark, f"{self.output}/values", ("bucket",))
        self.buckets = buckets
        self.fixed_options = {"buckets": buckets}

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return foreach_named_batch(stream, self.take)

    def take(self, sensor_data: DataFrame, batch: Batch) -> None:
        """Upsert one micro-batch."""
        updates = checkpointed(self._newest(sensor_data))
        self.table.merge(
            updates,
            batch,
            lambda existing, incoming: self._newest(existing.unionByName(incoming)),
        )

    def results(self) -> DataFrame:
        schema = (
            "node_id string, device_id string, metric_name string, ts timestamp, "
            "metric_value double"
        )
        return self.table.read(schema).drop("bucket")

    def _newest(self, df: DataFrame) -> DataFrame:
        return current_values(df).withColumn(
            "bucket", pmod(F.hash("node_id"), self.buckets)
        )


class NodeHourlyStream(StreamJob):
    """Maintains hourly summaries and alarm counts per node metric, including late-arriving rows."""

    input_name = "node_data"
    time_column = "ts"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = Table(spark, f"{self.output}/hours", ("day",))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return foreach_named_batch(stream, self.take)

    def take(self, node_data: DataFrame, batch: Batch) -> None:
        """Merge one micro-batch into the hourly summaries by event time."""
        self.table.merge(
            checkpointed(compute_hourly_summaries(node_data)), batch, merge_summaries
        )

    def results(self) -> DataFrame:
        return self.table.read(HOURLY_SCHEMA).selectExpr(
            *(
                *NODE_SERIES_KEYS,
                "hour_ts",
                "row_count",
                "alarm_rows",
                "min_value",
                "max_value",
            ),
            "try_divide(value_sum, value_count) AS mean_value",
        )
