"""Event-time window jobs for per-minute message rates and node inactivity alerts.

Spark keeps an open window in its state store, emits it once when the watermark passes its end and
then evicts it. A job fails if messages are out of arrival order by more than its ``lateness``.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, session_window, struct, when
from pyspark.sql.streaming import DataStreamWriter

from ductflow.functions.clock import to_interval_string, add_duration
from ductflow.operators.checks import flag_rates, traffic_counts
from ductflow.operators.topics import (
    DATA_ROUTES,
    LIFECYCLE_ROUTES,
    MESSAGE_ORDER,
    NODE_KEYS,
    decode_topics,
    is_on_route,
)
from ductflow.settings import DEFAULTS, MonitorSettings
from ductflow.sources.cases import CaseTable
from ductflow.sources.table import Batch
from ductflow.streaming.job import STREAM_SOURCE, StreamJob, foreach_named_batch

WATERMARK_DELAY = timedelta(seconds=10)


class WindowJob(StreamJob):
    """Writes each window as it closes, and a provisional snapshot of open windows on flush."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        schema: str,
        time_column: str,
        lateness: timedelta,
    ):
        if lateness < timedelta(milliseconds=1):
            raise ValueError(
                "lateness must be at least a millisecond, as arrival times can tie"
            )
        super().__init__(spark, output)
        self.windows = CaseTable(spark, f"{self.output}/windows", schema, time_column)
        self.lateness = self.allowed_disorder = lateness

    @abstractmethod
    def closed_windows(self, decoded_df: DataFrame) -> DataFrame:
        """Aggregate watermarked, decoded messages into a stream of closed-window results."""

    @abstractmethod
    def open_windows(self, state_df: DataFrame) -> DataFrame:
        """Compute provisional results from state store rows, assuming no more messages arrive."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        watermarked_df = stream.drop("payload").withWatermark(
            "arrival_ts", to_interval_string(self.lateness)
        )
        return foreach_named_batch(
            self.closed_windows(decode_topics(watermarked_df)), self.take
        )

    def take(self, closed_df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch. An already committed batch must still run to rebuild its state."""
        if self.windows.table.holds(batch):
            closed_df.write.format("noop").mode("append").save()
        else:
            self.windows.advance(closed_df.withColumn("is_open", lit(False)), batch)

    def flush(self) -> None:
        """Write the open windows. The next micro-batch removes them to prevent duplicates."""
        last_batch_ids = {
            batch.source: batch.number for batch in self.windows.table.batches()
        }
        if STREAM_SOURCE in last_batch_ids:
            state_df = self.spark.read.format("statestore").load(self.checkpoint)
            open_df = self.open_windows(state_df).withColumn("is_open", lit(True))
            self.windows.advance(open_df, Batch("flush", last_batch_ids[STREAM_SOURCE]))

    def results(self) -> DataFrame:
        return self.windows.all_rows()


class RateStream(WindowJob):
    """Checks fleet-wide command and data message counts per check interval against rate limits."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: MonitorSettings = DEFAULTS,
        lateness: timedelta = WATERMARK_DELAY,
    ):
        schema = (
            "window_start timestamp, commands bigint, data_messages bigint, "
            "command_alert boolean, data_alert boolean"
        )
        super().__init__(spark, output, schema, "window_start", lateness)
        self.settings = settings
        # Only per-task partial counts are shuffled, and the state is one row per open window.
        self.spark_settings = {"spark.sql.shuffle.partitions": "2"}

    def closed_windows(self, decoded_df: DataFrame) -> DataFrame:
        window = F.window(
            "arrival_ts", to_interval_string(self.settings.check_interval)
        )
        return self._flagged(decoded_df.groupBy(window).agg(*traffic_counts()))

    def open_windows(self, state_df: DataFrame) -> DataFrame:
        counts = col("value").cast("struct<commands bigint, data_messages bigint>")
        return self._flagged(
            state_df.withColumn("value", counts).select("key.window", "value.*")
        )

    def _flagged(self, counts: DataFrame) -> DataFrame:
        nonzero_counts = counts.filter("commands + data_messages > 0")
        traffic = nonzero_counts.selectExpr(
            "window.start AS window_start", "commands", "data_messages"
        )
        return flag_rates(traffic, self.settings)


class SilenceStream(WindowJob):
    """Alerts once when a node is inactive for longer than ``max_silence`` without a death message.

    Activity is grouped into session windows, so an alert fires without waiting for the node's next
    message. Commands and unknown messages belong to no node's session but advance the watermark.

    ``state_partitions`` cannot change after the first run. Each partition writes files in every
    batch, so the default is one per core; set it higher if the fleet or cluster will grow.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        max_silence: timedelta = timedelta(minutes=60),
        lateness: timedelta = WATERMARK_DELAY,
        state_partitions: int | None = None,
    ):
        schema = (
            "ingest_id bigint, group_id string, node_id string, last_seen timestamp, "
            "alert_ts timestamp"
        )
        super().__init__(spark, output, schema, "alert_ts", lateness)
        self.max_silence = max_silence
        num_partitions = state_partitions or spark.sparkContext.defaultParallelism
        self.spark_settings = {
            # Merging sessions before the shuffle reduces a high-volume node to one row per task.
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
            "spark.sql.shuffle.partitions": str(num_partitions),
        }

    def closed_windows(self, decoded_df: DataFrame) -> DataFrame:
        is_from_node = is_on_route(*LIFECYCLE_ROUTES, *DATA_ROUTES)
        sessions = (
            decoded_df.withColumns(
                {name: when(is_from_node, col(name)) for name in NODE_KEYS}
            )
            .groupBy(
                *NODE_KEYS,
                session_window("arrival_ts", to_interval_string(self.max_silence)),
            )
            .agg(F.max(struct(*MESSAGE_ORDER, "route")).alias("last"))
        )
        return self._warnings(sessions)

    def open_windows(self, state_df: DataFrame) -> DataFrame:
        sessions = state_df.selectExpr(
            "value.group_id", "value.node_id", "value.max AS last"
        )
        max_arrival_ts = sessions.agg(F.max("last.arrival_ts")).scalar()
        return self._warnings(sessions).filter(col("alert_ts") < max_arrival_ts)

    def _warnings(self, sessions: DataFrame) -> DataFrame:
        return sessions.filter(col("last.route").isin("NBIRTH", *DATA_ROUTES)).select(
            "last.ingest_id",
            *NODE_KEYS,
            col("last.arrival_ts").alias("last_seen"),
            add_duration("last.arrival_ts", self.max_silence).alias("alert_ts"),
        )
