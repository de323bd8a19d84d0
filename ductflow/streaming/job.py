"""Base class and shared helpers for streaming jobs."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from ductflow.functions.clock import to_interval_string, add_duration
from ductflow.session import overridden
from ductflow.sources.folder import Folder
from ductflow.sources.inputs import SCHEMAS
from ductflow.sources.intake import FEED
from ductflow.sources.table import Batch

STREAM_SOURCE = "stream"

_POLL_INTERVAL_SECONDS = 1
_INCOMPLETE = "_incomplete"


class OutOfOrderError(RuntimeError):
    """Raised when out-of-order input has caused, or would cause, a job to drop rows."""


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint under one ``output`` folder.

    A new job on the same folder resumes from the checkpoint with exactly-once semantics.
    The tables track batches by the checkpoint's batch IDs, so any other checkpoint is rejected.
    """

    input_name: ClassVar[str] = "messages"
    time_column: ClassVar[str] = "arrival_ts"
    # Maximum time by which a batch may precede the end of the previous one; None allows any order.
    allowed_disorder: timedelta | None = None

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = str(output).rstrip("/")
        self.checkpoint = f"{self.output}/checkpoint"
        self.spark_settings: dict[str, str] = {}
        self.fixed_options: dict[str, object] = {}

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to ``stream`` and return the writer for its sink."""

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the job's stored results."""

    def source(
        self, landing_path: str, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Read the Parquet files under ``landing_path`` as the job's input stream.

        The job also accepts any other stream with the same schema, such as a Kafka source. A size
        limit splits batches at file boundaries, so jobs that require ordered input then reject
        files with overlapping time ranges.
        """
        if max_bytes_per_batch and self.allowed_disorder is not None:
            self._refuse_overlapping_files(landing_path)
        return (
            self.files(max_bytes_per_batch)
            .schema(SCHEMAS[self.input_name])
            .parquet(landing_path)
        )

    def files(self, max_bytes_per_batch: int | None) -> DataStreamReader:
        """Return a recursive file stream reader with an optional batch size limit."""
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return reader

    def start(
        self, stream: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or using ``availableNow`` if unset."""
        trigger = (
            {"processingTime": to_interval_string(interval)}
            if interval
            else {"availableNow": True}
        )
        writer = self.writer(stream).option("checkpointLocation", self.checkpoint)
        folder = Folder(self.spark, self.output)
        if folder.exists(_INCOMPLETE):
            raise OutOfOrderError(folder.read_text(_INCOMPLETE))
        if folder.exists(FEED):
            folder.claim(FEED, self._feed())
        # The query copies the session config at startup, so a temporary override is enough.
        with overridden(self.spark, self.spark_settings):
            query = writer.trigger(**trigger).start()
        folder.claim(FEED, self._feed())
        return query

    def run(self, stream: DataFrame, interval: timedelta | None = None) -> None:
        """Start the query and block until it terminates.

        If a watermark drops any rows, the job fails and marks its output as incomplete, so that a
        restart by a supervisor also fails instead of hiding the data loss.
        """
        query = self.start(stream, interval)
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(_POLL_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                if any(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                ):
                    query.stop()
                    error_message = (
                        f"batch {progress.batchId} held messages for windows that had closed, "
                        f"which {self.output} does not count; rebuild it with more lateness"
                    )
                    Folder(self.spark, self.output).publish_text(
                        _INCOMPLETE, error_message
                    )
                    raise OutOfOrderError(error_message)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input, then stop."""
        self.run(stream)

    def flush(self) -> None:
        """Write any pending results after the query stops. No-op by default."""

    def _feed(self) -> str:
        checkpoint = Folder(self.spark, self.checkpoint)
        if not checkpoint.exists("metadata"):
            return "a stream with a new checkpoint"
        query_id = json.loads(checkpoint.read_text("metadata"))["id"]
        return f"stream {json.dumps({'id': query_id, **self.fixed_options})}"

    def _refuse_overlapping_files(self, landing_path: str) -> None:
        """Raise if the files would be read out of order by more than ``allowed_disorder``.

        Spark orders files by modification time and breaks ties arbitrarily.
        """
        reader = self.spark.read.option("recursiveFileLookup", True)
        file_ranges = (
            reader.schema(SCHEMAS[self.input_name])
            .parquet(landing_path)
            .groupBy("_metadata.file_path", "_metadata.file_modification_time")
            .agg(
                F.min(self.time_column).alias("first"),
                F.max(self.time_column).alias("last"),
            )
        )
        worst_case_order = Window.orderBy("file_modification_time", desc("last"))
        prev_max_ts = F.max("last").over(
            worst_case_order.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_files = file_ranges.withColumn(
            "behind", add_duration("first", self.allowed_disorder) < prev_max_ts
        )
        if late_file := flagged_files.filter("behind").first():
            raise OutOfOrderError(
                f"{late_file.file_path} overlaps in time with a file that landed before it, so batches "
                "cannot be cut between files; run without a size limit"
            )


def foreach_named_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, Batch], None]
) -> DataStreamWriter:
    """Call ``process_batch`` on each micro-batch with an ID that is stable across replays."""
    return stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(
            batch_df, Batch(STREAM_SOURCE, batch_id)
        )
    )
