"""Streaming ingestion."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ductflow.jobs.ingest import ingest_messages
from ductflow.operators.ingest import READINGS_SCHEMA
from ductflow.session import get_small_split_settings
from ductflow.sources.store import Store
from ductflow.sources.table import Batch
from ductflow.streaming.job import StreamJob, foreach_named_batch


class IngestStream(StreamJob):
    """Runs the batch ingest job on each micro-batch, updating the catalog as messages arrive.

    There is no watermark: late readings are written to the day partition of their event time.
    """

    allowed_disorder = timedelta(0)

    def __init__(
        self, spark: SparkSession, output: str, known_tables: DataFrame | None = None
    ):
        super().__init__(spark, output)
        self.store = Store(spark, self.output)
        self.known_tables = known_tables
        self.spark_settings = get_small_split_settings(spark)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return foreach_named_batch(stream, self.take)

    def take(self, messages: DataFrame, batch: Batch) -> None:
        """Ingest one micro-batch and write its receipts."""
        ingest_messages(messages, self.store, batch, self.known_tables)

    def results(self) -> DataFrame:
        return self.store.readings.read(READINGS_SCHEMA)
