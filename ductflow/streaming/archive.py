"""Continuous archiving of landed message files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ductflow.jobs.loaders import archive_messages, get_archive_table
from ductflow.sources.inputs import SCHEMAS
from ductflow.sources.landed import read_landed
from ductflow.streaming.job import StreamJob, foreach_named_batch


class ArchiveStream(StreamJob):
    """Loads each landed JSON Lines file into the raw archive exactly once, in any order."""

    def source(
        self, landing_dir: str, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        return read_landed(self.files(max_bytes_per_batch), landing_dir, "json")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return foreach_named_batch(
            stream, lambda df, batch: archive_messages(df, self.output, batch)
        )

    def results(self) -> DataFrame:
        schema = f"{SCHEMAS['messages']}, arrival_day date"
        return get_archive_table(self.spark, self.output).read(schema)
