"""A table for incremental jobs, holding finalized rows and open rows that await more input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ductflow.functions.clock import utc_day
from ductflow.sources.table import Batch, Table

_OPEN_PARTITION = "is_open=true"
_SETTLED_PARTITION = "is_open=false"


class CaseTable:
    """Stores a job's finalized (settled) results together with its state (open rows).

    Finalized rows are append-only and partitioned by the UTC day of ``timestamp_col``. Results and
    state share one write and one commit, so they always stay consistent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, timestamp_col: str):
        self.table = Table(spark, path, partition_by=("is_open", "day"))
        self._schema = schema
        self._time = timestamp_col

    def open_rows(self) -> DataFrame:
        """Return the rows left open by the last batch."""
        return self._read(_OPEN_PARTITION)

    def settled_rows(self) -> DataFrame:
        """Return the finalized rows, which later batches cannot change."""
        return self._read(_SETTLED_PARTITION)

    def all_rows(self) -> DataFrame:
        """Return both finalized and open rows as of the same commit."""
        return self._read(_OPEN_PARTITION, _SETTLED_PARTITION)

    def advance(self, df: DataFrame, batch: Batch, note: object = None) -> None:
        """Append the finalized rows and replace all open rows with those flagged ``is_open``."""
        day = when(~col("is_open"), utc_day(self._time))
        self.table.append(
            df.withColumn("day", day), batch, replacing=[_OPEN_PARTITION], note=note
        )

    def _read(self, *partitions: str) -> DataFrame:
        return self.table.read(self._schema, partitions).drop("is_open", "day")
