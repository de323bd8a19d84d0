"""Backfill a streaming job's tables from historical data before it goes live."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, unix_micros

from ductflow.operators.skew import repartition_small_scan
from ductflow.sources.folder import Folder
from ductflow.streaming.job import StreamJob

# File sources skip names that start with an underscore.
_STAGING_FOLDER = "_waiting"
# Parquet files are split across tasks only at row group boundaries, and telemetry compresses so
# well that a default-sized row group would hold millions of rows.
_ROWS_PER_GROUP = 20_000


def replay(job: StreamJob, history: DataFrame, num_parts: int = 3) -> DataFrame:
    """Replay ``history`` in time-ordered parts of roughly equal size and return the job's results.

    The job processes each part and then stops, so no micro-batch spans more than one part and
    each subsequent part resumes from the checkpoint. Each part is published atomically to
    ``landing`` under the job's output folder, where live files can be added afterwards. An
    interrupted replay resumes where it left off.
    """
    landing = Folder(job.spark, f"{job.output}/landing")

    def write_parts(path: str) -> None:
        part_index = _assign_part_index(history, job.time_column, num_parts)
        indexed_df = repartition_small_scan(history, job.time_column).withColumn(
            "part", part_index
        )
        writer = indexed_df.write.option(
            "parquet.block.row.count.limit", _ROWS_PER_GROUP
        )
        writer.partitionBy("part").parquet(path)

    landing.make_once(_STAGING_FOLDER, write_parts)
    if landing.children():
        job.catch_up(job.source(landing.path))
    for part_dir in sorted(
        landing.children(_STAGING_FOLDER), key=lambda name: int(name.split("=")[1])
    ):
        landing.publish(f"{_STAGING_FOLDER}/{part_dir}", part_dir)
        job.catch_up(job.source(landing.path))
    job.flush()
    return job.results()


def _assign_part_index(df: DataFrame, time_column: str, num_parts: int) -> Column:
    probabilities = [i / num_parts for i in range(1, num_parts)]
    epoch_micros = unix_micros(time_column)
    boundaries = df.select(epoch_micros.alias(time_column)).approxQuantile(
        time_column, probabilities, 0.1 / num_parts
    )
    return sum(
        ((epoch_micros > int(boundary)).cast("int") for boundary in boundaries), lit(0)
    )
