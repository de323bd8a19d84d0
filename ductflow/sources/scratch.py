"""Intermediate results that survive the loss of an executor."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every machine can reach, named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ductflow-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path`` if given, otherwise a new unique path in the shared folder."""
    return str(path or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}").rstrip(
        "/"
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpointed`, but use Parquet, which is smaller and supports column pruning.

    Iterative self-joins need this. A checkpoint retains the optimizer's size estimate, which each
    self-join squares until planning stalls. Reading from files resets it to the actual size.
    """
    spark = df.sparkSession
    path = resolve_output_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
