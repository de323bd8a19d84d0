"""Input table readers for the training-data jobs."""

from pyspark.sql import DataFrame, SparkSession

from ductflow.operators.skew import repartition_small_scan
from ductflow.sources.inputs import input_path

ID_COLUMNS = {"documents": "doc_id", "pages": "page_id"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(input_path(data_dir, name))


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents`` or ``pages``, repartitioning if too few files would leave cores idle."""
    return repartition_small_scan(read_table(spark, data_dir, name), ID_COLUMNS[name])
