"""Schema definitions and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

SCHEMAS = {
    "messages": "ingest_id bigint, arrival_ts timestamp, topic string, payload string",
    "sensor_data": (
        "ts timestamp, node_id string, device_id string, metric_name string, metric_value double"
    ),
    "node_data": (
        "ts timestamp, node_id string, metric_name string, metric_value double, is_alarm boolean"
    ),
    "register_reads": (
        "ts timestamp, unit_id bigint, op string, address int, raw_value int, result_code int, "
        "duration_ms int"
    ),
    "tagged_rows": (
        "arrival_ts timestamp, ts_nanos bigint, target_table string, "
        "tag_list array<struct<tag_name string, tag_value string>>, "
        "field_list array<struct<field_name string, double_value double, long_value bigint, "
        "bool_value boolean, string_value string>>"
    ),
    "audit_lines": "file_name string, line_no bigint, line_text string",
    "subscriptions": "subscriber string, topic_filter string",
    "known_tables": "metric_table string, column_type string, created_ts timestamp",
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, either a single Parquet file or a folder of them."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string."""
    return StructType.fromDDL(schema).names


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )
