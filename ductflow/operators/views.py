"""User-facing views over the long-format readings table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ductflow.operators.catalog import find_table

# SQL expression that reads the value for each column type.
_VALUE_EXPR_BY_TYPE = {
    "BOOLEAN": "value_bool",
    "DOUBLE": "value_double",
    "INT": "try_cast(value_long AS INT)",
    "LONG": "value_long",
    "STRING": "status",
}
_NUMERIC_VALUE_EXPR = (
    "coalesce(value_double, double(value_long), double(value_bool)) AS metric_value"
)
_LINEAGE_COLUMNS = ("arrival_ts", "ingest_id", "pos", "scope", "day")


def sensor_view(readings: DataFrame) -> DataFrame:
    """Return device readings with a numeric ``metric_value``: 1 or 0 for booleans, null for text."""
    return readings.filter("scope = 'device'").selectExpr(
        "ts",
        "node_id",
        "device_id",
        "metric_name",
        _NUMERIC_VALUE_EXPR,
        *_LINEAGE_COLUMNS,
    )


def node_view(readings: DataFrame) -> DataFrame:
    """Return node-level readings with ``is_alarm`` and values cast as in :func:`sensor_view`."""
    return readings.filter("scope = 'node'").selectExpr(
        "ts",
        "node_id",
        "metric_name",
        _NUMERIC_VALUE_EXPR,
        "is_alarm",
        *_LINEAGE_COLUMNS,
    )


def register_reading_views(readings: DataFrame, prefix: str = "") -> tuple[str, str]:
    """Register the ``sensor_data`` and ``node_data`` temp views and return their prefixed names."""
    view_names = (f"{prefix}sensor_data", f"{prefix}node_data")
    sensor_view(readings).createOrReplaceTempView(view_names[0])
    node_view(readings).createOrReplaceTempView(view_names[1])
    return view_names


def metric_table(readings: DataFrame, catalog: DataFrame, name: str) -> DataFrame:
    """Return a metric's table: ``ts``, ``node_name``, ``device_name`` and ``value`` or ``status``.

    Raises :class:`~ductflow.operators.catalog.TableNotFoundError` for an unknown name.
    """
    return get_metric_rows(readings, catalog, name).drop(*_LINEAGE_COLUMNS)


def get_metric_rows(readings: DataFrame, catalog: DataFrame, name: str) -> DataFrame:
    """Return the same rows as :func:`metric_table`, including the lineage columns."""
    entry = find_table(catalog, name)
    metric_df = readings.filter(
        (col("scope") == "device") & (col("table_name") == entry.table_name)
    )
    return metric_df.selectExpr(
        "ts",
        "node_id AS node_name",
        "device_id AS device_name",
        f"{_VALUE_EXPR_BY_TYPE[entry.column_type]} AS {entry.value_column}",
        *_LINEAGE_COLUMNS,
    )
