"""Catalog of metric tables, inferred from the messages.

Each metric name maps to a table name, and the first declaration permanently sets the table's type.
"""

import re

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
)

from ductflow.functions.values import map_values
from ductflow.operators.skew import with_shuffle_hint

CATALOG_SCHEMA = (
    "table_name string, column_type string, value_column string, first_metric_name string, "
    "first_seen timestamp, first_ingest_id bigint, first_pos int"
)

# The column type for each declared dataType. Unrecognised types are stored as strings.
DECLARED_TYPES = {
    "Boolean": "BOOLEAN",
    "Double": "DOUBLE",
    "Float": "DOUBLE",
    "Int": "INT",
    "UInt64": "LONG",
}
# The column type for each kind of JSON value, used when dataType is empty.
INFERRED_TYPES = {"boolean": "BOOLEAN", "float": "DOUBLE", "integer": "LONG"}

COLUMN_TYPES = ("DOUBLE", "LONG", "INT", "BOOLEAN", "STRING")
VALUE_COLUMN = "if(column_type = 'STRING', 'status', 'value') AS value_column"

DECLARING_ROUTES = ("NBIRTH", "DDATA")
# In birth messages, only metrics with this prefix are measurements.
INPUT_PREFIX = "Inputs/"

_INVALID_TABLE_CHARS_PATTERN = "[^a-z0-9_]"


class TableNotFoundError(KeyError):
    """Raised when the requested metric table is not in the catalog."""


def type_metrics(metrics: DataFrame) -> DataFrame:
    """Derive ``table_name``, ``column_type`` and ``value_column`` for each metric.

    The table name is the lowercased metric name after the first slash, with every character other
    than an ASCII letter or digit replaced by ``_``. It may be empty or shared by several metrics.
    """
    unprefixed_name = expr("substr(metric_name, instr(metric_name, '/') + 1)")
    column_type = when(
        col("data_type") == "", map_values("value_kind", INFERRED_TYPES)
    ).otherwise(map_values("data_type", DECLARED_TYPES))
    return metrics.withColumns(
        {
            "table_name": regexp_replace(
                lower(unprefixed_name), _INVALID_TABLE_CHARS_PATTERN, "_"
            ),
            "column_type": coalesce(column_type, lit("STRING")),
        }
    ).selectExpr("*", VALUE_COLUMN)


def declares_table() -> Column:
    """Return a predicate matching typed DDATA metrics and NBIRTH inputs that have a table name."""
    return expr(
        "table_name != '' AND "
        f"(route = 'DDATA' OR route = 'NBIRTH' AND startswith(metric_name, '{INPUT_PREFIX}'))"
    )


def declared_tables(
    typed_metrics: DataFrame, known_tables: DataFrame | None = None
) -> DataFrame:
    """Build one catalog entry per table from its first declaration in ``typed_metrics``.

    ``known_tables`` predate the first message, so their entries always take precedence.
    """
    candidates = typed_metrics.filter(declares_table()).selectExpr(
        "table_name",
        "true AS declared",
        "arrival_ts AS first_seen",
        "ingest_id AS first_ingest_id",
        "pos AS first_pos",
        "column_type",
        "metric_name AS first_metric_name",
    )
    if known_tables is not None:
        existing_entries = known_tables.selectExpr(
            "metric_table AS table_name",
            "false AS declared",
            "created_ts AS first_seen",
            "column_type",
        )
        candidates = candidates.unionByName(existing_entries, allowMissingColumns=True)
    return (
        candidates.groupBy("table_name")
        .agg(F.min(struct(*candidates.columns[1:])).alias("first"))
        .select("table_name", "first.*")
        .selectExpr(
            *("table_name", "column_type", VALUE_COLUMN),
            *("first_metric_name", "first_seen", "first_ingest_id", "first_pos"),
        )
    )


def normalize_table_name(name: str) -> str:
    """Lowercase a user-supplied table name and remove invalid characters."""
    return re.sub(_INVALID_TABLE_CHARS_PATTERN, "", name.lower())


def find_table(catalog: DataFrame, name: str) -> Row:
    """Look up the catalog entry for a user-supplied table name."""
    table_name = normalize_table_name(name)
    entry = catalog.filter(col("table_name") == table_name).first()
    if entry is None:
        raise TableNotFoundError(
            f"the catalog has no metric table named {table_name!r}"
        )
    return entry


def table_statistics(catalog: DataFrame, readings: DataFrame) -> DataFrame:
    """Return device reading statistics for each metric table, along with the total table count."""
    reading_stats = (
        readings.filter("scope = 'device'")
        .groupBy("table_name")
        .agg(
            count("*").alias("readings"),
            count_distinct("metric_name").alias("metric_names"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    total_tables = lit(catalog.count()).cast("long").alias("total_tables")
    return (
        catalog.select("table_name", "column_type", total_tables)
        .join(with_shuffle_hint(reading_stats), "table_name", "left")
        .fillna(0, ["readings", "metric_names"])
    )
