"""Helpers for building small test inputs and comparing results regardless of row order."""

import json
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ductflow.sources.inputs import SCHEMAS, input_path

START = datetime(2025, 3, 9)
START_SECONDS = 1_741_478_400


def at(**offset: float) -> datetime:
    """Return ``START`` plus the given offset. Test timestamps are timezone-naive UTC."""
    return START + timedelta(**offset)


def metric(name: str, value: object, data_type: str = "Float") -> dict:
    """Build a well-formed metric entry for a payload."""
    return {
        "name": name,
        "timestamp": START_SECONDS,
        "dataType": data_type,
        "value": value,
    }


def payload(
    *metrics: object, timestamp: object = START_SECONDS, seq: object = 1
) -> str:
    """Build a JSON payload with all required fields."""
    return json.dumps({"timestamp": timestamp, "seq": seq, "metrics": metrics})


def topic(
    message_type: str, node: str = "n", group: str = "g", device: str = "d"
) -> str:
    """Build a Sparkplug topic. Only device-level message types include the device ID."""
    return f"spBv1.0/{group}/{message_type}/{node}" + (
        f"/{device}" if message_type.startswith("D") else ""
    )


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Create an Arrow table from rows. ``schema`` is an input table name or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_data_dir(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(tables.get(name, ()), name),
            input_path(str(data_dir), name),
        )
    return str(data_dir)


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is an input table name or a DDL string."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def messages(spark: SparkSession, *rows: tuple, first_id: int = 1) -> DataFrame:
    """Create a messages DataFrame from ``(arrival_ts, topic[, payload])`` with sequential ingest IDs."""
    return create_dataframe(
        spark,
        [(ingest_id, *row) for ingest_id, row in enumerate(rows, first_id)],
        "messages",
    )


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    arrays = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in result.columns
    ]
    return list(zip(*(column.to_pylist() for column in arrays)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
):
    """Assert that rows match in any order, counting duplicates and comparing floats within ``tolerance``."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        matches = len(row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row)
        )
        assert matches, f"got {row!r:.600}, expected {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_path(data_dir, name)}'"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual: pa.Table, data_dir: str, query: str):
    """Assert that ``actual`` has the same column names, types and rows as the query result."""
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert [t.id for t in actual.schema.types] == [t.id for t in expected.schema.types]
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        math.inf if v != v else round(v, 6) for v in row if isinstance(v, float)
    ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
