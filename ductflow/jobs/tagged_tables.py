"""Load tagged rows into wide tables, with automatic table creation and schema evolution."""

import hashlib
import re
from collections import defaultdict
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, array_compact, col, inline, isnull, lit, when

from ductflow.functions.clock import utc_day
from ductflow.jobs.parallel import run_concurrently
from ductflow.operators import tagged
from ductflow.operators.skew import with_shuffle_hint
from ductflow.sources.inputs import create_empty_df
from ductflow.sources.scratch import checkpointed, materialize_to_parquet
from ductflow.sources.table import Batch, Table

# Cap schema growth: senders control the names, and each table and column is planned separately.
MAX_COLUMNS = 20_000

_COLUMNS_SCHEMA = (
    "target_table string, column_name string, column_type string, first_day date"
)
_VALUES_SCHEMA = (
    "target_table string, ts timestamp, column_name string, column_type string, "
    "double_value double, long_value bigint, bool_value boolean, string_value string"
)


class TaggedTables:
    """A directory with one wide table per target, a ``columns`` registry and a quarantine table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.columns = Table(spark, f"{path}/columns")
        self.quarantine = Table(spark, f"{path}/quarantine", ("arrival_day",))

    def table(self, name: str) -> Table:
        """Return a wide table partitioned by ``ts`` day. Other columns use :func:`escape_name`."""
        path = f"{self.path}/tables/{escape_name(name)}"
        return Table(self.spark, path, ("day",), ("ts",), may_widen=True)

    def load(self, tagged_rows: DataFrame, batch: Batch) -> None:
        """Store or quarantine every row, appending to each table one arrival day at a time.

        A column's earliest entry determines its type, even if that row is rejected. Writes are
        idempotent per batch and day. A batch that would exceed ``MAX_COLUMNS`` raises ValueError.
        """
        columns_by_table = self._declare(tagged_rows)
        validated = tagged.validate_against_schemas(
            tagged_rows, self.columns.read(_COLUMNS_SCHEMA)
        )
        staged = materialize_to_parquet(
            validated.withColumn(
                "arrival_day", utc_day("arrival_ts")
            ).sortWithinPartitions("target_table", "arrival_day")
        )
        days_by_table = defaultdict(list)
        destination = when(isnull("reason"), col("target_table"))
        for name, day in staged.select(destination, "arrival_day").distinct().collect():
            days_by_table[name].append(day)

        def write_table(name: str | None) -> None:
            table = self.quarantine if name is None else self.table(name)
            for day in sorted(days_by_table[name]):
                df = staged.filter(col("arrival_day") == day)
                df = (
                    _get_rejected_rows(df)
                    if name is None
                    else _to_wide_format(df, name, columns_by_table[name], day)
                )
                table.append(df, batch._replace(parts=(day.isoformat(),)))

        run_concurrently(
            self.spark, *(partial(write_table, name) for name in days_by_table)
        )

    def values(self) -> DataFrame:
        """Unpivot all stored non-null tags and fields, with their table name and row timestamp."""
        long_dfs = [create_empty_df(self.spark, _VALUES_SCHEMA)]
        for name, columns in _group_by_table(
            self.columns.read(_COLUMNS_SCHEMA)
        ).items():
            wide_df = self.table(name).read("ts timestamp")
            cells = [
                tagged.cell(column.column_name, column.column_type, col(escaped_name))
                for column in columns
                if (escaped_name := escape_name(column.column_name)) in wide_df.columns
            ]
            if cells:
                non_null_cells = inline(array_compact(array(*cells)))
                long_dfs.append(wide_df.select(lit(name), "ts", non_null_cells))
        return reduce(DataFrame.union, long_dfs)

    def _declare(self, tagged_rows: DataFrame) -> dict[str, list[Row]]:
        """Register new columns and return the input's columns by table, with their first day in it."""
        join_keys = ["target_table", "column_name"]
        inferred_columns = checkpointed(
            tagged.infer_tagged_table_schemas(tagged_rows).select(
                *join_keys, "column_type", utc_day("first_seen").alias("first_day")
            )
        )
        existing_columns = self.columns.read(_COLUMNS_SCHEMA)
        new_columns = inferred_columns.join(
            with_shuffle_hint(existing_columns), join_keys, "left_anti"
        )
        if new_count := new_columns.count():
            if new_count + existing_columns.count() > MAX_COLUMNS:
                raise ValueError(
                    f"{self.path} would hold more than {MAX_COLUMNS} columns"
                )
            self.columns.append(new_columns, self.columns.next_batch("declarations"))
        column_types = self.columns.read(_COLUMNS_SCHEMA).drop("first_day")
        return _group_by_table(
            inferred_columns.drop("column_type").join(
                with_shuffle_hint(column_types), join_keys
            )
        )


def escape_name(name: str) -> str:
    """Return a safe directory or column name. A hash distinguishes ``Price`` from ``price``."""
    slug = re.sub("[^a-z0-9]+", "_", name.lower()).strip("_")[:40] or "x"
    return f"{slug}_{hashlib.sha256(name.encode()).hexdigest()[:12]}"


def _group_by_table(columns: DataFrame) -> dict[str, list[Row]]:
    columns_by_table = defaultdict(list)
    for column in sorted(columns.collect()):
        columns_by_table[column.target_table].append(column)
    return columns_by_table


def _get_rejected_rows(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NOT NULL").drop("entries")


def _to_wide_format(
    validated: DataFrame, table_name: str, columns: list[Row], day: date
) -> DataFrame:
    value_columns = (
        tagged.entry_value(column.column_name, column.column_type).alias(
            escape_name(column.column_name)
        )
        for column in columns
        if column.first_day <= day
    )
    accepted = validated.filter(isnull("reason") & (col("target_table") == table_name))
    return accepted.select(tagged.row_time(), *value_columns).withColumn(
        "day", utc_day("ts")
    )
