"""Validate and pivot tagged rows, each made up of a table name, tags and typed fields."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    lit,
    map_from_entries,
    struct,
    timestamp_micros,
    transform,
    when,
)

from ductflow.functions.values import any_of
from ductflow.operators.skew import lookup_join
from ductflow.sources.scratch import checkpointed

# The struct field that stores each value type. The first non-null one, in this order, is used.
FIELD_VALUES = {
    "DOUBLE": "double_value",
    "LONG": "long_value",
    "BOOLEAN": "bool_value",
    "STRING": "string_value",
}
TAG_TYPE = "SYMBOL"

_VALUE_FIELD_BY_TYPE = FIELD_VALUES | {TAG_TYPE: "string_value"}


@dataclass(frozen=True)
class TaggedTable:
    """Schema of a wide target table: its ``name``, tag columns and field column types."""

    name: str
    tags: Sequence[str]
    fields: Mapping[str, str]

    def __post_init__(self):
        unknown_types = set(self.fields.values()) - set(FIELD_VALUES)
        if unknown_types:
            raise ValueError(
                f"field types must be among {list(FIELD_VALUES)}, not {unknown_types}"
            )
        columns = [name.lower() for name in ("ts", "day", *self.tags, *self.fields)]
        if len(set(columns)) < len(columns):
            raise ValueError(
                "column names must differ from each other and from ts and day"
            )


def validate_tagged_rows(tagged_rows: DataFrame, table: TaggedTable) -> DataFrame:
    """Select rows that target ``table`` or have no target, adding a rejection ``reason`` if invalid.

    LONG values are accepted in DOUBLE columns; any other type mismatch rejects the whole row.
    """
    has_type_mismatch = any_of(
        ~_field_type(_get_field(name)).isin(
            kind, *(["LONG"] if kind == "DOUBLE" else [])
        )
        for name, kind in table.fields.items()
    )
    has_no_target = expr("target_table IS NULL OR target_table = ''")
    is_empty = expr(
        "(array_size(tag_list) > 0 OR array_size(field_list) > 0) IS NOT TRUE"
    )
    reason = (
        when(has_no_target, "no_table")
        .when(is_empty, "empty_row")
        .when(has_type_mismatch, "wrong_type")
    )
    candidates_df = tagged_rows.filter(
        has_no_target | (col("target_table") == table.name)
    )
    return candidates_df.withColumn("reason", reason)


def to_wide(validated_df: DataFrame, table: TaggedTable) -> DataFrame:
    """Pivot valid rows to one column per tag and field, using the first occurrence of each name."""
    return validated_df.filter("reason IS NULL").select(
        row_time(),
        *(
            _first("tag_list", "tag_name", name)["tag_value"].alias(name)
            for name in table.tags
        ),
        *(
            _field_value(_get_field(name), kind).alias(name)
            for name, kind in table.fields.items()
        ),
    )


def row_time() -> Column:
    """Build ``ts`` from the event time floored to microseconds, falling back to arrival time."""
    event_ts = timestamp_micros(expr("ts_nanos div 1000 - int(ts_nanos % 1000 < 0)"))
    return coalesce(event_ts, "arrival_ts").alias("ts")


def with_entries(tagged_rows: DataFrame) -> DataFrame:
    """Add an ``entries`` array with the first tag or field of each name, if it has a value."""

    def tag_to_entry(tag: Column) -> Column:
        kind = when(tag.tag_value.isNotNull(), TAG_TYPE)
        return _entry(tag.tag_name, kind, string_value=tag.tag_value)

    def field_to_entry(field: Column) -> Column:
        values = {
            value_field: field[value_field] for value_field in FIELD_VALUES.values()
        }
        return _entry(field.field_name, _field_type(field), **values)

    entry_arrays = transform("tag_list", tag_to_entry), transform(
        "field_list", field_to_entry
    )
    valid_entries_sql = """filter(entries, (entry, place) -> entry.name != '' AND entry.type IS NOT NULL
        AND array_position(entries.name, entry.name) = place + 1)"""
    all_entries = concat(*(coalesce(entries, array()) for entries in entry_arrays))
    return tagged_rows.withColumn("entries", all_entries).withColumn(
        "entries", expr(valid_entries_sql)
    )


def validate_against_schemas(
    tagged_rows: DataFrame, columns_df: DataFrame
) -> DataFrame:
    """Add ``entries``, and a rejection ``reason`` if they violate the schema in ``columns_df``."""
    type_map = map_from_entries(collect_list(struct("column_name", "column_type")))
    schemas_df = checkpointed(
        columns_df.groupBy("target_table").agg(type_map.alias("types"))
    )
    reason_sql = """CASE
        WHEN target_table IS NULL OR target_table = '' THEN 'no_table'
        WHEN size(entries) = 0 THEN 'empty_row'
        WHEN exists(entries, entry -> entry.type != types[entry.name]
            AND NOT (entry.type = 'LONG' AND types[entry.name] = 'DOUBLE')) THEN 'wrong_type' END"""
    joined_df = lookup_join(
        tagged_rows, schemas_df, ["target_table"], spread_by="arrival_ts"
    )
    return with_entries(joined_df).withColumn("reason", expr(reason_sql)).drop("types")


def entry_value(name: str, kind: str) -> Column:
    """Extract the value of column ``name`` with type ``kind`` from a row's ``entries``."""
    return _field_value(_first("entries", "name", name), kind)


def cell(name: str, kind: str, value: Column) -> Column:
    """Wrap a column value in an entry struct, or return null if the value is null."""
    return when(
        value.isNotNull(),
        _entry(lit(name), lit(kind), **{_VALUE_FIELD_BY_TYPE[kind]: value}),
    )


def infer_tagged_table_schemas(tagged_rows: DataFrame) -> DataFrame:
    """Infer each table's column types from their earliest entries and count type mismatches.

    Tags have type SYMBOL. If a name is duplicated within a row, only its first entry is used.
    """
    type_counts_df = (
        with_entries(tagged_rows.filter("target_table != ''"))
        .selectExpr("*", "explode(entries) AS entry")
        .groupBy("target_table", col("entry.name").alias("column_name"), "entry.type")
        .agg(F.min("arrival_ts").alias("first_seen"), count("*").alias("entries"))
    )
    return (
        type_counts_df.groupBy("target_table", "column_name")
        .agg(
            F.min(struct("first_seen", "type", "entries")).alias("first"),
            F.sum("entries").alias("filled_rows"),
        )
        .selectExpr(
            *(
                "target_table",
                "column_name",
                "first.type AS column_type",
                "first.first_seen",
            ),
            "filled_rows",
            "filled_rows - first.entries AS other_type_rows",
        )
    )


def _entry(name: Column, kind: Column, **values: Column) -> Column:
    value_cols = (
        lit(values.get(field)).cast(dtype).alias(field)
        for dtype, field in FIELD_VALUES.items()
    )
    return struct(name.alias("name"), kind.alias("type"), *value_cols)


def _first(array_col: str, key: str, name: str) -> Column:
    return get(F.filter(array_col, lambda entry: entry[key] == name), 0)


def _get_field(name: str) -> Column:
    return _first("field_list", "field_name", name)


def _field_type(field: Column) -> Column:
    candidate_types = (
        when(field[value_field].isNotNull(), kind)
        for kind, value_field in FIELD_VALUES.items()
    )
    return coalesce(*candidate_types)


def _field_value(field: Column, kind: str) -> Column:
    if kind == "DOUBLE":
        return coalesce(field.double_value, field.long_value.cast("double"))
    return field[_VALUE_FIELD_BY_TYPE[kind]]
