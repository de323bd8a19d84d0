"""Parse monitor log lines into entries and group the entries into incidents."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    count,
    count_if,
    element_at,
    expr,
    isnotnull,
    lag,
    lit,
    when,
)

from ductflow.functions import clock
from ductflow.operators.skew import with_shuffle_hint
from ductflow.operators.timeline import Timeline

# Log levels that count toward an incident, in ascending order of severity.
INCIDENT_LEVELS = ("warning", "error", "critical")
LINES_PER_SLICE = 5000

# Matches the prefix of an entry's first line: "[2025-02-25 08:15:00.250] [channel] [level] ".
_HEADER_PATTERN = (
    r"^\[(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}\] \[[a-z]+\] \[[a-z]+\] "
)


def assign_lines_to_entries(
    audit_lines: DataFrame, lines_per_slice: int = LINES_PER_SLICE
) -> DataFrame:
    """Classify each non-empty line as a header, a continuation or invalid.

    A header line has a ``ts``. A continuation line has ``entry_line``, the nearest preceding header
    in its file. Invalid lines have a ``reason``: ``torn_line`` starts with a bracket but has no
    valid header, and ``orphaned_line`` has no preceding entry.
    """
    lines = _with_timestamp(audit_lines.filter("line_text != ''")).withColumn(
        "_entry", expr("if(ts IS NULL, NULL, line_no)")
    )
    timeline = Timeline(
        ("file_name",), ("line_no",), expr(f"line_no div {lines_per_slice}")
    )
    return timeline.last_before(lines, entry_line="_entry").selectExpr(
        *("file_name", "line_no", "line_text", "ts", "entry_line"),
        """CASE WHEN ts IS NOT NULL THEN NULL
                WHEN startswith(line_text, '[') THEN 'torn_line'
                WHEN entry_line IS NULL THEN 'orphaned_line' END AS reason""",
    )


def to_entries(assigned_lines: DataFrame) -> DataFrame:
    """Build one row per entry, parsing ``event`` and ``node_id`` from its first line."""
    sorted_lines_expr = "sort_array(collect_list(struct(line_no, line_text))).line_text"
    continuations = (
        assigned_lines.filter("ts IS NULL AND reason IS NULL")
        .groupBy("file_name", "entry_line")
        .agg(array_join(expr(sorted_lines_expr), "\n").alias("rest"))
        .withColumnRenamed("entry_line", "line_no")
    )
    return (
        _parse_headers(assigned_lines)
        .join(with_shuffle_hint(continuations), ["file_name", "line_no"], "left")
        .withColumn("message", concat_ws("\n", "message", "rest"))
        .drop("rest")
    )


def parse_first_lines(audit_lines: DataFrame) -> DataFrame:
    """Like :func:`to_entries`, but limit ``message`` to its first line to avoid a shuffle."""
    return _parse_headers(_with_timestamp(audit_lines))


def group_log_incidents(
    entries: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Sessionize warning-or-higher entries per node and event, splitting on gaps over ``max_gap``.

    Entries in the same period of that length always share an incident, so each period is
    pre-aggregated.
    """
    keys = ("node_id", "event")
    levels = lit(list(INCIDENT_LEVELS))
    periods = (
        entries.filter(col("level").isin(*INCIDENT_LEVELS) & isnotnull("node_id"))
        .groupBy(*keys, clock.period_start("ts", max_gap).alias("period"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("entries"),
            F.max(array_position(levels, col("level"))).alias("severity"),
        )
    )
    period_window = Window.partitionBy(*keys).orderBy("period")
    gap_micros = clock.micros_between(lag("end_ts").over(period_window), "start_ts")
    return (
        periods.withColumn("opens", gap_micros > clock.to_micros(max_gap))
        .withColumn("incident", count_if("opens").over(period_window))
        .groupBy(*keys, "incident")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("entries").alias("entries"),
            element_at(levels, F.max("severity").cast("int")).alias("worst_level"),
        )
        .drop("incident")
    )


def _with_timestamp(lines: DataFrame) -> DataFrame:
    timestamp = expr("try_cast(substr(line_text, 2, 23) || 'Z' AS TIMESTAMP)")
    return lines.withColumn(
        "ts", when(col("line_text").rlike(_HEADER_PATTERN), timestamp)
    )


def _parse_headers(timestamped_lines: DataFrame) -> DataFrame:
    return (
        timestamped_lines.filter("ts IS NOT NULL")
        .selectExpr("*", "split(line_text, ' ', 5) AS parts")
        .selectExpr(
            *("file_name", "line_no", "ts"),
            "btrim(get(parts, 2), '[]') AS channel",
            "btrim(get(parts, 3), '[]') AS level",
            "substring_index(get(parts, 4), ' - ', 1) AS event",
            "get(regexp_extract_all(get(parts, 4), 'Node: ([^,]*)'), 0) AS node_id",
            "get(parts, 4) AS message",
        )
    )
