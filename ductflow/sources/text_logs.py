"""Human-readable text logs of audit events, partitioned by channel and day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, regexp_replace

from ductflow.functions.clock import utc_day, format_utc

# Every character that a text reader might treat as a line terminator.
_LINE_BREAK_PATTERN = r"[\n\x0B\f\r\x1C-\x1E\x85\x{2028}\x{2029}]"

_DETAIL_FIELDS = {
    "Node": "node_id",
    "Group": "group_id",
    "Device": "device_id",
    "Metric": "metric_name",
    "Value": "coalesce(value_text, string(value_num))",
    "Cause": "cause",
    "Topic": "topic",
}


def format_log_line() -> Column:
    """Format an event as one line: ``[time] [channel] [level] rule - Node: n, Metric: m, ...``."""
    details_sql = ", ".join(
        f"'{label}: ' || nullif({expr}, '')" for label, expr in _DETAIL_FIELDS.items()
    )
    message = F.expr(
        f"concat_ws(' - ', rule, nullif(concat_ws(', ', {details_sql}), ''))"
    )
    return concat(
        lit("["),
        format_utc("ts", millis=True),
        F.expr("'] [' || channel || '] [' || level || '] '"),
        regexp_replace(message, _LINE_BREAK_PATTERN, r"\\n"),
    )


def write_text_logs(events: DataFrame, path: str) -> None:
    """Write exactly one line per event to a new folder, with each file sorted by timestamp."""
    lines = events.select(
        "channel", utc_day("ts").alias("day"), "ts", format_log_line().alias("line")
    )
    sorted_df = lines.hint("rebalance", "channel", "day").sortWithinPartitions(
        "channel", "day", "ts"
    )
    sorted_df.drop("ts").write.partitionBy("channel", "day").text(path)


def read_text_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines written by :func:`write_text_logs` and parse their header fields."""
    lines = spark.read.text(path).selectExpr(
        "value AS line", "split(value, ' ', 6) AS words"
    )
    return lines.selectExpr(
        "btrim(words[0] || ' ' || words[1], '[]') AS log_time",
        "btrim(words[2], '[]') AS channel",
        "btrim(words[3], '[]') AS level",
        "words[4] AS rule",
        "line",
    )
