"""Load raw records into tables and quarantine the invalid ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ductflow.functions.clock import utc_day
from ductflow.jobs.parallel import run_concurrently
from ductflow.operators import log_entries, tagged
from ductflow.sources.landed import MESSAGE_COLUMNS
from ductflow.sources.scratch import checkpointed
from ductflow.sources.table import Batch, Table


def get_archive_table(spark: SparkSession, output: str) -> Table:
    """Return the raw archive table under the ``output`` directory."""
    return Table(spark, f"{output}/archive", ("arrival_day",), sort_by=("arrival_ts",))


def archive_messages(landed: DataFrame, output: str, batch: Batch) -> Table:
    """Append landed messages to the raw archive, partitioned by arrival day, for later replay.

    ``landed`` comes from :func:`~ductflow.sources.landed.read_landed`.
    """
    archive = get_archive_table(landed.sparkSession, output)
    landed = checkpointed(landed)
    messages = landed.filter("reason IS NULL").select(
        *MESSAGE_COLUMNS, utc_day("arrival_ts").alias("arrival_day")
    )
    _append_and_quarantine(
        archive, messages, landed.select("file", "record", "reason"), output, batch
    )
    return archive


def get_wide_table(spark: SparkSession, output: str) -> Table:
    """Return the wide table of tagged rows under the ``output`` directory."""
    return Table(spark, f"{output}/rows", ("day",), ("ts",))


def load_tagged_rows(
    tagged_rows: DataFrame, table_spec: tagged.TaggedTable, output: str, batch: Batch
) -> Table:
    """Validate one table's tagged rows and append them in wide format, partitioned by day."""
    table = get_wide_table(tagged_rows.sparkSession, output)
    validated = tagged.validate_tagged_rows(tagged_rows, table_spec)
    wide = tagged.to_wide(validated, table_spec).withColumn("day", utc_day("ts"))
    _append_and_quarantine(table, wide, validated, output, batch)
    return table


def get_entry_table(spark: SparkSession, output: str) -> Table:
    """Return the log entry table under the ``output`` directory."""
    return Table(spark, f"{output}/entries", ("channel", "day"), ("ts",))


def load_audit_logs(audit_lines: DataFrame, output: str, batch: Batch) -> Table:
    """Append entries from complete log files to a table partitioned by channel and day."""
    table = get_entry_table(audit_lines.sparkSession, output)
    lines = checkpointed(log_entries.assign_lines_to_entries(audit_lines))
    entries = log_entries.to_entries(lines).withColumn("day", utc_day("ts"))
    _append_and_quarantine(
        table, entries, lines.drop("ts", "entry_line"), output, batch
    )
    return table


def get_validation_table(spark: SparkSession, output: str) -> Table:
    """Return the validation results table under ``output``; valid messages have a null ``reason``."""
    return Table(spark, f"{output}/verdicts")


def store_validation_results(validated: DataFrame, output: str, batch: Batch) -> None:
    """Record each message's validation result and quarantine rejected messages unchanged."""
    results = checkpointed(
        validated.selectExpr(
            "ingest_id",
            "route",
            "reason",
            "if(reason IS NULL, NULL, struct(arrival_ts, topic, payload)) AS refused",
        )
    )
    table = get_validation_table(validated.sparkSession, output)
    quarantine_candidates = results.select("ingest_id", "refused.*", "reason")
    _append_and_quarantine(
        table, results.drop("refused"), quarantine_candidates, output, batch
    )


def _append_and_quarantine(
    table: Table, df: DataFrame, checked: DataFrame, output: str, batch: Batch
) -> None:
    run_concurrently(
        table.spark,
        partial(table.append, df, batch),
        partial(_write_quarantine, checked, output, batch),
    )


def _write_quarantine(checked: DataFrame, output: str, batch: Batch) -> None:
    rejected = checked.filter("reason IS NOT NULL").hint("rebalance")
    Table(checked.sparkSession, f"{output}/quarantine").append(rejected, batch)
