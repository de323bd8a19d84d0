"""Queries on non-broker sources: register calls, tagged rows and text logs."""

from pyspark.sql import DataFrame, SparkSession

from ductflow.jobs import loaders
from ductflow.jobs.tagged_tables import TaggedTables
from ductflow.operators import log_entries, registers, tagged
from ductflow.sources.inputs import read_input
from ductflow.sources.intake import InputFileTracker
from ductflow.sources.scratch import resolve_output_folder

POWER_TRADES = tagged.TaggedTable(
    "power_trades",
    tags=("symbol", "side"),
    fields={"price": "DOUBLE", "amount": "DOUBLE"},
)


def decode_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode register calls into run modes, control modes, temperatures and error codes."""
    return registers.decode_registers(read_input(spark, data_dir, "register_reads"))


def run_mode_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time spent in each run mode per ventilation unit and day."""
    return registers.run_mode_durations(read_input(spark, data_dir, "register_reads"))


def control_write_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each control mode written to a unit matches the value read back."""
    return registers.control_write_checks(read_input(spark, data_dir, "register_reads"))


def register_bus_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rates and response times of register calls per unit, day and operation."""
    return registers.register_bus_health(read_input(spark, data_dir, "register_reads"))


def load_tagged_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_spec: tagged.TaggedTable = POWER_TRADES,
) -> DataFrame:
    """Load one table's tagged rows in wide format by day, quarantining schema violations."""
    path = f"{resolve_output_folder(spark, output)}/{table_spec.name}"
    for batch_df, batch in InputFileTracker(
        spark, data_dir, "tagged_rows", path
    ).pending("load"):
        loaders.load_tagged_rows(batch_df, table_spec, path, batch)
    return loaders.get_wide_table(spark, path).read().drop("day")


def grow_tagged_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all tagged rows into auto-created tables with schema evolution and return the values."""
    path = f"{resolve_output_folder(spark, output)}/tagged"
    tables = TaggedTables(spark, path)
    for batch_df, batch in InputFileTracker(
        spark, data_dir, "tagged_rows", path
    ).pending("load"):
        tables.load(batch_df, batch)
    return tables.values()


def tagged_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each target table's schema from its tagged rows and report type conflicts."""
    return tagged.infer_tagged_table_schemas(read_input(spark, data_dir, "tagged_rows"))


def load_audit_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the monitors' rotated text logs into a searchable table of entries."""
    path = f"{resolve_output_folder(spark, output)}/audit_logs"
    for lines, batch in InputFileTracker(spark, data_dir, "audit_lines", path).pending(
        "load"
    ):
        loaders.load_audit_logs(lines, path, batch)
    return loaders.get_entry_table(spark, path).read().drop("day")


def audit_log_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repeated warnings in the text logs into incidents per node and event."""
    entries = log_entries.parse_first_lines(read_input(spark, data_dir, "audit_lines"))
    return log_entries.group_log_incidents(entries)
