"""Decode ventilation unit register calls and compute unit and bus health metrics."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, get, lit, when

from ductflow.functions import clock
from ductflow.operators import histogram
from ductflow.operators.asof import asof_join
from ductflow.operators.skew import with_shuffle_hint
from ductflow.operators.timeline import Timeline

# The addresses of the unit's two input registers and its holding register.
RUN_MODE_ADDRESS = 2
ROOM_TEMPERATURE_ADDRESS = 19
CONTROL_MODE_ADDRESS = 367

# Run mode and control mode names, indexed by their zero-based codes.
RUN_MODES = (
    "Stopped",
    "Starting up",
    "Starting reduced speed",
    "Starting full speed",
    "Starting normal run",
    "Normal run",
    "Support control heating",
    "Support control cooling",
    "CO2 run",
    "Night cooling",
    "Full speed stop",
    "Stopping fan",
)
CONTROL_MODES = ("Manual OFF", "Manual reduced speed", "Manual normal speed", "Auto")

_HAS_VALUE = "result_code = 0 AND raw_value IS NOT NULL"


def decode_registers(register_reads: DataFrame) -> DataFrame:
    """Decode each register call into its ``quantity`` and either a value or an error code.

    Raw temperatures are unsigned tenths of a degree. Failed calls get a null value, regardless of
    any stale data in the buffer.
    """
    is_run_mode = _is_register_call(RUN_MODE_ADDRESS, "read_input")
    is_temperature = _is_register_call(ROOM_TEMPERATURE_ADDRESS, "read_input")
    is_control_mode = _is_register_call(CONTROL_MODE_ADDRESS, "read_holding", "write")
    quantity = (
        when(is_run_mode, "run_mode")
        .when(is_temperature, "room_temperature")
        .when(is_control_mode, "control_mode")
    )
    mode_text = when(is_run_mode, _decode_mode(RUN_MODES)).when(
        is_control_mode, _decode_mode(CONTROL_MODES)
    )
    return register_reads.select(
        *("ts", "unit_id", "op", "address"),
        quantity.alias("quantity"),
        when(expr(_HAS_VALUE), mode_text).alias("mode_text"),
        when(expr(_HAS_VALUE) & is_temperature, col("raw_value") / 10).alias(
            "temperature_c"
        ),
        expr("if(result_code != 0, '0x' || hex(result_code), NULL) AS error_code"),
        "duration_ms",
    )


def run_mode_durations(
    register_reads: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Compute the observation count, entry count and duration per unit, UTC day and run mode.

    Each observation lasts until the next one. A gap longer than ``max_gap`` marks the end of a
    capture and is excluded from the duration.
    """
    observations = _get_register_values(
        register_reads, RUN_MODE_ADDRESS, "read_input"
    ).select("unit_id", "ts", _decode_mode(RUN_MODES).alias("mode_text"))
    gap = clock.micros_between("ts", "next_ts")
    return (
        Timeline.of_readings(register_reads, ["unit_id"])
        .neighbours(observations, {"previous_mode": "mode_text"}, {"next_ts": "ts"})
        .groupBy("unit_id", clock.utc_day("ts").alias("day"), "mode_text")
        .agg(
            count("*").alias("observations"),
            F.sum(when(gap <= clock.to_micros(max_gap), gap).otherwise(0)).alias(
                "duration_micros"
            ),
            expr("count_if(NOT previous_mode <=> mode_text) AS entries"),
        )
    )


def control_write_checks(
    register_reads: DataFrame, tolerance: timedelta = timedelta(seconds=3)
) -> DataFrame:
    """Verify each control mode write against the next read-back within ``tolerance``.

    Writes are deduplicated by unit and timestamp before the as-of join to avoid sorting duplicates.
    """
    writes = register_reads.filter(
        _is_register_call(CONTROL_MODE_ADDRESS, "write")
    ).selectExpr(
        "unit_id", "ts", "raw_value AS written", f"({_HAS_VALUE}) IS TRUE AS succeeded"
    )
    read_backs = asof_join(
        writes.filter("succeeded").select("unit_id", "ts", "succeeded").distinct(),
        _get_register_values(register_reads, CONTROL_MODE_ADDRESS, "read_holding"),
        Timeline.of_readings(register_reads, ["unit_id"]),
        tolerance=tolerance,
        forward=True,
        allow_equal=False,
    )
    return writes.join(
        with_shuffle_hint(read_backs), ["unit_id", "ts", "succeeded"], "left"
    ).selectExpr(
        *("unit_id", "ts", "written"),
        "raw_value_ts AS read_ts",
        "raw_value AS read_value",
        """CASE WHEN NOT succeeded THEN 'write_failed'
                WHEN raw_value IS NULL THEN 'unverified'
                WHEN raw_value = written THEN 'confirmed' ELSE 'mismatch' END AS outcome""",
    )


def register_bus_health(register_reads: DataFrame) -> DataFrame:
    """Compute failure statistics and successful-call latency per unit, UTC day and operation."""
    group_keys = ("unit_id", "day", "op")
    outcome_counts = register_reads.groupBy(
        "unit_id",
        clock.utc_day("ts").alias("day"),
        "op",
        "result_code",
        expr("if(result_code = 0, duration_ms, NULL) AS ms"),
    ).count()
    failures = expr("sum(if(result_code != 0, count, 0))")
    error_sort_key = "if(result_code != 0, struct(-count, result_code), NULL)"
    return (
        histogram.accumulate(outcome_counts, group_keys, "ms", "count")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("calls"),
            failures.alias("failures"),
            expr("sum(if(result_code IS NULL, count, 0)) AS unknown_results"),
            (failures / F.sum("count")).alias("failure_rate"),
            expr(f"min({error_sort_key}).result_code AS top_error"),
            histogram.percentile("ms", 50).alias("median_ms"),
            histogram.percentile("ms", 95).alias("p95_ms"),
            F.max("ms").alias("max_ms"),
        )
    )


def _is_register_call(address: int, *operations: str) -> Column:
    return (col("address") == address) & col("op").isin(*operations)


def _decode_mode(mode_names: Sequence[str]) -> Column:
    return coalesce(get(lit(list(mode_names)), "raw_value"), lit("Unknown"))


def _get_register_values(
    register_reads: DataFrame, address: int, operation: str
) -> DataFrame:
    """Deduplicate a register's valid reads by unit and timestamp, keeping the maximum value."""
    reads = register_reads.filter(_is_register_call(address, operation)).filter(
        _HAS_VALUE
    )
    return reads.groupBy("unit_id", "ts").agg(F.max("raw_value").alias("raw_value"))
