"""As-of join with a tolerance that avoids join fan-out and splits each key across tasks."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)

from ductflow.functions.clock import to_micros, micros_between
from ductflow.operators.timeline import Timeline


def asof_join(
    left: DataFrame,
    right: DataFrame,
    timeline: Timeline,
    *,
    tolerance: timedelta,
    forward: bool = False,
    allow_equal: bool = True,
) -> DataFrame:
    """Join each left row to the nearest earlier right values for its key (later if ``forward``).

    Both sides must have the timeline's columns. The timeline must be ordered by a timestamp and
    optional integer tiebreakers, and ``right`` must be unique per key in that order. Each column
    ``x`` found only in ``right`` is matched independently, ignoring nulls, and added as ``x`` and
    ``x_ts``. Both are null when there is no match within ``tolerance`` (inclusive).
    """
    ts_col, *tiebreakers = timeline.order
    value_cols = [name for name in right.columns if name not in left.columns]
    right_structs = right.withColumns(
        {f"_{name}": when(isnotnull(name), struct(ts_col, name)) for name in value_cols}
    ).drop(*value_cols)
    combined = left.withColumn("_probe", lit(True)).unionByName(
        right_structs, allowMissingColumns=True
    )

    # A forward join is a backward join with the sort order reversed.
    slice_expr, *sort_keys = (
        bitwise_not(column) if forward else column
        for column in (timeline.slice_of, unix_micros(ts_col), *map(col, tiebreakers))
    )
    side_tiebreaker = isnotnull("_probe") == allow_equal
    order_cols = {
        f"_order{i}": column for i, column in enumerate([*sort_keys, side_tiebreaker])
    }
    nearest = Timeline(timeline.keys, list(order_cols), slice_expr).last_before(
        combined.withColumns(order_cols), **{name: f"_{name}" for name in value_cols}
    )

    match_cols = []
    for name in value_cols:
        within_tolerance = F.abs(
            micros_between(ts_col, f"{name}.{ts_col}")
        ) <= to_micros(tolerance)
        match_cols.append(when(within_tolerance, col(f"{name}.{name}")).alias(name))
        match_cols.append(
            when(within_tolerance, col(f"{name}.{ts_col}")).alias(f"{name}_ts")
        )
    return nearest.filter("_probe").select(*left.columns, *match_cols)
