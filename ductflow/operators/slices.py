"""Range partitioning of time-ordered data into slices that each hold a small share of the rows."""

import json
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    get,
    greatest,
    lit,
    unix_micros,
    when,
    xxhash64,
)

from ductflow.functions.clock import period_number
from ductflow.operators.skew import HOT_KEY_ROWS, count_splits, get_shuffle_partitions

# Splits a week of one key into about 1,000 tasks, while a year has only about 50,000 slices.
MIN_SLICE_WIDTH = timedelta(minutes=10)

# A period is a burst if it has at least this many rows and at least five times the count it would
# have if all rows were distributed evenly over a week.
BURST_ROWS = HOT_KEY_ROWS
_BURST_FACTOR = 5
_BURST_CUTS = 1000
_SLICES_PER_PARTITION = 8
_WEEK = timedelta(days=7)


def build_time_slice_column(df: DataFrame, order_cols: Sequence[str]) -> Column:
    """Build a slice ID, non-decreasing in ``order_cols``, for ``df`` or rows derived from it.

    ``order_cols`` is a timestamp column followed by any integer tiebreakers. Slices are fixed-width
    periods, just short enough to spread a week of one key over all shuffle partitions. Bursts are
    split further at boundaries sampled from their own rows. This handles both large numbers of
    duplicates with one timestamp and micro-batches that span only seconds.

    ``df`` should be a plain scan, since large inputs are counted first.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    width = max(MIN_SLICE_WIDTH, _WEEK // (_SLICES_PER_PARTITION * num_partitions))
    period = period_number(order_cols[0], width)
    burst_periods = (
        _find_burst_periods(df, period, _BURST_FACTOR * width / _WEEK)
        if count_splits(df) > 2
        else []
    )
    if not burst_periods:
        return period
    sort_key = array(unix_micros(order_cols[0]), *order_cols[1:])
    sort_keys_df = df.filter(period.isin(burst_periods)).select(sort_key.alias("place"))
    boundaries = sorted(
        row.place for row in sort_keys_df.orderBy(xxhash64("place")).take(_BURST_CUTS)
    )
    return period + _bisect_right(sort_key, boundaries)


def _find_burst_periods(
    df: DataFrame, period: Column, min_fraction: float
) -> list[int]:
    counts_df = df.groupBy(period.alias("period")).count()
    threshold = greatest(
        lit(BURST_ROWS), counts_df.agg(F.sum("count") * min_fraction).scalar()
    )
    return [row.period for row in counts_df.filter(col("count") >= threshold).collect()]


def _bisect_right(place: Column, boundaries: list[list[int]]) -> Column:
    """Count the sorted ``boundaries`` at or before the sort key ``place``, using binary search."""
    boundary_array = from_json(lit(json.dumps(boundaries)), "array<array<bigint>>")
    steps = lit([2**power for power in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= place, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)
