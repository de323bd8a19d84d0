"""Exact percentiles computed from value counts.

Spark's exact ``percentile`` holds all of a group's values in memory. Pre-aggregating counts before
the shuffle reduces each group to its distinct values, which are then sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, shiftright, when

from ductflow.operators.skew import with_shuffle_hint
from ductflow.sources.scratch import checkpointed

_BAND_BITS = 19


def accumulate(
    histogram: DataFrame, keys: Sequence[str], value: str, count: str
) -> DataFrame:
    """Add the cumulative and total counts required by :func:`percentile`, ignoring null values."""
    count_sum = F.sum(when(isnotnull(value), col(count)))
    running_window = Window.partitionBy(*keys).orderBy(value)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "_up_to": count_sum.over(running_window),
            "_total": count_sum.over(full_window),
        }
    )


def accumulate_in_bands(
    histogram: DataFrame, keys: Sequence[str], value: str, count: str
) -> DataFrame:
    """Like :func:`accumulate`, but for groups that may have billions of distinct integer values.

    Each band of about half a million values is sorted independently and offset by the total count
    of the lower bands. The full timestamp range in seconds spans about half a million bands.
    Inputs must not contain nulls.
    """
    band_keys = [*keys, "_band"]
    banded = checkpointed(histogram.withColumn("_band", shiftright(value, _BAND_BITS)))
    band_sizes = banded.groupBy(band_keys).agg(F.sum(count).alias("_size"))
    offsets = accumulate(band_sizes, keys, "_band", "_size").select(
        *band_keys, expr("_up_to - _size AS _below"), "_total"
    )
    running_count = F.sum(count).over(Window.partitionBy(band_keys).orderBy(value))
    return banded.join(with_shuffle_hint(offsets), band_keys).withColumn(
        "_up_to", col("_below") + running_count
    )


def percentile(value: str, percent: int) -> Column:
    """Aggregate to the smallest value whose cumulative count reaches ``percent`` of the total."""
    return F.min(when(col("_up_to") * 100 >= col("_total") * percent, col(value)))
