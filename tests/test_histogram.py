"""Tests comparing exact histogram percentiles with values taken from sorted lists."""

import random

import pytest

from ductflow.operators import histogram
from tests.support import create_dataframe, collect_rows


@pytest.mark.parametrize(
    "accumulate", [histogram.accumulate, histogram.accumulate_in_bands]
)
def test_percentiles_are_exact_for_narrow_and_wide_value_ranges(spark, accumulate):
    rng = random.Random(0)
    groups = {
        bound: sorted(rng.randint(-bound, bound) for _ in range(400))
        for bound in (0, 3, 1 << 20, 1 << 38)
    }
    rows = [(bound, value) for bound, values in groups.items() for value in values]
    counts_df = (
        create_dataframe(spark, rows, "reach bigint, value bigint")
        .groupBy("reach", "value")
        .count()
    )
    percentile_exprs = [
        histogram.percentile("value", percent) for percent in (50, 95, 100)
    ]
    result_df = (
        accumulate(counts_df, ["reach"], "value", "count")
        .groupBy("reach")
        .agg(*percentile_exprs)
    )
    assert sorted(collect_rows(result_df)) == [
        (key, v[199], v[379], v[399]) for key, v in groups.items()
    ]
