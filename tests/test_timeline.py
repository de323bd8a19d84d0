"""Test timelines and as-of joins against a per-key Python reference with varying time slices."""

from datetime import timedelta
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from ductflow.functions.clock import period_number
from ductflow.operators import slices
from ductflow.operators.asof import asof_join
from ductflow.operators.timeline import Timeline
from ductflow.session import overridden
from tests.support import assert_same_rows, at, create_dataframe, collect_rows

SCHEMA = "key string, ts timestamp, id int, value int"
ORDER_COLUMNS = ("ts", "id")
random_choice = Random(3).choice
ROWS = sorted(
    (
        random_choice("aaab"),
        at(minutes=random_choice(range(-60, 60))),
        n,
        random_choice((1, 1, 2, None)),
    )
    for n in range(300)
) + [("lone", at(), 300, None)]
HISTORIES = [list(rows) for _, rows in groupby(ROWS, key=lambda row: row[0])]


@pytest.fixture(params=[1, 420, 10**8, "bursts"])
def timeline(request, spark, monkeypatch):
    """Return a Timeline with slices of ``request.param`` seconds.

    For "bursts", use the default slices with high-volume periods subdivided.
    """
    if request.param != "bursts":
        return Timeline(
            ["key"],
            ORDER_COLUMNS,
            period_number("ts", timedelta(seconds=request.param)),
        )
    monkeypatch.setattr(slices, "BURST_ROWS", 8)
    sample_df = create_dataframe(spark, ROWS[::3], SCHEMA).repartition(3)
    return Timeline(
        ["key"], ORDER_COLUMNS, slices.build_time_slice_column(sample_df, ORDER_COLUMNS)
    )


@pytest.mark.parametrize("partitions", [8, 200])
def test_skewed_timestamp_is_split_across_slices(spark, partitions):
    total_rows = 3 * slices.BURST_ROWS
    skewed_ts = expr("timestamp_seconds(if(id % 3 = 0, 7, id))")
    df = spark.range(total_rows, numPartitions=4).withColumn("ts", skewed_ts)
    with overridden(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        by_slice = df.groupBy(
            slices.build_time_slice_column(df, ORDER_COLUMNS).alias("slice")
        )
    sort_key = struct(*ORDER_COLUMNS)
    stats_df = by_slice.agg(
        count("*"), expr("count_if(id % 3 = 0)"), F.min(sort_key), F.max(sort_key)
    )
    _, row_counts, skewed_counts, min_keys, max_keys = zip(*sorted(stats_df.collect()))
    assert max(skewed_counts) < total_rows / 200
    assert max(row_counts) < total_rows / partitions
    assert all(
        max_key < next_min_key for max_key, next_min_key in zip(max_keys, min_keys[1:])
    )


def test_neighbours(spark, timeline):
    neighbours_df = timeline.neighbours(
        create_dataframe(spark, ROWS, SCHEMA), {"before": "value"}, {"after": "id"}
    )
    expected = []
    for history in HISTORIES:
        _, _, ids, values = zip(*history)
        expected += zip(ids, (None, *values), (*ids[1:], None))
    assert_same_rows(collect_rows(neighbours_df, "id", "before", "after"), expected)


def test_last_before(spark, timeline):
    filled_df = timeline.last_before(
        create_dataframe(spark, ROWS, SCHEMA), last="value"
    )
    expected = []
    for history in HISTORIES:
        _, _, ids, values = zip(*history)
        expected += zip(
            ids, (None, *accumulate(values, lambda last, value: value or last))
        )
    assert_same_rows(collect_rows(filled_df, "id", "last"), expected)


def test_running_total(spark, timeline):
    totals_df = timeline.running_total(
        create_dataframe(spark, ROWS, SCHEMA), total="id"
    )
    ids = [[row[2] for row in history] for history in HISTORIES]
    expected = [pair for history in ids for pair in zip(history, accumulate(history))]
    assert_same_rows(collect_rows(totals_df, "id", "total"), expected)


@pytest.mark.parametrize("min_rows", [1, 3])
def test_runs(spark, timeline, min_rows):
    runs_df = timeline.runs(
        create_dataframe(spark, ROWS, SCHEMA), "value", col("run_rows") >= min_rows
    )
    expected = []
    for history in HISTORIES:
        key_runs = [list(run) for _, run in groupby(history, key=lambda row: row[3])]
        next_starts = [run[0][1] for run in key_runs[1:]] + [None]
        for run, next_start in zip(key_runs, next_starts):
            expected.append(
                (run[0][0], run[0][3], len(run), run[0][1], run[-1][1], next_start)
            )
    columns = ("key", "value", "run_rows", "run_start", "run_end", "next_start")
    assert_same_rows(
        collect_rows(runs_df, *columns), [run for run in expected if run[2] >= min_rows]
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("allow_equal", [False, True])
@pytest.mark.parametrize("minutes", [3, 25])
def test_asof_join(spark, forward, allow_equal, minutes):
    tolerance = timedelta(minutes=minutes)
    right_values = {(key, ts): value for key, ts, _, value in ROWS[::8]}
    joined_df = asof_join(
        create_dataframe(spark, ROWS, SCHEMA).drop("value"),
        create_dataframe(
            spark,
            [(*k, v) for k, v in right_values.items()],
            "key string, ts timestamp, v int",
        ),
        Timeline(["key"], ["ts"], period_number("ts", timedelta(minutes=10))),
        tolerance=tolerance,
        forward=forward,
        allow_equal=allow_equal,
    )

    def find_nearest_match(key, ts):
        min_distance = timedelta(microseconds=0 if allow_equal else 1)
        candidates = [
            (distance, value, right_ts)
            for (right_key, right_ts), value in right_values.items()
            if min_distance
            <= (distance := right_ts - ts if forward else ts - right_ts)
            <= tolerance
            and right_key == key
            and value is not None
        ]
        return min(candidates, default=(None, None, None))[1:]

    expected = [(row_id, *find_nearest_match(key, ts)) for key, ts, row_id, _ in ROWS]
    assert_same_rows(collect_rows(joined_df, "id", "v", "v_ts"), expected)
