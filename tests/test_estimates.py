"""Tests that sketch estimates stay within their error bounds, even on inputs exceeding sketch capacity."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from ductflow.operators import fleet_stats
from ductflow.operators.delivery import heavy_topics
from ductflow.plans.sensors import queries as sensors
from ductflow.sources.inputs import read_input
from tests.support import assert_matches_sql, collect_rows, run_sql


@pytest.mark.parametrize("folder", ["odd_dir", "fleet_dir"])
def test_quantiles_are_observed_values_within_rank_tolerance(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    groups = run_sql(
        data_dir,
        "SELECT metric_name, ts::DATE, list(metric_value ORDER BY metric_value) FROM sensor_data"
        " WHERE metric_name IS NOT NULL AND isfinite(metric_value) GROUP BY ALL",
    )
    values_by_group = {
        (name, day): values for name, day, values in collect_rows(groups)
    }
    quantiles_df = sensors.sensor_quantiles(spark, data_dir)
    for name, day, count, min_value, max_value, *estimates in collect_rows(
        quantiles_df
    ):
        values = values_by_group.pop((name, day))
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        assert estimates == sorted(estimates)
        for percent, estimate in zip(fleet_stats.PERCENTILES, estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percent / 100 * count
                <= max_rank + tolerance
            )
    assert not values_by_group


@pytest.mark.parametrize("folder", ["odd_dir", "fleet_dir", "empty_dir"])
def test_distinct_counts_are_exact_for_small_fleets(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    expected_sql = """
        WITH named AS (
            SELECT ts::DATE AS day, (node_id, device_id) AS device, metric_name FROM sensor_data
            WHERE node_id IS NOT NULL AND device_id IS NOT NULL AND metric_name IS NOT NULL)
        SELECT day, count(*) AS readings, count(DISTINCT device) AS devices,
               count(DISTINCT (device, metric_name)) AS series,
               (SELECT count(DISTINCT device) FROM named week
                WHERE week.day BETWEEN named.day - 6 AND named.day) AS devices_7d
        FROM named GROUP BY day"""
    assert_matches_sql(
        sensors.active_device_counts(spark, data_dir).toArrow(), data_dir, expected_sql
    )


def test_large_fleet_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    readings_df = spark.range(200_000).selectExpr(
        "timestamp_seconds(id div 100000 * 86400) AS ts",
        "string(id div 2 % 70000) AS node_id",
        "'d' AS device_id",
        "string(id % 2) AS metric_name",
    )

    def collect_estimates(df):
        daily_df = fleet_stats.estimate_daily_activity(
            fleet_stats.build_activity_sketches(df)
        )
        return collect_rows(daily_df.orderBy("day"), "devices", "series", "devices_7d")

    first_day, second_day = collect_estimates(readings_df)
    assert first_day == pytest.approx((50_000, 100_000, 50_000), rel=0.05)
    assert second_day == pytest.approx((50_000, 100_000, 70_000), rel=0.05)
    assert collect_estimates(readings_df.union(readings_df).repartition(3)) == [
        first_day,
        second_day,
    ]

    sketches_df = fleet_stats.build_activity_sketches(readings_df)
    (totals,) = collect_rows(
        fleet_stats.estimate_activity_between(
            sketches_df, date(1970, 1, 1), date(1970, 1, 2)
        )
    )
    assert totals == pytest.approx((200_000, 70_000, 140_000), rel=0.05)


def test_heavy_topics_finds_heavy_hitters_in_long_tail_distribution(spark):
    total, bucket = 200_000, col("id") % 2000
    topic_expr = (
        when(bucket < 666, "third").when(bucket < 676, "").when(bucket < 680, "light")
    )
    messages_df = spark.range(total).select(
        timestamp_seconds(lit(0)).alias("arrival_ts"),
        topic_expr.otherwise(col("id").cast("string")).alias("topic"),
    )
    actual = collect_rows(
        heavy_topics(messages_df), "topic", "estimated_messages", "day_messages"
    )
    assert {count for _, _, count in actual} == {total}
    assert {topic: estimate for topic, estimate, _ in actual} == pytest.approx(
        {"third": 66_600, "": 1000}, abs=0.0025 * total
    )


@pytest.mark.parametrize("folder", ["odd_dir", "fleet_dir"])
def test_heavy_topics_match_exact_counts_within_tolerance(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = run_sql(
        data_dir,
        "SELECT arrival_ts::DATE AS day, topic, count(*),"
        " (sum(count(*)) OVER (PARTITION BY day))::BIGINT FROM messages GROUP BY day, topic",
    )
    heavy_hitters_df = heavy_topics(read_input(spark, data_dir, "messages"))
    actual = {
        (day, topic): counts for day, topic, *counts in collect_rows(heavy_hitters_df)
    }
    for day, topic, count, total in collect_rows(exact_counts):
        if (day, topic) in actual:
            assert count >= 0.0025 * total
            assert actual.pop((day, topic)) == [
                total,
                pytest.approx(count, abs=0.0025 * total),
            ]
        else:
            assert count < 0.005 * total
    assert not actual
