"""Small query tests with expected results calculated by hand from each query's intended behaviour."""

import math
from datetime import date

import pytest

from ductflow.plans.listing import discover_queries
from tests.support import (
    START_SECONDS,
    assert_same_rows,
    at,
    payload,
    collect_rows,
    topic,
    write_data_dir,
)

QUERIES = discover_queries()
DAY = date(2025, 3, 9)
HOUR_MICROS = 3_600_000_000


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query_name: str, columns: str, expected: list[tuple], **tables
    ):
        result_df = QUERIES[query_name](spark, write_data_dir(tmp_path, **tables))
        assert_same_rows(collect_rows(result_df, *columns.split()), expected)

    return assert_query_result


def add_ingest_ids(*rows: tuple) -> list[tuple]:
    return [(ingest_id, *message) for ingest_id, message in enumerate(rows)]


def readings(metric_name: str, *samples: tuple) -> list[tuple]:
    return [
        (at(minutes=minutes), "n", "d", metric_name, value)
        for minutes, value in samples
    ]


def calls(*rows: tuple) -> list[tuple]:
    return [(at(seconds=seconds), 1, *rest) for seconds, *rest in rows]


def test_mean_uptime_includes_uptime_before_rebirth(check):
    events = [(-200, "NBIRTH"), (-100, "NBIRTH"), (-100 + 1 / 6, "NDEATH")]
    rows = [
        (at(hours=hours), topic(message_type, "reborn"))
        for hours, message_type in events
    ]
    events = [
        (0, "NBIRTH"),
        (1, "NDEATH"),
        (3, "NBIRTH"),
        (4, "NDEATH"),
        (20, "NBIRTH"),
    ]
    rows += [
        (at(hours=hours), topic(message_type, "shaky"))
        for hours, message_type in events
    ]
    check(
        "node_reliability",
        "node_id deaths mean_uptime_minutes mean_outage_minutes is_down",
        [
            ("reborn", 1, 6010.0, None, True),
            ("shaky", 2, 180.0, 540.0, False),
            ("steady", 0, None, None, False),
        ],
        messages=add_ingest_ids(*rows, (at(), topic("NBIRTH", "steady"))),
    )


def test_availability_splits_at_midnight_and_includes_zero_uptime_days(check):
    events = [(-54, "NBIRTH"), (-45, "NDEATH"), (12, "NBIRTH")]
    check(
        "node_availability",
        "day up_micros availability births deaths",
        [
            (date(2025, 3, 6), 6 * HOUR_MICROS, 0.25, 1, 0),
            (date(2025, 3, 7), 3 * HOUR_MICROS, 0.125, 0, 1),
            (date(2025, 3, 8), 0, 0.0, 0, 0),
            (DAY, 12 * HOUR_MICROS, 0.5, 1, 0),
        ],
        messages=add_ingest_ids(
            *((at(hours=hours), topic(message_type)) for hours, message_type in events)
        ),
    )


def test_sequence_numbers_wrap_around_and_reset_on_birth(check):
    events = [("NDATA", 254), ("DDATA", 255), ("NDATA", 0), ("NDATA", 0), ("NDATA", 4)]
    events += [("NDATA", 2), ("NCMD", 77), ("NBIRTH", 0), ("NDATA", 2)]
    check(
        "sequence_gaps",
        "received repeated gaps backward missing",
        [(8, 1, 2, 1, 4)],
        messages=add_ingest_ids(
            *(
                (at(), topic(message_type), payload(seq=seq))
                for message_type, seq in events
            )
        ),
    )


def test_arrival_lag_uses_lower_median(check):
    payloads = (payload(timestamp=START_SECONDS + 10 - lag) for lag in (-5, 1, 3, 11))
    check(
        "arrival_lag",
        "day message_count ahead earlier_day min_lag_s median_lag_s max_lag_s",
        [(DAY, 4, 1, 1, -5, 1, 11)],
        messages=add_ingest_ids(
            *(
                (at(seconds=10.9), topic("NDATA"), payload_json)
                for payload_json in payloads
            )
        ),
    )


def test_subscription_coverage_classifies_topic_filters(check):
    check(
        "subscription_coverage",
        "topic_filter topics messages own_messages status",
        [
            ("a/#", 2, 3, 1, "needed"),
            ("a/b", 1, 2, 0, "covered"),
            ("z/+", 0, 0, 0, "unused"),
            ("a/#/b", 0, 0, 0, "malformed"),
        ],
        messages=add_ingest_ids(
            (at(), "a/b"), (at(), "a/b"), (at(), "a/c"), (at(), "other")
        ),
        subscriptions=[
            ("s", topic_filter) for topic_filter in ("a/#", "a/b", "z/+", "a/#/b")
        ],
    )


def test_resampling_forward_fills_for_one_hour_and_interpolates_between_readings(check):
    filled_values = [(10.0, 20.0), (10.0, 35.0), (50.0, 50.0)] + [(50.0, None)] * 4
    grid = enumerate(filled_values + [(None, None)] * (96 - len(filled_values)))
    check(
        "resample_series",
        "grid_ts carried_value interpolated_value",
        [(at(minutes=15 * step), *values) for step, values in grid],
        sensor_data=readings("m", (-10, 10.0), (20, math.nan), (30, 50.0), (30, 1.0)),
    )


def test_downsampling_keeps_first_last_min_and_max_per_bucket(check):
    samples = enumerate([5.0, 6.0, 99.0, 4.0, -7.0, 3.0], start=-3000)
    expected = [(5.0,), (99.0,), (-7.0,), (3.0,)]
    check(
        "downsampled_series",
        "metric_value",
        expected,
        sensor_data=readings("m", *samples),
    )


def test_co2_exposure_is_time_weighted_and_forward_fills_for_one_hour(check):
    check(
        "co2_exposure",
        "day measured_minutes minutes_over_limit mean_ppm",
        [(date(2025, 3, 8), 10.0, 10.0, 1400.0), (DAY, 80.0, 20.0, 800.0)],
        sensor_data=readings("Inputs/CO2_ppm", (-10, 1400.0), (20, 600.0)),
    )


def test_device_silence_requires_gap_over_three_reporting_intervals(check):
    minute_offsets = (0, 30, 60, 90, 180, 271)
    check(
        "device_silences",
        "last_seen resumed_ts silent_minutes",
        [(at(minutes=180), at(minutes=271), 91), (at(minutes=271), None, 1169)],
        sensor_data=readings("m", *((minutes, None) for minutes in minute_offsets)),
    )


def test_alert_episodes_end_at_next_normal_reading(check):
    co2_levels = enumerate([5000.0, 5001.0, math.nan, 7000.0, 400.0, 6000.0])
    check(
        "alert_episodes",
        "start_ts last_ts cleared_ts readings min_value max_value",
        [
            (at(hours=1), at(hours=3), at(hours=4), 2, 5001.0, 7000.0),
            (at(hours=5), at(hours=5), None, 1, 6000.0, 6000.0),
        ],
        node_data=[
            (at(hours=hours), "n", "Plant_CO2", level) for hours, level in co2_levels
        ],
    )


def test_registers_are_decoded(check):
    cases = {
        ("read_input", 2, 8, 0): ("run_mode", "CO2 run", None, None),
        ("read_input", 2, 12, 0): ("run_mode", "Unknown", None, None),
        ("write", 367, 3, 0): ("control_mode", "Auto", None, None),
        ("read_input", 19, 215, 0): ("room_temperature", None, 21.5, None),
        ("read_input", 19, 65535, 0): ("room_temperature", None, 6553.5, None),
        ("read_holding", 367, 1, 226): ("control_mode", None, None, "0xE2"),
        ("read_holding", 2, 1, None): (None, None, None, None),
    }
    rows = calls(*((0, *call) for call in cases))
    columns = "quantity mode_text temperature_c error_code"
    check("decode_registers", columns, list(cases.values()), register_reads=rows)


def test_run_mode_duration_extends_to_next_observation_within_one_minute(check):
    observations = [(0, 5, 0), (4, 5, 0), (6, 0, 226), (64, 0, 0), (125, 5, 0)]
    check(
        "run_mode_durations",
        "mode_text observations duration_micros entries",
        [("Normal run", 3, 64_000_000, 2), ("Stopped", 1, 0, 1)],
        register_reads=calls(
            *((seconds, "read_input", 2, *rest) for seconds, *rest in observations)
        ),
    )


def test_writes_are_verified_by_readback_within_three_seconds(check):
    writes = [(0, 3, 0), (10, 2, 0), (20, 1, 0), (30, 1, 2)]
    reads = [(3, 3, 0), (11, 2, 226), (12, 3, 0), (20, 1, 0), (23.5, 1, 0), (31, 1, 0)]
    rows = [(seconds, "write", 367, *rest) for seconds, *rest in writes]
    rows += [(seconds, "read_holding", 367, *rest) for seconds, *rest in reads]
    expected = [(3, 3, "confirmed"), (2, 3, "mismatch")]
    expected += [(1, None, "unverified"), (1, None, "write_failed")]
    columns = "written read_value outcome"
    check("control_write_checks", columns, expected, register_reads=calls(*rows))


def test_bus_health_latency_includes_only_successful_calls(check):
    outcomes = [
        (0, 10),
        (0, 20),
        (0, 30),
        (0, 40),
        (0, None),
        (226, 900),
        (2, 900),
        (None, 900),
    ]
    check(
        "register_bus_health",
        "calls failures unknown_results failure_rate top_error median_ms p95_ms max_ms",
        [(8, 2, 1, 0.25, 2, 20, 40, 40)],
        register_reads=calls(*((0, "write", 367, 1, *outcome) for outcome in outcomes)),
    )
