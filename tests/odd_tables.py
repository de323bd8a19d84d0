"""Small synthetic input tables that cover the boundary conditions of every job.

Timestamps advance in steps equal to, or one microsecond away from, the job thresholds. Keys have
low cardinality, so ties, duplicates and runs that span time slice and day boundaries are common.
"""

import math
from collections.abc import Iterator
from datetime import datetime, timedelta
from random import Random

from tests.support import START_SECONDS, at, metric, payload, topic

MICROSECOND = 1e-6
NUMBERS = (
    -10,
    -10.5,
    60,
    60.5,
    0,
    0.5,
    -1,
    1.9,
    21.5,
    900.0,
    5000,
    5000.5,
    2**31,
    2**64,
)
VALUES = (*NUMBERS, True, False, "70", "", " on ")
DATA_TYPES = (
    "Float",
    "Float",
    "Double",
    "Int",
    "UInt64",
    "Boolean",
    "String",
    "Int32",
    "",
)
DATA_NAMES = (
    *(
        "Inputs/Room_temp",
        "Outputs/room-temp",
        "Inputs/Drive_state",
        "Inputs/Fan_rpm",
        "Inputs/",
    ),
    *(
        "temperature",
        "Inputs/Board_Temperature",
        "Inputs/CO2 Alarms",
        "Emergency",
        "Inputs/Træk°",
    ),
)
CONTROL_NAMES = (
    "Node Control/Reboot",
    "Node Control/Rebirth",
    "shutdown",
    "Shutdown",
    "bdSeq",
)
MALFORMED_PAYLOADS = (
    *(
        None,
        "",
        "{bad",
        "[]",
        "{}",
        '{"metrics": null}',
        '{"metrics": [1]}',
        '{"seq": "7"}',
    ),
    payload(timestamp=START_SECONDS * 1000),
    payload(timestamp=str(START_SECONDS)),
    payload({"value": 1}),
)
EDGE_CASE_TOPICS = (
    *(
        "",
        "a/b/c",
        "a/NBIRTH/c",
        "a/NDEATH/c/",
        "a/NDATA/",
        "$SYS/load",
        "spBv1.0/g/NDATA/n/",
    ),
    *(
        "spBv1.0/NBIRTH/DDATA/n/d",
        "spBv1.0/g/DDATA/n",
        "spBv1.0//NDATA/n",
        "spBv1.0/g/ndata/n",
    ),
)


def build_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "messages": _generate_messages(rng),
        "sensor_data": _shuffle_with_duplicates(rng, _generate_sensor_data(rng)),
        "node_data": _shuffle_with_duplicates(rng, _generate_node_data(rng)),
        "register_reads": _shuffle_with_duplicates(rng, _generate_register_reads(rng)),
        "tagged_rows": _shuffle_with_duplicates(rng, _generate_tagged_rows(rng)),
        "audit_lines": _generate_audit_lines(rng),
        "subscriptions": [
            *(
                ("fleet", topic_filter)
                for topic_filter in ("spBv1.0/g/#", "spBv1.0/+/NDATA/+", "a/+/+")
            ),
            *(
                ("other", topic_filter)
                for topic_filter in (
                    "#",
                    "+/+",
                    "$SYS/#",
                    "a/b/c/#",
                    "a/#/c",
                    "a+/b/c",
                    "",
                )
            ),
            ("nobody", "spBv1x0/+/NDATA/+"),
        ],
        "known_tables": [
            ("room_temp", "DOUBLE", at(days=-30)),
            ("drive_state", "STRING", at(days=-30)),
            ("fan_rpm", "INT", at(days=30)),
            ("unused", "LONG", at(days=-30)),
        ],
    }


def _generate_timestamps(
    rng: Random, start: datetime, count: int, *steps: float
) -> Iterator[datetime]:
    for _ in range(count):
        yield start
        start += timedelta(seconds=rng.choice(steps))


def _generate_value_runs(
    rng: Random, repeat_probability: float, *values: object
) -> Iterator:
    while True:
        value = rng.choice(values)
        yield value
        while rng.random() < repeat_probability:
            yield value


def _shuffle_with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 10)
    return rng.sample(rows, len(rows))


def _generate_payload(
    rng: Random, message_type: str, received_at: datetime
) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(MALFORMED_PAYLOADS)
    names = CONTROL_NAMES if "CMD" in message_type else DATA_NAMES
    values = (True, False, "true") if "CMD" in message_type else VALUES
    metrics = [
        metric(rng.choice(names), rng.choice(values), rng.choice(DATA_TYPES))
        for _ in range(rng.randrange(5))
    ]
    if message_type == "NBIRTH":
        metrics += [
            metric("Reboot Hardware", rng.choice(("A", "A", "B", 7)), "String")
        ] * 2
    sent_seconds = (
        START_SECONDS + int((received_at - at()).total_seconds()) // 900 * 900
    )
    return payload(
        *metrics,
        timestamp=sent_seconds
        + rng.choice((0, 0, 0, 900, -86400, -sent_seconds, -sent_seconds - 1)),
        seq=rng.choice((0, 1, 2, 3, 128, 129, 130, 255, 256, 5.0, 5.5, -1)),
    )


def _generate_messages(rng: Random) -> list[tuple]:
    message_types = (
        ("NBIRTH", "NDEATH") * 3 + ("NDATA", "DDATA", "NCMD") * 2 + ("DCMD", "DBIRTH")
    )
    steps = (
        0,
        0,
        0,
        MICROSECOND,
        1 - MICROSECOND,
        59,
        60,
        300,
        300,
        300 + MICROSECOND,
        600,
        3600,
        3660,
        3660 - MICROSECOND,
    )
    rows = []
    for group, node in (
        ("g", "n"),
        ("G", "n"),
        ("g", "N"),
        ("g", "gw-central"),
        ("g", "ø"),
    ):
        for start in (at(days=-3, hours=12), at(hours=4)):
            for received_at in _generate_timestamps(rng, start, 120, *steps):
                message_type = rng.choice(message_types)
                topic_name = topic(
                    message_type, node, group, rng.choice(("ahu-main", "d"))
                )
                topic_name = (
                    rng.choice(EDGE_CASE_TOPICS) if rng.random() < 0.1 else topic_name
                )
                rows.append(
                    (
                        received_at,
                        topic_name,
                        _generate_payload(rng, message_type, received_at),
                    )
                )
    for received_at, topic_name, raw_payload in rng.sample(rows, 60):
        redelivery_times = _generate_timestamps(
            rng, received_at, 4, 0, 300, 600, 600 + MICROSECOND
        )
        rows += [(timestamp, topic_name, raw_payload) for timestamp in redelivery_times]
    for minute, command_count in ((1, 10), (2, 11)):
        rows += [(at(minutes=minute), topic("DCMD"), None)] * command_count
    for second in range(12):
        offline_nodes = rng.sample("abcdefghij", 3)
        rows += [
            (at(seconds=second + rng.random()), topic("NDEATH", n), None)
            for n in offline_nodes * 2
        ]
    ingest_ids = rng.sample(range(-100, len(rows)), len(rows))
    return [(ingest_id, *row) for ingest_id, row in zip(ingest_ids, rows)]


def _generate_sensor_data(rng: Random) -> list[tuple]:
    devices = (
        ("gw-central", "ahu-main"),
        ("n", "ahu-main"),
        ("n", ""),
        ("n", None),
        (None, "d"),
    )
    names = (
        "Inputs/Room_temp",
        "Inputs/Outside_temp",
        "Inputs/CO2_ppm",
        "Inputs/Fan_rpm",
        None,
    )
    values = (20.0, 20.5, 21.0, 0.0, -0.0)
    fault_values = (None, math.nan, math.inf, -math.inf, -127.0, 999.9, 60.0, 5000.0)
    steps = (
        0,
        MICROSECOND,
        900 - MICROSECOND,
        300,
        900,
        900,
        900,
        900,
        1800,
        3600,
        3600,
        10800,
    )
    rows = [(at(days=-20200, microseconds=-1), "", "lone", "Inputs/Room_temp ", 1.0)]
    for node, device in devices:
        series = {name: _generate_value_runs(rng, 0.93, *values) for name in names}
        for timestamp in _generate_timestamps(rng, at(days=-3), 200, *steps):
            for name in rng.sample(names, 4):
                value = (
                    rng.choice(fault_values)
                    if rng.random() < 0.03
                    else next(series[name])
                )
                rows.append((timestamp, node, device, name, value))
    rows += [
        (at(hours=-3 * n), "n", "stuck", "Inputs/Humidity", 0.0 * (-1) ** n)
        for n in range(7)
    ]
    return rows


def _generate_node_data(rng: Random) -> list[tuple]:
    names = (
        "Inputs/Board_Temperature",
        "Inputs/Plant_CO2",
        "Inputs/Active_Alarms",
        "",
        None,
    )
    rows = []
    for node in ("gw-central", "n", "", None):
        for name in names:
            values = _generate_value_runs(
                rng, 0.5, None, math.nan, math.inf, *map(float, NUMBERS[:-2])
            )
            for timestamp in _generate_timestamps(
                rng,
                at(days=-2),
                100,
                0,
                MICROSECOND,
                300 - MICROSECOND,
                900,
                3600,
                10800,
            ):
                rows.append(
                    (
                        timestamp,
                        node,
                        name,
                        next(values),
                        rng.choice((True, False, None)),
                    )
                )
    return rows


def _generate_register_reads(rng: Random) -> list[tuple]:
    requests = (("write", 367), ("read_holding", 367), ("read_input", 2)) * 3
    requests += (("read_input", 19), ("read_input", 367), ("write", 2))
    rows = []
    for unit_id in (1, 2, -3):
        values = _generate_value_runs(rng, 0.7, 0, 3, 4, 11, 12, 215, 65535, None)
        for timestamp in _generate_timestamps(
            rng, at(minutes=-25), 300, 0, 0, MICROSECOND, 1, 3, 3 - MICROSECOND, 57, 60
        ):
            outcome = rng.choice((0, 0, 0, 0, 2, 226, None)), rng.choice(
                (None, *range(25))
            )
            rows.append(
                (timestamp, unit_id, *rng.choice(requests), next(values), *outcome)
            )
    return rows


def _generate_tagged_rows(rng: Random) -> list[tuple]:
    def maybe_null(value: object) -> object:
        return rng.choice((value, value, None))

    def generate_array(generate_element) -> list | None:
        return maybe_null(
            [maybe_null(generate_element()) for _ in range(rng.randrange(4))]
        )

    def generate_tag() -> tuple:
        return rng.choice(("symbol", "side", "price", None)), maybe_null(
            rng.choice("ab")
        )

    def generate_field() -> tuple:
        values = (rng.choice((None, value)) for value in (1.5, 2**53 + 1, True, "x"))
        return rng.choice(("price", "amount", "Price", "side", None)), *values

    table_names = ("power_trades",) * 4 + ("Power_trades", "other", "", None)
    epoch_nanos = (None, -1, -1000, 1999, START_SECONDS * 10**9 + 1)
    return [
        (
            timestamp,
            rng.choice(epoch_nanos),
            rng.choice(table_names),
            generate_array(generate_tag),
            generate_array(generate_field),
        )
        for timestamp in _generate_timestamps(rng, at(), 300, 0, 0, 0, 0, 0, 3600)
    ]


def _generate_audit_lines(rng: Random) -> list[tuple]:
    messages = (
        "Hot - Node: n, C: 61",
        "Hot - Node: m",
        "Late - Node: , Node: n",
        "A - B - C",
        "",
    )
    edge_case_lines = (
        "",
        " ",
        "  at main",
        "Node: n",
        "[torn",
        "[2025-02-30 00:00:00.000] [a] [info] x",
    )
    rows = []
    for file_name in ("a/security.log", "a/security.1.log", "b/access.log"):
        lines = ["orphan"]
        for timestamp in _generate_timestamps(
            rng, at(minutes=-90), 80, 0, 0.001, 60, 300, 300.001
        ):
            level = rng.choice(("info", "warning", "error", "critical", "Error"))
            timestamp_str = timestamp.isoformat(" ", "milliseconds")
            lines.append(
                f"[{timestamp_str}] [security] [{level}] {rng.choice(messages)}"
            )
            lines += rng.choices(edge_case_lines, k=rng.randrange(4))
        rows += [
            (file_name, 1 + 1700 * index, line) for index, line in enumerate(lines)
        ]
    return rng.sample(rows, len(rows))
