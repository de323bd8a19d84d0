"""Tests comparing liveness events with a sequential reference monitor that runs a check every minute."""

from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from ductflow.operators.audit import FleetMonitor
from ductflow.operators.topics import decode_topics
from tests.support import assert_same_rows, at, messages, collect_rows, topic

MINUTE = timedelta(minutes=1)
STEPS = st.tuples(
    st.sampled_from((0, 1e-6, 1, 59, 60, 299, 300, 3600, 3660)),
    st.sampled_from(("NBIRTH", "NDEATH", "NDATA", "DDATA")),
    st.sampled_from("ab"),
)


def compute_expected_events(history):
    """Yield (timestamp, rule, node, value) for each event. A stale node is reported once per birth."""
    birth_times, warned_nodes = {}, set()
    check_ts = history[0][0].replace(second=0, microsecond=0) + MINUTE

    def run_periodic_check():
        yield check_ts, "periodic_check", None, len(birth_times)
        for node in birth_times.keys() - warned_nodes:
            if (check_ts - birth_times[node]) // MINUTE > 60:
                warned_nodes.add(node)
                yield check_ts, "stale_node", node, None

    for arrival_ts, message_type, node in history:
        while check_ts <= arrival_ts:
            yield from run_periodic_check()
            check_ts += MINUTE
        if message_type == "NBIRTH":
            birth_times[node] = arrival_ts
            warned_nodes.discard(node)
        elif message_type == "NDEATH" and node in birth_times:
            uptime_minutes = (arrival_ts - birth_times.pop(node)) // MINUTE
            yield arrival_ts, (
                "unexpected_death" if uptime_minutes < 5 else "normal_shutdown"
            ), node, uptime_minutes
        elif message_type == "NDATA" and node not in birth_times:
            yield arrival_ts, "unregistered_data", node, None
    yield from run_periodic_check()


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(STEPS, min_size=150, max_size=150))
def test_liveness_events_match_reference_implementation(spark, steps):
    history, arrival_ts = [], at()
    for delay_seconds, message_type, node in steps:
        arrival_ts += timedelta(seconds=delay_seconds)
        history.append((arrival_ts, message_type, node))
    messages_df = messages(
        spark, *((ts, topic(message_type, node)) for ts, message_type, node in history)
    )
    events_df = FleetMonitor(decode_topics(messages_df)).events()
    actual = collect_rows(
        events_df.selectExpr("ts", "rule", "node_id", "bigint(value_num)")
    )
    assert_same_rows(actual, compute_expected_events(history))
