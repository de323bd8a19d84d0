"""Hourly anomaly detection for spoofed or compromised nodes.

A takeover changes the content and timing of a node's messages: more data or devices than usual,
commands, rebirths, malformed payloads, sequence gaps and clock skew. Each signal is counted per
node and hour and compared with that node's own baseline, so consistently noisy nodes are not
flagged.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    count_if,
    desc,
    element_at,
    expr,
    isnotnull,
    lit,
    percentile,
    pmod,
    row_number,
    sqrt,
    when,
)

from ductflow.functions import clock
from ductflow.functions import json_tokens as token
from ductflow.operators.delivery import SEQUENCE_LENGTH, SEQUENCED_TYPES
from ductflow.operators.liveness import HEADER_COLUMNS, message_timeline, with_slices
from ductflow.operators.payloads import check_readable, parse_messages
from ductflow.operators.topics import (
    COMMAND_ROUTES,
    DATA_ROUTES,
    NODE_KEYS,
    is_on_route,
)

MAX_CLOCK_OFFSET = timedelta(minutes=5)

# Standard deviation of the square root of a Poisson count, used as a lower bound for every node.
_MIN_DEVIATION = 0.5
# Distance from the median to either quartile of a normal distribution, in standard deviations.
_QUARTILE_Z_SCORE = 0.6745


def count_hourly_signals(messages: DataFrame) -> DataFrame:
    """Count each anomaly signal per node and hour, omitting hours without messages."""
    headers = check_readable(parse_messages(with_slices(messages))).select(
        *(*HEADER_COLUMNS, "device_id", "cause"),
        col("msg_type").isin(*SEQUENCED_TYPES).alias("shares_counter"),
        pmod(expr(token.as_whole_number("seq_token")), SEQUENCE_LENGTH).alias("seq"),
        expr(f"unix_seconds(arrival_ts) - {token.as_double('timestamp_token')} AS lag"),
    )
    timeline = message_timeline("shares_counter")
    seq_delta = pmod(col("seq") - col("previous_seq"), SEQUENCE_LENGTH)
    signal_conditions = {
        "data_messages": is_on_route(*DATA_ROUTES),
        "commands": is_on_route(*COMMAND_ROUTES),
        "births": is_on_route("NBIRTH"),
        "deaths": is_on_route("NDEATH"),
        "unknown_messages": is_on_route("UNKNOWN"),
        "parse_failures": isnotnull("cause"),
        "sequence_breaks": col("shares_counter")
        & ~is_on_route("NBIRTH")
        & (seq_delta != 1),
        "clock_offsets": F.abs("lag") > MAX_CLOCK_OFFSET.total_seconds(),
    }
    return (
        timeline.neighbours(headers, previous={"previous_seq": "seq"})
        .groupBy(
            *NODE_KEYS,
            clock.period_start("arrival_ts", clock.HOUR).alias("hour_ts"),
            "device_id",
        )
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in signal_conditions.items()
            )
        )
        .groupBy(*NODE_KEYS, "hour_ts")
        .agg(
            *(F.sum(name).alias(name) for name in signal_conditions),
            expr("count_if(device_id != '') AS devices"),
        )
    )


def score_hours(signals: DataFrame) -> DataFrame:
    """Add each hour's ``score``, ``top_signal`` and ``node_rank``, sorted by descending score.

    Counts are square-root transformed to stabilise their variance. Each signal gets a robust
    z-score against the node's median, floored at zero, and the anomaly score is the L2 norm of
    these z-scores. The standard deviation is estimated from the lower quartile and the median, so
    an attack is detectable as long as it covers less than half of the hours. A node with only one
    hour of data is compared with a baseline of zero.
    """
    signal_cols = [
        name for name in signals.columns if name not in (*NODE_KEYS, "hour_ts")
    ]
    node_window = Window.partitionBy(*NODE_KEYS)
    node_stats = {"hours": count("*").over(node_window)}
    z_scores = []
    for name in signal_cols:
        node_stats[f"{name}_usual"] = percentile(sqrt(name), [0.25, 0.5]).over(
            node_window
        )
        median = f"if(hours > 1, {name}_usual[1], 0)"
        stddev = f"({name}_usual[1] - {name}_usual[0]) / {_QUARTILE_Z_SCORE}D"
        excess = f"greatest(sqrt({name}) - {median}, 0)"
        z_scores.append(f"{excess} / greatest({stddev}, {_MIN_DEVIATION}D)")
    top_signal_pos = array_position("surprises", array_max("surprises")).cast("int")
    return (
        signals.withColumns(node_stats)
        .withColumn("surprises", expr(f"array({', '.join(z_scores)})"))
        .withColumn(
            "score", expr("round(sqrt(reduce(surprises, 0D, (s, z) -> s + z * z)), 6)")
        )
        .select(
            *(*NODE_KEYS, "hour_ts", "score"),
            when(col("score") > 0, element_at(lit(signal_cols), top_signal_pos)).alias(
                "top_signal"
            ),
            row_number()
            .over(node_window.orderBy(desc("score"), "hour_ts"))
            .alias("node_rank"),
            *signal_cols,
        )
        .orderBy(desc("score"), *NODE_KEYS, "hour_ts")
    )
