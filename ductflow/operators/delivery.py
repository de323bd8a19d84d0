"""Message delivery metrics: sequence gaps, arrival lag, redeliveries and high-volume topics."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    struct,
    unix_seconds,
    when,
)

from ductflow.functions import clock
from ductflow.operators import histogram
from ductflow.operators.liveness import message_timeline, with_slices
from ductflow.operators.payloads import parse_sequence_numbers
from ductflow.operators.skew import repartition_small_scan
from ductflow.operators.topics import (
    DATA_ROUTES,
    MESSAGE_ORDER,
    NODE_KEYS,
    decode_topics,
    is_on_route,
)

# Message types that share their node's sequence counter, and the value at which it wraps around.
SEQUENCED_TYPES = ("NBIRTH", "NDATA", "DBIRTH", "DDATA", "DDEATH")
SEQUENCE_LENGTH = 256

REDELIVERY_WINDOW = timedelta(minutes=10)


def sequence_gaps(messages: DataFrame) -> DataFrame:
    """Count missing, duplicate and out-of-order messages per node from sequence number deltas.

    A node birth resets the counter. A delta above half the sequence length counts as backward.
    """
    decoded = decode_topics(repartition_small_scan(with_slices(messages), "ingest_id"))
    sequenced = (
        parse_sequence_numbers(decoded.filter(col("msg_type").isin(*SEQUENCED_TYPES)))
        .filter(col("seq").between(0, SEQUENCE_LENGTH - 1))
        .selectExpr(
            *NODE_KEYS,
            *MESSAGE_ORDER,
            "slice",
            "seq",
            "msg_type = 'NBIRTH' AS restarts",
        )
    )
    seq_delta = expr(f"if(restarts, NULL, pmod(seq - previous_seq, {SEQUENCE_LENGTH}))")
    is_gap = seq_delta.between(2, SEQUENCE_LENGTH // 2)
    return (
        message_timeline()
        .neighbours(sequenced, previous={"previous_seq": "seq"})
        .groupBy(*NODE_KEYS)
        .agg(
            count("*").alias("received"),
            count_if(seq_delta == 0).alias("repeated"),
            count_if(is_gap).alias("gaps"),
            count_if(seq_delta > SEQUENCE_LENGTH // 2).alias("backward"),
            F.sum(when(is_gap, seq_delta - 1).otherwise(0)).alias("missing"),
        )
    )


def arrival_lag(validated: DataFrame) -> DataFrame:
    """Summarize valid data's lag from event time to arrival (seconds) per node and arrival day."""
    group_keys = (*NODE_KEYS, "day")
    lag_counts = (
        validated.filter(is_on_route(*DATA_ROUTES) & isnull("reason"))
        .groupBy(
            *NODE_KEYS,
            clock.utc_day("arrival_ts").alias("day"),
            (unix_seconds("arrival_ts") - unix_seconds("ts")).alias("lag"),
        )
        .agg(
            count("*").alias("messages"),
            count_if(clock.utc_day("ts") < clock.utc_day("arrival_ts")).alias(
                "earlier_day"
            ),
        )
    )
    return (
        histogram.accumulate_in_bands(lag_counts, group_keys, "lag", "messages")
        .groupBy(*group_keys)
        .agg(
            F.sum("messages").alias("message_count"),
            expr("sum(if(lag < 0, messages, 0)) AS ahead"),
            F.sum("earlier_day").alias("earlier_day"),
            F.min("lag").alias("min_lag_s"),
            histogram.percentile("lag", 50).alias("median_lag_s"),
            F.max("lag").alias("max_lag_s"),
        )
    )


def content_digest() -> Column:
    """Hash topic and payload with SHA-256 to detect duplicates without shuffling their content."""
    return expr(
        "sha2(length(topic) || ':' || topic || coalesce(':' || payload, ''), 256)"
    )


def aggregate_delivery_periods(
    deliveries: DataFrame, window: timedelta = REDELIVERY_WINDOW
) -> DataFrame:
    """Return the ``first`` delivery and ``last_seen`` time per ``digest`` and period.

    A period is as long as the window, so all but its earliest message are redeliveries. This
    reduces a burst of duplicates to one row per period before any sorting.
    """
    period = clock.period_start("arrival_ts", window).alias("period")
    return deliveries.groupBy("digest", period).agg(
        F.min(struct(*MESSAGE_ORDER)).alias("first"),
        F.max("arrival_ts").alias("last_seen"),
    )


def first_deliveries(
    periods: DataFrame, window: timedelta = REDELIVERY_WINDOW
) -> DataFrame:
    """Return the ``ingest_id`` of each message with no duplicate in the preceding ``window``."""
    previous_ts = lag("last_seen").over(Window.partitionBy("digest").orderBy("period"))
    return (
        periods.withColumn(
            "pause", clock.micros_between(previous_ts, "first.arrival_ts")
        )
        .filter(isnull("pause") | (col("pause") > clock.to_micros(window)))
        .select("first.ingest_id")
    )


def heavy_topics(messages: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all topics with at least ``min_share`` of a day's messages, and none below half that.

    Each task emits one frequent-items sketch per day instead of a count per topic. The sketch
    error is under a quarter of ``min_share``, and the threshold is three quarters of it.
    """
    threshold = 0.75 * min_share
    top_k_expr = (
        f"approx_top_k(topic, {math.ceil(2 / min_share)}, {math.ceil(16 / min_share)})"
    )
    return (
        messages.groupBy(clock.utc_day("arrival_ts").alias("day"))
        .agg(count("*").alias("day_messages"), expr(top_k_expr).alias("top"))
        .selectExpr("day", "day_messages", "inline(top) AS (topic, estimated_messages)")
        .filter(col("estimated_messages") >= threshold * col("day_messages"))
        .select("day", "topic", "day_messages", "estimated_messages")
    )
