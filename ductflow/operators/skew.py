"""Data skew mitigation: balance tasks when a hot key holds a large share of the rows."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
HOT_KEY_ROWS = 250_000
# Any key ranked beyond this limit holds under 0.1% of the rows and does not need salting.
MAX_HOT_KEYS = 1000
_ROW_OVERHEAD_BYTES = 32
_TASKS_PER_SPLIT = 4


def count_splits(df: DataFrame) -> int:
    """Return the number of input splits (read tasks) for ``df``."""
    return df.rdd.getNumPartitions()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a scan whose splits would occupy at most half of the cores.

    The shuffle only pays off before expensive per-row work. Large inputs and streaming DataFrames
    are returned unchanged.
    """
    if df.isStreaming:
        return df
    num_splits = count_splits(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < num_splits <= num_cores / 2:
        return df
    return df.repartition(min(num_cores, _TASKS_PER_SPLIT * num_splits), partition_col)


def find_hot_keys(df: DataFrame, keys: Sequence[str], min_rows: int) -> Column | None:
    """Return a predicate for keys with at least ``min_rows`` rows, or None if there are none."""
    key_hash = xxhash64(*keys)
    counts_df = (
        df.groupBy(key_hash.alias("key_hash")).count().filter(col("count") >= min_rows)
    )
    hot_keys = counts_df.orderBy(desc("count"), "key_hash").take(MAX_HOT_KEYS)
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint so that a join side that grows with the data is never broadcast.

    Spark otherwise estimates the size from compressed files, which can be 100x too low.
    """
    return df.hint("merge")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    spread_by: str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left-join ``df`` to a lookup table that is usually, but not always, small.

    The lookup is scanned to estimate its size, so it should be stored or checkpointed. If it fits
    within ``broadcast_limit``, it is broadcast and ``df`` is not shuffled. Otherwise both sides are
    shuffled: hot keys are salted by ``spread_by`` and their lookup rows replicated for each salt.
    """
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    if (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_limit:
        return df.join(broadcast(lookup_df), list(on), "left")

    is_hot_key = find_hot_keys(df, on, hot_key_rows)
    if is_hot_key is None:
        return df.join(with_shuffle_hint(lookup_df), list(on), "left")
    num_salts = when(is_hot_key, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    salt_col = f"_salt_{uuid.uuid4().hex}"
    salted_df = df.withColumn(salt_col, pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(
        with_shuffle_hint(replicated_df), [*on, salt_col], "left"
    ).drop(salt_col)
