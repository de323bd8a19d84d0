"""Deterministic, size-bounded sampling that is independent of row order and partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

_OVERSAMPLE_ROWS = 100


def hash_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the lowest ``key`` hashes.

    An oversampling filter runs before the sort, so the sort size does not grow with the input.
    """
    fraction = (1.5 * limit + _OVERSAMPLE_ROWS) / max(df.count(), 1)
    return (
        df.filter(hash_uniform(key) < fraction)
        .orderBy(hash_uniform(key), key)
        .limit(limit)
    )
