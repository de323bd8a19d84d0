"""Near-duplicate document detection using SimHash fingerprints and a Gray-order index.

Only distinct fingerprints are searched, so exact duplicates collapse to one row. Fingerprints
within Hamming distance d match in at least one of d + 1 bands, and each band value maps to a shard.
Every shard is self-joined through a :class:`GrayIndex`, which finds all matching pairs. The search
never shuffles document text.
"""

import math
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    pmod,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ductflow.llm.batches import BATCH_BYTES, as_text, apply_batch_udf
from ductflow.llm.gray_index import GrayIndex
from ductflow.llm.links import UnionFind, replicate_to_tiles, assign_parts
from ductflow.operators.components import connected_components
from ductflow.operators.skew import (
    lookup_join,
    get_shuffle_partitions,
    with_shuffle_hint,
)
from ductflow.sources.scratch import materialize_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_ROWS = 1 << 18

_HASH_SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the unsigned SimHash of UTF-8 text: the bits set in over half of its shingle hashes.

    Text is split on ASCII whitespace and only A to Z are lowercased. Every occurrence of a shingle
    counts. Text with too few words forms a single shingle, and text with no words hashes to zero.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer id, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is labelled with its smallest id. Null and blank texts have fingerprint zero
    and are linked like any other. Duplicate rows are preserved; rows with a null id are dropped.
    """

    def compute_fingerprints(texts: Sequence[bytes]) -> list[np.ndarray]:
        unsigned = np.array([simhash(text, shingle_words) for text in texts], np.uint64)
        return [unsigned.view(np.int64)]

    udf_result = apply_batch_udf(
        as_text(text_col).cast("binary"), "fingerprint long", compute_fingerprints
    )
    fingerprints = materialize_to_parquet(
        docs.filter(col(id_col).isNotNull()).select(
            col(id_col).cast("long").alias("id"),
            udf_result["fingerprint"].alias("fingerprint"),
        )
    )
    distinct = materialize_to_parquet(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    roots = connected_components(
        find_spanning_links(distinct, max_distance, shard_rows)
    )
    duplicate_roots = materialize_to_parquet(
        distinct.join(
            with_shuffle_hint(roots.withColumnRenamed("vertex", "id")), "id", "left"
        )
        .filter("copies > 1 OR root != id")
        .selectExpr("fingerprint", "coalesce(root, id) AS root")
    )
    return lookup_join(
        fingerprints, duplicate_roots, ["fingerprint"], spread_by="id"
    ).select(
        col("id").alias(id_col),
        "fingerprint",
        coalesce("root", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Retained rows are unchanged. If several rows share that id, only one is kept. Rows with a null
    id are dropped.
    """
    groups = find_near_duplicate_groups(
        docs, id_col=id_col, text_col=text_col, **options
    )
    is_first_col = f"is_first_{uuid.uuid4().hex}"
    duplicate_ids = materialize_to_parquet(
        groups.groupBy(id_col)
        .agg(
            count("*").alias("rows"),
            (F.min("component_id") == col(id_col)).alias(is_first_col),
        )
        .filter((col("rows") > 1) | ~col(is_first_col))
        .drop("rows")
    )
    flagged = lookup_join(
        docs.dropna(subset=id_col), duplicate_ids, [id_col], spread_by=text_col
    )
    deduped = flagged.filter(col(is_first_col).isNull())
    if not duplicate_ids.filter(col(is_first_col)).isEmpty():
        deduped = deduped.unionByName(
            flagged.filter(col(is_first_col)).dropDuplicates([id_col])
        )
    return deduped.to(docs.schema.toNullable())


def find_spanning_links(
    fingerprints: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return ``id`` pairs that span the connected components of the distinct ``fingerprints``.

    Two fingerprints are adjacent when their Hamming distance is at most ``max_distance``.
    """
    boundaries = [64 * band // (max_distance + 1) for band in range(max_distance + 2)]
    bands = [(start, end - start) for start, end in zip(boundaries, boundaries[1:])]
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    shards_per_band = 2 * max(
        math.ceil(fingerprints.count() / shard_rows), num_partitions
    )
    band_values = [
        shiftrightunsigned(shiftleft("fingerprint", start), 64 - width)
        for start, width in bands
    ]
    shards = [
        pmod(xxhash64(value), shards_per_band) * len(bands) + band
        for band, value in enumerate(band_values)
    ]

    def link_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        shard, low, high = (scalar.as_py() for scalar in key)
        start, width = bands[shard % len(bands)]
        tile = tile.sort_by("id")
        ids, codes, part = (
            tile[name].to_numpy() for name in ("id", "fingerprint", "part")
        )
        # Rotate the band into the leading bits so equal band values are contiguous in Gray order.
        codes = (
            codes.view(np.uint64) << start | codes.view(np.uint64) >> (64 - start) % 64
        )
        band_mask = (1 << 64) - (1 << 64 - width)
        index_rows = np.flatnonzero(part == low)
        query_rows = np.flatnonzero(part == high)
        index = GrayIndex(codes[index_rows])
        union_find = UnionFind(len(ids))
        for query, match in index.within(codes[query_rows], max_distance, band_mask):
            union_find.link(query_rows[query], index_rows[match])
        root_ids = ids[union_find.first]
        return pa.table({"id": ids, "first": root_ids}).filter(ids != root_ids)

    sharded = fingerprints.select(
        "id", "fingerprint", explode(array(*shards)).alias("shard")
    )
    return (
        replicate_to_tiles(assign_parts(sharded, shard_rows))
        .repartition(num_partitions, "shard", "low", "high")
        .groupBy("shard", "low", "high")
        .applyInArrow(link_tile, "id long, first long")
    )


def _iter_shingle_batches(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of ``text`` in batches to limit the number of words held in memory."""
    words = []
    for chunk in re.finditer(rb"(?s).{1,%d}\S*" % BATCH_BYTES, text):
        if new_words := chunk[0].lower().split():
            words = words[max(len(words) - size + 1, 0) :] + new_words
            yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    if 0 < len(words) < size:
        yield iter([b" ".join(words)])
