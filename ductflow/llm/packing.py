"""Order-preserving sequence packing, with split points chosen by dynamic programming.

The corpus is partitioned into id ranges that are packed in parallel, so the text is shuffled once
and tokenized once. Within a range, splits minimise padding plus a penalty for splitting documents.
A heavily skewed id, including null, is spread across as many ranges as its rows fill.
"""

import math
import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    try_subtract,
    when,
)

from ductflow.llm.arrays import count_at_most
from ductflow.llm.batches import as_text, iter_bounded_batches
from ductflow.llm.bpe import ID_TYPE, ByteCodec
from ductflow.llm.sampling import hash_uniform
from ductflow.operators.skew import count_splits, get_shuffle_partitions

PIECE_SCHEMA = (
    "id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, "
    "offset long"
)
MAX_RANGES = 1 << 17

_SAMPLES_PER_RANGE = 16
_MIN_ID = -(1 << 63)
_SEQUENCE_BITS = 32
_SENTENCE_END = re.compile(rb"""[.!?]["')\]]*\Z""")
_LINE_OR_CJK_STOP = tuple(stop.encode() for stop in "\n。！？")


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length and split penalties, measured in padding tokens.

    Splitting between documents is free, and between sentences costs ``sentence_penalty``. Only
    sentences longer than ``run_on_tokens`` can be split internally, at ``truncation_penalty``.
    Splits are optimised over ``horizon_tokens`` at a time, which bounds memory use per task.
    """

    window: int = 2048
    end_id: int = 1
    sentence_penalty: int = 16
    truncation_penalty: int = 64
    run_on_tokens: int = 64
    horizon_tokens: int = 1 << 21
    docs_per_range: int = 1024


def pack_documents(
    docs: DataFrame,
    codec: ByteCodec,
    settings: PackingSettings = PackingSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document piece, with its ``token_ids`` and position in a sequence.

    ``doc_tokens`` counts a document's tokens plus the end token, so null or empty text has one
    token. A piece holds ``length`` tokens beginning at ``start``, at ``offset`` in its sequence.
    Sorting by ``sequence_id`` and ``offset`` orders documents by integer id, nulls first. Sequence
    ids are increasing but not consecutive. All rows are packed, including duplicates, and the
    result is independent of the input partitioning. Empty input produces empty output.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("id"), as_text(text_col).alias("text")
    )
    range_key = coalesce("id", lit(_MIN_ID))
    bounds = _sample_range_bounds(
        texts.select(range_key.alias("id")), settings.docs_per_range
    )
    num_ranges = len(bounds) + 1
    num_tasks = min(
        num_ranges, max(count_splits(texts), get_shuffle_partitions(docs.sparkSession))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(codec, settings)
        chunks = iter_bounded_batches(batches, "text")
        rows = (
            row
            for chunk in chunks
            for row in zip(chunk["range"], chunk["id"], chunk["text"])
        )
        for range_id, documents in groupby(rows, itemgetter(0)):
            yield from packer.pack(
                (row[1:] for row in documents), range_id << _SEQUENCE_BITS
            )

    return (
        texts.withColumn("range", _assign_range(range_key, col("text"), bounds))
        .repartitionById(num_tasks, "range")
        .sortWithinPartitions("range", "id", "text")
        .mapInArrow(pack_partition, PIECE_SCHEMA)
        .withColumnRenamed("id", id_col)
    )


def assemble_sequences(
    pieces: DataFrame, *, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``n_tokens`` and concatenated ``token_ids``.

    Sequences are padded to ``window``, except power-of-two lengths, which already batch well.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "token_ids")))["token_ids"]
    ids = aggregate(sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece))
    length = F.sum("length")
    padded_size = (
        when(bit_count(length) == 1, length).otherwise(window) * ID_TYPE.itemsize
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return pieces.groupBy("sequence_id").agg(
        length.alias("n_tokens"),
        rpad(ids, padded_size.cast("int"), padding).alias("token_ids"),
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Select the split points that minimise padding plus penalties from sorted ``positions``.

    The first and last positions are always included. Padding up to a position is ``window`` per
    sequence minus the position, so the best previous split is the lowest-cost one within a window.
    A monotonic queue tracks this sliding-window minimum.
    """
    predecessors = {}
    candidates = deque([(0, positions[0])])
    for position, penalty in zip(positions[1:], penalties[1:]):
        while position - candidates[0][1] > window:
            candidates.popleft()
        cost, predecessors[position] = candidates[0]
        cost += window + penalty
        while candidates[-1][0] >= cost:
            candidates.pop()
        candidates.append((cost, position))
    splits = [positions[-1]]
    while splits[-1] in predecessors:
        splits.append(predecessors[splits[-1]])
    return splits[::-1]


def _sample_range_bounds(ids: DataFrame, docs_per_range: int) -> list[int]:
    """Return boundary ids for roughly equal-sized ranges, using deterministic hash sampling.

    Ids are sampled in proportion to row count, so an id that fills several ranges repeats for each.
    """
    num_rows = ids.count()
    num_ranges = min(math.ceil(num_rows / docs_per_range), MAX_RANGES)
    if num_ranges < 2:
        return []
    draws = ceil(
        count("*") * (_SAMPLES_PER_RANGE * num_ranges / num_rows) - hash_uniform("id")
    )
    sample = (
        ids.groupBy("id")
        .agg(draws.alias("draws"))
        .filter("draws > 0")
        .toArrow()
        .sort_by("id")
    )
    sorted_ids = np.repeat(sample["id"].to_numpy(), sample["draws"].to_numpy())
    return [
        int(chunk[0])
        for chunk in np.array_split(sorted_ids, num_ranges)[1:]
        if len(chunk)
    ]


def _assign_range(range_key: Column, text: Column, bounds: Sequence[int]) -> Column:
    """Return a row's range id, salting by text hash when several ranges start at its key."""
    last_range = count_at_most(bounds, range_key)
    num_salts = last_range - count_at_most(bounds, try_subtract(range_key, lit(1)))
    return last_range - when(num_salts > 1, pmod(F.hash(text), num_salts)).otherwise(0)


class _PendingDocument(NamedTuple):
    """A document's token ids that have not been packed yet, beginning at offset ``start``."""

    id: int | None
    start: int
    ids: np.ndarray


class _Packer:
    """Packs documents range by range, buffering about ``horizon_tokens`` at a time."""

    def __init__(self, codec: ByteCodec, settings: PackingSettings):
        self._codec, self._settings = codec, settings
        vocab_size = max(*codec.ranks.values(), settings.end_id) + 1
        self._may_end, self._must_end, self._opens = np.zeros((3, vocab_size), bool)
        for token, rank in codec.ranks.items():
            self._must_end[rank] = must_end = token.endswith(_LINE_OR_CJK_STOP)
            self._may_end[rank] = must_end or bool(_SENTENCE_END.search(token))
            self._opens[rank] = token[:1].isspace()

    def pack(
        self, documents: Iterable[tuple], sequence_id: int
    ) -> Iterator[pa.RecordBatch]:
        """Pack ``(id, text)`` pairs into pieces, numbering sequences from ``sequence_id``."""
        eos = np.array([self._settings.end_id], ID_TYPE)
        pending, num_new_tokens = [], 0
        for doc_id, text in documents:
            if num_new_tokens > max(
                self._settings.horizon_tokens, self._settings.window
            ):
                pieces, pending = self._cut(pending, sequence_id, finish=False)
                sequence_id = pieces["sequence_id"][-1].as_py() + 1
                num_new_tokens = 0
                yield pieces
            pending.append(
                _PendingDocument(
                    doc_id, 0, np.concatenate([self._codec.encode(text), eos])
                )
            )
            num_new_tokens += len(pending[-1].ids)
        yield self._cut(pending, sequence_id, finish=True)[0]

    def _cut(
        self, pending: list[_PendingDocument], sequence_id: int, *, finish: bool
    ) -> tuple[pa.RecordBatch, list[_PendingDocument]]:
        """Return packed pieces and the remainder: the last sequence, unless ``finish`` is set."""
        doc_ids, start_offsets, parts = zip(*pending)
        ids = np.concatenate(parts, dtype=ID_TYPE)
        sizes = np.array([len(part) for part in parts])
        doc_ends = np.cumsum(sizes)
        doc_tokens = sizes + start_offsets
        doc_starts = doc_ends - doc_tokens
        splits = find_optimal_splits(
            *self._cut_places(ids, doc_ends), self._settings.window
        )
        splits = np.array(splits if finish else splits[:-1])

        bounds = np.union1d(splits, doc_ends[doc_ends < splits[-1]])
        doc_indices = np.searchsorted(doc_ends, bounds[:-1], side="right")
        sequence_indices = np.searchsorted(splits, bounds[:-1], side="right") - 1
        pieces = {
            "id": pa.array(doc_ids, pa.int64()).take(doc_indices),
            "start": bounds[:-1] - doc_starts[doc_indices],
            "length": np.diff(bounds),
            "token_ids": [
                ids[start:end].tobytes() for start, end in zip(bounds, bounds[1:])
            ],
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": sequence_id + sequence_indices,
            "offset": bounds[:-1] - splits[sequence_indices],
        }
        resume_at = np.maximum(doc_ends - sizes, splits[-1])
        remainder = [
            _PendingDocument(
                doc_ids[i],
                resume_at[i] - doc_starts[i],
                ids[resume_at[i] : doc_ends[i]].copy(),
            )
            for i in np.flatnonzero(resume_at < doc_ends)
        ]
        return pa.record_batch(pieces), remainder

    def _cut_places(
        self, ids: np.ndarray, doc_ends: np.ndarray
    ) -> tuple[list[int], list[int]]:
        """Return all candidate split positions and their penalties."""
        settings = self._settings
        stops = np.flatnonzero(self._may_end.take(ids[:-1]))
        sentence_ends = (
            stops[self._must_end[ids[stops]] | self._opens[ids[stops + 1]]] + 1
        )
        penalties = np.full(len(ids) + 1, -1, np.int32)
        penalties[sentence_ends] = settings.sentence_penalty
        penalties[0] = penalties[doc_ends] = 0

        boundaries = np.flatnonzero(penalties >= 0)
        max_sentence_tokens = min(settings.run_on_tokens, settings.window)
        stride = max(max_sentence_tokens // 4, 1)
        for i in np.flatnonzero(np.diff(boundaries) > max_sentence_tokens):
            mid_sentence = slice(boundaries[i] + stride, boundaries[i + 1], stride)
            penalties[mid_sentence] = settings.truncation_penalty
        positions = np.flatnonzero(penalties >= 0)
        return positions.tolist(), penalties[positions].tolist()
