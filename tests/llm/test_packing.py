"""Tests for sequence packing: optimal splits and a lossless round trip back to documents."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ductflow.llm.bpe import get_vocabulary_path
from ductflow.llm.packing import (
    PackingSettings,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from ductflow.llm.queries import PACKING_TOKENIZER, packed_pieces
from tests.llm.support import EDGE_CASE_ROWS, documents, get_executed_plan, make_prose


def count_sequence_tokens(pieces) -> Counter:
    """Count the tokens in each sequence, asserting that its pieces are contiguous and non-empty."""
    token_counts = Counter()
    for piece in pieces:
        assert piece.offset == token_counts[piece.sequence_id] and piece.length > 0
        token_counts[piece.sequence_id] += piece.length
    return token_counts


def collect_sorted(pieces_df) -> list:
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


@given(st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), max_size=30))
def test_optimal_split_cost_matches_brute_force(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))
    min_cost = {0: 0}
    for end in positions[1:]:
        starts = [start for start in min_cost if end - start <= 10]
        min_cost[end] = (
            min(min_cost[start] + 10 - (end - start) for start in starts)
            + penalties[end]
        )
    splits = find_optimal_splits(positions, list(penalties.values()), 10)
    assert (splits[0], splits[-1]) == (0, positions[-1]) and all(np.diff(splits) <= 10)
    assert (
        sum(10 - np.diff(splits)) + sum(map(penalties.get, splits))
        == min_cost[positions[-1]]
    )


def test_packs_corpus_losslessly_in_order_with_high_utilization(
    spark, corpus_dir, corpus
):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(PACKING_TOKENIZER)))
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, row in corpus.items()
    }
    report_df = packed_pieces(spark, corpus_dir)
    assert get_executed_plan(report_df).count("Exchange") == 1
    pieces = collect_sorted(report_df)
    doc_offsets = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : doc_offsets[piece.doc_id]]
        )
    assert list(doc_offsets.items()) == [
        (doc_id, len(token_ids[doc_id])) for doc_id in sorted(token_ids)
    ]
    lengths = count_sequence_tokens(pieces)
    assert max(lengths.values()) <= 2048 and lengths.total() > 0.99 * 2048 * len(
        lengths
    )


@pytest.mark.parametrize(
    "window, second_sequence",
    [(15, b"A b c. D e f g h. I j k."), (14, b" D e f g h. I j k.")],
)
def test_splits_prefer_document_then_sentence_boundaries(
    spark, codec, window, second_sequence
):
    docs_df = documents(
        spark, [(1, "One two. Three four."), (2, "A b c. D e f g h. I j k.")]
    )
    last_piece = collect_sorted(
        pack_documents(docs_df, codec, PackingSettings(window=window))
    )[-1]
    assert (last_piece.sequence_id, last_piece.offset) == (1, 0)
    assert (
        codec.decode(np.frombuffer(last_piece.token_ids, "<u4")[:-1]) == second_sequence
    )


def test_packs_edge_case_rows_across_ranges_and_horizons(spark, awkward, codec):
    extra_rows = [
        (number * 10**15, make_prose(number, 40)) for number in range(-60, 60)
    ]
    docs_df = awkward.unionByName(
        documents(spark, extra_rows), allowMissingColumns=True
    )
    settings = PackingSettings(window=100, horizon_tokens=500, docs_per_range=20)
    packed_df = pack_documents(docs_df, codec, settings)
    pieces = collect_sorted(packed_df)
    rows = sorted(
        [*EDGE_CASE_ROWS, *extra_rows], key=lambda row: (row[0] is not None, row[0])
    )
    expected = np.concatenate(
        [[*codec.encode(row[1] or ""), 1] for row in rows]
    ).astype("<u4")
    assert b"".join(piece.token_ids for piece in pieces) == expected.tobytes()
    assert sum(piece.start == 0 for piece in pieces) == len(rows)
    assert sum(
        piece.start + piece.length == piece.doc_tokens for piece in pieces
    ) == len(rows)
    assert pieces == collect_sorted(
        pack_documents(docs_df.repartition(3), codec, settings)
    )

    sequences = sorted(assemble_sequences(packed_df, window=100).collect())
    assert {
        row.sequence_id: row.n_tokens for row in sequences
    } == count_sequence_tokens(pieces)
    assert (
        b"".join(row.token_ids[: 4 * row.n_tokens] for row in sequences)
        == expected.tobytes()
    )
    for _, length, token_ids in sequences:
        assert length <= 100 and len(token_ids) == 4 * (
            length if length.bit_count() == 1 else 100
        )


@pytest.mark.parametrize("hot_id", [None, 300])
def test_skewed_doc_id_is_distributed_across_ranges(spark, codec, hot_id):
    rows = [(n if n < 600 else hot_id, make_prose(n, 5)) for n in range(900)]
    settings = PackingSettings(docs_per_range=50)
    pieces = collect_sorted(pack_documents(documents(spark, rows), codec, settings))
    first_pieces = [piece for piece in pieces if piece.start == 0]
    sorted_ids = sorted((n for n, _ in rows), key=lambda n: -1 if n is None else n)
    assert [piece.doc_id for piece in first_pieces] == sorted_ids
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in first_pieces).values()) < 125
    )
    assert count_sequence_tokens(pieces).total() == sum(
        len(codec.encode(text)) + 1 for _, text in rows
    )


def test_empty_input_returns_no_pieces(awkward, codec):
    assert pack_documents(awkward.limit(0), codec).collect() == []
