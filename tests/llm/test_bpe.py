"""Tests for byte-level BPE: round trips and parity with reference libraries on unchunked text."""

import hashlib
from dataclasses import replace

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ductflow.llm import bpe
from ductflow.llm.queries import MULTILINGUAL_RANKS, PACKING_TOKENIZER, token_round_trip
from tests.llm.support import get_executed_plan

FRAGMENTS = [
    *" \n\t\r\x1c\xa0'.,_-1²aé日。😀",
    "  ",
    "'s",
    "'re",
    "the",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def multilingual():
    return bpe.ByteCodec.from_rank_file(bpe.get_vocabulary_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def library(multilingual):
    return tiktoken.Encoding(
        "whole",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=multilingual.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def in_tiny_chunks(multilingual):
    return replace(multilingual, chunk_chars=2)


@pytest.fixture(scope="module")
def tokenizer():
    hf_tokenizer = Tokenizer.from_file(str(bpe.get_vocabulary_path(PACKING_TOKENIZER)))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


@settings(deadline=None, max_examples=500)
@given(text=TRICKY_TEXTS)
def test_chunking_preserves_token_ids(in_tiny_chunks, library, text):
    ids = in_tiny_chunks.encode(text)
    assert ids.tolist() == library.encode_ordinary(text)
    assert in_tiny_chunks.decode(ids) == text.encode()


@settings(deadline=None, max_examples=500)
@given(text=TRICKY_TEXTS)
def test_codec_from_tokenizer_file_matches_hf_tokenizer(codec, tokenizer, text):
    assert (
        codec.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.ByteCodec.from_tokenizer_file(bpe.get_vocabulary_path("word_bpe_49k.json"))


def test_long_whitespace_runs_and_split_multibyte_characters_round_trip(multilingual):
    for text in (" " * 1_500_000 + "x", "𓀀"):
        ids = multilingual.encode(text)
        assert (
            multilingual.decode(ids[:1]) + multilingual.decode(ids[1:]) == text.encode()
        )


def test_round_trip_report_matches_tiktoken(spark, corpus_dir, corpus, library):
    def build_expected_row(doc_id, text):
        ids = np.array(library.encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )

    report = token_round_trip(spark, corpus_dir)
    assert get_executed_plan(report).count("compute_batches") == 1
    assert sorted(report.collect()) == [
        build_expected_row(doc_id, corpus[doc_id]["text"]) for doc_id in sorted(corpus)
    ]


def test_edge_case_rows_round_trip(awkward, multilingual):
    encoded_df = bpe.encode_texts(awkward, multilingual)
    rows = bpe.decode_ids(encoded_df, multilingual).select("text", "decoded").collect()
    assert len(rows) == awkward.count()
    assert all(row.decoded == (row.text or "").encode() for row in rows)
    assert bpe.round_trip(awkward.limit(0), multilingual).collect() == []
    null_ids_df = awkward.limit(1).selectExpr("CAST(NULL AS binary) AS token_ids")
    assert bpe.decode_ids(null_ids_df, multilingual).first().decoded == b""
