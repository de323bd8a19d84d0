"""Shared fixtures for the training-data operator tests."""

from pathlib import Path

import pytest

from ductflow.llm.bpe import ByteCodec, get_vocabulary_path
from ductflow.llm.queries import PACKING_TOKENIZER
from tests.llm.support import make_edge_case_documents, read_parquet_rows


@pytest.fixture(scope="session")
def corpus_dir(fleet_dir):
    """Data directory with 1,000 labelled documents, plus sample pages and embeddings."""
    return fleet_dir


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Documents from ``corpus_dir``, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in read_parquet_rows(Path(corpus_dir, "documents.parquet"))
    }


@pytest.fixture(scope="session")
def awkward(spark):
    """Documents with nulls, empty and very long texts, duplicates and conflicting column names."""
    return make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def codec():
    return ByteCodec.from_tokenizer_file(get_vocabulary_path(PACKING_TOKENIZER))
