"""Byte-level BPE encoding and decoding with tiktoken and a local vocabulary file.

Token ids are packed into binary values as little-endian uint32, the format that training data
loaders memory-map. Vocabulary files are read on the driver and shipped with the job.
"""

import base64
import json
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ductflow.llm.batches import as_text, apply_batch_udf, with_struct_fields

# Pre-tokenizer pattern for GPT-2-style byte-level vocabularies. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")

# Characters that always end a SPLIT_PATTERN match: the last one before whitespace, and the last
# letter or digit before punctuation. Splitting after whitespace could change the matches.
_SAFE_SPLIT_BOUNDARY = re.compile(r"\S(?=[ \t\r\n])|[^\W_](?=[!-/:-@\[-`{-~、。，])")


@dataclass(frozen=True)
class ByteCodec:
    """Encodes text to token ids and decodes ids to bytes, in chunks of about ``chunk_chars``."""

    ranks: dict[bytes, int]
    chunk_chars: int = 1 << 15

    @classmethod
    def from_rank_file(cls, path: str | os.PathLike) -> "ByteCodec":
        """Load a ``.tiktoken`` file, which has a base64 token and its rank on each line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @classmethod
    def from_tokenizer_file(cls, path: str | os.PathLike) -> "ByteCodec":
        """Load a ``tokenizers`` byte-level BPE file, to produce the same ids six times as fast.

        Special token strings are treated as ordinary text. Raises ValueError if the file uses
        features that merge ranks cannot express.
        """
        spec = json.loads(Path(path).read_bytes())
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if (
            model["type"] != "BPE"
            or spec["normalizer"]
            or pre_tokenizer | required != pre_tokenizer
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        vocabulary = model["vocab"]
        merged_ids = [
            vocabulary["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merged_ids != sorted(merged_ids):
            raise ValueError(f"the ids of {path} do not follow the order of its merges")
        special_ids = {token["id"] for token in spec["added_tokens"]}
        char_to_byte = _build_byte_translation()
        return cls(
            {
                token.translate(char_to_byte).encode("latin-1"): rank
                for token, rank in vocabulary.items()
                if rank not in special_ids
            }
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text of any length to token ids, without special tokens."""
        return np.concatenate(
            [self._encode_chunk(chunk) for chunk in self._chunks(text)]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode ``ids`` to raw bytes, which may be invalid UTF-8 if the sequence was sliced."""
        starts = range(0, len(ids), self.chunk_chars)
        chunks = (ids[start : start + self.chunk_chars].tolist() for start in starts)
        return b"".join(map(self._splitting.decode_bytes, chunks))

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := _SAFE_SPLIT_BOUNDARY.search(text, start + self.chunk_chars):
            yield text[start : boundary.end()]
            start = boundary.end()
        yield text[start:]

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self.chunk_chars:
            return self._splitting.encode_to_numpy(chunk, disallowed_special=())
        # A very long run, e.g. of spaces, causes a stack overflow in tiktoken's regex engine.
        matches = (match[0] for match in regex.finditer(SPLIT_PATTERN, chunk))
        ids = (
            token for match in matches for token in self._unsplit.encode_ordinary(match)
        )
        return np.fromiter(ids, ID_TYPE)

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def encode_texts(
    docs: DataFrame, codec: ByteCodec, *, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` for each row's full text. Null or empty text produces no tokens."""

    def encode(texts: Sequence[str]) -> list[list[bytes]]:
        return [[codec.encode(text).astype(ID_TYPE).tobytes() for text in texts]]

    return with_struct_fields(
        docs,
        apply_batch_udf(as_text(text_col), "token_ids binary", encode),
        "token_ids",
    )


def decode_ids(
    df: DataFrame, codec: ByteCodec, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the raw bytes of each row's ids (empty for null). Unknown ids raise."""

    def decode(values: Sequence[bytes | None]) -> list[list[bytes]]:
        return [[codec.decode(np.frombuffer(ids or b"", ID_TYPE)) for ids in values]]

    return with_struct_fields(
        df, apply_batch_udf(col(ids_col), "decoded binary", decode), "decoded"
    )


def round_trip(
    docs: DataFrame, codec: ByteCodec, *, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids` in a single Python UDF."""

    def encode_and_decode(texts: Sequence[str]) -> list[list[bytes]]:
        encoded = [codec.encode(text).astype(ID_TYPE) for text in texts]
        return [
            [ids.tobytes() for ids in encoded],
            [codec.decode(ids) for ids in encoded],
        ]

    result = apply_batch_udf(
        as_text(text_col), "token_ids binary, decoded binary", encode_and_decode
    )
    return with_struct_fields(docs, result, "token_ids", "decoded")


def get_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def _build_byte_translation() -> dict[int, int]:
    """Map vocabulary placeholders (U+0100 onwards) to the space and non-printable Latin-1 bytes."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, start=256))
