"""Pass text to Python in batches whose size is independent of the session configuration."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 19
BATCH_ROWS = 512
SEGMENT_CHARS = 1 << 18

_UP_TO_LAST_SPACE = re.compile(r".*\s", re.DOTALL)


def as_text(column: str) -> Column:
    """Replace nulls in the column with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def apply_batch_udf(
    value: Column, schema: str, batch_fn: Callable[[list], Sequence]
) -> Column:
    """Return a ``schema`` struct per row. ``batch_fn`` maps a batch to one list per field."""
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    @arrow_udf(return_type)
    def compute_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for row_slice in iter_array_slices(array):
                columns = zip(
                    batch_fn(array[row_slice].to_pylist()), fields, strict=True
                )
                field_arrays = [
                    pa.array(column, field.type) for column, field in columns
                ]
                yield pa.StructArray.from_arrays(field_arrays, fields=fields)

    return compute_batches(value)


def with_struct_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the named fields of ``struct`` as columns. Spark computes the struct once."""
    return df.withColumns({name: struct[name] for name in names})


def iter_array_slices(values: pa.Array) -> Iterator[slice]:
    """Yield size-bounded slices of a string or binary array. Each oversized value gets its own."""
    return _slice_by_size(pc.binary_length(values).fill_null(0).to_pylist())


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[dict[str, list]]:
    """Yield slices of ``batches`` as dicts of lists, bounded by the byte size of ``column``."""
    for batch in batches:
        for row_slice in iter_array_slices(batch[column]):
            yield batch[row_slice].to_pydict()


def iter_code_point_blocks(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the code points of ``texts`` in size-bounded blocks for vectorised n-gram processing.

    Long texts are split into segments, at whitespace where possible. Each block contains the code
    points of its segments (space-padded on both sides), their offsets and their source row indices.
    """
    indexed_segments = [
        (row, f" {part} ")
        for row, text in enumerate(texts)
        for part in _split_segments(text)
    ]
    for block in _slice_by_size([len(segment) for _, segment in indexed_segments]):
        row_indices, segments = zip(*indexed_segments[block])
        code_points = np.frombuffer("".join(segments).encode("utf-32-le"), "<u4")
        yield code_points, np.cumsum([0, *map(len, segments[:-1])]), np.array(
            row_indices
        )


def _split_segments(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > SEGMENT_CHARS:
        match = _UP_TO_LAST_SPACE.match(text, start, start + SEGMENT_CHARS)
        end = match.end() if match else start + SEGMENT_CHARS
        yield text[start:end]
        start = end
    yield text[start:]


def _slice_by_size(sizes: Sequence[int]) -> Iterator[slice]:
    start = total = 0
    for row, size in enumerate(sizes):
        if row > start and (total + size > BATCH_BYTES or row - start == BATCH_ROWS):
            yield slice(start, row)
            start, total = row, 0
        total += size
    if sizes:
        yield slice(start, len(sizes))
