"""Utilities for embeddings stored as Spark columns or NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and contains no null, NaN or infinite values."""
    finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return coalesce(finite, lit(False))


def normalise_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-zero vectors of equal dimension to a float64 matrix of L2-normalised rows."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(float)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, list position and value of every element."""
    lengths = pc.list_value_length(lists).to_numpy()
    rows = np.repeat(np.arange(len(lists)), lengths)
    positions = np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]
    return rows, positions, pc.list_flatten(lists).to_numpy()


def find_separated_centres(
    points: np.ndarray, k: int, max_cosine: float, num_iterations: int = 5
) -> np.ndarray:
    """Fit up to ``k`` spherical k-means centres to the unit vectors in ``points``.

    The cosine similarity between any two centres stays below ``max_cosine``, so a dense cluster
    gets a single centre regardless of its size.
    """
    candidates = np.random.default_rng(0).permutation(points)
    seeds = []
    while len(candidates) and len(seeds) < k:
        seeds.append(candidates[0])
        candidates = candidates[1:][candidates[1:] @ candidates[0] < max_cosine]
    centres = np.array(seeds)
    for _ in range(num_iterations):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = (nearest == np.arange(len(centres))[:, None]) @ points + 1e-6 * centres
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        centres = centres[~np.tril(centres @ centres.T >= max_cosine, -1).any(axis=1)]
    return centres
