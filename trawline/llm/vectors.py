"""Helpers for converting embeddings to matrices and computing cosine similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit

from trawline.llm.batches import list_lengths, concat_ranges

_PAIR_BATCH_SIZE = 4096


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-zero and contains only finite values."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda x: x != 0), lit(False))


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Convert valid vectors to a float64 matrix, zero-padded or truncated to `dim` if given.

    Each row is scaled by a power of two, which prevents overflow when squaring and leaves cosine
    similarities bitwise identical.
    """
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = list_lengths(vectors)
    values = vectors.flatten().to_numpy().astype(np.float64)
    dim = dim or lengths.max(initial=1)
    if np.all(lengths == dim):
        matrix = values.reshape(-1, dim)
    else:
        matrix = np.zeros((len(lengths), dim))
        col_indices = concat_ranges(np.zeros_like(lengths), lengths)
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        in_bounds = col_indices < dim
        matrix[row_indices[in_bounds], col_indices[in_bounds]] = values[in_bounds]
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def cosine_similarities(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each pair of rows `left[i]` and `right[j]`.

    Summation is sequential, so, unlike with matrix multiplication, the same pair of vectors gives
    a bitwise identical result regardless of its position in the input.
    """

    def rowwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.cumsum(a * b, axis=1)[:, -1]

    scores = np.empty(len(i))
    for start in range(0, len(i), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        a, b = left[i[batch]], right[j[batch]]
        scores[batch] = rowwise_dot(a, b) / (
            np.sqrt(rowwise_dot(a, a)) * np.sqrt(rowwise_dot(b, b))
        )
    return scores
