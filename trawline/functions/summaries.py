"""Extractive summarization using latent semantic analysis (Steinberger and Ježek, 2004)."""

import itertools
import re
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, regexp_replace, split, transform

from trawline.functions.arrays import empty_if_null
from trawline.functions.batches import apply_row_udf
from trawline.functions.text import is_filled, non_empty, snippet

_WORD = re.compile(r"[^\W_]+")
_NUM_TOPICS = 3
# Krylov basis sizes: vectors added per iteration, leading vectors retained on restart, and the
# size that triggers a restart.
_NEW_VECTORS = 4
_KEPT_VECTORS = 16
_MOST_VECTORS = 64
# Up to this many sentences, it is cheaper to start with a full basis and solve in one iteration.
_MAX_FULL_BASIS_SIZE = 200
_TOLERANCE = 1e-11
_MAX_DENSE_CELLS = 500_000


def split_sentences(text: Column) -> Column:
    """Split the text at newlines and sentence boundaries, dropping blank segments."""
    lines = split(regexp_replace(text, r"(?U)[.!?。](?:(?=\s)|(?<=。))", "$0\n"), "\n")
    return empty_if_null(F.filter(lines, is_filled))


def select_summary_positions(sentences: Column, count: int) -> Column:
    """Return the sorted indices of the `count` sentences that score highest on the main topics."""

    def pick_sentences(text: list[str] | None) -> list[int]:
        return _select_top_sentences(text or [], count)

    return apply_row_udf(pick_sentences, pa.list_(pa.int32()), sentences)


def build_summary(sentences: Column, positions: Column, max_chars: int) -> Column:
    """Join the sentences at `positions` into a snippet, or return null if there are none."""
    joined = array_join(transform(positions, lambda pos: sentences[pos]), " ")
    return snippet(non_empty(joined), max_chars)


def _select_top_sentences(sentences: list[str], count: int) -> list[int]:
    if len(sentences) <= count:
        return list(range(len(sentences)))
    tokenized = [_WORD.findall(sentence.lower()) for sentence in sentences]
    rows = np.repeat(np.arange(len(tokenized)), [len(words) for words in tokenized])
    vocabulary = defaultdict(itertools.count().__next__)
    cols = np.fromiter(
        map(vocabulary.__getitem__, itertools.chain(*tokenized)), int, len(rows)
    )
    if not vocabulary:
        return list(range(count))
    weights = _topic_weights(rows, cols, len(sentences), len(vocabulary))
    # Round so that ties are broken by document order rather than floating-point noise.
    return sorted(np.argsort(-weights.round(6), kind="stable")[:count].tolist())


def _topic_weights(
    rows: np.ndarray, cols: np.ndarray, n_rows: int, n_cols: int
) -> np.ndarray:
    """Compute each sentence's squared norm in the space of the leading singular vectors.

    `rows` and `cols` are the coordinates of each word in the sentence-by-term count matrix. Block
    Krylov iteration runs until the topics converge. Only topics with nearly equal eigenvalues need
    many restarts. Any linear combination of those is equally good, so each restart relaxes the
    tolerance.
    """
    apply_gram = _make_gram_operator(rows, cols, n_rows, n_cols)
    tolerance = _TOLERANCE
    if n_rows <= _MAX_FULL_BASIS_SIZE:
        basis = np.eye(n_rows)
    else:
        basis = np.linalg.qr(
            np.random.default_rng(0).standard_normal((n_rows, _NEW_VECTORS))
        )[0]
    gram_basis = apply_gram(basis)
    while True:
        eigvals, eigvecs = np.linalg.eigh(basis.T @ gram_basis)
        topics = basis @ eigvecs[:, -_NEW_VECTORS:]
        residuals = (
            gram_basis @ eigvecs[:, -_NEW_VECTORS:] - topics * eigvals[-_NEW_VECTORS:]
        )
        if np.abs(residuals[:, -_NUM_TOPICS:]).max() <= tolerance * eigvals[-1]:
            return topics[:, -_NUM_TOPICS:] ** 2 @ eigvals[-_NUM_TOPICS:]
        if basis.shape[1] >= _MOST_VECTORS:
            leading = eigvecs[:, -_KEPT_VECTORS:]
            basis = basis @ leading
            gram_basis = gram_basis @ leading
            tolerance = 2 * tolerance
        block = np.linalg.qr(np.hstack([basis, residuals]))[0][:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        gram_basis = np.hstack([gram_basis, apply_gram(block)])


def _make_gram_operator(
    rows: np.ndarray, cols: np.ndarray, n_rows: int, n_cols: int
) -> Callable:
    """Return a function that multiplies by `A @ A.T`, where `A` is the count matrix.

    Large matrices are never materialized.
    """
    if n_rows * max(n_rows, n_cols) <= _MAX_DENSE_CELLS:
        flat_counts = np.bincount(
            rows * n_cols + cols, np.ones(len(rows)), n_rows * n_cols
        )
        counts = flat_counts.reshape(n_rows, n_cols)
        return (counts @ counts.T).dot

    def multiply_sparse(vectors: np.ndarray) -> np.ndarray:
        term_sums = (np.bincount(cols, vector[rows], n_cols) for vector in vectors.T)
        return np.column_stack(
            [np.bincount(rows, sums[cols], n_rows) for sums in term_sums]
        )

    return multiply_sparse
