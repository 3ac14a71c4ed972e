"""Character trigrams as NumPy arrays, since exploding to one row per trigram is too expensive."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring

# Number of hash buckets (a prime) for a detector's trigram features.
BUCKETS = 65_521

_CODE_POINTS = 0x110000
_SPACE = ord(" ")
_TEXTS_PER_COUNT = 512
_WINDOW_CHARS = 2**14


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial `occurrences` counts per `lang` and `ngram` from `(lang, text)` batches."""
    for batch in batches:
        for start in range(0, len(batch), _TEXTS_PER_COUNT):
            codes_by_lang = defaultdict(list)
            for row in batch.slice(start, _TEXTS_PER_COUNT).to_pylist():
                codes_by_lang[row["lang"]].append(
                    _encode_padded_trigrams(row["text"])[1:-1]
                )
            for lang, code_arrays in codes_by_lang.items():
                codes, counts = np.unique(
                    np.concatenate(code_arrays), return_counts=True
                )
                code_points = np.column_stack(
                    np.unravel_index(codes, (_CODE_POINTS,) * 3)
                )
                ngrams = pa.array(
                    code_points.astype("<u4").view("<U3").ravel(), pa.string()
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(codes)),
                        "ngram": ngrams,
                        "occurrences": counts,
                    }
                )


def count_trigram_buckets(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield parallel arrays of text indices, hash buckets and trigram counts.

    Texts are concatenated and processed in fixed-size windows, which bounds memory for long texts
    and amortizes call overhead for short ones. Each window yields partial counts, in text order.
    """
    padded = [f" {text.lower()} " for text in texts]
    joined = "".join(padded)
    end_offsets = np.cumsum(list(map(len, padded)))
    code_points = text_ids = np.empty(0, np.int64)
    for start in range(0, len(joined), _WINDOW_CHARS):
        window = np.frombuffer(
            joined[start : start + _WINDOW_CHARS].encode("utf-32-le"), "<U1"
        )
        lengths = np.diff(np.clip(end_offsets - start, 0, len(window)), prepend=0)
        # Carry over the previous window's last two code points for trigrams spanning the boundary.
        letters = np.where(np.char.isalpha(window), window.view("<u4"), _SPACE)
        code_points = np.append(code_points[-2:], letters)
        text_ids = np.append(text_ids[-2:], np.repeat(np.arange(len(texts)), lengths))
        is_space = code_points == _SPACE
        mask = np.append(
            True, ~(is_space[1:] & is_space[:-1]) | (text_ids[1:] != text_ids[:-1])
        )
        code_points = code_points[mask]
        text_ids = text_ids[mask]
        keys = (text_ids[2:] * BUCKETS + _encode_trigrams(code_points) % BUCKETS)[
            text_ids[:-2] == text_ids[2:]
        ]
        keys, counts = np.unique(keys, return_counts=True)
        yield *np.divmod(keys, BUCKETS), counts


def sum_trigram_weights(
    texts: Sequence[str], weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the rows of `weights` over each text's trigrams, and flag texts that have any."""
    sums = np.zeros((len(texts), weights.shape[1]))
    has_letters = np.zeros(len(texts), bool)
    for text_ids, buckets, counts in count_trigram_buckets(texts):
        group_starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
        for start, end in zip(group_starts, [*group_starts[1:], None]):
            sums[text_ids[start]] += (
                counts[start:end].astype(float) @ weights[buckets[start:end]]
            )
        has_letters[text_ids[group_starts]] = True
    return sums, has_letters


def ngram_bucket(ngram: Column) -> Column:
    """Return the trigram's hash bucket, consistent with `count_trigram_buckets`."""
    code = lit(0).cast("long")
    for position in (1, 2, 3):
        code = code * _CODE_POINTS + F.ascii(substring(ngram, position, 1))
    return code % BUCKETS


def _encode_padded_trigrams(text: str) -> np.ndarray:
    """Encode each trigram of the text as an integer that packs its three code points.

    The text is first reduced to lowercase runs of letters, separated and padded by single spaces.
    """
    characters = np.frombuffer(f"{text.lower()} ".encode("utf-32-le"), "<U1")
    is_letter = np.char.isalpha(characters)
    code_points = np.where(is_letter, characters.view("<u4"), _SPACE)
    code_points = np.append(
        _SPACE, code_points[is_letter | np.roll(is_letter, 1)]
    ).astype(np.int64)
    return _encode_trigrams(code_points)


def _encode_trigrams(code_points: np.ndarray) -> np.ndarray:
    return (
        code_points[:-2] * _CODE_POINTS + code_points[1:-1]
    ) * _CODE_POINTS + code_points[2:]
