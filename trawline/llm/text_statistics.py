"""Language-agnostic document statistics for separating prose from low-quality text."""

import unicodedata
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trawline.llm.words import (
    flatten_non_empty,
    hash_strings,
    hash_ngrams,
    build_multisets,
    split_words,
)

_CHAR_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "line_end",
    "stop",
    "comma",
    "shout",
    "symbol",
)
_PUNCTUATION_CLASSES = {
    "\n": "line_end",
    ".": "stop",
    "。": "stop",
    ",": "comma",
    "、": "comma",
    "!": "shout",
}
_SHORT_WORD_CHARS = 3
_LONG_WORD_CHARS = 15
_BMP_SIZE = 0x10000

STATISTICS = (
    "characters",
    "words",
    "lines",
    *(f"{name}_share" for name in _CHAR_CLASSES),
    "word_length",
    "longest_word",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_2gram_share",
    "top_2gram_share",
    "distinct_5gram_share",
    "top_5gram_share",
    "distinct_line_share",
    "top_line_share",
    "words_per_line",
)


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character in _PUNCTUATION_CLASSES:
        return _CHAR_CLASSES.index(_PUNCTUATION_CLASSES[character])
    if character.isspace():
        return _CHAR_CLASSES.index("space")
    if category[0] in "LM":
        return _CHAR_CLASSES.index("capital" if category == "Lu" else "letter")
    return _CHAR_CLASSES.index("digit" if category[0] == "N" else "symbol")


# Code points above the Basic Multilingual Plane are clipped to the last entry and count as symbols.
_CLASS_TABLE = np.array(
    [_classify_char(chr(code)) for code in range(_BMP_SIZE)], np.uint8
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text. Ratios with a zero denominator are 0."""
    char_counts = pc.utf8_length(texts).to_numpy()
    words, word_offsets = split_words(texts)
    lines, line_offsets = flatten_non_empty(pc.split_pattern(texts, "\n"))
    word_counts = np.diff(word_offsets)
    word_lengths = pc.utf8_length(words).to_numpy()
    is_short = word_lengths <= _SHORT_WORD_CHARS
    is_long = word_lengths >= _LONG_WORD_CHARS
    word_hashes = hash_strings(words)
    class_counts = _count_char_classes(texts, char_counts)
    stats = {
        "characters": char_counts,
        "words": word_counts,
        "lines": np.diff(line_offsets),
        **{
            f"{name}_share": _share(class_counts[:, i], char_counts)
            for i, name in enumerate(_CHAR_CLASSES)
        },
        "word_length": _share(
            _reduce_per_text(np.add, word_lengths, word_offsets), word_counts
        ),
        "longest_word": _reduce_per_text(np.maximum, word_lengths, word_offsets),
        "short_word_share": _share(
            _reduce_per_text(np.add, is_short, word_offsets), word_counts
        ),
        "long_word_share": _share(
            _reduce_per_text(np.add, is_long, word_offsets), word_counts
        ),
        **_compute_repetition_stats("word", word_hashes, word_offsets),
        **_compute_repetition_stats(
            "2gram", *hash_ngrams(word_hashes, word_offsets, 2)
        ),
        **_compute_repetition_stats(
            "5gram", *hash_ngrams(word_hashes, word_offsets, 5)
        ),
        **_compute_repetition_stats("line", hash_strings(lines), line_offsets),
        "words_per_line": _share(word_counts, np.diff(line_offsets)),
    }
    return np.column_stack([stats[name] for name in STATISTICS]).astype(np.float64)


def _count_char_classes(texts: pa.Array, char_counts: np.ndarray) -> np.ndarray:
    joined = "".join(texts.to_numpy(zero_copy_only=False))
    classes = _CLASS_TABLE.take(
        np.frombuffer(joined.encode("utf-32-le"), np.int32), mode="clip"
    )
    spans = pairwise([0, *np.cumsum(char_counts).tolist()])
    counts = [
        np.bincount(classes[start:end], minlength=len(_CHAR_CLASSES))
        for start, end in spans
    ]
    return np.reshape(counts, (-1, len(_CHAR_CLASSES)))


def _compute_repetition_stats(
    name: str, hashes: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    multisets = build_multisets(hashes, offsets)
    totals = np.diff(offsets)
    return {
        f"distinct_{name}_share": _share(np.diff(multisets.offsets), totals),
        f"top_{name}_share": _share(
            _reduce_per_text(np.maximum, multisets.counts - 1, multisets.offsets),
            totals,
        ),
    }


def _reduce_per_text(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    results = np.zeros(len(offsets) - 1, np.int64)
    is_non_empty = np.diff(offsets) > 0
    results[is_non_empty] = operation.reduceat(
        values, offsets[:-1][is_non_empty], dtype=np.int64
    )
    return results


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
