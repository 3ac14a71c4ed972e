"""Hash the words and word n-grams of a batch of texts into flat arrays of 64-bit values."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trawline.llm.batches import filter_offsets, list_lengths, lengths_to_offsets

# An odd multiplier (2**64 divided by the golden ratio) that makes the hash depend on word order.
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Multisets(NamedTuple):
    """The distinct items of each text in ascending order, with their occurrence counts."""

    items: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    return flatten_non_empty(pc.ascii_split_whitespace(texts))


def flatten_non_empty(string_lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten string lists and return the non-empty strings with per-list offsets."""
    flat = string_lists.flatten()
    is_non_empty = pc.binary_length(flat).to_numpy() > 0
    return flat.filter(is_non_empty), filter_offsets(
        lengths_to_offsets(list_lengths(string_lists)), is_non_empty
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the hash of each string, hashing each distinct value only once."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's word n-grams. A non-empty text shorter than `n` words yields one hash."""
    lengths = np.diff(offsets)
    remaining = np.repeat(offsets[1:], lengths) - np.arange(len(word_hashes))
    ngram_hashes = word_hashes.copy()
    for step in range(1, n):
        extended_hashes = (
            ngram_hashes[:-step] * _NGRAM_HASH_MULTIPLIER + word_hashes[step:]
        )
        np.copyto(ngram_hashes[:-step], extended_hashes, where=remaining[:-step] > step)
    keep_mask = remaining >= n
    keep_mask[offsets[:-1][lengths > 0]] = True
    return ngram_hashes[keep_mask], filter_offsets(offsets, keep_mask)


def hash_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the `n`-word shingles of each text after ASCII lowercasing."""
    words, offsets = split_words(pc.ascii_lower(texts))
    return hash_ngrams(hash_strings(words), offsets, n)


def build_multisets(items: np.ndarray, offsets: np.ndarray) -> Multisets:
    """Sort, deduplicate and count the items of each text."""
    items = items.copy()
    for start, end in pairwise(offsets.tolist()):
        items[start:end].sort()
    is_run_start = np.ones(len(items) + 1, bool)
    is_run_start[1:-1] = items[1:] != items[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return Multisets(
        items[run_starts[:-1]],
        np.searchsorted(run_starts, offsets),
        np.diff(run_starts),
    )
