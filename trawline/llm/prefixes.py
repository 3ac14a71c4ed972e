"""Text signatures for similarity joins: a prefix of the rarest n-grams and a parity bitmap.

Prefix filtering is exact under any n-gram ordering; sorting rare ones first only makes it faster.
Approximate frequencies are therefore enough, which avoids shuffling a table of all n-grams. Every
n-gram of every text increments one of a fixed number of counters, selected by the leading bits of
its hash. Replacing those bits with the counter's rank is lossless and sorts rare n-grams first.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    lit,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

from trawline.cluster.parallel import stored_bytes
from trawline.llm.batches import (
    to_list_array,
    map_batches,
    lengths_to_offsets,
    apply_arrow_udf,
    concat_ranges,
    whole_text,
)
from trawline.llm.words import build_multisets, hash_shingles

# At most 2**22 counters, whose ranks take 16 MiB on each executor.
COUNTER_BITS = 22
_STORED_BYTES_PER_COUNTER = 128
# Counters are partitioned into stripes, and each stripe is aggregated by one task.
_STRIPE_BITS = 12
_STRIPES_SCHEMA = pa.schema({"stripe": pa.int32(), "counts": pa.binary()})
# Bitmap buckets per n-gram in which two sets may differ; with fewer, more differences cancel out.
_PARTS_PER_DIFFERENCE = 8
_WORD_BITS = 64
_SIGNATURE_TYPE = pa.struct(
    {
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "parts": pa.list_(pa.int64()),
    }
)


def with_prefixes(
    texts: DataFrame, n: int, threshold: Fraction, counter_bits: int
) -> DataFrame:
    """Compute the signature of the n-gram set of each `text`.

    The result has `id`, `size`, `fingerprint`, `prefix` and `parts` (the parity bitmap).
    """
    target_bits = (stored_bytes(texts) // _STORED_BYTES_PER_COUNTER).bit_length()
    bits = max(_STRIPE_BITS, min(counter_bits, target_bits))
    ranks = _rank_counters_by_frequency(texts, n, bits)
    shift = np.uint64(_WORD_BITS - bits)
    low_bits_mask = np.uint64((1 << (_WORD_BITS - bits)) - 1)

    def compute_signatures(batch: pa.Array) -> pa.Array:
        hashes, offsets = hash_shingles(batch, n)
        ranked_hashes = (ranks[hashes >> shift].astype(np.uint64) << shift) | (
            hashes & low_bits_mask
        )
        ngrams, offsets, _ = build_multisets(ranked_hashes, offsets)
        sizes = np.diff(offsets)
        max_missing = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        prefix_lengths = np.minimum(sizes, max_missing + 1)
        prefixes = ngrams[concat_ranges(offsets[:-1], prefix_lengths)].view(np.int64)
        columns = [
            sizes,
            [
                xxhash.xxh3_128_digest(ngrams[start:end])
                for start, end in pairwise(offsets)
            ],
            to_list_array(prefixes, lengths_to_offsets(prefix_lengths)),
            _build_parity_bitmaps(ngrams, sizes, prefix_lengths),
        ]
        return pa.StructArray.from_arrays(columns, _SIGNATURE_TYPE.names)

    signatures = apply_arrow_udf(
        texts.sparkSession, compute_signatures, _SIGNATURE_TYPE, whole_text("text")
    )
    return texts.select("id", signatures.alias("outline")).select("id", "outline.*")


def min_symmetric_difference(a: Column, b: Column) -> Column:
    """Return the suffix filter's lower bound on the size of two sets' symmetric difference.

    When two sets are bucketed the same way, each bucket in which their sizes differ contains at
    least one difference. This covers the suffixes, which are not available to the join. Buckets are
    fixed rather than chosen per pair, so a set only needs one bit per bucket: its size's parity.
    """

    def fold_bitmap(bitmap: Column, other: Column) -> Column:
        def xor_words(i: Column) -> Column:
            word_indices = sequence(i, size(bitmap) - 1, size(other))
            return aggregate(
                word_indices, zero, lambda acc, j: acc.bitwiseXOR(bitmap[j])
            )

        folded = transform(other, lambda _, i: xor_words(i))
        return when(size(bitmap) > size(other), folded).otherwise(bitmap)

    zero = lit(0).cast("long")
    hamming_distances = zip_with(
        fold_bitmap(a, b), fold_bitmap(b, a), lambda x, y: bit_count(x.bitwiseXOR(y))
    )
    return aggregate(hamming_distances, zero, lambda total, count: total + count)


def _build_parity_bitmaps(
    ngrams: np.ndarray, sizes: np.ndarray, max_differences: np.ndarray
) -> pa.Array:
    """Build a bitmap of each set's odd-sized buckets. Its length in words is a power of two."""
    min_words = np.maximum(1, max_differences * _PARTS_PER_DIFFERENCE / _WORD_BITS)
    num_words = 1 << np.ceil(np.log2(min_words)).astype(np.int64)
    offsets = lengths_to_offsets(num_words)
    bucket_idx = ngrams.view(np.int64) & np.repeat(num_words * _WORD_BITS - 1, sizes)
    bucket_idx += np.repeat(offsets[:-1] * _WORD_BITS, sizes)
    is_odd = np.bincount(bucket_idx, minlength=offsets[-1] * _WORD_BITS) & 1
    return to_list_array(np.packbits(is_odd.astype(np.uint8)).view(np.int64), offsets)


def _rank_counters_by_frequency(texts: DataFrame, n: int, bits: int) -> np.ndarray:
    """Rank the counters by the total document frequency of their n-grams, rarest first."""
    shape = (1 << (bits - _STRIPE_BITS), 1 << _STRIPE_BITS)

    def serialize_stripes(counters: np.ndarray) -> list:
        nonzero_stripes = np.flatnonzero(counters.any(axis=1)).tolist()
        downcast_counts = (
            counters[i].astype(np.min_scalar_type(counters[i].max()))
            for i in nonzero_stripes
        )
        return [nonzero_stripes, [counts.tobytes() for counts in downcast_counts]]

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counters = np.zeros(shape, np.uint64)
        for batch in batches:
            for stripe, counts in zip(*batch.to_pydict().values(), strict=True):
                counters[stripe] += np.frombuffer(counts, f"u{len(counts) // shape[1]}")
        return counters

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counters = np.zeros(1 << bits, np.uint64)
        for batch in batches:
            counter_idx = build_multisets(
                *hash_shingles(batch[0], n)
            ).items >> np.uint64(_WORD_BITS - bits)
            np.add.at(counters, counter_idx.view(np.int64), np.uint64(1))
        yield serialize_stripes(counters.reshape(shape))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        yield serialize_stripes(sum_stripes(batches))

    partial_counts = map_batches(
        texts.select(whole_text("text").alias("text")), count_ngrams, _STRIPES_SCHEMA
    )
    stripes = map_batches(
        partial_counts.repartition("stripe"), merge_counts, _STRIPES_SCHEMA
    )
    rarest_first = np.argsort(
        sum_stripes(stripes.toArrow().to_batches()), axis=None, kind="stable"
    )
    ranks = np.empty(1 << bits, np.uint32)
    ranks[rarest_first] = np.arange(1 << bits)
    return ranks
