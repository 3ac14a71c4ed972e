"""Prefilter a large table by a set of keys without shuffling the table.

The keys are hashed into a Bloom filter of bounded size, which is broadcast. There are no false
negatives, but the false positive rate is about 1% with ten million keys, and most rows match with
hundreds of millions. The filter only reduces work and must be followed by an exact join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

# Maximum number of (word index, bits) rows in the filter; about 80 MB as a hash table.
MAX_WORDS = 2**21
# Offsets of the hash segments that select a key's three bits within one 64-bit word.
_BIT_SHIFTS = (40, 46, 52)


class BloomFilter:
    """A Bloom filter over the `columns` of `keys`. Filtered rows must use the same column types."""

    def __init__(self, keys: DataFrame, *columns: str) -> None:
        word_index = _word_index(columns)
        bit_mask = expr(_bit_mask_sql(columns))
        words = keys.groupBy(word_index.alias("sieve_word")).agg(
            bit_or(bit_mask).alias("sieve_bits")
        )
        self._words = broadcast(words)
        all_bits_set = bit_mask.bitwiseAND(words["sieve_bits"]) == bit_mask
        self._passes = (word_index == words["sieve_word"]) & all_bits_set

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows that may match a key, including false positives."""
        return rows.join(self._words, self._passes, "semi")

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows excluded by the filter, which definitely match no key."""
        return rows.join(self._words, self._passes, "anti")

    def marked(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column `name` indicating whether each row may match a key."""
        joined = rows.join(self._words, self._passes, "left")
        return joined.select(*rows.columns, isnotnull("sieve_word").alias(name))


def _word_index(columns: Sequence[str]) -> Column:
    return pmod(xxhash64(*columns), lit(MAX_WORDS))


def _bit_mask_sql(columns: Sequence[str]) -> str:
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in columns)})"
    return " | ".join(
        f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))" for shift in _BIT_SHIFTS
    )
