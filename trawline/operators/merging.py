"""Merge a batch of changes into a table that may be far larger than the batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from trawline.cluster.parallel import stored_bytes
from trawline.operators.sieve import BloomFilter

# Below this size, shuffling the whole table is cheaper than prefiltering it.
LARGE_TABLE_BYTES = 1024**3
# Approximate cost of parsing a stored page, relative to shuffling it.
PARSING_COST = 100


def is_large(table: DataFrame, cost: int = 1) -> bool:
    """Return whether the table is worth prefiltering before work that costs `cost` shuffles."""
    return stored_bytes(table) * cost >= LARGE_TABLE_BYTES


def merge_by_key(
    table: DataFrame,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    key: Sequence[str] = ("url",),
) -> DataFrame:
    """Apply `merge_fn(table, changes)`, which must handle each key independently, like a join.

    To avoid shuffling and sorting all of a large table, only rows that match a Bloom filter of the
    changed keys are merged with the changes. The rest are merged with an empty DataFrame, which
    Spark optimizes to a scan.
    """
    if not is_large(table):
        return merge_fn(table, changes)
    bloom_filter = BloomFilter(changes, *key)
    unchanged = merge_fn(bloom_filter.stopped(table), changes.limit(0))
    return merge_fn(bloom_filter.passed(table), changes).unionByName(unchanged)


def prefilter_by_keys(table: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Prefilter a large table by key, allowing false positives. Return a small table as is."""
    return BloomFilter(keys, column).passed(table) if is_large(table) else table


def join_where(
    left: DataFrame, condition: Column, right: DataFrame, key: str
) -> DataFrame:
    """Left join only the rows matching `condition`. The rest skip the shuffle and get nulls."""
    should_join = condition.eqNullSafe(True)
    joined = left.filter(should_join).join(right, key, "left")
    return left.filter(~should_join).unionByName(joined, allowMissingColumns=True)
