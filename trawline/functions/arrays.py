"""Helpers for building array and struct expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

ColumnFunction = Callable[[Column], Column]


def bind(value: Column, func: ColumnFunction) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches, so an
    expensive value would otherwise be recomputed for every reference and every array element.
    """
    return transform(F.array(value), lambda bound: func(bound))[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct from the given named fields."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def empty_if_null(items: Column) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, F.array())


def null_if_empty(items: Column) -> Column:
    """Replace an empty array with null."""
    return bind(items, lambda array: when(size(array) > 0, array))


def find_first(items: Column, predicate: ColumnFunction) -> Column:
    """Return the first item that satisfies the predicate, or null if none does."""
    return get(F.filter(items, predicate), 0)


def filter_map(items: Column, func: ColumnFunction) -> Column:
    """Apply `func` to each item and drop null results, preserving order."""
    return array_compact(transform(items, lambda item: func(item)))


def flat_map(items: Column, func: ColumnFunction) -> Column:
    """Apply `func` to each item and flatten the results, skipping null arrays."""
    return flatten(filter_map(items, func))


def sorted_set(*arrays: Column) -> Column:
    """Return the distinct non-empty strings from all arrays, sorted by code point."""
    strings = concat(*[empty_if_null(array) for array in arrays])
    return sort_array(array_remove(array_distinct(strings), ""))


def distinct_by(items: Column, key: ColumnFunction) -> Column:
    """Deduplicate by key, keeping first occurrences in order. Sorts to scale to long arrays."""

    def deduplicate(array: Column) -> Column:
        keyed = transform(array, lambda item, pos: make_struct(key=key(item), pos=pos))
        first_occurrences = bind(sort_array(keyed), _deduplicate_sorted)
        return transform(sort_array(first_occurrences["pos"]), lambda pos: array[pos])

    return bind(items, deduplicate)


def tally(items: Column) -> Column:
    """Count the occurrences of each distinct item, returning structs of `item` and `count`."""

    def run_length_encode(ordered: Column) -> Column:
        def encode_run(ends: Column, end: Column, i: Column) -> Column:
            count = end - coalesce(get(ends, i - 1), lit(-1))
            return make_struct(item=ordered[end], count=count)

        run_ends = transform(
            ordered, lambda item, i: when(~item.eqNullSafe(get(ordered, i + 1)), i)
        )
        return bind(
            array_compact(run_ends),
            lambda ends: transform(ends, lambda end, i: encode_run(ends, end, i)),
        )

    return bind(sort_array(items), run_length_encode)


def _deduplicate_sorted(ordered: Column) -> Column:
    return F.filter(
        ordered, lambda item, i: ~item["key"].eqNullSafe(get(ordered, i - 1)["key"])
    )
