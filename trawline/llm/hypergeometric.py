"""Hypergeometric sampling as Spark expressions, seeded by a `key` so retries are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from trawline.functions.arrays import bind, make_struct
from trawline.llm.literals import nested_literal

# By Bernstein's inequality, outcomes more than 10 standard deviations plus 30 from the mean have
# a total probability below 1e-19, which is negligible in double precision.
_DEVIATIONS, _MARGIN = 10, 30
# Repartition the matrix's row blocks across more tasks after this many levels of splitting.
_LEVELS_PER_STAGE = 5


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of the `successes` among `total` items appear in `draws` without replacement.

    Uses weighted reservoir sampling: each outcome in turn replaces the current selection with a
    probability equal to its share of the cumulative mass. That share is derived from the ratio of
    consecutive probabilities, so no factorials are needed regardless of the size of the counts.
    """
    support_min = greatest(lit(0), draws + successes - total)
    support_max = least(draws, successes)
    mean = draws * (successes / total)
    radius = (
        _DEVIATIONS * sqrt(mean * (1 - successes / total) * (1 - draws / total))
        + _MARGIN
    )
    lower = greatest(support_min, floor(mean - radius))
    upper = least(support_max, ceil(mean + radius))

    def update_reservoir(acc: Column, outcome: Column) -> Column:
        uniform = shiftrightunsigned(xxhash64(key, outcome), 11) / 2**53
        selected = when(uniform < acc["share"], outcome).otherwise(acc["picked"])
        remaining_failures = total - successes - draws + outcome
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (remaining_failures + 1)
        )
        odds = acc["share"] * ratio
        return make_struct(picked=selected, share=odds / (1 + odds))

    reservoir = aggregate(
        sequence(lower, upper),
        make_struct(picked=lower, share=lit(1.0)),
        update_reservoir,
    )
    return when(support_min == support_max, support_max).otherwise(reservoir["picked"])


def sample_contingency_table(
    spark: SparkSession, row_sums: Sequence[int], column_sums: Sequence[int], seed: int
) -> DataFrame:
    """Sample a table with the given marginals, returning nonzero cells as `row`, `column`, `count`.

    Counts are distributed as in a uniform random permutation of items from groups of sizes
    `row_sums` into groups of sizes `column_sums`. Each block of rows samples the column counts for
    its upper half and assigns the remainder to its lower half, until every block is a single row.
    """
    padded_rows = _pad_to_power_of_two(row_sums)
    padded_columns = _pad_to_power_of_two(column_sums)
    row = col("row")
    sums = col("sums")
    counts = col("counts")
    half_size = shiftright(size(sums), 1)
    upper_sums = F.slice(sums, 1, half_size)
    lower_sums = F.slice(sums, half_size + 1, half_size)
    key = xxhash64(lit(seed), half_size, row)

    def split_block(upper_counts: Column) -> Column:
        lower_counts = zip_with(
            counts, upper_counts, lambda count, sampled: count - sampled
        )
        return array(
            make_struct(row=row, sums=upper_sums, counts=upper_counts),
            make_struct(row=row + half_size, sums=lower_sums, counts=lower_counts),
        )

    split_expr = inline(
        bind(
            _sample_multivariate_hypergeometric(
                counts, len(padded_columns), _sum(upper_sums), key
            ),
            split_block,
        )
    )
    blocks = spark.range(1, numPartitions=1).select(
        "id",
        nested_literal(padded_rows, "array<long>"),
        nested_literal(padded_columns, "array<long>"),
    )
    blocks = blocks.toDF("row", "sums", "counts")
    for level in range(len(padded_rows).bit_length() - 1):
        if level and level % _LEVELS_PER_STAGE == 0:
            blocks = blocks.repartition(
                min(2**level, spark.sparkContext.defaultParallelism)
            )
        blocks = blocks.select(split_expr)
    return blocks.select("row", posexplode(counts).alias("column", "count")).filter(
        "count > 0"
    )


def _sample_multivariate_hypergeometric(
    counts: Column, length: int, draws: Column, key: Column
) -> Column:
    """Sample the number of draws per category by repeatedly bisecting ranges of `counts`."""

    def split_ranges(acc: Column, half_size: Column) -> Column:
        def split_range(range_draws: Column, index: Column) -> Column:
            left, right = (
                _sum(F.slice(counts, (2 * index + i) * half_size + 1, half_size))
                for i in (0, 1)
            )
            params = make_struct(
                left=left, right=right, key=xxhash64(key, half_size, index)
            )
            left_draws = bind(
                params,
                lambda p: sample_hypergeometric(
                    p.left + p.right, p.left, range_draws, p.key
                ),
            )
            return bind(left_draws, lambda n: array(n, range_draws - n))

        return flatten(transform(acc, split_range))

    half_sizes = [length >> level for level in range(1, length.bit_length())]
    return aggregate(
        nested_literal(half_sizes, "array<int>"), array(draws), split_ranges
    )


def _sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)


def _pad_to_power_of_two(sums: Sequence[int]) -> list[int]:
    """Pad `sums` with zeros until its length is a power of two."""
    return [*sums, *[0] * ((1 << (len(sums) - 1).bit_length()) - len(sums))]
