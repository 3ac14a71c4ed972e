"""Resample sources to target weights using hash thresholds and only built-in Spark functions.

If a source's target is 2.4 times its size, every document is included twice, and a third time if
its hash is below the source's threshold. To find that threshold, sizes are aggregated by source and
hash bucket. Only the bucket in which the target is reached is subdivided, until it contains a
single document. That document is included if it brings the source closer to its target.

Documents are never sorted or shuffled, and skewed sources are partially aggregated in each task.
The hash order is the same for every budget, so a smaller mix is always a subset of a larger one.

Edge cases: null is treated as a regular source, and a null text has size 0. Rows with equal keys,
including null keys, share a hash and get the same number of copies. A source misses its target by
at most half the total size of one key. The four output columns overwrite any of the same name, all
others pass through, and empty input gives an empty result. Texts are never truncated or split.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from trawline.cluster.scratch import AppendOnlyTable, materialize
from trawline.llm.joins import broadcast_if_small, unique_column_name
from trawline.llm.literals import nested_literal
from trawline.operators.ranking import add_group_row_numbers

_HASH_BITS = 60
_BITS_PER_LEVEL = 10
# Floating-point sums of weights can vary by this much depending on task completion order.
_ROUNDING_TOLERANCE = 1e-14


def word_count(text: str | Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


class SourceMix:
    """Per-source size histograms of a corpus, used to sample a mix for any budget.

    `weights` is either a mapping from source to weight, where missing sources default to 0, or a
    sequence assigned to the sources round-robin, in code point order with null last. Each source
    is capped at `max_repeats` times its size, and the excess is redistributed by weight.
    `size` defaults to the word count; pass another expression to use, for example, a token count.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Mapping[str | None, float] | Sequence[float],
        max_repeats: int = 3,
        size: Column | None = None,
        source_column: str = "source",
        key_columns: Sequence[str] = ("doc_id",),
        seed: int = 0,
    ) -> None:
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if not weight_values or min(weight_values) < 0 or max_repeats < 1:
            raise ValueError(
                "give weights that are not negative, and max_repeats of at least 1"
            )
        self._docs = docs
        self._max_repeats = max_repeats
        self._size = (
            word_count("text") if size is None else coalesce(size.cast("long"), lit(0))
        )
        self._source = col(source_column).cast("string")
        self._hash = shiftrightunsigned(
            xxhash64(*key_columns, lit(seed)), 64 - _HASH_BITS
        )
        self._sized = materialize(
            docs.select(self._source, self._hash, self._size).toDF(
                "source", "hash", "size"
            )
        )
        self._buckets = materialize(_build_size_histogram(self._sized, level=1))
        source_sizes = self._buckets.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        self._sources = materialize(_with_weights(source_sizes, weights))

    def draw(self, fraction: float = 1.0) -> DataFrame:
        """Return every row with its `size`, `source_size`, source `target` and number of `copies`.

        The budget is `fraction` times the total corpus size.
        """
        plan_column = unique_column_name(self._docs, "plan")
        plan = col(plan_column)
        columns = {
            "size": self._size,
            "source_size": plan["source_size"],
            "target": plan["target"],
            "copies": self._copies(plan),
        }
        return (
            self._with_plan(fraction, plan_column)
            .withColumns(columns)
            .drop(plan_column)
        )

    def rows(self, fraction: float = 1.0) -> DataFrame:
        """Return the resampled corpus with its original columns and one row per copy."""
        plan_column = unique_column_name(self._docs, "plan")
        repeats = explode(array_repeat(lit(0), self._copies(col(plan_column))))
        return (
            self._with_plan(fraction, plan_column)
            .withColumn(plan_column, repeats)
            .drop(plan_column)
        )

    def _with_plan(self, fraction: float, plan_column: str) -> DataFrame:
        """Join each row to its source's sampling plan, stored as a struct in `plan_column`."""
        if fraction < 0:
            raise ValueError("the share must not be negative")
        targets = self._targets(fraction)
        thresholds = self._thresholds(targets)
        plans = targets.join(thresholds, col("source").eqNullSafe(col("of")), "left")
        plans = materialize(
            plans.select("source", "source_size", "target", "passes", "threshold")
        )
        plans = broadcast_if_small(plans).select(struct("*").alias(plan_column))
        return self._docs.join(
            plans, self._source.eqNullSafe(col(plan_column)["source"])
        )

    def _copies(self, plan: Column) -> Column:
        extra_copy = when(self._hash < plan["threshold"], 1).otherwise(0)
        return (plan["passes"] + extra_copy).cast("int")

    def _targets(self, fraction: float) -> DataFrame:
        """Compute each source's `target`, split into full `passes` and a remainder (`wanted`).

        The target size per unit of weight is increased until no further source reaches its cap.
        """
        size = col("source_size")
        weight = col("weight")
        cap = size * self._max_repeats
        size_per_weight = 0.0
        while True:
            is_capped = cap < weight * size_per_weight
            sum_exprs = [size, when(is_capped, cap), when(~is_capped, weight)]
            total_size, capped_size, uncapped_weight = self._sources.agg(
                *map(F.sum, sum_exprs)
            ).first()
            new_size_per_weight = (
                (total_size * fraction - (capped_size or 0)) / uncapped_weight
                if uncapped_weight
                else 0.0
            )
            if new_size_per_weight <= size_per_weight * (1 + _ROUNDING_TOLERANCE):
                break
            size_per_weight = new_size_per_weight
        target = least(cap.cast("double"), weight * size_per_weight)
        passes = coalesce(floor(try_divide(target, size)), lit(0))
        return self._sources.withColumns(
            {"target": target, "passes": passes, "wanted": target - passes * size}
        )

    def _thresholds(self, targets: DataFrame) -> DataFrame:
        """For each source (`of`) with a remainder, find the hash threshold that best fills it."""
        remainders = targets.filter(col("wanted") > 0).select(
            col("source").alias("of"), "wanted"
        )
        cutoffs = AppendOnlyTable(_find_cutoff_buckets(self._buckets, remainders))
        level = 1
        while not cutoffs.newest.filter(col("low") < col("high")).isEmpty():
            level += 1
            in_cutoff_bucket = col("source").eqNullSafe(col("of")) & col(
                "hash"
            ).between(col("low"), col("high"))
            cutoff_rows = self._sized.join(
                broadcast_if_small(cutoffs.newest), in_cutoff_bucket, "left_semi"
            )
            remainders = cutoffs.newest.select("of", "wanted")
            cutoffs.replace(
                _find_cutoff_buckets(
                    _build_size_histogram(cutoff_rows, level), remainders
                )
            )
        include_boundary = 2 * col("wanted") >= col("held")
        threshold = col("low") + include_boundary.cast("long")
        return cutoffs.newest.select("of", threshold.alias("threshold"))


def _build_size_histogram(doc_sizes: DataFrame, level: int) -> DataFrame:
    bucket = shiftright("hash", _HASH_BITS - level * _BITS_PER_LEVEL).alias("bucket")
    return doc_sizes.groupBy("source", bucket).agg(
        F.sum("size").alias("size"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )


def _find_cutoff_buckets(buckets: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the bucket in which each source's cumulative size first exceeds `wanted`.

    In the result, `wanted` is the size still needed from that bucket.
    """
    cumulative_size = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    remaining_size = col("wanted") - col("before")
    return (
        buckets.withColumn("before", cumulative_size - col("size"))
        .join(remainders, col("source").eqNullSafe(col("of")))
        .filter((remaining_size >= 0) & (remaining_size < col("size")))
        .select(
            "of",
            "low",
            "high",
            col("size").alias("held"),
            remaining_size.alias("wanted"),
        )
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            source: weight for source, weight in weights.items() if source is not None
        }
        null_source_weight = when(col("source").isNull(), float(weights.get(None, 0)))
        weight = try_element_at(
            nested_literal(named_weights, "map<string,double>"), col("source")
        )
        return sources.withColumn(
            "weight", coalesce(null_source_weight, weight, lit(0.0))
        )
    numbered = add_group_row_numbers(sources, [], [asc_nulls_last("source")], "number")
    weight_idx = ((col("number") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", nested_literal(list(weights), "array<double>")[weight_idx]
    )
