"""Prune candidate pairs in similarity join buckets using the connected components found so far.

A crowd is a large connected component within one bucket, such as the near-duplicates of a page.
Two cases would need a quadratic number of comparisons, and both are avoided without losing a match:

- A crowd that no anchor has connected yet. The bucket's unclustered (`loose`) members probe in
  rounds of increasing size, and the first member of a crowd to probe connects the rest.
- Two crowds just below the similarity threshold, such as two versions of a template. A set's
  overlap with a crowd's union is an upper bound on its overlap with any member, so a single check
  can prune the whole crowd.

This applies only to the `CROWDS_PER_BUCKET` largest components with at least `CROWD_ROWS` members.
All other members are compared pairwise, so these settings affect performance but never the result.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    count,
    desc,
    greatest,
    lit,
    posexplode,
    row_number,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trawline.cluster.scratch import materialize
from trawline.llm.joins import join_aggregate

CROWD_ROWS = 32
CROWDS_PER_BUCKET = 16
FIRST_WAVE, WAVE_GROWTH = 4, 16
_OUTSIDERS_WORTH_A_UNION = 256
_MEMBER = ["bucket", "id", "size", "position", "grams"]


class CandidateBuckets:
    """Members of the buckets that contain more than one `component`.

    The methods flag members for the probe side (`probes`) and index side (`listed`) of the join.
    """

    def __init__(self, members: DataFrame) -> None:
        members = materialize(members)
        bucket_stats = materialize(_compute_bucket_stats(members))
        max_loose, max_crowds = bucket_stats.agg(
            F.max("loose"), F.max(size("crowds"))
        ).first()
        self._most_loose = max_loose or 0
        self.have_crowds = bool(max_crowds)
        # A crowd's tier is its 1-based rank by descending size. All other members are in tier 0.
        tier = array_position("crowds", col("component"))
        self._members = members.join(bucket_stats, "bucket").withColumn("tier", tier)

    def need_wave(self, anchors: int) -> bool:
        """Check whether any bucket has more than `anchors * WAVE_GROWTH` unclustered members."""
        return self._most_loose > anchors * WAVE_GROWTH

    def wave(self, anchors: int) -> tuple[DataFrame, DataFrame]:
        """Sample about `anchors` probes from each bucket above the `need_wave` threshold.

        Return all members with their flags, and the unsampled members left for later rounds.
        """
        hash_fraction = shiftrightunsigned(xxhash64("id", lit(anchors)), 11) / 2**53
        is_sampled = (col("loose") > anchors * WAVE_GROWTH) & (
            hash_fraction * col("loose") < anchors
        )
        is_probe = (
            (col("tier") == 0) & (col("component") != col("largest")) & is_sampled
        )
        members = self._members.withColumns({"probes": is_probe, "listed": lit(True)})
        members = materialize(members.select(*_MEMBER, "component", "probes", "listed"))
        return members, members.filter(~col("probes")).select(_MEMBER)

    def residents(self) -> DataFrame:
        """Return all members, with one sub-bucket per crowd. Only unclustered members probe."""
        is_probe = (col("tier") == 0) & (col("component") != col("largest"))
        return _split_by_tier(
            self._members.withColumns({"probes": is_probe, "listed": lit(True)})
        )

    def visitors(
        self, explode_ngrams: Callable, meets_threshold: Callable
    ) -> DataFrame:
        """Replicate members as probes into each larger crowd's bucket, unless pruned by its union.

        `explode_ngrams` expands each row of a materialized table to one row per `gram` of its `id`.
        `meets_threshold` checks whether two sets match, given their overlap and combined size.
        """
        tier = col("tier")
        larger_crowds = F.slice(
            "crowds", 1, when(tier > 0, tier - 1).otherwise(size("crowds"))
        )
        candidates = self._members.select(
            *_MEMBER, "component", posexplode(larger_crowds).alias("tier", "crowd")
        )
        crowd_members = self._members.filter(tier > 0).select(
            "id", "size", "component", lit(True)
        )
        combined_df = candidates.select(
            "id", "size", "crowd", lit(False).alias("hosts")
        ).union(crowd_members)
        combined_df = materialize(combined_df.distinct())

        crowd_ngrams = explode_ngrams(combined_df.filter("hosts")).groupBy(
            "crowd", "gram"
        )
        crowd_ngrams = crowd_ngrams.agg(F.min("size").alias("least"))
        best_case_size = greatest("shared", "least")
        possible_matches = (
            join_aggregate(
                explode_ngrams(combined_df.filter(~col("hosts"))),
                crowd_ngrams,
                ["crowd", "gram"],
            )
            .groupBy("id", "size", "crowd")
            .agg(count("*").alias("shared"), F.min("least").alias("least"))
            .filter(meets_threshold(col("shared"), col("size") + best_case_size))
        )
        probe_columns = {
            "tier": tier.cast("long") + 1,
            "probes": lit(True),
            "listed": lit(False),
        }
        return _split_by_tier(
            candidates.join(
                possible_matches, ["id", "size", "crowd"], "semi"
            ).withColumns(probe_columns)
        )


def _compute_bucket_stats(members: DataFrame) -> DataFrame:
    """Return each multi-component bucket's `largest` component, `crowds` by size and `loose` count.

    Building a union reads every n-gram of every member, which costs about as much as filtering a
    few hundred pairs per member. A bucket's only crowd is therefore omitted if fewer members than
    that are outside it.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    component_struct = struct("count", "component")
    sort_keys = [desc("count"), desc("component")]
    size_rank = row_number().over(Window.partitionBy("bucket").orderBy(sort_keys))
    large_components = (
        component_sizes.filter(col("count") >= CROWD_ROWS)
        .withColumn("place", size_rank)
        .filter(col("place") <= CROWDS_PER_BUCKET)
        .groupBy("bucket")
        .agg(
            sort_array(collect_list(component_struct), False)["component"],
            F.sum("count"),
        )
        .toDF("bucket", "crowds", "in_crowds")
    )
    multi_component_buckets = (
        component_sizes.groupBy("bucket")
        .agg(F.max(component_struct).alias("largest"), F.sum("count").alias("members"))
        .withColumn("outside", col("members") - col("largest.count"))
        .filter(col("outside") > 0)
    )
    has_enough_candidates = (size("crowds") > 1) | (
        col("outside") >= _OUTSIDERS_WORTH_A_UNION
    )
    use_union_pruning = col("crowds").isNotNull() & has_enough_candidates
    loose_count = when(use_union_pruning, col("members") - col("in_crowds")).otherwise(
        col("outside")
    )
    return multi_component_buckets.join(large_components, "bucket", "left").select(
        "bucket",
        col("largest.component").alias("largest"),
        when(use_union_pruning, col("crowds")).otherwise(array()).alias("crowds"),
        loose_count.alias("loose"),
    )


def _split_by_tier(members: DataFrame) -> DataFrame:
    rebucketed_df = members.withColumn("bucket", struct("bucket", "tier"))
    return rebucketed_df.select(*_MEMBER, "component", "probes", "listed")
