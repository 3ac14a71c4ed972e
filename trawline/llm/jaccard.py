"""Exact self-join of texts on the Jaccard similarity of their word n-grams.

Uses prefix filtering with the length, positional and suffix filters of Xiao et al. (WWW 2008):

1. N-grams are counted across the corpus and ordered by ascending frequency. Similar sets must
   share an n-gram in their prefix (their first few n-grams). Identical sets are deduplicated.
2. Prefixes are joined on n-gram. An n-gram's anchor is the set in which it appears earliest.
   N-grams are bucketed by anchor, so near-duplicates are paired once rather than once per n-gram.
3. Each candidate pair that passes the three filters is verified once against the full texts.

A group of near-duplicates would produce a quadratic number of pairs. To find groups, sets are
therefore compared with their anchors first, and then only with sets in other connected components.
The `crowds` module samples additional anchors where needed and prunes whole groups at once.
Buckets are partitioned into a grid of bounded cells, so a frequent n-gram cannot overload a task.

A text's set holds its distinct n-grams of `n` words, after splitting on ASCII whitespace and
lowercasing A-Z. A text with fewer than `n` words yields a single n-gram. N-grams are compared by
64-bit hash.

Edge cases: a null or blank text has an empty set and no matches. A row with a null id has no
matches and a null component. Rows that share an id are treated as one document with several texts,
so they share a component. Other columns are ignored, and empty input returns an empty result.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    posexplode,
    shiftright,
    struct,
)

from trawline.cluster.parallel import repartition_if_needed
from trawline.cluster.scratch import (
    AppendOnlyTable,
    materialize,
    materialize_with_cleanup,
)
from trawline.llm.batches import to_list_array, map_batches, apply_arrow_udf, whole_text
from trawline.llm.components import connected_components, with_components
from trawline.llm.crowds import FIRST_WAVE, WAVE_GROWTH, CandidateBuckets
from trawline.llm.joins import (
    num_blocks,
    prepare_grid_join,
    join_by_id,
    join_aggregate,
    deduplicate_by_id,
    find_duplicates_with_original,
)
from trawline.llm.prefixes import COUNTER_BITS, min_symmetric_difference, with_prefixes
from trawline.llm.words import build_multisets, hash_shingles
from trawline.operators.ranking import earliest_per

_POSTINGS_SCHEMA = pa.schema(
    dict.fromkeys(["gram", "size", "id", "position"], pa.int64())
)
_MASK_BITS = 64
# Sizes within about 1% of each other are aggregated together, so a bucket has few size classes.
_SIZE_CLASSES_PER_LOG_UNIT = 100


class JaccardJoin:
    """Prefix index over a DataFrame of texts, for finding near-duplicate groups or pairs.

    Two texts match if their similarity is at least `threshold`, which is interpreted as an exact
    decimal. `block_rows` and `counter_bits` affect only the execution plan, not the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        n: int = 5,
        threshold: float = 0.8,
        id_column: str = "doc_id",
        text_column: str = "text",
        block_rows: int = 256,
        counter_bits: int = COUNTER_BITS,
    ) -> None:
        if n < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n must be at least 1, and the threshold above 0 and at most 1"
            )
        self._n = n
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._id_column = id_column
        self._block_rows = block_rows
        self._texts = docs.select(
            col(id_column).cast("long").alias("id"), col(text_column).alias("text")
        )
        self._rows = materialize(
            with_prefixes(
                repartition_if_needed(self._texts, "id"),
                n,
                self._threshold,
                counter_bits,
            )
        )
        self._filled = self._rows.filter((col("size") > 0) & col("id").isNotNull())
        self._members = materialize(self._bucket_members())

    def groups(self) -> DataFrame:
        """Return each row's id, `n_shingles` (set size) and `component_id` (min connected id)."""
        is_anchor = col("id") == col("bucket")
        compared = AppendOnlyTable(
            self._candidates(self._unconnected(probes=is_anchor))
        )
        components = connected_components(
            self._verify(compared.newest).select("left", "right")
        )
        pending = self._hopeful(self._members.filter(~is_anchor))
        num_anchors = FIRST_WAVE
        while (
            buckets := CandidateBuckets(with_components(pending, components))
        ).need_wave(num_anchors):
            members, pending = buckets.wave(num_anchors)
            components = connected_components(
                self._with_new_links(components, members, compared)
            )
            num_anchors *= WAVE_GROWTH

        members = buckets.residents()
        if buckets.have_crowds:
            members = members.union(buckets.visitors(self._with_grams, self._suffices))
        edges = self._with_new_links(components, materialize(members), compared)
        edges = edges.union(materialize(self.copies()))
        return with_components(self._rows, connected_components(edges)).select(
            col("id").alias(self._id_column),
            col("size").alias("n_shingles"),
            col("component").alias("component_id"),
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets: `left_id` < `right_id`, and `similarity`.

        Each set is represented by its minimum id; `copies` lists the other ids. The output has one
        row per matching pair, so prefer `groups` when there are many near-duplicates.
        """
        edges = self._verify(
            materialize(self._candidates(self._unconnected(probes=lit(True))))
        )
        return edges.toDF("left_id", "right_id", "similarity")

    def copies(self) -> DataFrame:
        """Return the ids of duplicate sets, each with the set's minimum id as `original_id`."""
        sets = self._filled.select("fingerprint", "id")
        duplicates = find_duplicates_with_original(
            sets, "fingerprint", col("id")
        ).filter("id != original")
        return duplicates.select("id", "original").toDF(self._id_column, "original_id")

    def _unconnected(self, probes: Column) -> DataFrame:
        """Return all bucket members, each as a singleton component."""
        role_columns = {"component": col("id"), "probes": probes, "listed": lit(True)}
        return self._members.withColumns(role_columns)

    def _with_new_links(
        self, edges: DataFrame, members: DataFrame, compared: AppendOnlyTable
    ) -> DataFrame:
        """Record and verify candidate pairs not yet in `compared`; union matches with `edges`."""
        compared.add(
            self._candidates(members).join(compared.read(), ["left", "right"], "anti")
        )
        if compared.newest.isEmpty():
            return edges
        return edges.union(self._verify(compared.newest).select("left", "right"))

    def _with_grams(self, materialized_df: DataFrame) -> DataFrame:
        """Join each row to the texts with its `id` and explode to one row per `gram`."""
        n = self._n

        def hash_ngrams(texts: pa.Array) -> pa.Array:
            ngrams, offsets, _ = build_multisets(*hash_shingles(texts, n))
            return to_list_array(ngrams.view(np.int64), offsets)

        ngrams = apply_arrow_udf(
            materialized_df.sparkSession,
            hash_ngrams,
            pa.list_(pa.int64()),
            whole_text("text"),
        )
        sets = join_by_id(self._texts, materialized_df, "id").select(
            *materialized_df.columns, ngrams.alias("gram")
        )
        return sets.withColumn("gram", explode("gram"))

    def _distinct_sets(self, column: str) -> DataFrame:
        sets = self._filled.select("fingerprint", "id", "size", column)
        return earliest_per(sets, ["fingerprint"], ["id"]).drop("fingerprint")

    def _bucket_members(self) -> DataFrame:
        """Assign each set to every bucket that contains one of its prefix n-grams.

        `position` is the index of the first such n-gram in the set, and `grams` is their bitmask.
        """
        postings = materialize(self._shared_postings())
        earliest = F.min(struct("position", "size", "id"))
        anchors = postings.groupBy("gram").agg(earliest.alias("anchor"))
        bit = expr(f"shiftleft(1L, cast(anchor.position % {_MASK_BITS} as int))")
        return (
            join_aggregate(postings, anchors, "gram")
            .groupBy(col("anchor.id").alias("bucket"), "id", "size")
            .agg(F.min("position").alias("position"), bit_or(bit).alias("grams"))
        )

    def _shared_postings(self) -> DataFrame:
        """Return the prefix postings, dropping n-grams not shared with a set of compatible size.

        After sorting by n-gram and size, only adjacent rows need checking. Range partitioning
        spreads a hot n-gram over many tasks. Rows at batch boundaries are always kept.
        """
        numerator, denominator = self._threshold.as_integer_ratio()

        def filter_shared(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[list[pa.Array]]:
            for batch in batches:
                ngrams = batch["gram"].to_numpy()
                sizes = batch["size"].to_numpy()
                is_compatible = np.ones(len(ngrams) + 1, bool)
                is_compatible[1:-1] = ngrams[1:] == ngrams[:-1]
                is_compatible[1:-1] &= sizes[:-1] * denominator >= sizes[1:] * numerator
                yield batch.filter(is_compatible[:-1] | is_compatible[1:]).columns

        postings = self._distinct_sets("prefix").select(
            "size", "id", posexplode("prefix").alias("position", "gram")
        )
        range_keys = ["gram", "size", "id"]
        postings = postings.select(*range_keys, col("position").cast("long"))
        sorted_df = postings.repartitionByRange(*range_keys).sortWithinPartitions(
            "gram", "size"
        )
        return map_batches(sorted_df, filter_shared, _POSTINGS_SCHEMA)

    def _hopeful(self, members: DataFrame) -> DataFrame:
        """Drop members that fail the positional filter against their entire bucket.

        A member's position bounds the size of the sets it can match. Pages that share a template
        but have too much unique text are all pruned here, without pairwise comparison.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        size = col("size")
        remaining = col("size") - col("position")
        max_size = floor(remaining * (numerator + denominator) / numerator) - size
        class_bounds = struct(F.min(size).alias("size"), F.max(max_size).alias("limit"))
        bucket_bounds = (
            members.groupBy("bucket", floor(log(size) * _SIZE_CLASSES_PER_LOG_UNIT))
            .agg(class_bounds.alias("offer"), count("*").alias("count"))
            .groupBy("bucket")
            .agg(collect_list("offer").alias("offers"), F.sum("count").alias("count"))
            .filter(col("count") > 1)
        )
        can_match = exists(
            "offers",
            lambda other: (other["size"] <= max_size) & (size <= other["limit"]),
        )
        return (
            join_aggregate(members, bucket_bounds, "bucket")
            .filter(can_match)
            .select(members.columns)
        )

    def _candidates(self, members: DataFrame) -> DataFrame:
        """Return the distinct pairs of a `probes` and a `listed` member that pass all filters.

        Each side has a salt, which splits the pairs of a text with many candidates into blocks.
        """
        grids = (
            members.groupBy("bucket")
            .agg(count_if("probes"), count_if("listed"), count("*"))
            .toDF("bucket", "probing", "probed", "members")
            .filter((col("probing") > 0) & (col("members") > 1))
            .select(
                "bucket",
                num_blocks(col("probing"), self._block_rows).alias("grid_rows"),
                num_blocks(col("probed"), self._block_rows).alias("grid_columns"),
            )
        )
        members = join_aggregate(members, grids, "bucket")
        members = members.join(self._distinct_sets("parts"), ["id", "size"])
        join_keys = ["bucket", "grid_row", "grid_column"]
        member = struct(
            "id", "size", "position", "grams", "parts", "component", "probes"
        )
        probe_df, index_df = prepare_grid_join(
            members.filter("probes"), members.filter("listed"), "id"
        )
        pairs = probe_df.select(*join_keys, member.alias("a")).join(
            index_df.select(*join_keys, member.alias("b")), join_keys
        )
        a, b = col("a"), col("b")
        is_new = (a["component"] != b["component"]) & (
            ~b["probes"] | (a["id"] < b["id"])
        )
        a_key = struct(a["id"].alias("id"), col("grid_column").alias("salt"))
        b_key = struct(b["id"].alias("id"), col("grid_row").alias("salt"))
        left = least(a_key, b_key)
        right = greatest(a_key, b_key)
        return (
            pairs.filter(is_new & self._passes_filters(a, b))
            .groupBy(left["id"].alias("left"), right["id"].alias("right"))
            .agg(
                F.max(left["salt"]).alias("left_salt"),
                F.max(right["salt"]).alias("right_salt"),
            )
        )

    def _passes_filters(self, a: Column, b: Column) -> Column:
        """Check for a shared prefix n-gram and apply the length, positional and suffix filters."""
        total_size = a["size"] + b["size"]
        length_bound = least(a["size"], b["size"])
        position_bound = least(a["size"] - a["position"], b["size"] - b["position"])
        suffix_bound = shiftright(
            total_size - min_symmetric_difference(a["parts"], b["parts"]), 1
        )
        return (
            (a["grams"].bitwiseAND(b["grams"]) != 0)
            & self._suffices(length_bound, total_size)
            & self._suffices(position_bound, total_size)
            & self._suffices(suffix_bound, total_size)
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check if `overlap` meets the threshold for two sets whose sizes sum to `total_size`."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= total_size * numerator

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Return the matching pairs with their similarity, fetching only the candidates' texts."""
        n = self._n

        def compute_overlap(left: pa.Array, right: pa.Array) -> pa.Array:
            sets = zip(
                _ngram_sets_per_text(left, n),
                _ngram_sets_per_text(right, n),
                strict=True,
            )
            return pa.array(
                [[len(np.intersect1d(a, b, True)), len(a) + len(b)] for a, b in sets]
            )

        salted_ids = pairs.select("left", "left_salt").union(
            pairs.select("right", "right_salt")
        )
        candidate_docs = join_by_id(
            self._texts, materialize(salted_ids.toDF("id", "salt").distinct()), "id"
        )
        texts = candidate_docs.select("id", "salt", whole_text("text")).distinct()
        for side in ("left", "right"):
            pairs = pairs.join(
                texts.toDF(side, f"{side}_salt", f"{side}_text"), [side, f"{side}_salt"]
            )
        text_columns = col("left_text"), col("right_text")
        sizes = apply_arrow_udf(
            pairs.sparkSession, compute_overlap, pa.list_(pa.int64()), *text_columns
        )
        overlap = col("sizes")[0]
        total_size = col("sizes")[1]
        edges = pairs.withColumn("sizes", sizes).filter(
            self._suffices(overlap, total_size)
        )
        return edges.select(
            "left", "right", (overlap / (total_size - overlap)).alias("similarity")
        )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns.

    If several rows share that id, the one whose text sorts first is kept. Documents with no words
    or a null id match nothing, so they are kept.
    """

    def find_duplicate_ids() -> DataFrame:
        groups = JaccardJoin(docs, n, threshold, id_column, text_column).groups()
        return groups.filter(col(id_column) != col("component_id")).select(id_column)

    duplicate_ids = materialize_with_cleanup(docs.sparkSession, find_duplicate_ids)
    return join_by_id(
        deduplicate_by_id(docs, id_column, [text_column]),
        duplicate_ids,
        id_column,
        "anti",
    )


def _ngram_sets_per_text(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's n-gram set. A text repeated in the batch is shingled only once."""
    encoded = texts.dictionary_encode()
    ngrams, offsets, _ = build_multisets(*hash_shingles(encoded.dictionary, n))
    ngram_sets = [ngrams[start:end] for start, end in pairwise(offsets)]
    return [ngram_sets[index] for index in encoded.indices.to_numpy()]
