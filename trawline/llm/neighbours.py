"""Approximate nearest neighbour search by cosine similarity, using a random-projection forest.

The trees are fitted on a bounded sample, and every row is assigned to one leaf per tree. A query
probes leaves best-first, using one priority queue for all trees. Each distinct candidate in those
leaves is reranked once by exact similarity.

Many trees with small leaves produce the fewest candidates, but replicating the table per tree would
be too expensive. Instead, each row is shuffled with its leaf ids only to its region, a subtree of
the first tree. A bitmap directory maps each leaf to the regions that contain its rows, and a query
is routed only to those. Large regions are partitioned into a grid of bounded-size cells.

The number of leaves to probe depends on the data: few for clustered vectors, many for uniformly
distributed ones. It is therefore tuned against ground truth, computed for a sample of queries and
indexed rows in one brute-force scan. The rows and half of the queries determine the number of
probes needed for the target recall, and the held-out half measures the actual recall.

Edge cases: rows with a null id are excluded, as are vectors that are null, zero or contain a null
or non-finite element. Only vectors of equal dimension are compared. Duplicate ids keep the smallest
valid vector in sort order. Ties are broken by the smaller id. Other columns are ignored, and empty
input gives an empty result.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trawline.cluster.parallel import repartition_if_needed
from trawline.cluster.scratch import materialize
from trawline.llm.batches import (
    list_lengths,
    to_list_array,
    map_batches,
    apply_arrow_udf,
    concat_ranges,
    ranks_in_runs,
)
from trawline.llm.joins import (
    num_blocks,
    broadcast_if_small,
    prepare_grid_join,
    hash_sample,
    deduplicate_by_id,
)
from trawline.llm.projection_forest import ProjectionForest
from trawline.llm.vectors import (
    cosine_similarities,
    is_valid_vector,
    to_matrix,
    normalize_rows,
)

_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)
_RERANKED_SCHEMA = _NEIGHBOURS_SCHEMA.append(pa.field("candidates", pa.int64()))
_ROUTE_TYPE = pa.struct(
    {"leaves": pa.list_(pa.int32()), "region": pa.list_(pa.int32())}
)
_QUERY_BATCH_SIZE = 256
# Well above the floating-point error between a matrix product and the exact score.
_ROUNDING_TOLERANCE = 1e-10
_SAMPLE_ROWS_PER_LEAF = 32
_TUNING_ROWS = 256
_MIN_LEAVES = 4
_WORD_BITS = 64


class RecallAudit(NamedTuple):
    """The tuned number of leaves to probe per query, and the recall on held-out queries."""

    leaves: int
    recall: float | None


class NeighbourIndex:
    """A vector index whose forest is fitted on a hash sample of at most `sample_rows` rows.

    Fewer rows are sampled for high-dimensional vectors, limiting the sample to about `sample_parts`
    elements. This bounds both the data collected to the driver and the forest serialized with each
    task: `trees` is reduced as needed to keep the forest within half the size of the sample.

    Each tree has one leaf per 32 to 64 sampled rows, and at least as many leaves as there are
    regions. The sample thus also bounds the directory: by default 16 x 2,048 x 2,048 bits (8 MiB).
    """

    def __init__(
        self,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        trees: int = 16,
        sample_rows: int = 65_536,
        block_rows: int = 4096,
        seed: int = 0,
        sample_parts: int = 8_000_000,
    ) -> None:
        self._columns = id_column, vector_column
        self._block_rows = block_rows
        self._rows = self._usable(vectors)
        num_rows, num_elements = self._rows.agg(count("*"), F.sum("length")).first()
        row_budget = max(1, sample_parts * num_rows // (num_elements or 1))
        sample_table = hash_sample(
            self._rows, min(sample_rows, row_budget), "id", num_rows
        ).toArrow()
        sample_vectors = sample_table["vector"].combine_chunks()
        dim = np.bincount(list_lengths(sample_vectors), minlength=1).argmax()
        unit_vectors = normalize_rows(to_matrix(sample_vectors, dim))
        # Deduplicate: a repeated vector would pull every hyperplane through itself and separate
        # its neighbours.
        unit_vectors = unit_vectors[
            np.sort(np.unique(unit_vectors, axis=0, return_index=True)[1])
        ]
        depth = int(
            math.log2(
                max(
                    len(unit_vectors) / _SAMPLE_ROWS_PER_LEAF,
                    min(len(unit_vectors), 2),
                    1,
                )
            )
        )
        trees = max(1, min(trees, len(unit_vectors) >> (depth + 1)))
        self.forest = ProjectionForest.fit(unit_vectors, trees, depth, seed)
        self._count = num_rows
        self._regions = 2 ** min(depth, (num_rows // block_rows).bit_length())
        self._filed = materialize(self._with_leaves())
        self._leaf_sizes, self._directory = self._leaf_contents()

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.95,
        audit_queries: int = 256,
    ) -> DataFrame:
        """Return the approximate `k` nearest neighbours of each query, excluding its own id.

        `queries` must have the index's id and vector columns. The result has `query_id`, a 1-based
        `rank`, the neighbour's id and the exact cosine similarity as `score`. A query probes extra
        leaves until it has `k` candidates. Two columns hold metrics for the whole search.
        `audit_recall` is the recall on the held-out half of at most `audit_queries` queries, or
        null if they have no neighbours. `reranked_share` is the average fraction of the table
        reranked per query.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError(
                "k must be at least 1, and the recall above 0 and at most 1"
            )
        queries = materialize(self._usable(queries))
        audit = self._audit(
            hash_sample(queries, audit_queries, "id").toArrow(), k, recall
        )
        neighbours = materialize(
            self._rerank(self._routed(queries, audit.leaves, k), k)
        )
        num_candidates, num_matched_queries = neighbours.agg(
            F.sum("candidates"), count_distinct("query_id")
        ).first()
        return _top_k_per_query(neighbours.drop("candidates"), k).select(
            "query_id",
            "rank",
            col("id").alias(self._columns[0]),
            "score",
            lit(audit.recall).cast("double").alias("audit_recall"),
            lit((num_candidates or 0) / (num_matched_queries * self._count or 1)).alias(
                "reranked_share"
            ),
        )

    def _usable(self, df: DataFrame) -> DataFrame:
        id_column, vector_column = map(col, self._columns)
        rows = df.select(
            id_column.cast("long").alias("id"), vector_column.alias("vector")
        )
        rows = rows.where(col("id").isNotNull() & is_valid_vector(col("vector")))
        return deduplicate_by_id(rows, "id", ["vector"]).withColumn(
            "length", size("vector")
        )

    def _with_leaves(self) -> DataFrame:
        """Add each row's `leaves` (one per tree) and `region`."""
        forest = self.forest

        def assign_leaves(vectors: pa.Array) -> pa.Array:
            leaves = forest.leaves_of(normalize_rows(to_matrix(vectors, forest.width)))
            return to_list_array(
                leaves.ravel(), np.arange(len(leaves) + 1) * leaves.shape[1]
            )

        leaves = apply_arrow_udf(
            self._rows.sparkSession, assign_leaves, pa.list_(pa.int32()), col("vector")
        )
        region = (col("leaves")[0] / (forest.leaves_per_tree // self._regions)).cast(
            "int"
        )
        return self._rows.withColumn("leaves", leaves).withColumn("region", region)

    def _leaf_contents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's row count and region bitmap, for vectors of the forest's dimension."""
        num_leaves = len(self.forest.normals) * self.forest.leaves_per_tree
        region_bit = expr(f"shiftleft(1L, region % {_WORD_BITS})")
        bitmap_words = (
            self._filed.where(col("length") == self.forest.width)
            .select(explode("leaves").alias("leaf"), "region")
            .groupBy("leaf", expr(f"region div {_WORD_BITS}"))
            .agg(count("*"), bit_or(region_bit))
        )
        leaf_ids, word_idx, counts, bits = (
            column.to_numpy() for column in bitmap_words.toArrow().columns
        )
        directory = np.zeros((num_leaves, math.ceil(self._regions / _WORD_BITS)), "<i8")
        directory[leaf_ids, word_idx] = bits
        return np.bincount(leaf_ids, counts, num_leaves), directory

    def _audit(self, queries: pa.Table, k: int, recall: float) -> RecallAudit:
        """Tune the probe count on half of the queries and measure recall on the held-out half.

        Tuning also uses a sample of indexed rows, excluding the ids of held-out queries.
        """
        rows = self._filed.select(queries.column_names)
        rows = hash_sample(rows, _TUNING_ROWS, "id", self._count).toArrow()
        is_held_out = np.arange(len(queries)) % 2 == 0
        rows = rows.filter(~np.isin(rows["id"], queries["id"].filter(is_held_out)))
        all_queries = pa.concat_tables([queries, rows], promote_options="permissive")
        query_idx, probe_counts = self._leaves_needed(all_queries, k)
        row_mask = query_idx >= len(queries)
        test_mask = np.isin(query_idx, np.flatnonzero(is_held_out))
        num_probes = _MIN_LEAVES
        for tuning_counts in filter(
            len, (probe_counts[row_mask], probe_counts[~row_mask & ~test_mask])
        ):
            num_probes = max(
                num_probes,
                int(np.quantile(tuning_counts, recall, method="inverted_cdf")),
            )
        return RecallAudit(
            num_probes,
            (
                float(np.mean(probe_counts[test_mask] <= num_probes))
                if test_mask.any()
                else None
            ),
        )

    def _leaves_needed(
        self, queries: pa.Table, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each true neighbour's query index and the number of probes needed to find it."""

        def brute_force_search(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                for dim in np.intersect1d(queries["length"], batch["length"]):
                    same_dim_idx = np.flatnonzero(queries["length"].to_numpy() == dim)
                    rows = batch.filter(batch["length"].to_numpy() == dim)
                    query_idx, row_idx, scores = _exact_knn(
                        queries.take(same_dim_idx), rows, k
                    )
                    yield [
                        same_dim_idx[query_idx],
                        rows["id"].take(row_idx),
                        scores,
                        rows["leaves"].take(row_idx),
                    ]

        schema = _NEIGHBOURS_SCHEMA.append(pa.field("leaves", pa.list_(pa.int32())))
        ground_truth = _top_k_per_query(
            map_batches(self._filed, brute_force_search, schema), k
        )
        leaf_sets_by_query = defaultdict(list)
        forest = self.forest
        probe_counts = []
        for query_idx, leaves in ground_truth.select("query_id", "leaves").collect():
            leaf_sets_by_query[query_idx].append(set(leaves))
        for query_idx, unit_query in enumerate(
            normalize_rows(to_matrix(queries["vector"], forest.width))
        ):
            remaining, probe_order = leaf_sets_by_query[query_idx], enumerate(
                forest.leaves_by_promise(unit_query), 1
            )
            while remaining:
                num_probes, leaf = next(probe_order)
                probe_counts += [
                    (query_idx, num_probes)
                    for leaf_set in remaining
                    if leaf in leaf_set
                ]
                remaining = [leaf_set for leaf_set in remaining if leaf not in leaf_set]
        return tuple(np.array(probe_counts, np.int64).reshape(-1, 2).T)

    def _routed(self, queries: DataFrame, min_probes: int, k: int) -> DataFrame:
        """Return each query with the `leaves` to probe, once per `region` with rows in them.

        The forest cannot route vectors of another dimension, so those queries scan a whole tree.
        """
        forest = self.forest
        leaf_sizes = self._leaf_sizes
        directory = self._directory
        full_scan_route = np.arange(forest.leaves_per_tree), np.arange(self._regions)

        def route_query(unit_query: np.ndarray, dim: int) -> tuple:
            if dim != forest.width:
                return full_scan_route
            probed_leaves = []
            rows_per_tree = defaultdict(int)
            has_enough_candidates = False
            for leaf in forest.leaves_by_promise(unit_query):
                probed_leaves.append(leaf)
                if not has_enough_candidates:
                    rows_per_tree[leaf // forest.leaves_per_tree] += leaf_sizes[leaf]
                    has_enough_candidates = max(rows_per_tree.values()) > k
                if has_enough_candidates and len(probed_leaves) >= min_probes:
                    break
            region_bitmap = np.bitwise_or.reduce(directory[probed_leaves]).view(
                np.uint8
            )
            return probed_leaves, np.flatnonzero(
                np.unpackbits(region_bitmap, bitorder="little")
            )

        def route_batch(vectors: pa.Array) -> pa.Array:
            unit_vectors = normalize_rows(to_matrix(vectors, forest.width))
            return pa.array(
                map(route_query, unit_vectors, list_lengths(vectors)), _ROUTE_TYPE
            )

        routes = apply_arrow_udf(
            queries.sparkSession, route_batch, _ROUTE_TYPE, col("vector")
        )
        routed_queries = repartition_if_needed(queries, "id").withColumn(
            "route", routes
        )
        routed_queries = materialize(routed_queries.select(*queries.columns, "route.*"))
        return routed_queries.withColumn("region", explode("region"))

    def _rerank(self, routed_queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top `k` candidates per grid cell of the regions it is routed to."""

        def rerank_cell(queries: pa.Table, rows: pa.Table) -> pa.Table:
            return pa.table(
                _rerank_candidates(queries, rows, k), schema=_RERANKED_SCHEMA
            )

        join_keys = ["region", "length"]
        query_counts = routed_queries.groupBy(join_keys).agg(
            count("*").alias("queries")
        )
        grids = query_counts.join(
            self._filed.groupBy(join_keys).count(), join_keys
        ).select(
            *join_keys,
            num_blocks(col("queries"), self._block_rows).alias("grid_rows"),
            num_blocks(col("count"), self._block_rows).alias("grid_columns"),
        )
        grids = broadcast_if_small(materialize(grids))
        cell_keys = [*join_keys, "grid_row", "grid_column"]
        join_inputs = routed_queries.join(grids, join_keys), self._filed.join(
            grids, join_keys
        )
        queries, rows = prepare_grid_join(*join_inputs, "id")
        cells = queries.groupBy(cell_keys).cogroup(rows.groupBy(cell_keys))
        return cells.applyInArrow(rerank_cell, from_arrow_schema(_RERANKED_SCHEMA))


def _rerank_candidates(queries: pa.Table, rows: pa.Table, k: int) -> list[np.ndarray]:
    """Return query ids, row ids and exact scores for the top `k` rows in each query's leaves.

    A fourth column holds the query's candidate count on its top-ranked row, and 0 on the others.
    """
    query_vectors = to_matrix(queries["vector"])
    row_vectors = to_matrix(rows["vector"])
    query_ids = queries["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    unit_vectors = normalize_rows(row_vectors)
    leaf_ids = rows["leaves"].combine_chunks().flatten().to_numpy()
    order = np.argsort(leaf_ids)
    leaf_ids, row_idx = leaf_ids[order], order * len(row_ids) // max(len(leaf_ids), 1)
    results = [
        tuple(
            np.empty(0, arrow_type.to_pandas_dtype())
            for arrow_type in _RERANKED_SCHEMA.types
        )
    ]
    for query_idx, (unit_query, leaves) in enumerate(
        zip(normalize_rows(query_vectors), queries["leaves"], strict=True)
    ):
        starts, ends = (
            np.searchsorted(leaf_ids, leaves.values, side) for side in ("left", "right")
        )
        is_candidate = np.zeros(len(row_ids), bool)
        is_candidate[row_idx[concat_ranges(starts, ends - starts)]] = True
        shortlist = candidates = np.flatnonzero(
            is_candidate & (row_ids != query_ids[query_idx])
        )
        if len(candidates) > k:
            approx_scores = unit_vectors[candidates] @ unit_query
            shortlist = candidates[
                approx_scores
                > np.partition(approx_scores, -k)[-k] - _ROUNDING_TOLERANCE
            ]
        scores = cosine_similarities(
            query_vectors, row_vectors, np.full_like(shortlist, query_idx), shortlist
        )
        top_k = np.lexsort((row_ids[shortlist], -scores))[:k]
        candidate_counts = len(candidates) * (np.arange(len(top_k)) == 0)
        results.append(
            (
                query_ids[query_idx].repeat(len(top_k)),
                row_ids[shortlist[top_k]],
                scores[top_k],
                candidate_counts,
            )
        )
    return list(map(np.concatenate, zip(*results, strict=True)))


def _exact_knn(queries: pa.Table, rows: pa.Table, k: int) -> list[np.ndarray]:
    """Return query indices, row indices and exact scores for each query's `k` nearest rows."""
    results = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    query_vectors = to_matrix(queries["vector"])
    row_vectors = to_matrix(rows["vector"])
    query_ids = queries["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    unit_vectors = normalize_rows(row_vectors)
    for start in range(0, len(query_vectors) if len(row_ids) else 0, _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        approx_scores = normalize_rows(query_vectors[batch]) @ unit_vectors.T
        approx_scores[query_ids[batch, None] == row_ids] = -np.inf
        kth = -min(k, len(row_ids))
        query_idx, row_idx = np.nonzero(
            approx_scores
            > np.partition(approx_scores, kth)[:, [kth]] - _ROUNDING_TOLERANCE
        )
        scores = cosine_similarities(
            query_vectors[batch], row_vectors, query_idx, row_idx
        )
        top_k = np.lexsort((row_ids[row_idx], -scores, query_idx))[
            ranks_in_runs(query_idx) < k
        ]
        results.append((start + query_idx[top_k], row_idx[top_k], scores[top_k]))
    return list(map(np.concatenate, zip(*results, strict=True)))


def _top_k_per_query(neighbours: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` distinct rows. Each task applies the limit before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return neighbours.withColumn("rank", rank).where(col("rank") <= k).distinct()
