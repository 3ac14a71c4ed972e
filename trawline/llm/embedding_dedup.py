"""Cluster near-duplicate embeddings using one small-world graph index per shard.

1. Identical vectors are deduplicated, then hash-partitioned into shards of bounded size, which
   spreads out hot labels and dense clusters. Each shard is indexed once and tuned to the smallest
   beam width at which probes perturbed to the similarity threshold retrieve their source vectors.
2. Every shard is queried by every shard in its group; a task searches one pair in both directions.
3. If matches (links) saturate a query's beam, there may be more, so the beam width doubles. Only
   queries that saturate `crowd_beam` fall back to a brute-force scan, which by then is cheaper.
4. A recall audit compares a bounded sample of a group's vectors with all its shards. It also runs
   fresh probes, as links may be too rare to appear in the sample. If either recall is too low, the
   group is retried with wider beams until it passes or the beam covers a whole shard.
5. Every link is verified by cosine similarity in double precision. Tasks count all links but emit
   only spanning edges, which are merged into connected components.

Cost is quadratic in the number of shards per group, so large tables should use a grouping column,
such as a coarse cluster ID.

Edge cases: a row has no links if its ID or a grouping column is null, or if its vector is null,
zero or has a null or non-finite element. Only vectors of the same dimension are compared. Every row
counts as a separate vector, so duplicate rows link to each other; rows with the same ID share a
component. Other columns are ignored, and empty input gives an empty result.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from trawline.cluster.scratch import materialize
from trawline.llm.batches import map_batches, apply_arrow_udf
from trawline.llm.components import (
    Edges,
    connected_components,
    contract_edges,
    with_components,
)
from trawline.llm.joins import num_blocks, join_aggregate
from trawline.llm.small_world import BATCH_ROWS, SmallWorld
from trawline.llm.vectors import (
    cosine_similarities,
    is_valid_vector,
    to_matrix,
    normalize_rows,
)

# A task's audit counters, followed by its minimum beam width and maximum shard size.
_AUDIT = ("true_links", "found_links", "probes", "found_probes", "beam", "vectors")
# Each result row for a shard pair holds a vector's link count, an edge, or the audit metrics.
_FINDINGS = pa.schema(
    {
        "fingerprint": pa.binary(),
        "links": pa.int64(),
        "left": pa.int64(),
        "right": pa.int64(),
    }
    | {"group": pa.string(), **dict.fromkeys(_AUDIT, pa.int64())}
)
_TUNING_SEED, _AUDIT_SEED = range(2)
# Each failed audit costs a full search, so retries multiply the beam width by this factor.
_WIDENING = 4
# Tolerances above the rounding error of a float32 cosine and a float64 matrix product, respectively.
_SEARCH_ROUNDING = 1e-4
_PRODUCT_ROUNDING = 1e-12
# Queries per scan batch, small enough for the links to fit in memory even if every vector matches.
_SCAN_ROWS = 64


@dataclass(frozen=True)
class GraphSearchConfig:
    """Settings for shard sizing, graph construction and the recall audit.

    A shard holds about `shard_rows` vectors, or fewer if their total element count would exceed
    `shard_parts`, which bounds task memory regardless of dimension. An audit uses `audit_queries`
    vectors per group and as many probes per shard, and both must reach the target `recall`.
    """

    shard_rows: int = 20_000
    shard_parts: int = 4_000_000
    degree: int = 16
    build_beam: int = 32
    first_beam: int = 8
    crowd_beam: int = 128
    audit_queries: int = 512
    recall: float = 0.99


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    within: Sequence[str] = (),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    search: GraphSearchConfig = GraphSearchConfig(),
    with_audit: bool = False,
) -> DataFrame:
    """Return each row's ID, `n_links` and `component_id` (the smallest ID in its component).

    Two rows are linked if they match on the `within` columns and the search finds them with cosine
    similarity of at least `threshold`. Identical vectors are always linked. `with_audit` adds the
    measured `link_recall` and the minimum `beam` width for the row's group.
    """
    if not (0 < threshold <= 1 and search.recall <= 1 and search.degree >= 2):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and the degree be over 1"
        )
    vector = col(vector_column)
    keys = [col(name) for name in (id_column, *within)]
    is_eligible = is_valid_vector(vector) & forall(
        array(*map(isnotnull, keys)), lambda x: x
    )
    group = to_json(struct(size(vector), *within))
    df = vectors.select(keys[0].cast("long"), group, vector, is_eligible)
    df = df.toDF("id", "group", "vector", "takes_part")
    fingerprint = concat(
        *[F.hex(xxhash64(lit(salt), "group", "vector")) for salt in "ab"]
    )
    df = df.withColumn("fingerprint", when(col("takes_part"), unhex(fingerprint)))

    distinct_vectors = materialize(
        df.filter("takes_part")
        .groupBy("group", "fingerprint", "vector")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
        .withColumn("length", size("vector"))
    )
    findings = _search_with_audit(
        _shards(distinct_vectors, threshold, search), threshold, search
    )
    duplicates = distinct_vectors.filter(col("copies") > 1).select(
        "fingerprint", (col("copies") - 1).alias("links"), col("id").alias("original")
    )
    link_counts = (
        duplicates.union(
            findings.filter("links > 0").select("fingerprint", "links", lit(None))
        )
        .groupBy("fingerprint")
        .agg(F.sum("links").alias("links"), F.min("original").alias("original"))
    )
    eligible_group = when(col("takes_part"), col("group")).alias("group")
    ids = df.select("id", "fingerprint", eligible_group)
    ids_with_counts = materialize(
        join_aggregate(ids, link_counts, "fingerprint", "left")
    )
    edges = findings.select("left", "right").union(
        ids_with_counts.select("id", "original")
    )
    clustered = with_components(ids_with_counts, connected_components(edges))
    if with_audit:
        clustered = join_aggregate(
            clustered, _aggregate_audits(findings), "group", "left"
        )
    return clustered.select(
        col("id").alias(id_column),
        coalesce("links", lit(0)).alias("n_links"),
        col("component").alias("component_id"),
        *(["link_recall", "beam"] if with_audit else []),
    )


def _shards(
    distinct_vectors: DataFrame, threshold: float, search: GraphSearchConfig
) -> DataFrame:
    """Return one row per `group` and `shard`, with its `members` and their `graph` index."""
    graph_type = pa.struct({"links": pa.binary(), "beam": pa.int64()})

    def build_graph(unit_vectors: np.ndarray) -> tuple[bytes, int]:
        graph = SmallWorld.build(unit_vectors, search.degree, search.build_beam)
        beam = search.first_beam
        source_nodes, probes = _build_recall_probes(
            graph, threshold, search, _TUNING_SEED
        )
        # Tune to half the miss rate the audit allows, so audits rarely fail by chance.
        min_hits = len(probes) * (1 + search.recall) / 2
        while (
            beam < len(unit_vectors)
            and _count_probe_hits(graph, source_nodes, probes, beam) < min_hits
        ):
            beam *= 2
        return graph.dump(), beam

    def build_graphs(shards: pa.Array) -> pa.Array:
        return pa.array(
            [build_graph(normalize_rows(to_matrix(s.values))) for s in shards],
            graph_type,
        )

    shards_by_rows = num_blocks(count("*"), search.shard_rows)
    shards_by_elements = num_blocks(count("*") * F.max("length"), search.shard_parts)
    shard_count = greatest(shards_by_rows, shards_by_elements).alias("shards")
    counts = materialize(distinct_vectors.groupBy("group").agg(shard_count))
    shard = pmod(xxhash64("fingerprint"), col("shards")).cast("int")
    member = struct("fingerprint", "id", "copies", "vector")
    graphs = apply_arrow_udf(
        distinct_vectors.sparkSession, build_graphs, graph_type, col("members.vector")
    )
    return materialize(
        _repartition_by_key(
            distinct_vectors.join(counts, "group").withColumn("shard", shard),
            "group",
            "shard",
        )
        .groupBy("group", "shard", "shards")
        .agg(sort_array(collect_list(member)).alias("members"))
        .withColumn("graph", graphs)
    )


def _search_with_audit(
    shards: DataFrame, threshold: float, search: GraphSearchConfig, widening: int = 1
) -> DataFrame:
    """Search every group, retrying those that fail the recall audit with wider beams."""
    findings = materialize(_search_shards(shards, threshold, search, widening))
    should_retry = (col("link_recall") < search.recall) & (col("beam") < col("vectors"))
    failed_groups = _aggregate_audits(findings).filter(should_retry).select("group")
    if failed_groups.isEmpty():
        return findings
    retry_shards = shards.join(
        failed_groups := materialize(failed_groups), "group", "semi"
    )
    retry_findings = _search_with_audit(
        retry_shards, threshold, search, widening * _WIDENING
    )
    return findings.join(failed_groups, "group", "anti").unionByName(retry_findings)


def _aggregate_audits(findings: DataFrame) -> DataFrame:
    """Aggregate audit metrics per group. `link_recall` is the lower of link and probe recall."""
    link_recall = try_divide(F.sum("found_links"), F.sum("true_links"))
    recall = least(
        link_recall, try_divide(F.sum("found_probes"), F.sum("probes")), lit(1.0)
    )
    audits = findings.filter(isnotnull("beam")).groupBy("group")
    metrics = audits.agg(recall, F.min("beam"), F.max("vectors"))
    return metrics.toDF("group", "link_recall", "beam", "vectors")


def _search_shards(
    shards: DataFrame, threshold: float, search: GraphSearchConfig, widening: int
) -> DataFrame:
    """Search each shard against itself and every higher-numbered shard in its group."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for first, second in zip(batch["first"], batch["second"], strict=True):
                left = _Shard(first, threshold, search, widening)
                right = (
                    _Shard(second, threshold, search, widening)
                    if second.is_valid
                    else left
                )
                for result in _search_shard_pair(left, right):
                    num_rows = min(map(len, result.values()))
                    result["group"] = pa.repeat(first["group"], num_rows)
                    yield [
                        result.get(name, pa.nulls(num_rows)) for name in _FINDINGS.names
                    ]

    payload = struct("group", "shards", "members", "graph")
    shard_id = col("shard")
    later_id = explode(sequence(shard_id, col("shards") - 1))
    earlier_id = explode(sequence(lit(0), shard_id - 1))
    join_keys = ["group", "row", "column"]
    left_df = shards.select("group", shard_id, later_id, payload).toDF(
        *join_keys, "first"
    )
    right_df = shards.filter(shard_id > 0).select(
        "group", earlier_id, shard_id, payload
    )
    pairs = _repartition_by_key(left_df, *join_keys).join(
        right_df.toDF(*join_keys, "second").hint("merge"), join_keys, "left"
    )
    return map_batches(pairs.select("first", "second"), search_batches, _FINDINGS)


def _repartition_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by key without AQE coalescing, since shards are small but compute-heavy."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def _search_shard_pair(left: "_Shard", right: "_Shard") -> Iterator[dict]:
    """Yield spanning edges, link counts and audit metrics for two shards, possibly the same."""
    for left_ids, right_ids in contract_edges(
        _count_and_yield_edges(left, right, _find_links(left, right))
    ):
        yield {"left": left_ids, "right": right_ids}
    true_links = found_links = 0
    for query_shard, index_shard in {(left, right), (right, left)}:
        linked = np.flatnonzero(query_shard.links)
        yield {
            "fingerprint": query_shard.fingerprints.take(linked),
            "links": query_shard.links[linked],
        }
        true_links += sum(
            len(endpoints)
            for endpoints, _ in index_shard.scan(query_shard, query_shard.audited())
        )
        found_links += query_shard.partners[query_shard.audited()].sum()
    probe_counts = left.probe() if right is left else (0, 0)
    audit = (
        true_links,
        found_links,
        *probe_counts,
        min(left.beam, right.beam),
        max(len(left.ids), len(right.ids)),
    )
    yield {name: [int(value)] for name, value in zip(_AUDIT, audit, strict=True)}


def _count_and_yield_edges(
    left: "_Shard", right: "_Shard", links: Iterator[Edges]
) -> Iterator[Edges]:
    """Yield the endpoint IDs of each link, updating both shards' link counts in place."""
    for i, j in links:
        for shard, endpoints, copies in (
            (left, i, right.copies[j]),
            (right, j, left.copies[i]),
        ):
            np.add.at(shard.links, endpoints, copies)
            np.add.at(shard.partners, endpoints, 1)
        yield left.ids[i], right.ids[j]


def _find_links(left: "_Shard", right: "_Shard") -> Iterator[Edges]:
    """Yield each link once as indices into both shards, using brute force for saturated queries."""
    forward = right.answer(left)
    backward = forward if right is left else left.answer(right)
    i, j = np.unique(np.concatenate([forward, backward[:, ::-1]]), axis=0).T
    mask = ~left.in_crowd[i] & ~right.in_crowd[j] & ((i < j) | (right is not left))
    yield i[mask], j[mask]

    for i, j in right.scan(left, np.flatnonzero(left.in_crowd)):
        mask = ~right.in_crowd[j] | (i < j) | (right is not left)
        yield i[mask], j[mask]
    if right is not left:
        for j, i in left.scan(right, np.flatnonzero(right.in_crowd)):
            yield i[~left.in_crowd[i]], j[~left.in_crowd[i]]


class _Shard:
    """An in-memory shard, with running counts of each vector's `links` and distinct `partners`."""

    def __init__(
        self,
        payload: pa.StructScalar,
        threshold: float,
        search: GraphSearchConfig,
        widening: int,
    ) -> None:
        self.threshold = threshold
        self.beam = payload["graph"]["beam"].as_py() * widening
        self.fingerprints, ids, copies, vectors = payload["members"].values.flatten()
        self.ids = ids.to_numpy()
        self.copies = copies.to_numpy()
        self.vectors = to_matrix(vectors)
        self.units = normalize_rows(self.vectors)
        self.in_crowd = np.zeros(len(ids), bool)
        self.links, self.partners = np.zeros((2, len(ids)), np.int64)
        self._graph = SmallWorld.load(self.units, payload["graph"]["links"].as_py())
        self._how = search
        self._shards = payload["shards"].as_py()

    def answer(self, query_shard: "_Shard") -> np.ndarray:
        """Find links by graph search, flagging queries that saturate every beam as `in_crowd`."""
        results = []
        pending = np.arange(len(query_shard.units))
        beam = self.beam
        while len(pending) and (not results or beam <= self._how.crowd_beam):
            links, pending = self._search(query_shard, pending, beam)
            results.append(links)
            beam *= 2
        query_shard.in_crowd[pending] = True
        return np.concatenate(results)

    def audited(self) -> np.ndarray:
        """Return this shard's portion of the audit sample, excluding brute-force queries.

        Vectors are sorted by hash, so taking a prefix gives an unbiased sample.
        """
        return np.flatnonzero(~self.in_crowd)[
            : -(-self._how.audit_queries // self._shards)
        ]

    def probe(self) -> tuple[int, int]:
        """Run fresh probes at the shard's beam width and return the probe and hit counts."""
        source_nodes, probes = _build_recall_probes(
            self._graph, self.threshold, self._how, _AUDIT_SEED
        )
        return len(probes), _count_probe_hits(
            self._graph, source_nodes, probes, self.beam
        )

    def scan(self, query_shard: "_Shard", queries: np.ndarray) -> Iterator[Edges]:
        """Yield all links for the given query indices by a brute-force scan of this shard."""
        for start in range(0, len(queries), _SCAN_ROWS):
            batch = queries[start : start + _SCAN_ROWS]
            scores = (query_shard.units[batch] @ self.units.T).ravel()
            candidates = np.flatnonzero(scores >= self.threshold - _PRODUCT_ROUNDING)
            i, j = np.divmod(candidates, len(self.units))
            yield self._verified(
                query_shard, batch[i], j, scores[candidates], _PRODUCT_ROUNDING
            )

    def _search(
        self, query_shard: "_Shard", queries: np.ndarray, beam: int
    ) -> list[np.ndarray]:
        """Return the links of unsaturated queries and the indices of those saturating the beam."""
        links, saturated = [], []
        for start in range(0, len(queries), BATCH_ROWS):
            batch = queries[start : start + BATCH_ROWS]
            nodes, scores = self._graph.search(query_shard.units[batch], beam)
            is_candidate = scores >= self.threshold - _SEARCH_ROUNDING
            is_saturated = is_candidate.all(axis=1) & (
                scores.shape[1] < len(self.units)
            )
            is_candidate[is_saturated] = False
            candidates = (
                batch[np.nonzero(is_candidate)[0]],
                nodes[is_candidate],
                scores[is_candidate],
            )
            links.append(
                np.stack(
                    self._verified(query_shard, *candidates, _SEARCH_ROUNDING), axis=1
                )
            )
            saturated.append(batch[is_saturated])
        return [np.concatenate(links), np.concatenate(saturated)]

    def _verified(
        self,
        query_shard: "_Shard",
        i: np.ndarray,
        j: np.ndarray,
        scores: np.ndarray,
        tolerance: float,
    ) -> Edges:
        """Filter candidates to links, rechecking scores within `tolerance` of the threshold."""
        is_link = (i != j) | (query_shard is not self)
        borderline = np.flatnonzero(scores < self.threshold + tolerance)
        is_link[borderline] &= (
            cosine_similarities(
                query_shard.vectors, self.vectors, i[borderline], j[borderline]
            )
            >= self.threshold
        )
        return i[is_link], j[is_link]


def _build_recall_probes(
    graph: SmallWorld, threshold: float, search: GraphSearchConfig, seed: int
) -> tuple:
    """Return sampled nodes and worst-case queries: their vectors rotated to the cosine threshold.

    Nodes that saturate their own beam are skipped. Beam widening finds their links, which are
    numerous enough to appear in the audit sample.
    """
    rng = np.random.default_rng(seed)
    source_nodes = rng.integers(len(graph.units), size=search.audit_queries)
    _, scores = graph.search(graph.units[source_nodes], search.first_beam)
    source_nodes = source_nodes[(scores < threshold).any(axis=1)]
    vectors = graph.units[source_nodes]
    noise = rng.standard_normal(vectors.shape)
    noise = normalize_rows(
        noise - vectors * np.einsum("ij,ij->i", noise, vectors)[:, None]
    )
    return source_nodes, normalize_rows(
        threshold * vectors + np.sqrt(1 - threshold**2) * noise
    )


def _count_probe_hits(
    graph: SmallWorld, source_nodes: np.ndarray, probes: np.ndarray, beam: int
) -> int:
    """Count the probes that retrieve their source node."""
    batches = [
        slice(start, start + BATCH_ROWS) for start in range(0, len(probes), BATCH_ROWS)
    ]
    hits = (
        graph.search(probes[batch], beam)[0] == source_nodes[batch, None]
        for batch in batches
    )
    return sum(int(batch_hits.any(axis=1).sum()) for batch_hits in hits)
