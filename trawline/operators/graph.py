"""Traverse link and redirect graphs.

Every iteration is materialized, so losing an executor costs only one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from trawline.cluster.scratch import AppendOnlyTable, materialize
from trawline.functions.admission import UrlRule
from trawline.functions.responses import get_redirect_url
from trawline.functions.text import is_filled
from trawline.operators.discovery import (
    FETCH_ORDER,
    apply_admission_rules,
    admitted,
    discover_sitemap_urls,
)
from trawline.operators.frontier import has_url
from trawline.operators.merging import prefilter_by_keys
from trawline.operators.ranking import latest_per
from trawline.settings import AdmissionSettings

# Most of a crawl is reached by this depth. The rest is long chains, like calendars and pagination.
_TAIL_DEPTH = 16
_MAX_NEW_SHORTCUTS = 10_000_000


def get_seed_urls(frontier: DataFrame) -> DataFrame:
    """Return the URLs that the crawl started from."""
    return frontier.filter((col("depth") == 0) & has_url()).select("url")


def get_discovered_links(events: DataFrame) -> DataFrame:
    """Return the distinct links from `source_url` to `url` reported by status events."""
    is_link = (col("status") == "DISCOVERED") & has_url() & is_filled(col("source_url"))
    return events.filter(is_link).select("source_url", "url").distinct()


def find_reachable_urls(
    seeds: DataFrame, links: DataFrame, max_depth: int | None = None
) -> DataFrame:
    """Find each URL within `max_depth` links of the seeds, with its minimum `depth` and a parent.

    The seeds must be distinct, and `links` should be materialized. The search is breadth-first and
    joins only the current level to the links. For large tables, only that level's outgoing links
    and the visited URLs that they may lead to are shuffled. Targets are deduplicated first, so a
    heavily linked page does not become a hot key.

    Without a depth limit, long chains are traversed several levels at once; see `_RemainingPaths`.
    """
    null_parent = lit(None).cast("string")
    roots = seeds.select("url", lit(0).alias("depth"), null_parent.alias("parent_url"))
    visited = AppendOnlyTable(roots)
    remaining = _RemainingPaths(links)
    current_level, depth = visited.newest, 0
    while depth != max_depth and not current_level.isEmpty():
        if max_depth is None and depth >= _TAIL_DEPTH:
            remaining.shorten(visited.read(), depth)
        sources = current_level.select(col("url").alias("source_url"), "depth")
        targets = prefilter_by_keys(remaining.paths, sources, "source_url").join(
            sources, "source_url"
        )
        targets = _keep_shortest_paths(
            targets.withColumn("depth", expr("depth + hops")), ["url"], "depth"
        )
        visited.add(
            targets.join(
                prefilter_by_keys(visited.read(), targets, "url"), "url", "anti"
            )
        )
        depth += remaining.stride
        current_level = (
            visited.newest.filter(col("depth") == depth)
            if remaining.stride > 1
            else visited.newest
        )
    remaining.discard()
    return visited.read()


class _RemainingPaths:
    """The `paths` of up to `stride` hops that a traversal may still need.

    Links to visited URLs are pruned, and shortcut edges over the rest double the stride (path
    doubling) as long as neither count exceeds `_MAX_NEW_SHORTCUTS`. Otherwise, doubling is retried
    only at twice the depth, and the links are rewritten only if at least half would be pruned.
    """

    def __init__(self, links: DataFrame) -> None:
        self.paths = links.select(
            "source_url",
            "url",
            lit(1).alias("hops"),
            col("source_url").alias("parent_url"),
        )
        self.stride, self._next_try = 1, 0
        self._stored: AppendOnlyTable | None = None

    def shorten(self, visited: DataFrame, depth: int) -> None:
        """Double the stride or prune the paths, if it is worth the cost at this depth."""
        if depth < self._next_try:
            return
        pruned = self.paths.join(visited, "url", "anti")
        prefixes = pruned.filter(col("hops") == self.stride).selectExpr(
            "source_url", "url as via"
        )
        suffixes = pruned.withColumnRenamed("source_url", "via")
        in_degrees = prefixes.groupBy("via").agg(
            count("*").cast("double").alias("arriving")
        )
        degrees = suffixes.groupBy("via").count().join(in_degrees, "via", "left")
        path_count, shortcut_count = degrees.selectExpr(
            "sum(count)", "sum(arriving * count)"
        ).first()
        if shortcut_count and max(path_count, shortcut_count) <= _MAX_NEW_SHORTCUTS:
            shortcuts = prefixes.join(suffixes, "via").withColumn(
                "hops", col("hops") + self.stride
            )
            combined = pruned.unionByName(shortcuts.drop("via"))
            self._store(_keep_shortest_paths(combined, ["source_url", "url"], "hops"))
            self.stride *= 2
            return
        self._next_try = 2 * depth
        if 2 * (path_count or 0) <= self.paths.count():
            self._store(pruned)

    def discard(self) -> None:
        """Delete the materialized paths, if any."""
        if self._stored:
            self._stored.discard()

    def _store(self, paths: DataFrame) -> None:
        previous_table, self._stored = self._stored, AppendOnlyTable(paths)
        self.paths = self._stored.newest
        if previous_table:
            previous_table.discard()


def _keep_shortest_paths(paths: DataFrame, key: list[str], length: str) -> DataFrame:
    shortest = F.min(struct(length, "parent_url")).alias("best")
    return paths.groupBy(*key).agg(shortest).select(*key, "best.*")


def walk_sitemaps(
    root_sitemaps: DataFrame,
    sitemaps: DataFrame,
    rules: Sequence[UrlRule],
    settings: AdmissionSettings,
) -> DataFrame:
    """Return admitted URLs reachable from the root sitemaps, with minimum `depth` and `is_sitemap`.

    `sitemaps` holds one `parse_sitemaps` row per URL. The traversal needs only the links from
    sitemap indexes to sitemaps; the far more numerous pages are joined once, at the end.
    """
    # Depth is computed during the traversal, so only the other admission checks apply here.
    zero_depth = lit(0).alias("depth")
    entries = discover_sitemap_urls(sitemaps).select(
        "source_url", "url", "kind", zero_depth
    )
    entries = materialize(
        admitted(apply_admission_rules(entries, rules, settings)).drop("depth")
    )
    null_source = lit(None).cast("string").alias("source_url")
    roots = root_sitemaps.select(
        col("sitemap_url").alias("url"), zero_depth, null_source
    ).distinct()

    is_nested = col("kind") == "sitemap"
    reachable_sitemaps = find_reachable_urls(
        admitted(apply_admission_rules(roots, rules, settings)),
        entries.filter(is_nested),
        settings.max_depth,
    )
    source_sitemaps = reachable_sitemaps.filter(
        col("depth") < settings.max_depth
    ).select(col("url").alias("source_url"), (col("depth") + 1).alias("depth"))
    pages = entries.filter(~is_nested).join(source_sitemaps, "source_url")
    return (
        reachable_sitemaps.select("url", "depth", lit(True).alias("is_sitemap"))
        .unionByName(pages.select("url", "depth", lit(False).alias("is_sitemap")))
        .groupBy("url")
        .agg(F.min("depth").alias("depth"), F.max("is_sitemap").alias("is_sitemap"))
    )


def resolve_redirects(responses: DataFrame) -> DataFrame:
    """Resolve each redirecting URL to its final URL, or set `is_loop` if it has none.

    Pointer jumping doubles the distance covered in each iteration, so chains of n hops take log n
    iterations. Once an iteration resolves no chain, the rest are loops. Both sides of each join are
    materialized, so adaptive query execution can handle skew from a target that many URLs share.
    """
    projected = responses.select(
        "url", *FETCH_ORDER, "status_code", get_redirect_url().alias("target")
    )
    latest = AppendOnlyTable(
        latest_per(projected, ["url"], FETCH_ORDER).drop(*FETCH_ORDER)
    )
    is_resolved = col("ended")

    next_hops = latest.newest.select(
        col("url").alias("target"), "status_code", col("target").alias("beyond")
    )
    chains = AppendOnlyTable(
        latest.newest.filter(col("target").isNotNull())
        .select("url", "target")
        .join(next_hops, "target", "left")
        .select(
            *("url", "target", "status_code"),
            lit(1).cast("long").alias("hops"),
            col("beyond").isNull().alias("ended"),
        )
    )
    latest.discard()

    def read_current_chains() -> DataFrame:
        """Read each chain's latest state. Iterations rewrite only the chains still unresolved."""
        return (
            chains.read().filter(is_resolved).union(chains.newest.filter(~is_resolved))
        )

    previous_count = None
    unresolved_count = chains.newest.filter(~is_resolved).count()
    while unresolved_count not in (0, previous_count):
        chains.add(
            _extend_chains(chains.newest.filter(~is_resolved), read_current_chains())
        )
        previous_count = unresolved_count
        unresolved_count = chains.newest.filter(~is_resolved).count()

    return read_current_chains().select(
        "url",
        when(is_resolved, col("target")).alias("final_url"),
        when(is_resolved, col("hops")).cast("int").alias("hops"),
        when(is_resolved, col("status_code")).alias("final_status_code"),
        (~is_resolved).alias("is_loop"),
    )


def _extend_chains(unresolved_chains: DataFrame, chains: DataFrame) -> DataFrame:
    """Extend each unresolved chain with the known part of its target's chain."""
    prefixes = unresolved_chains.alias("here")
    suffixes = chains.alias("there")
    return prefixes.join(suffixes, col("here.target") == col("there.url")).select(
        *("here.url", "there.target", "there.status_code", "there.ended"),
        (col("here.hops") + col("there.hops")).alias("hops"),
    )
