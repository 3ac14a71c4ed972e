"""Tests for traversing link graphs that are much deeper than the sample crawls."""

import random
from pathlib import Path

import pytest

from tests.tables import assert_same_rows
from trawline.cluster.scratch import materialize
from trawline.operators import graph


def make_cyclic_link_graph(length):
    """Build a pagination chain with back edges, skip edges and sinks, plus an unreachable cycle."""
    rng = random.Random(2)
    edges = {
        (n, n + step)
        for n in range(length)
        for step in (1, rng.choice([-5, -1, 0, 2, 3]))
    }
    edges |= {(n, 10_000 + n // 2) for n in range(0, length, 3)}
    edges |= {(20_000 + n, 20_000 + (n + 1) % 40) for n in range(40)} | {
        (20_000, length // 2)
    }
    return [(str(source), str(target)) for source, target in edges]


def breadth_first_search(edges):
    visited, depth = {"0": (0, None)}, 0
    while level := {
        url for url, (url_depth, _) in visited.items() if url_depth == depth
    }:
        depth += 1
        for source, target in sorted(edges):
            if source in level:
                visited.setdefault(target, (depth, source))
    return [(url, *depth_and_parent) for url, depth_and_parent in visited.items()]


@pytest.mark.parametrize(
    "length, shortcut_limit, most_steps", [(700, 10**7, 16), (25, 300, 12)]
)
def test_deep_graph_traversal_matches_bfs_in_bounded_iterations(
    spark, monkeypatch, length, shortcut_limit, most_steps
):
    monkeypatch.setattr(graph, "_TAIL_DEPTH", 2)
    monkeypatch.setattr(graph, "_MAX_NEW_SHORTCUTS", shortcut_limit)
    edges = make_cyclic_link_graph(length)
    edges_df = materialize(
        spark.createDataFrame(edges, "source_url string, url string")
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_tables = set(checkpoint_dir.glob("table-*"))
    reachable_df = graph.find_reachable_urls(
        spark.createDataFrame([["0"]], "url string"), edges_df
    )
    assert_same_rows(reachable_df, breadth_first_search(edges))
    level_tables = {Path(path).parent.name for path in reachable_df.inputFiles()}
    assert len(level_tables) <= most_steps
    assert {
        table.name for table in set(checkpoint_dir.glob("table-*")) - existing_tables
    } == level_tables
