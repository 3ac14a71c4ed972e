"""Test that a continuous crawl updates the frontier from a single read of each micro-batch."""

from tests.odd_rows import SITE, page, make_redirect, response, sitemap, urlset
from tests.streams import ONE_FILE_PER_BATCH, StreamInputDir
from tests.tables import assert_same_rows, at
from trawline.streaming.crawl import continuous_crawl
from trawline.streaming.frontier import LiveFrontier


def test_all_events_are_derived_from_cached_batch(spark, tmp_path, monkeypatch):
    ok, empty, discovered, failed, redirected, sitemap_url, target = [
        f"{SITE}/{n}" for n in range(7)
    ]
    discovery_rows = [
        make_redirect(redirected, target),
        sitemap(sitemap_url, urlset(discovered)),
    ]
    edge_case_rows = [
        response(empty),
        response(failed, code=None),
        response(None, page()),
    ]
    feed = StreamInputDir(tmp_path, "responses")
    feed.add([response(ok, page()), *discovery_rows] * 2 + edge_case_rows)
    original_apply = LiveFrontier.apply
    leaf_names = set()

    def spy_apply(self, events_df, *args):
        leaves = events_df._jdf.queryExecution().optimizedPlan().collectLeaves()
        leaf_names.update(leaves.apply(i).nodeName() for i in range(leaves.size()))
        original_apply(self, events_df, *args)

    monkeypatch.setattr(LiveFrontier, "apply", spy_apply)
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    frontier_df = continuous_crawl(spark, feed.source, tmp_path, ONE_FILE_PER_BATCH)
    assert_same_rows(
        frontier_df.select("url", "status", "indexed_at"),
        [
            *[(url, "FETCHED", at(10)) for url in (ok, empty)],
            *[(url, "NEW", None) for url in (discovered, target)],
            (failed, "ERROR", None),
            (redirected, "REDIRECT", None),
            (sitemap_url, "FETCHED", None),
        ],
    )
    assert leaf_names == {"InMemoryRelation"}
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before
