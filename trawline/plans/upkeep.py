"""Maintenance jobs for a stored crawl: reapply URL filters and trace seed outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from trawline.cluster.parallel import run_concurrently
from trawline.cluster.scratch import materialize
from trawline.functions.admission import reject_reason
from trawline.functions.responses import is_success
from trawline.operators.discovery import FETCH_ORDER
from trawline.operators.frontier import parse_seeds
from trawline.operators.graph import resolve_redirects
from trawline.operators.merging import prefilter_by_keys, merge_by_key
from trawline.operators.politeness import check_robots
from trawline.operators.ranking import latest_per
from trawline.plans.fetching import robots_directives
from trawline.settings import DEFAULTS, Settings
from trawline.sources.frontier import publish_frontier
from trawline.sources.inputs import Source, read_stored, read_table
from trawline.sources.lines import read_seed_lines
from trawline.sources.lookups import read_rule_set
from trawline.sources.outputs import Output


def refilter_stored_crawl(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Remove URLs now disallowed by the URL filters or robots.txt from the frontier and index.

    `refilter_verdicts` is published first and drives all later writes, so an interrupted run
    resumes with the same decisions. Removed rows are archived with their reason in
    `removed_from_frontier` and `removed_from_search_index`. Returns the action taken for each URL
    in each table.
    """
    source = Source.of(source, checked=True)
    out = Output(spark, output)
    rules = read_rule_set(spark, source, settings.admission.rule_set)
    frontier = read_table(spark, source, "frontier")
    index = read_stored(spark, source, "search_index")
    tag = out.run_tag("refilter", settings.run_id)

    urls = _get_url_presence(frontier, index).withColumn(
        "source_url", lit(None).cast("string")
    )
    checked = check_robots(urls, robots_directives(spark, source, settings))
    robots_reason = when(~col("allowed"), "robots")
    reason = coalesce(reject_reason(rules, settings.admission), robots_reason).alias(
        "reason"
    )
    verdicts = out.table("refilter_verdicts").publish(
        checked.select("url", "depth", reason, "in_frontier", "in_index"), tag
    )
    rejected = verdicts.select("url", "reason").dropna(subset="reason")

    def archive_rejected(df: DataFrame, name: str) -> None:
        removed = prefilter_by_keys(df, rejected, "url").withColumnRenamed(
            "reason", "extraction_reason"
        )
        out.table(f"removed_from_{name}").publish(removed.join(rejected, "url"), tag)

    def drop_rejected(df: DataFrame) -> DataFrame:
        return merge_by_key(
            df, rejected, lambda target, deletes: target.join(deletes, "url", "anti")
        )

    run_concurrently(
        spark,
        lambda: archive_rejected(frontier, "frontier"),
        lambda: archive_rejected(index, "search_index"),
    )
    new_index = out.table("search_index").publish(drop_rejected(index), tag)
    remaining = _get_url_presence(
        publish_frontier(out, drop_rejected(frontier), tag), new_index
    ).drop("depth")
    actions = [
        when(col(f"still_in_{name}"), "kept").when(col(f"in_{name}"), "removed")
        for name in ("frontier", "index")
    ]
    compared = verdicts.join(
        remaining.toDF("url", "still_in_frontier", "still_in_index"), "url", "left"
    )
    return compared.select("url", "depth", "reason", *actions).toDF(
        "url", "depth", "reason", "frontier_action", "index_action"
    )


def trace_seeds(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each seed was indexed, following redirects, or at which stage it stopped."""
    frontier, index, responses = (
        read_table(spark, source, name)
        for name in ("frontier", "search_index", "responses")
    )
    lines = parse_seeds(
        read_seed_lines(spark, source), settings.admission.max_url_length
    )
    seeds = lines.filter(col("reject_reason").isNull()).select("url").distinct()
    not_redirected = col("is_loop").isNull()
    resolved_seeds = materialize(
        seeds.join(resolve_redirects(responses), "url", "left")
        .join(prefilter_by_keys(frontier, seeds, "url"), "url", "left")
        .select(
            col("url").alias("seed"),
            col("status").alias("frontier_status"),
            when(not_redirected, col("url")).otherwise(col("final_url")).alias("url"),
            when(not_redirected, 0).otherwise(col("hops")).alias("hops"),
        )
    )

    # Many seeds may resolve to the same URL, so deduplicate before the lookups.
    final_urls = resolved_seeds.select("url").dropna().distinct()
    latest_responses = latest_per(
        prefilter_by_keys(responses, final_urls, "url"), ["url"], FETCH_ORDER
    )
    queued = prefilter_by_keys(frontier, final_urls, "url").select(
        "url", lit(True).alias("is_queued")
    )
    outcome = (
        when(isnotnull("indexed_at"), "indexed")
        .when(is_success(), "not_indexed")
        .when(isnotnull("fetch_id"), "failed")
        .when(~col("allowed"), "denied")
        .when(col("is_queued"), "no_response")
        .otherwise("not_queued")
    )
    url_outcomes = materialize(
        check_robots(final_urls, robots_directives(spark, source, settings))
        .join(latest_responses.select("url", "fetch_id", "status_code"), "url", "left")
        .join(
            prefilter_by_keys(index, final_urls, "url").select("url", "indexed_at"),
            "url",
            "left",
        )
        .join(queued, "url", "left")
        .select("url", "status_code", "indexed_at", outcome.alias("outcome"))
    )
    return resolved_seeds.join(url_outcomes, "url", "left").select(
        col("seed").alias("url"),
        "frontier_status",
        col("url").alias("final_url"),
        *("hops", "status_code", "indexed_at"),
        coalesce("outcome", lit("redirect_loop")).alias("outcome"),
    )


def _get_url_presence(frontier: DataFrame, index: DataFrame) -> DataFrame:
    """Return each URL in either table with its `depth` and `in_frontier` and `in_index` flags."""
    queued = frontier.select("url", "depth", lit(True).alias("in_frontier"))
    indexed = index.select("url", lit(True).alias("in_index"))
    return queued.join(indexed, "url", "full").fillna(False).fillna(0)
