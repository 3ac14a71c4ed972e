"""Aggregations for monitoring crawl progress and health."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trawline.cluster.parallel import repartition_if_needed
from trawline.cluster.scratch import materialize
from trawline.functions.arrays import make_struct
from trawline.functions.responses import (
    body_bytes,
    is_redirect,
    is_success,
    metadata_value,
)
from trawline.functions.times import micros_between, floor_to_interval, utc_date
from trawline.functions.urls import host_key, is_web_url, normalize_url, rewrite_url
from trawline.operators.frontier import is_due
from trawline.operators.politeness import filter_fetchable
from trawline.operators.ranking import add_running_totals
from trawline.settings import PolitenessSettings, ScheduleSettings

BACKLOG_STATUSES = {
    "first_fetches": ("NEW", "DISCOVERED"),
    "refetches": ("FETCHED",),
    "retries": ("ERROR",),
}
# 2^14 registers give a standard error of 0.8% in at most 16 KiB per sketch.
_SKETCH_PRECISION = 14
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def count_by_status(frontier: DataFrame) -> DataFrame:
    """Count URLs per status, with a total row even if the frontier is empty."""
    url_count = count("*").alias("url_count")
    per_status = frontier.groupBy("status").agg(lit(False).alias("is_total"), url_count)
    total = frontier.agg(lit(True).alias("is_total"), url_count)
    counts = per_status.unionByName(total, allowMissingColumns=True)
    return counts.select("is_total", "status", "url_count")


def get_url_aliases(
    frontier: DataFrame, as_of: datetime, schedule: ScheduleSettings
) -> DataFrame:
    """Return each web URL with its `canonical_url` and an `is_due` flag."""
    return (
        repartition_if_needed(frontier.filter(is_web_url(col("url"))), "url")
        .withColumn("sorted_url", rewrite_url(col("url"), sort_query=True))
        .select(
            "url",
            normalize_url(col("sorted_url")).alias("canonical_url"),
            is_due(as_of, schedule.due_statuses).eqNullSafe(True).alias("is_due"),
        )
    )


def group_aliases(aliases: DataFrame) -> DataFrame:
    """Collect the aliases of each canonical URL that has more than one into a single row.

    Row size is unbounded. If a crawler trap yields millions, use `find_redundant_aliases`.
    """
    return (
        aliases.groupBy("canonical_url")
        .agg(
            count("*").alias("url_count"),
            count_if("is_due").alias("due_count"),
            sort_array(collect_list("url")).alias("urls"),
        )
        .filter(col("url_count") > 1)
    )


def find_redundant_aliases(aliases: DataFrame) -> DataFrame:
    """Return all but the shortest alias of each canonical URL, with the shortest as `kept_url`."""
    url = col("url")
    alias_groups = aliases.groupBy("canonical_url").agg(
        F.min(struct(length(url), url))["url"].alias("kept_url"),
        count("*").alias("url_count"),
    )
    # Materialize this side of the join so AQE can split partitions skewed by a URL's many aliases.
    duplicate_groups = materialize(alias_groups.filter(col("url_count") > 1))
    return aliases.join(duplicate_groups, "canonical_url").filter(
        url != col("kept_url")
    )


def recrawl_backlog(checked_urls: DataFrame, settings: PolitenessSettings) -> DataFrame:
    """Return each host's fetchable URL counts by category and the seconds its crawl delay needs."""
    counts = [
        count_if(col("status").isin(*statuses)).alias(category)
        for category, statuses in BACKLOG_STATUSES.items()
    ]
    return (
        filter_fetchable(checked_urls, settings)
        .groupBy("host")
        .agg(
            *counts,
            F.min("nextfetchdate").alias("oldest_due"),
            (count("*") * F.max("delay_s")).alias("clear_seconds"),
        )
    )


def find_index_gaps(frontier: DataFrame, index: DataFrame) -> DataFrame:
    """Find URLs that are inconsistent between frontier and index, without shuffling the text."""
    index_records = index.select(
        "url", "indexed_at", (col("text") != "").alias("has_text")
    )
    status = col("status")
    is_indexed = col("indexed_at").isNotNull()
    gap = (
        when(~is_indexed, when(status == "FETCHED", "not_indexed"))
        .when(col("is_known").isNull(), "not_in_frontier")
        .when(status.isin("ERROR", "FETCH_ERROR", "REDIRECT"), "stale")
        .when(~col("has_text").eqNullSafe(True), "empty_text")
    )
    return (
        frontier.select("url", "status", lit(True).alias("is_known"))
        .join(index_records, "url", "full")
        .select("url", gap.alias("gap"), "status", "indexed_at")
        .filter(col("gap").isNotNull())
    )


def compute_reach_by_depth(reached_urls: DataFrame, frontier: DataFrame) -> DataFrame:
    """Count the URLs and hosts first reached at each crawl depth."""
    known_urls = frontier.select("url", lit(True).alias("is_known"))
    url_counts = (
        reached_urls.join(known_urls, "url", "left")
        .groupBy("depth")
        .agg(
            count("*").alias("new_urls"),
            count_if(col("is_known").isNull()).alias("not_in_frontier"),
        )
    )
    host_counts = (
        reached_urls.groupBy(host_key(col("url")))
        .agg(F.min("depth").alias("depth"))
        .groupBy("depth")
        .count()
    )
    # The unpartitioned window is safe because there is only one row per depth.
    return url_counts.join(host_counts, "depth", "left").select(
        "depth",
        "new_urls",
        F.sum("new_urls").over(Window.orderBy("depth")).alias("total_urls"),
        coalesce("count", lit(0)).alias("new_hosts"),
        "not_in_frontier",
    )


def compute_claim_progress(
    resolved_claims: DataFrame, period_seconds: int
) -> DataFrame:
    """Count the claims started and ended in each period, and those still pending at its end."""
    claim_events = [
        make_struct(
            window_start=floor_to_interval(col(time_col), period_seconds),
            starts=lit(time_col == "claimed_at"),
        )
        for time_col in ("claimed_at", "ended_at")
    ]
    per_period = (
        resolved_claims.select(inline(array(*claim_events)))
        .groupBy("window_start")
        .agg(
            count_if("starts").alias("claimed"), count_if(~col("starts")).alias("ended")
        )
    )
    total_cols = {"claimed": "total_claimed", "ended": "total_ended"}
    return add_running_totals(per_period, "window_start", total_cols).select(
        *("window_start", "claimed", "ended", "total_claimed"),
        (col("total_claimed") - col("total_ended")).alias("pending"),
    )


def estimate_claim_latency(resolved_claims: DataFrame) -> DataFrame:
    """Estimate acknowledgement latency percentiles in milliseconds, per host and overall."""
    latencies = resolved_claims.filter(col("result") == "acked").select(
        host_key(col("url")).alias("host"),
        (micros_between(col("claimed_at"), col("ended_at")) / 1000).alias("latency"),
    )
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    quantiles = percentile_approx(
        "latency", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        latencies.rollup("host")
        .agg(count("*").alias("claim_count"), quantiles.alias("quantiles"))
        .select(
            col("host").isNull().alias("is_total"),
            coalesce("host", lit("")).alias("host"),
            "claim_count",
            *[col("quantiles")[i].alias(name) for i, name in enumerate(percentiles)],
        )
    )


def build_daily_url_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of discovered web URLs per host and UTC day."""
    url = col("url")
    return (
        events.filter((col("status") == "DISCOVERED") & is_web_url(url))
        .groupBy(
            host_key(url).alias("host"), utc_date(col("event_ts")).alias("event_day")
        )
        .agg(hll_sketch_agg(url, _SKETCH_PRECISION).alias("sketch"))
    )


def url_growth(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct URL counts per host."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("host").orderBy("event_day")
    )
    daily_sketches = sketches.groupBy("host", "event_day").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    return daily_sketches.select(
        "host",
        "event_day",
        hll_sketch_estimate("sketch").alias("day_urls"),
        hll_sketch_estimate(cumulative_sketch).alias("total_urls"),
    )


def summarize_fetch_health(responses: DataFrame) -> DataFrame:
    """Summarize each host's fetch counts by result, total bytes and mean loading time."""
    raw_loading_time = metadata_value("fetch.loadingTime")
    loading_ms = when(
        raw_loading_time.rlike(r"\A[0-9]{1,9}\z"), raw_loading_time.try_cast("long")
    )
    return responses.groupBy(host_key(col("url")).alias("host")).agg(
        count("*").alias("fetches"),
        count_distinct("url").alias("urls"),
        count_if(is_success()).alias("fetched"),
        count_if(is_redirect()).alias("redirected"),
        count_if(~is_success() & ~is_redirect()).alias("errors"),
        count_if(col("status_code").isNull()).alias("unanswered"),
        F.sum(body_bytes()).alias("content_bytes"),
        avg(loading_ms).alias("mean_loading_ms"),
    )


def sample_by_url(rows: DataFrame, modulus: int) -> DataFrame:
    """Sample about 1 in `modulus` URLs by hash, adding the input row count as `total_rows`."""
    is_sampled = pmod(xxhash64("url"), lit(modulus)) == 0
    return rows.filter(is_sampled).withColumn(
        "total_rows", rows.agg(count("*")).scalar()
    )


def summarize_extraction_methods(enriched: DataFrame) -> DataFrame:
    """Count each host's pages by text extraction method and reason."""
    method_stats = enriched.groupBy(
        host_key(col("url")).alias("host"),
        "method",
        coalesce("reason", lit("none")).alias("reason"),
    ).agg(count("*").alias("page_count"), avg(length("text")).alias("mean_text_chars"))
    host_share = col("page_count") / F.sum("page_count").over(
        Window.partitionBy("host")
    )
    return method_stats.select(
        "host",
        "method",
        "reason",
        "page_count",
        host_share.alias("host_share"),
        "mean_text_chars",
    )
