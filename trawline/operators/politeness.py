"""Apply robots.txt rules and build fetch lists with per-host limits and crawl delays."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    least,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from trawline.cluster.parallel import repartition_if_needed
from trawline.functions import robots
from trawline.functions.times import add_seconds
from trawline.functions.urls import host_key, is_web_url, request_target
from trawline.operators.frontier import DUE_ORDER
from trawline.operators.ranking import add_group_row_numbers, top_n_per_group
from trawline.settings import PolitenessSettings


def parse_robots_directives(robots_files: DataFrame, user_agent: str) -> DataFrame:
    """Parse each host's rules and crawl delay for `user_agent`, falling back to the `*` groups."""
    groups, lines = col("groups"), col("lines")
    matched_agent = when(col("own").isNotNull(), user_agent).when(
        col("general").isNotNull(), "*"
    )
    return (
        robots_files.select(
            "host", robots.parse_user_agent_groups(col("body")).alias("groups")
        )
        .withColumns(
            {
                "own": robots.get_agent_directives(groups, user_agent),
                "general": robots.get_agent_directives(groups, "*"),
            }
        )
        .withColumn("lines", coalesce("own", "general"))
        .select(
            "host",
            matched_agent.alias("agent"),
            robots.extract_rule_paths(lines, "allow").alias("allow_paths"),
            robots.extract_rule_paths(lines, "disallow").alias("disallow_paths"),
            robots.crawl_delay(lines).alias("crawl_delay"),
        )
    )


def check_robots(urls: DataFrame, directives: DataFrame) -> DataFrame:
    """Add `allowed`, the matching `rule_path` and the host's `crawl_delay` to each URL.

    Each host's rules are joined as a single array, so the join does not fan out and needs no
    re-aggregation. This lets adaptive query execution (AQE) split a large host's skewed partition.
    """
    url = col("url")
    host_rules = directives.select(
        col("host").alias("robots_host"),
        robots.sort_rules_by_precedence(
            col("allow_paths"), col("disallow_paths")
        ).alias("rules"),
        "crawl_delay",
    )
    return (
        repartition_if_needed(urls, "url")
        .withColumn("robots_host", when(is_web_url(url), host_key(url)))
        .join(host_rules, "robots_host", "left")
        .withColumn(
            "rule", robots.find_matching_rule(col("rules"), request_target(url))
        )
        .select(
            *urls.columns,
            (~coalesce("rule.denies", lit(False))).alias("allowed"),
            col("rule.path").alias("rule_path"),
            "crawl_delay",
        )
    )


def filter_fetchable(
    checked_urls: DataFrame, settings: PolitenessSettings
) -> DataFrame:
    """Filter `check_robots` output to allowed web URLs, adding `host` and its `delay_s`."""
    url = col("url")
    return checked_urls.filter(col("allowed") & is_web_url(url)).withColumns(
        {"host": host_key(url), "delay_s": _delay_seconds(col("crawl_delay"), settings)}
    )


def build_polite_fetch_lists(
    checked_urls: DataFrame, as_of: datetime, settings: PolitenessSettings
) -> DataFrame:
    """Assign each fetchable URL to its host's fetch list, with its earliest allowed fetch time."""
    urls = filter_fetchable(checked_urls, settings).select(
        "url", "host", "nextfetchdate", "delay_s"
    )
    slot = col("number") - 1
    return add_group_row_numbers(urls, ["host"], DUE_ORDER, "number").select(
        "url",
        "host",
        pmod(xxhash64("host"), lit(settings.list_count)).cast("int").alias("list_no"),
        slot.alias("slot"),
        "delay_s",
        add_seconds(lit(as_of), slot * col("delay_s")).alias("not_before"),
    )


def top_urls_per_host(due_urls: DataFrame, settings: PolitenessSettings) -> DataFrame:
    """Return the earliest-due URLs of the most overdue hosts.

    The host limit is applied first, so only the top hosts are ranked and only their URLs sorted.
    """
    urls = due_urls.select("url", host_key(col("url")).alias("host"), "nextfetchdate")
    due_date = col("nextfetchdate")
    first_due = when(every(due_date.isNotNull()), F.min(due_date))
    top_hosts = (
        urls.groupBy("host")
        .agg(first_due.alias("first_due"))
        .orderBy("first_due", "host")
        .limit(settings.max_hosts)
        .select(
            "host",
            row_number().over(Window.orderBy("first_due", "host")).alias("host_rank"),
        )
    )
    candidates = urls.join(top_hosts, "host")
    top_urls = top_n_per_group(
        candidates, ["host_rank"], DUE_ORDER, settings.urls_per_host, "url_rank"
    )
    return top_urls.select("url", "host", "host_rank", "url_rank", "nextfetchdate")


def _delay_seconds(crawl_delay: Column, settings: PolitenessSettings) -> Column:
    capped_delay = least(crawl_delay, lit(settings.max_delay_seconds))
    return when(crawl_delay > 0, capped_delay).otherwise(settings.default_delay_seconds)
