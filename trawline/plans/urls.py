"""Jobs for URL key derivation, normalization and filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from trawline.cluster.parallel import repartition_if_needed
from trawline.functions import admission, urls
from trawline.operators.discovery import apply_admission_rules
from trawline.settings import DEFAULTS, Settings
from trawline.sources.inputs import Source, read_table
from trawline.sources.lookups import read_rule_set, read_rule_sets
from trawline.sources.outputs import Output


def host_keys(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the host and registered domain of each reported URL."""
    url = col("url")
    suffixes = settings.admission.multi_label_suffixes
    return (
        _read_reported_urls(spark, source)
        .withColumn("parsed_host", urls.parsed_host(url))
        .select(
            url,
            urls.is_web_url(url).alias("is_web"),
            coalesce("parsed_host", lit(urls.UNKNOWN_HOST)).alias("host"),
            urls.registered_domain(col("parsed_host"), suffixes).alias("domain"),
        )
    )


def normalize_urls(spark: SparkSession, source: Source | str) -> DataFrame:
    """Normalize each reported URL to the form used to derive document ids."""
    normalized = urls.normalize_url(col("url"))
    return _read_reported_urls(spark, source).withColumn("normalized_url", normalized)


def rewrite_urls(spark: SparkSession, source: Source | str) -> DataFrame:
    """Strip session ids and tracking parameters from reported URLs, with and without query sorting."""
    url = col("url")
    return _read_reported_urls(spark, source).select(
        url,
        urls.rewrite_url(url).alias("rewritten_url"),
        urls.rewrite_url(url, sort_query=True).alias("sorted_url"),
    )


def document_ids(spark: SparkSession, source: Source | str) -> DataFrame:
    """Derive the stable document id and owning company for each request that has a URL."""
    company_id = col("company_id")
    url = col("url")
    return (
        read_table(spark, source, "extract_requests")
        .filter(url.isNotNull())
        .select(
            "request_id",
            urls.document_id(company_id, url).alias("document_id"),
            urls.document_owner(company_id, url).alias("company_id"),
        )
    )


def filter_url_rules(spark: SparkSession, source: Source | str) -> DataFrame:
    """Evaluate every frontier URL against each rule set and report the first matching rule."""
    rule_sets = read_rule_sets(spark, source)
    matches = [
        struct(lit(name), admission.first_matching_rule_no(col("url"), rules))
        for name, rules in rule_sets.items()
    ]
    match_array = array(*matches).cast("array<struct<rule_set:string,rule_no:bigint>>")
    all_rules = [rule for rules in rule_sets.values() for rule in rules]
    return (
        repartition_if_needed(read_table(spark, source, "frontier"), "url")
        .select("url", inline(match_array))
        .withColumn("allowed", admission.is_allow_rule(col("rule_no"), all_rules))
    )


def admit_discoveries(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply the admission checks to discovered URLs and record the reason for each rejection.

    Publishes `discoveries`, partitioned by `verdict` (admitted or rejected).
    """
    rules = read_rule_set(spark, source, settings.admission.rule_set)
    events = read_table(spark, source, "status_events").filter(
        col("status") == "DISCOVERED"
    )
    discoveries = events.select("seq", "url", "depth", "source_url").distinct()
    verdict = when(col("reject_reason").isNull(), "admitted").otherwise("rejected")
    evaluated = apply_admission_rules(
        discoveries, rules, settings.admission
    ).withColumn("verdict", verdict)
    stored = (
        Output(spark, output)
        .table("discoveries")
        .publish(evaluated, partition_by=["verdict"])
    )
    return stored.select("seq", "url", "depth", "reject_reason")


def filter_link_scope(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag whether each discovered link has the same host and domain as its source URL."""
    url_cols = col("source_url"), col("url")
    host_cols = col("hosts")[0], col("hosts")[1]
    suffixes = settings.admission.multi_label_suffixes
    return (
        read_table(spark, source, "status_events")
        .filter(col("status") == "DISCOVERED")
        .select(*url_cols)
        .dropna()
        .distinct()
        .withColumn("hosts", array(*map(urls.parsed_host, url_cols)))
        .select(
            *url_cols,
            admission.same_host(*host_cols).alias("same_host"),
            admission.same_domain(*host_cols, suffixes).alias("same_domain"),
        )
    )


def _read_reported_urls(spark: SparkSession, source: Source | str) -> DataFrame:
    return read_table(spark, source, "status_events").select("url").dropna().distinct()
