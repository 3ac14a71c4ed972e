"""Jobs that read and update the frontier. Each update is published as a full snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trawline.operators.claims import apply_outcomes, recover_stuck_urls
from trawline.operators.frontier import (
    TIME_ORDER,
    add_urls,
    apply_events,
    has_url,
    is_due,
    mark_claimed,
    get_next_batch,
    parse_seeds,
)
from trawline.settings import DEFAULTS, Settings
from trawline.sources.frontier import check_urls, publish_frontier, scan_frontier
from trawline.sources.inputs import Source, read_state, read_table
from trawline.sources.lines import read_seed_lines
from trawline.sources.outputs import Output
from trawline.sources.schemas import get_columns


def due_urls(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the frontier URLs that are ready to be fetched."""
    statuses = settings.schedule.due_statuses
    due = scan_frontier(spark, source, statuses).filter(
        is_due(settings.as_of, statuses)
    )
    return due.select("url", "status", "nextfetchdate", "host", "depth")


def snapshot_frontier(
    spark: SparkSession, source: Source | str, output: str | None = None
) -> DataFrame:
    """Validate the frontier and publish it as a new snapshot version."""
    frontier = read_table(spark, Source.of(source, checked=True), "frontier")
    check_urls(frontier)
    return publish_frontier(Output(spark, output), frontier)


def inject_seeds(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add new seed URLs to the frontier, creating it if it does not exist.

    Invalid lines are written to `rejected_seeds` with a rejection reason.
    """
    out = Output(spark, output)
    frontier = read_state(source, out, "frontier").select(get_columns("frontier"))
    seeds = load_valid_seeds(source, out, settings)
    return publish_frontier(out, add_urls(frontier, seeds, settings.as_of))


def load_valid_seeds(
    source: Source | str, output: Output, settings: Settings
) -> DataFrame:
    """Publish invalid lines as `rejected_seeds` and return the valid seed URLs at depth 0."""
    seeds = parse_seeds(
        read_seed_lines(output.spark, source), settings.admission.max_url_length
    )
    is_valid = col("reject_reason").isNull()
    output.table("rejected_seeds").publish(seeds.filter(~is_valid).drop("url"))
    return seeds.filter(is_valid).select("url", lit(0).alias("depth"))


def claim_due_batch(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the most overdue URLs as `claimed_urls` and mark them FETCHING.

    The batch is published first and the frontier is updated from the published rows, so a run
    interrupted between the two steps resumes with the same batch.
    """
    out = Output(spark, output)
    tag = out.run_tag("claim", settings.run_id)
    frontier = read_table(spark, source, "frontier")
    candidates = scan_frontier(spark, source, settings.schedule.due_statuses)
    batch = get_next_batch(candidates, settings.as_of, settings.schedule)
    updated = mark_claimed(frontier, out.table("claimed_urls").publish(batch, tag))
    published = publish_frontier(out, updated, tag)
    return published.select("url", "status", "nextfetchdate", "claimed_at")


def merge_status_events(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply status events from all stages to the frontier in event-time order.

    Events with no URL are written to `events_without_url`.
    """
    out = Output(spark, output)
    frontier = read_table(spark, source, "frontier")
    events = read_table(spark, source, "status_events")
    out.table("events_without_url").publish(events.filter(~has_url()).distinct())
    return publish_frontier(
        out, apply_events(frontier, events, TIME_ORDER, settings.schedule)
    )


def apply_claim_outcomes(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the frontier with the success or failure of claimed URLs."""
    frontier = read_table(spark, source, "frontier")
    updated = apply_outcomes(
        frontier, read_table(spark, source, "claim_log"), settings.schedule
    )
    return publish_frontier(Output(spark, output), updated)


def recover_stuck_claims(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recover URLs left in FETCHING by a stopped crawler and publish `recovered_claims`."""
    out = Output(spark, output)
    frontier = read_table(spark, source, "frontier")
    recovered = out.table("recovered_claims").publish(
        recover_stuck_urls(
            frontier, read_table(spark, source, "claim_log"), settings.schedule
        )
    )
    unchanged = frontier.filter(~col("status").eqNullSafe("FETCHING"))
    publish_frontier(out, unchanged.unionByName(recovered.drop("result")))
    return recovered.select("url", "result", "status", "nextfetchdate")
