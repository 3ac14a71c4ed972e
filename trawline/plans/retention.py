"""Retention jobs that limit the storage used by a crawl's table versions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trawline.functions.times import add_minutes
from trawline.operators.frontier import TIME_ORDER, rows_after_events
from trawline.operators.merging import prefilter_by_keys
from trawline.settings import DEFAULTS, Settings
from trawline.sources.frontier import (
    read_current_frontier,
    publish_frontier,
    publish_frontier_delta,
)
from trawline.sources.inputs import Source, read_table
from trawline.sources.outputs import Output, VersionedTable
from trawline.sources.schemas import get_columns

LAST_TWO_VERSIONS = DEFAULTS.updated({"storage": {"keep_versions": 2}})


def expire_table_versions(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Expire old versions of the frontier, the search index and any table in `source.tables`.

    Only the latest `storage.keep_versions` versions remain readable. Jobs never delete files written
    by another run, so this returns each reclaimable `path` for external storage tools to delete.
    Safe to run concurrently with writes to the tables.
    """
    source, reclaimable_paths = Source.of(source), []
    for name in sorted({"frontier", "search_index", *source.tables}):
        table_path = source.find(spark, name)
        if (
            isinstance(table_path, str)
            and (table := VersionedTable(spark, table_path)).exists()
        ):
            table.history.expire(settings.storage.keep_versions)
            reclaimable_paths += [(name, path) for path in table.history.reclaimable()]
    return spark.createDataFrame(reclaimable_paths, "table_name string, path string")


def expire_old_versions(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = LAST_TWO_VERSIONS,
    batches: int = 6,
    batch_hours: int = 12,
) -> DataFrame:
    """Process a backlog of status events in batches, expiring old frontier versions.

    The source frontier is published as version 0, and each event-time batch from `as_of` onward
    produces the next version. The first batch also includes all earlier events, and the last all
    later ones. Batches write only changed rows until the deltas reach 10% of the frontier. Returns
    the rows of every retained `version`. A rerun resumes after the last completed batch.
    """
    out = Output(spark, output, settings.storage.keep_versions)
    table = out.table("frontier")
    run_tag = f"{settings.run_id or 'first'}-backlog"
    if not table.has(f"{run_tag}-0"):
        publish_frontier(out, read_table(spark, source, "frontier"), f"{run_tag}-0")

    backlog = read_table(spark, source, "status_events")
    event_ts = col("event_ts")
    bounds = [
        add_minutes(lit(settings.as_of), 60 * batch_hours * n)
        for n in range(batches + 1)
    ]
    for batch in range(1, batches + 1):
        events = (
            backlog if batch == 1 else backlog.filter(event_ts >= bounds[batch - 1])
        )
        events = events if batch == batches else events.filter(event_ts < bounds[batch])
        current_rows = prefilter_by_keys(read_current_frontier(out), events, "url")
        delta = rows_after_events(current_rows, events, TIME_ORDER, settings.schedule)
        publish_frontier_delta(
            out, delta.drop("applied"), f"{run_tag}-{batch}", compact_after=1
        )

    # Expiration may still be pending if an earlier run was interrupted right after its last write.
    table.history.expire(settings.storage.keep_versions)
    base_version = table.version - batches
    snapshots = [
        table.read(version).select(
            lit(version - base_version).alias("version"), *get_columns("frontier")
        )
        for version in table.history.kept()
        if version >= base_version
    ]
    return reduce(DataFrame.union, snapshots)
