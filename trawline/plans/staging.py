"""Jobs that stage changed rows for a SQL database to merge into its frontier table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from trawline.cluster.scratch import materialize, temporary_tables
from trawline.operators.claims import apply_outcomes
from trawline.operators.frontier import (
    TIME_ORDER,
    compute_event_changes,
    mark_claimed,
    build_new_rows,
    get_next_batch,
)
from trawline.operators.merging import prefilter_by_keys
from trawline.plans.frontier import load_valid_seeds
from trawline.settings import DEFAULTS, QUEUE_PHASES, Settings
from trawline.sources.inputs import Source, read_table
from trawline.sources.jdbc import JdbcTable
from trawline.sources.outputs import Output

_STAGED_COLUMNS = (
    *(
        "phase",
        "url",
        "kind",
        "change",
        "status",
        "nextfetchdate",
        "bucket",
        "host",
        "depth",
    ),
    *("old_status", "old_nextfetchdate"),
)


def stage_frontier_changes(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    staging: JdbcTable | None = None,
) -> DataFrame:
    """Stage only the rows changed by status events, for merging into a SQL frontier table.

    Overwrites the JDBC `staging` table if given, otherwise `frontier_changes`.
    """
    frontier = read_table(spark, source, "frontier")
    events = read_table(spark, source, "status_events")
    changes = compute_event_changes(frontier, events, TIME_ORDER, settings.schedule)
    return _stage(changes, staging, Output(spark, output), "frontier_changes")


def stage_queue_writes(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    staging: JdbcTable | None = None,
) -> DataFrame:
    """Stage one cycle's seed inserts, claims and claim outcomes, to be applied in `phase` order.

    Each phase in `schedule.staged_phases` sees the frontier changes made by earlier phases.
    Overwrites the JDBC `staging` table if given, otherwise `queue_writes`. Invalid seed lines are
    written to `rejected_seeds`, and claimed URLs to `claimed_urls`.
    """
    out = Output(spark, output)
    schedule = settings.schedule
    frontier = read_table(spark, source, "frontier")
    staged = {}
    with temporary_tables(spark):
        if "seed" in schedule.staged_phases:
            seeds = load_valid_seeds(source, out, settings)
            staged["seed"] = materialize(
                build_new_rows(frontier, seeds, settings.as_of)
            )
            frontier = frontier.unionByName(staged["seed"])
        if "claim" in schedule.staged_phases:
            due_urls = get_next_batch(frontier, settings.as_of, schedule)
            batch = out.table("claimed_urls").publish(due_urls)
            staged["claim"] = _with_old_values(batch).withColumn(
                "status", lit("FETCHING")
            )
            frontier = mark_claimed(frontier, batch)
        if "outcome" in schedule.staged_phases:
            claim_log = read_table(spark, source, "claim_log")
            updated = apply_outcomes(
                _with_old_values(prefilter_by_keys(frontier, claim_log, "url")),
                claim_log,
                schedule,
            )
            is_unchanged = (
                "status <=> old_status and nextfetchdate <=> old_nextfetchdate"
            )
            staged["outcome"] = updated.filter(~expr(is_unchanged))
        writes = reduce(
            DataFrame.union,
            (_to_staged_writes(df, kind) for kind, df in staged.items()),
        )
        return _stage(writes, staging, out, "queue_writes")


def _with_old_values(df: DataFrame, copy_current: bool = True) -> DataFrame:
    """Add `old_status` and `old_nextfetchdate`: current values if `copy_current`, else nulls."""
    old_columns = {
        f"old_{name}": when(lit(copy_current), col(name))
        for name in ("status", "nextfetchdate")
    }
    return df.withColumns(old_columns)


def _to_staged_writes(df: DataFrame, kind: str) -> DataFrame:
    is_insert = kind == "seed"
    labels = {
        "phase": lit(QUEUE_PHASES.index(kind) + 1),
        "kind": lit(kind),
        "change": lit("insert" if is_insert else "update"),
    }
    return (
        (_with_old_values(df, False) if is_insert else df)
        .withColumns(labels)
        .select(*_STAGED_COLUMNS)
    )


def _stage(
    df: DataFrame, staging: JdbcTable | None, output: Output, table_name: str
) -> DataFrame:
    return staging.replace(df) if staging else output.table(table_name).publish(df)
