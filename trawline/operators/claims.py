"""Match claimed URLs to their outcomes and apply those outcomes to the frontier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    nvl2,
    struct,
    when,
)

from trawline.functions.arrays import make_struct
from trawline.functions.times import add_minutes, add_seconds
from trawline.operators.ranking import latest_per
from trawline.settings import ScheduleSettings
from trawline.sources.schemas import get_columns


def aggregate_claims(claim_log: DataFrame) -> DataFrame:
    """Return one row per claim id with its `url`, `claimed_at`, `acked_at` and `failed_at`.

    Values that were not logged are null. Aggregating avoids an interval join and is insensitive to
    duplicate or out-of-order events.
    """

    def min_for_kind(kind: str, column: str) -> Column:
        return F.min(when(col("kind") == kind, col(column)))

    return claim_log.groupBy("claim_id").agg(
        min_for_kind("CLAIM", "url").alias("url"),
        min_for_kind("CLAIM", "logged_at").alias("claimed_at"),
        min_for_kind("ACK", "logged_at").alias("acked_at"),
        min_for_kind("FAIL", "logged_at").alias("failed_at"),
    )


def verdict(timeout_seconds: int) -> Column:
    """Build a struct of an aggregated claim's `result` (acked, failed or expired) and `ended_at`."""
    claimed_at = col("claimed_at")
    deadline = add_seconds(claimed_at, timeout_seconds)
    valid_times = [
        when(col(name).between(claimed_at, deadline), col(name))
        for name in ("acked_at", "failed_at")
    ]
    result = _earliest_outcome(*valid_times).otherwise("expired")
    return make_struct(result=result, ended_at=least(*valid_times, deadline))


def resolve_claims(claim_log: DataFrame, timeout_seconds: int) -> DataFrame:
    """Return each claim with the `result` and `ended_at` computed by `verdict`."""
    claims = aggregate_claims(claim_log).filter(col("claimed_at").isNotNull())
    resolved = claims.withColumn("verdict", verdict(timeout_seconds))
    return resolved.select("claim_id", "url", "claimed_at", "verdict.*")


def apply_verdicts(
    frontier: DataFrame, verdicts: DataFrame, schedule: ScheduleSettings
) -> DataFrame:
    """Incrementally apply resolved claims to the frontier and return only the affected rows.

    The `settled` column stores a row's latest verdict, latest acknowledgement and original next
    fetch date. Claims flagged `replaces` are their URL's full history and overwrite the stored
    verdict and acknowledgement.
    """
    per_url = verdicts.groupBy("url").agg(
        F.max(struct("ended_at", "claim_id", "result")).alias("last"),
        F.max(when(col("result") == "acked", col("ended_at"))).alias("acked_at"),
        F.max("replaces").alias("replaces"),
    )
    state = col("settled")
    state_fields = {name: col(name) for name in ("last", "acked_at", "nextfetchdate")}
    if "settled" in frontier.columns:
        for name in ("last", "acked_at"):
            state_fields[name] = greatest(name, when(~col("replaces"), state[name]))
        state_fields["nextfetchdate"] = nvl2(
            state, state["nextfetchdate"], "nextfetchdate"
        )
    return (
        frontier.join(per_url, "url")
        .withColumn("settled", make_struct(**state_fields))
        .withColumn("nextfetchdate", state["nextfetchdate"])
        .withColumn("nextfetchdate", _next_fetch_date(state["acked_at"], schedule))
        .withColumn("status", _next_status(state["last"]["result"]))
        .select(*get_columns("frontier"), "settled")
    )


def apply_outcomes(
    frontier: DataFrame, claim_log: DataFrame, schedule: ScheduleSettings
) -> DataFrame:
    """Apply each claim's earliest outcome to the frontier, ignoring timeouts. Never inserts URLs."""
    outcome_times = col("acked_at"), col("failed_at")
    outcomes = (
        aggregate_claims(claim_log)
        .withColumns(
            {
                "result": _earliest_outcome(*outcome_times),
                "ended_at": least(*outcome_times),
            }
        )
        .filter(col("claimed_at").isNotNull() & col("ended_at").isNotNull())
    )
    per_url = outcomes.groupBy("url").agg(
        F.max(struct("ended_at", "claim_id", "result"))["result"].alias("result"),
        F.max(when(col("result") == "acked", col("ended_at"))).alias("acked_at"),
    )
    updates = {
        "status": _next_status(col("result")).otherwise(col("status")),
        "nextfetchdate": _next_fetch_date(col("acked_at"), schedule),
    }
    return (
        frontier.join(per_url, "url", "left")
        .withColumns(updates)
        .select(frontier.columns)
    )


def recover_stuck_urls(
    frontier: DataFrame, claim_log: DataFrame, schedule: ScheduleSettings
) -> DataFrame:
    """Return FETCHING rows updated from their latest claim's `result`, or as NEW if unclaimed."""
    resolved = resolve_claims(claim_log, schedule.claim_timeout_seconds)
    latest = latest_per(resolved, ["url"], ["claimed_at", "claim_id"])
    result = col("result")
    updates = {
        "status": _next_status(result).otherwise("NEW"),
        "nextfetchdate": _next_fetch_date(
            when(result == "acked", col("ended_at")), schedule
        ),
        "result": coalesce(result, lit("unclaimed")),
    }
    return (
        frontier.filter(col("status") == "FETCHING")
        .join(latest, "url", "left")
        .withColumns(updates)
        .select(*frontier.columns, "result")
    )


def _earliest_outcome(acked_at: Column, failed_at: Column) -> Column:
    """Return `acked` or `failed`, whichever occurred first. Ties resolve to `failed`."""
    ended_at = least(acked_at, failed_at)
    return when(failed_at == ended_at, "failed").when(ended_at.isNotNull(), "acked")


def _next_status(result: Column) -> Column:
    return when(result == "acked", "FETCHED").when(result.isNotNull(), "ERROR")


def _next_fetch_date(acked_at: Column, schedule: ScheduleSettings) -> Column:
    return coalesce(
        add_minutes(acked_at, schedule.acknowledged_minutes), "nextfetchdate"
    )
