"""Frontier snapshots, partitioned and sorted so that scans for due URLs skip most other data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when, xxhash64

from trawline.sources.inputs import Source, read_table
from trawline.sources.outputs import COMPACTION_THRESHOLD, Output, VersionedTable
from trawline.sources.schemas import validate_schema, get_columns

_PARTITION_COLUMN = "status_folder"


def publish_frontier(
    output: Output, frontier: DataFrame, tag: str | None = None
) -> DataFrame:
    """Write a full snapshot, partitioned by status and sorted by due date, and read it back."""
    validate_schema("frontier", frontier.schema)
    table = output.table("frontier")
    stored = table.publish(
        _filed(frontier), tag, [_PARTITION_COLUMN], sort_by=["nextfetchdate"]
    )
    return stored.drop(_PARTITION_COLUMN)


def publish_frontier_delta(
    output: Output,
    changes: DataFrame,
    tag: str,
    compact_after: int = COMPACTION_THRESHOLD,
) -> None:
    """Upsert `changes` into the frontier as a new version, writing only the changed rows."""
    table = output.table("frontier")
    delta = _filed(changes).withColumn("revision", lit(table.version))
    table.upsert(delta, ["url"], ["revision"], tag, compact_after)


def read_current_frontier(output: Output) -> DataFrame:
    """Read the current snapshot with all of its published columns."""
    return output.table("frontier").read().drop(_PARTITION_COLUMN)


def scan_frontier(
    spark: SparkSession, source: Source | str, statuses: Sequence[str]
) -> DataFrame:
    """Read frontier rows with the given statuses, using partition pruning for snapshots."""
    location = Source.of(source).locate(spark, "frontier")
    if (
        isinstance(location, str)
        and (snapshot := VersionedTable(spark, location)).version
    ):
        partition_values = [_folder(lit(status)) for status in statuses]
        frontier = snapshot.read().filter(col(_PARTITION_COLUMN).isin(partition_values))
    else:
        frontier = read_table(spark, source, "frontier")
    return frontier.filter(col("status").isin(*statuses)).select(
        get_columns("frontier")
    )


def check_urls(frontier: DataFrame) -> None:
    """Raise ValueError if the frontier contains a null or duplicate URL."""
    counts = frontier.groupBy("url").count()
    if invalid := counts.filter(col("url").isNull() | (col("count") > 1)).head():
        problem = (
            "a null URL"
            if invalid.url is None
            else f"the URL {invalid.url!r} more than once"
        )
        raise ValueError(f"the frontier has {problem}")


def _filed(frontier: DataFrame) -> DataFrame:
    return frontier.withColumn(_PARTITION_COLUMN, _folder(col("status")))


def _folder(status: Column) -> Column:
    """Map any status to a safe partition value. The original status stays in the data files.

    Partitioning by status directly would conflate null with the empty string, and `new` with `NEW`
    on case-insensitive file systems.
    """
    hashed = concat(lit("other-"), F.hex(xxhash64(status)))
    return when(status.rlike(r"\A[A-Z][A-Z_]{0,39}\z"), status).otherwise(hashed)
