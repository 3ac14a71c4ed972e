"""Deduplication, ranking and running totals that tolerate heavily skewed groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
)

from trawline.cluster.scratch import materialize
from trawline.functions.times import SECONDS_PER_DAY, floor_to_interval

# Up to this threshold, Spark also applies a window rank filter before the shuffle.
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def earliest_per(
    rows: DataFrame, key: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by `key`, keeping the first row in the given order.

    Spark applies a window group limit before and after the shuffle, so each task emits at most
    one row per key, even for hot keys.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def latest_per(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `order` values (nulls lowest)."""
    return earliest_per(rows, key, [desc(column) for column in order])


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`."""
    if limit < int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
        return rows.withColumn(rank_col, rank).filter(col(rank_col) <= limit)
    top_rows = add_group_row_numbers(rows, group_cols, order, rank_col).filter(
        col(rank_col) <= limit
    )
    return top_rows.withColumn(rank_col, col(rank_col).cast("int"))


def add_group_row_numbers(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Number rows from 1 within each group, without forcing a whole group into one task.

    The rows are range-partitioned about evenly, so a large group spans several partitions. Each
    partition is numbered independently, then offset by the group's row count in earlier partitions.
    """
    partitioned = rows.repartitionByRange(*group_cols, *order).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    partitioned = materialize(partitioned)

    prior_partitions = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can have earlier rows, so each has at most one offset.
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .count()
        .select(
            *group_cols,
            "_range",
            F.sum("count").over(prior_partitions).alias("_offset")
        )
        .filter(col("_offset").isNotNull())
    )
    local_row_number = row_number().over(
        Window.partitionBy(*group_cols, "_range").orderBy(*order)
    )
    return partitioned.join(broadcast(offsets), [*group_cols, "_range"], "left").select(
        *rows.columns,
        (local_row_number + coalesce("_offset", lit(0))).alias(output_col)
    )


def add_running_totals(
    series: DataFrame, time_col: str, total_cols: Mapping[str, str]
) -> DataFrame:
    """Add running totals to a time series. `total_cols` maps input columns to output columns.

    Sums are partitioned by day, so only the daily totals need a global sort.
    """
    with_day = series.withColumn(
        "_day", floor_to_interval(col(time_col), SECONDS_PER_DAY)
    )
    prior_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    daily_totals = with_day.groupBy("_day").agg(
        *[F.sum(column).alias(column) for column in total_cols]
    )
    offsets = daily_totals.select(
        "_day",
        *[
            F.sum(column).over(prior_days).alias(output_col)
            for column, output_col in total_cols.items()
        ]
    )
    day_window = Window.partitionBy("_day").orderBy(time_col)
    running_totals = {
        output_col: F.sum(column).over(day_window) + coalesce(output_col, lit(0))
        for column, output_col in total_cols.items()
    }
    return with_day.join(offsets, "_day").withColumns(running_totals).drop("_day")
