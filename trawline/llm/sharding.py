"""Uniform shuffle into exact-size shards using only built-in Spark functions (Gustedt, 2008).

Hash partitioning only gives approximately equal shard sizes, and sorting by a random key requires
sampling and a global row number. This algorithm avoids a global sort:

1. Randomly permute the rows within each partition.
2. Sample a contingency table of how many rows each partition sends to each shard, from the exact
   distribution these counts would have under a uniform shuffle.
3. Distribute each partition's rows according to its row of the table, in a single exchange.
4. Randomly permute the received rows again and number them.

Every assignment of rows to slots is therefore equally likely. Each shard is split into segments of
bounded size (the columns of the table), so even a few shards can use the whole cluster. No step
depends on row contents, so there are no hot keys and duplicate texts are distributed like any other
rows. The table is broadcast if its measured size is small; otherwise a shuffle join is used.

Edge cases: null, empty and very long texts pass through without being inspected. Every row gets a
unique slot, including duplicates. With fewer rows than shards, the trailing shards are empty, and
empty input gives an empty result. Existing `shard` and `slot` columns are replaced; all other
columns are preserved.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from trawline.cluster.scratch import materialize
from trawline.llm.hypergeometric import sample_contingency_table
from trawline.llm.joins import broadcast_if_small

# monotonically_increasing_id stores the row number in these low bits and the partition ID above.
_RANK_BITS = 33


def shuffle_into_shards(
    df: DataFrame, shards: int, seed: int = 0, segment_rows: int = 1_000_000
) -> DataFrame:
    """Assign each row a random `shard` and a contiguous, zero-based `slot` within that shard.

    Shard sizes differ by at most one row. Deterministic for a given seed and input partitioning.
    """
    if shards < 1 or segment_rows < 1:
        raise ValueError("shards and segment_rows must be at least 1")
    spark = df.sparkSession
    row_id = monotonically_increasing_id().alias("place")
    packed_df = df.drop("shard", "slot").select(struct("*").alias("row"), row_id)
    # Materialize so that recomputation after executor loss cannot change a row's partition or rank.
    permuted_df = materialize(
        packed_df.sortWithinPartitions(xxhash64(lit(seed), "place")).select(
            "row", row_id
        )
    )
    ranked_df = permuted_df.withColumns(
        {
            "partition": shiftright("place", _RANK_BITS),
            "rank": col("place") % 2**_RANK_BITS,
        }
    )
    sizes = dict(ranked_df.groupBy("partition").count().collect())
    partition_sizes = [sizes.get(n, 0) for n in range(max(sizes, default=0) + 1)]
    total_rows = sum(sizes.values())

    # Segment n belongs to shard n % shards, and the first `remainder` segments get one extra row.
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-total_rows // segment_rows),
    )
    num_segments = shards * math.ceil(num_tasks / shards)
    base_size, remainder = divmod(total_rows, num_segments)
    contingency_df = sample_contingency_table(
        spark,
        partition_sizes,
        [base_size + (n < remainder) for n in range(num_segments)],
        seed,
    )
    assigned_df = _dealt(
        ranked_df, contingency_df, stride=max(1, base_size // len(partition_sizes))
    )

    shard = col("segment") % shards
    preceding_segments = expr(f"segment div {shards}")
    slot_offset = preceding_segments * base_size + least(
        preceding_segments, ceil((remainder - shard) / shards)
    )
    shuffle_window = Window.partitionBy("segment").orderBy(
        xxhash64(lit(seed), "segment", "place")
    )
    slot = slot_offset + row_number().over(shuffle_window) - 1
    repartitioned_df = assigned_df.repartitionById(
        num_segments if num_tasks >= shards else num_tasks, "segment"
    )
    return repartitioned_df.select("row.*", shard.alias("shard"), slot.alias("slot"))


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write `shuffle_into_shards` output. A shard's files, sorted by name, are in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _dealt(ranked_df: DataFrame, contingency_df: DataFrame, stride: int) -> DataFrame:
    """Assign each row a `segment`. Each table cell covers the next rank range of its partition.

    The range join is bucketed by `stride`: each range is exploded into every bucket it overlaps, so
    a row is compared with only about two ranges.
    """
    range_end = F.sum("count").over(Window.partitionBy("row").orderBy("column"))
    ranges_df = contingency_df.select(
        "row", "column", range_end - col("count"), range_end - 1
    )
    buckets = explode(sequence(expr(f"first div {stride}"), expr(f"last div {stride}")))
    ranges_df = ranges_df.toDF("partition", "segment", "first", "last").withColumn(
        "stride", buckets
    )
    return (
        ranked_df.withColumn("stride", expr(f"rank div {stride}"))
        .join(broadcast_if_small(materialize(ranges_df)), ["partition", "stride"])
        .filter(col("rank").between(col("first"), col("last")))
        .select("row", "place", "segment")
    )
