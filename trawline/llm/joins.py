"""Join helpers that keep cost bounded for large inputs and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from trawline.cluster.scratch import materialize
from trawline.operators.ranking import earliest_per
from trawline.operators.sieve import BloomFilter

MAX_BROADCAST_BYTES = 96 * 1024 * 1024
_HASH_ENTRY_BYTES = 48
_FIELD_BYTES = 8


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized, flat-schema DataFrame if its measured size is small.

    A larger one is returned unchanged, for a shuffle join in which AQE splits skewed keys.
    """
    return broadcast(df) if _is_broadcastable(df) else df


def join_by_id(
    df: DataFrame, ids_df: DataFrame, id_column: str, how: str = "inner"
) -> DataFrame:
    """Inner, semi or anti join a wide DataFrame with a materialized subset of its ids.

    A small `ids_df` is broadcast. Otherwise, only rows that pass its Bloom filter are shuffled.
    """
    ids_df = ids_df.withColumn(
        id_column, col(id_column).cast(df.schema[id_column].dataType)
    )
    if _is_broadcastable(ids_df):
        joined = df.join(broadcast(ids_df), id_column, how)
    else:
        bloom_filter = BloomFilter(ids_df, id_column)
        joined = bloom_filter.passed(df).join(ids_df, id_column, how)
        joined = (
            bloom_filter.stopped(df).unionByName(joined) if how == "anti" else joined
        )
    return joined if how == "inner" else joined.to(df.schema)


def hash_sample(
    df: DataFrame, limit: int, key: str, count: int | None = None
) -> DataFrame:
    """Sample at most `limit` of `count` rows by key hash. Each task emits only its share."""
    hash_bucket = pmod(xxhash64(key), lit(count or df.count() or 1))
    return df.filter(hash_bucket < limit).orderBy(hash_bucket, *df.columns).limit(limit)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def num_blocks(count: Column, block_rows: int) -> Column:
    """Return the number of blocks needed to hold `count` rows."""
    return ceil(count / block_rows).cast("int")


def prepare_grid_join(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Add the `grid_row` and `grid_column` join keys to both sides of a many-to-many join.

    Both sides must have their group's `grid_rows` and `grid_columns`. Each left row is hashed by
    key to one grid row and replicated across its cells, and each right row likewise to one grid
    column. Every pair thus joins in exactly one cell, and a cell holds one block from each side.
    """

    def assign_cells(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        return df.select(
            *[name for name in df.columns if name not in ("grid_rows", "grid_columns")],
            pmod(xxhash64(key), col(f"{hash_axis}s")).cast("int").alias(hash_axis),
            explode(sequence(lit(0), col(f"{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
        )

    return assign_cells(left, "grid_row", "grid_column"), assign_cells(
        right, "grid_column", "grid_row"
    )


def join_aggregate(
    df: DataFrame, summary: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` with a per-key aggregate on a potentially skewed key.

    The aggregate is materialized first. Otherwise the join would run in the same stage as the
    final aggregation, where AQE cannot split a skewed key.
    """
    return df.join(materialize(summary), key, how)


def find_duplicates_with_original(df: DataFrame, key: str, rank: Column) -> DataFrame:
    """Return all rows with a duplicated key, adding the key's minimum `rank` as `original`.

    The minimum is partially aggregated in each task and joined back on a salted key, so the rows
    of a hot key are never shuffled to a single task.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", pmod(xxhash64(rank), lit(num_salts)))
    originals = (
        salted.groupBy(key)
        .agg(F.min(rank), F.count("*"), collect_set("salt"))
        .toDF(key, "original", "rows", "salts")
        .filter(col("rows") > 1)
        .select(key, "original", explode("salts").alias("salt"))
    )
    return salted.join(originals, [key, "salt"]).drop("salt")


def deduplicate_by_id(df: DataFrame, id_column: str, order: Sequence[str]) -> DataFrame:
    """Keep the first row per id, sorted by `order`. Rows with a null id are all kept.

    Only the ids and the rows with duplicate ids are shuffled.
    """
    counts = df.groupBy(col(id_column).alias("id")).count()
    duplicate_ids = materialize(
        counts.filter(col("count") > 1).select("id").dropna().toDF(id_column)
    )
    if duplicate_ids.isEmpty():
        return df
    duplicates = join_by_id(df, duplicate_ids, id_column, "semi").select(
        struct("*").alias("row")
    )
    row = col("row")
    sort_keys = [*(row[column].asc_nulls_last() for column in order), to_json(row)]
    first_rows = earliest_per(
        duplicates.withColumn("id", row[id_column]), ["id"], sort_keys
    )
    return join_by_id(df, duplicate_ids, id_column, "anti").union(
        first_rows.select("row.*")
    )


def _is_broadcastable(df: DataFrame) -> bool:
    row_bytes = lit(_HASH_ENTRY_BYTES + _FIELD_BYTES * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
