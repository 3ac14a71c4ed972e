"""Apply expensive transformations to selected rows of wide tables without shuffling the tables.

Rows are selected from narrow columns, using any join or ranking, and identified by position: file
hash and row index. The positions are packed into a bitmap, which is broadcast to a scan of only
the files containing selected rows. An oversized bitmap is processed in several passes over
different files. This keeps the selection exact and the broadcast size bounded at any scale.
"""

import math
from collections.abc import Callable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from trawline.cluster.scratch import AppendOnlyTable, materialize

PLACE = ("file_hash", "row_index")
# Maximum bitmap words (64 rows each) per pass; about 150 MB as a hash table.
WORDS_PER_PASS = 2**21
# Number of hash buckets for files. Passes are planned from the word count of each bucket.
_SLOTS = 2**16
_SLOT = f"pmod(file_hash, {_SLOTS})"
_WORD = "row_index >> 6"
_BIT = "shiftleft(1L, int(row_index & 63))"


def with_row_position(rows: DataFrame) -> DataFrame:
    """Add the position columns (`PLACE`), first materializing any input but a Parquet scan."""
    if PLACE[0] in rows.columns:
        return rows
    try:
        metadata = rows.metadataColumn("_metadata")
        position = xxhash64(metadata["file_path"]), metadata["row_index"]
        return rows.withColumns(dict(zip(PLACE, position)))
    except AnalysisException:
        return with_row_position(materialize(rows))


def transform_selected_rows(
    selected: DataFrame, transform_fn: Callable[..., DataFrame], *tables: DataFrame
) -> DataFrame:
    """Apply `transform_fn` to the rows at the `selected` positions and materialize the result.

    The tables must have the columns added by `with_row_position`. `transform_fn` takes one
    DataFrame per table and must process each row independently.
    """
    bitmap = AppendOnlyTable(
        selected.groupBy("file_hash", expr(_WORD).alias("word")).agg(
            bit_or(expr(_BIT)).alias("bits")
        )
    )
    bucket_word_counts = dict(bitmap.newest.groupBy(expr(_SLOT)).count().collect())

    def run_pass(file_filter: Column, word_filter: Column) -> DataFrame:
        words = bitmap.newest.filter(file_filter & word_filter)
        return transform_fn(
            *[_filter_by_bitmap(table.filter(file_filter), words) for table in tables]
        )

    first_pass, *remaining_passes = _passes(bucket_word_counts)
    results = AppendOnlyTable(run_pass(*first_pass))
    for pass_filters in remaining_passes:
        results.add(run_pass(*pass_filters))
    bitmap.discard()
    return results.read()


def _passes(bucket_word_counts: dict[int, int]) -> Iterator[tuple[Column, Column]]:
    """Yield a file filter and a bitmap word filter for each pass.

    A pass covers all words of its files unless a single bucket exceeds `WORDS_PER_PASS`.
    """
    batches, batch_sizes = [[]], [0]
    for bucket, word_count in sorted(bucket_word_counts.items()):
        if batches[-1] and batch_sizes[-1] + word_count > WORDS_PER_PASS:
            batches.append([])
            batch_sizes.append(0)
        batches[-1].append(bucket)
        batch_sizes[-1] += word_count
    for buckets, batch_size in zip(batches, batch_sizes):
        file_filter = expr(f"{_SLOT} IN ({', '.join(map(str, buckets or [-1]))})")
        num_splits = max(1, math.ceil(batch_size / WORDS_PER_PASS))
        for split in range(num_splits):
            yield file_filter, pmod(
                xxhash64("file_hash", "word"), lit(num_splits)
            ) == split


def _filter_by_bitmap(rows: DataFrame, words: DataFrame) -> DataFrame:
    is_selected = (
        (col("file_hash") == col("marked_file"))
        & (expr(_WORD) == col("marked_word"))
        & (expr(_BIT).bitwiseAND(col("marked_bits")) != 0)
    )
    bitmap = broadcast(words.toDF("marked_file", "marked_word", "marked_bits"))
    return rows.join(bitmap, is_selected, "semi").drop(*PLACE)
