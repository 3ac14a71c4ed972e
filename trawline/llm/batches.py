"""Working on Arrow batches with NumPy.

Many short sequences are held as one flat array and their `offsets`: sequence `i` is
`flat[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from trawline.functions.batches import MAX_BATCH_BYTES, limit_arrow_batch_size

_ROW_OVERHEAD_BYTES = 256


def whole_text(text: str | Column) -> Column:
    """The text as Python may read it: empty for null, and with U+FFFD for bytes not in UTF-8."""
    return make_valid_utf8(coalesce(text, lit("")))


def apply_arrow_udf(
    spark: SparkSession,
    function: Callable,
    result_type: pa.DataType,
    *arguments: Column
) -> Column:
    """`function` applied to Arrow arrays of the arguments, a bounded batch at a time.

    The call is marked as nondeterministic only so that Spark never evaluates it twice.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        return function(*columns).cast(result_type)

    limit_arrow_batch_size(spark)
    apply.__name__ = function.__name__
    return arrow_udf(apply, from_arrow_type(result_type)).asNondeterministic()(
        *arguments
    )


def map_batches(rows: DataFrame, function: Callable, schema: pa.Schema) -> DataFrame:
    """`function` applied to the batches of each partition. It yields lists of columns."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.record_batch(list(columns), schema=schema)

    limit_arrow_batch_size(rows.sparkSession)
    apply.__name__ = function.__name__
    return rows.mapInArrow(apply, from_arrow_schema(schema))


def map_rows(rows: DataFrame, function: Callable, schema: pa.Schema) -> DataFrame:
    """`function` applied to each partition as a stream of dicts. It yields dicts."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        results = function(row for batch in batches for row in batch.to_pylist())
        for chunk in _chunk_rows(results):
            yield pa.RecordBatch.from_pylist(chunk, schema).columns

    apply.__name__ = function.__name__
    return map_batches(rows, apply, schema)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts and their offsets, without a copy of the bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The strings between the offsets of UTF-8 bytes."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The sequences as an Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """The length of each list; 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of sequences of these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def filter_offsets(offsets: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """The offsets of the same sequences in `flat[kept]`."""
    return np.searchsorted(np.flatnonzero(kept), offsets)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each start as many consecutive numbers as its length says, joined end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def gather_sequences(
    flat: np.ndarray, offsets: np.ndarray, chosen: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The `chosen` sequences, joined into one for each group that the offsets `groups` mark."""
    lengths = np.diff(offsets)[chosen]
    return (
        flat[concat_ranges(offsets[chosen], lengths)],
        lengths_to_offsets(lengths)[groups],
    )


def ranks_in_runs(ordered: np.ndarray) -> np.ndarray:
    """The number of equal items before each item of a sorted array."""
    return np.arange(len(ordered)) - np.searchsorted(ordered, ordered)


def _chunk_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += _estimate_bytes(row.values())
        if size >= MAX_BATCH_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _estimate_bytes(values: Iterable) -> int:
    """About how many bytes the values of a row take, with those in its lists and structs."""
    size = _ROW_OVERHEAD_BYTES
    for value in values:
        if isinstance(value, (str, bytes)):
            size += len(value)
        elif isinstance(value, (list, tuple, dict)):
            size += _estimate_bytes(
                value.values() if isinstance(value, dict) else value
            )
    return size
