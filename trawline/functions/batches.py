"""Calling a small Python helper on each row, with Arrow batches in between."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# What Python makes of a batch is up to some tens of times as large as the batch.
MAX_BATCH_BYTES = 2 * 1024 * 1024
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# As Python objects a page takes many times its size, so a batch is unpacked a slice at a time.
_ROWS_PER_SLICE = 64


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower Spark's default batch size, unless the session has chosen one.

    A Python worker holds a whole batch and all of its results, by default of 10,000 pages. A row
    that is larger than a batch still arrives whole.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, MAX_BATCH_BYTES)


def apply_row_udf(
    helper: Callable, result_type: pa.DataType, *arguments: Column
) -> Column:
    """`helper` applied to the arguments of each row."""

    def apply(*columns: list) -> list:
        return list(map(helper, *columns))

    apply.__name__ = helper.__name__
    return apply_batch_udf(apply, result_type, *arguments)


def apply_batch_udf(
    helper: Callable, result_type: pa.DataType, *arguments: Column
) -> Column:
    """`helper` applied to lists of the arguments of some rows. It returns a list of their results.

    The call is marked as nondeterministic only so that Spark never copies it, for instance into a
    filter on its result.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], result_type)]
        for start in range(0, len(columns[0]), _ROWS_PER_SLICE):
            values = [
                column.slice(start, _ROWS_PER_SLICE).to_pylist() for column in columns
            ]
            results.append(pa.array(helper(*values), result_type))
        return pa.concat_arrays(results)

    apply.__name__ = helper.__name__
    return arrow_udf(apply, from_arrow_type(result_type)).asNondeterministic()(
        *arguments
    )
