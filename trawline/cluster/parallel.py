"""Helpers for increasing parallelism when inputs are small or steps are short."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

# Spark's default upper and lower bounds on the split size of a file scan.
_MAX_BYTES_PER_TASK = 128 * 1024 * 1024
_MIN_BYTES_PER_TASK = 4 * 1024 * 1024
_UNKNOWN_BYTES = 2**63 - 1


def stored_bytes(df: DataFrame) -> int:
    """Return the estimated total size in bytes of the DataFrame's source tables."""
    return sum(_get_table_sizes(df))


def estimate_file_bytes(df: DataFrame) -> int:
    """Return the total size of file-based sources. Spark reports other sources as unbounded."""
    return sum(size for size in _get_table_sizes(df) if size < _UNKNOWN_BYTES)


def repartition_if_needed(
    df: DataFrame, key: Column | str, bulk: DataFrame | None = None
) -> DataFrame:
    """Repartition by a unique key if the input would otherwise leave cores idle.

    Spark sizes tasks by bytes, but parsing costs far more per byte than reading, so a small input
    or one with few files would underuse the cluster. Large inputs are never shuffled. If one of
    several inputs dominates the work, pass it as `bulk` to base the decision on that input alone.
    """
    bulk = df if bulk is None else bulk
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = stored_bytes(bulk)
    needs_repartition = size_bytes < num_cores * _MIN_BYTES_PER_TASK or (
        size_bytes < num_cores * _MAX_BYTES_PER_TASK
        and len(bulk._jdf.inputFiles()) < num_cores
    )
    return df.repartition(num_cores, key) if needs_repartition else df


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently to keep executors busy. Return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def _get_table_sizes(df: DataFrame) -> list[int]:
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return [int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())]
