"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from trawline.cluster.storage import Location

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_temp_dir: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may do without one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(_CHECKPOINT_DIR_CONF, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trawline-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it allows column
    pruning on later reads and gives the join planner accurate size statistics.
    """
    return AppendOnlyTable(df).newest


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete any intermediate tables it materialized."""
    path = f"{_get_working_dir(spark)}/table-{uuid.uuid4().hex}"
    with temporary_tables(spark):
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class AppendOnlyTable:
    """A table of materialized parts that share a schema and can be read in a single scan."""

    def __init__(self, first: DataFrame) -> None:
        self._folder = _get_working_dir(first.sparkSession)
        self._reader = first.sparkSession.read.schema(first.schema)
        self._paths: list[str] = []
        self.add(first)

    def add(self, df: DataFrame) -> None:
        """Append the DataFrame as a new part and expose that part as `newest`."""
        self._paths.append(f"{self._folder}/table-{uuid.uuid4().hex}")
        df.write.parquet(self._paths[-1])
        self.newest = self._reader.parquet(self._paths[-1])

    def read(self) -> DataFrame:
        """Read all parts as one DataFrame."""
        return self._reader.parquet(*self._paths)

    def replace(self, df: DataFrame) -> None:
        """Write the DataFrame as a new part and delete all previous parts."""
        self.add(df)
        self._remove(self._paths[:-1])

    def discard(self) -> None:
        """Delete all parts. Call this only when they will not be read again."""
        self._remove(self._paths[:])

    def _remove(self, paths: list[str]) -> None:
        for path in paths:
            Location(self.newest.sparkSession, path).remove()
            self._paths.remove(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Store tables materialized in this context in a temporary directory, deleted on exit."""
    path = new_folder(spark, "temporary")
    token = _temp_dir.set(path)
    try:
        yield
    finally:
        _temp_dir.reset(token)
        Location(spark, path).remove()


def _get_working_dir(spark: SparkSession) -> str:
    return _temp_dir.get() or get_checkpoint_dir(spark)
