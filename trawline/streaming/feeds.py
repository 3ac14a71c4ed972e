"""Utilities for reading a log table as a stream and processing its micro-batches."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from trawline.cluster.parallel import estimate_file_bytes
from trawline.cluster.scratch import temporary_tables
from trawline.cluster.storage import Location
from trawline.settings import Settings, StreamingSettings
from trawline.sources.inputs import Source, read_table
from trawline.sources.outputs import Output, VersionedTable
from trawline.sources.schemas import SCHEMAS
from trawline.sources.versions import VersionExpired

# Columns that define the arrival order of each log table.
ARRIVAL_ORDER_COLUMNS = {
    "status_events": ("seq",),
    "responses": ("fetch_id",),
    "extract_requests": ("request_id",),
    "claim_log": ("logged_at", "claim_id"),
}

_BYTES_PER_REPLAY_FILE = 64 * 1024 * 1024


def create_stream_output(
    spark: SparkSession, folder: str | None, settings: Settings
) -> Output:
    """Create an output whose tables expire old versions while the stream runs."""
    return Output(spark, folder, settings.storage.keep_versions)


class Feed:
    """Streaming source for a table: its live feed if one is configured, otherwise a replay.

    `rows` is the streaming DataFrame. `has_ended` is true if no more data will arrive.
    """

    def __init__(
        self,
        source: Source | str,
        table: str,
        output: Output,
        settings: StreamingSettings,
    ) -> None:
        self._spark = output.spark
        self._output = output
        self._settings = settings
        folder = Source.of(source).feeds.get(table)
        files_per_batch = settings.files_per_batch
        self.has_ended = settings.feed_ended or folder is None
        if folder is None:
            replay = output.table(f"replays/{table}")
            log_df = read_table(self._spark, source, table)
            files_per_batch = prepare_replay(
                replay, log_df, table, settings.replay_batches
            )
            [folder] = replay.folders()
        reader = self._spark.readStream.schema(SCHEMAS[table])
        self._stored = self._spark.read.schema(SCHEMAS[table]), str(folder)
        self.rows = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            str(folder)
        )

    def arrived(self) -> DataFrame:
        """Return all rows received so far, including those not yet processed by a batch."""
        reader, folder = self._stored
        return reader.parquet(folder)

    def run(
        self,
        job_name: str,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], object],
    ) -> None:
        """Run a stream derived from `rows`, calling `handler` with each micro-batch and its tag.

        The tag is stable across retries. If the version with that tag has expired, later batches
        have been written, so this batch is already complete and the error is ignored.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            tag = f"{job_name}-{batch_id}"
            try:
                with temporary_tables(self._spark):
                    handler(batch, tag)
            except VersionExpired as error:
                if error.wanted != tag:
                    raise

        writer = stream.writeStream.foreachBatch(process_batch)
        writer = writer.option(
            "checkpointLocation", f"{self._output.folder}/checkpoints/{job_name}"
        )
        if self._settings.trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self._settings.trigger_seconds} seconds"
            )
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def with_heartbeat(self) -> DataFrame:
        """Return `rows` with a heartbeat that forces a batch on every trigger, even when idle."""
        heartbeats = self._spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        empty_stream = heartbeats.filter(col("value") < 0)
        return self.rows.unionByName(empty_stream, allowMissingColumns=True).select(
            self.rows.columns
        )


def prepare_replay(
    replay: VersionedTable, log_df: DataFrame, table: str, num_batches: int
) -> int:
    """Split a stored log into files in arrival order and return the number of files per batch.

    The files are written only once. A replay is bounded and its results are final when it ends,
    so resuming it with a different log raises `ValueError`.
    """
    if not replay.version:
        parallelism = replay.spark.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism,
            num_batches,
            estimate_file_bytes(log_df) // _BYTES_PER_REPLAY_FILE,
        )
        replay.publish(
            log_df.repartitionByRange(
                num_partitions - num_partitions % num_batches,
                *ARRIVAL_ORDER_COLUMNS[table],
            )
        )
    elif _compute_fingerprint(log_df, table) != _compute_fingerprint(
        replay.read(), table
    ):
        raise ValueError(
            f"{table} has changed since its replay in {replay.path} began; replay it into another"
            " folder, or name a feed for a log that grows"
        )

    folder = Location(replay.spark, replay.folders()[0])
    file_names = list(folder.names("part-*"))
    # The file source orders files by modification time, but parallel tasks finish in any order.
    for position, file_name in enumerate(file_names, start=1):
        (folder / file_name).set_modified(position * 1000)
    return math.ceil(len(file_names) / num_batches)


def _compute_fingerprint(log_df: DataFrame, table: str) -> tuple:
    hashes = xxhash64(*ARRIVAL_ORDER_COLUMNS[table]).cast("decimal(20)")
    return tuple(log_df.agg(count("*"), F.sum(hashes)).first())
