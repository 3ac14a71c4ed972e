"""Recommended Spark configuration for these jobs. None of these settings affect results."""

from pyspark.sql import SparkSession

_STATE_STORE = "spark.sql.streaming.stateStore"

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A hot key (host, URL or term) can skew a partition; split it even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default timestamp encoding has no statistics, which prevents data skipping by due date.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep batches small: page rows are large, and Python holds several copies of each batch.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Keep streaming state on disk instead of on the heap.
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Extraction plans have thousands of expressions, so avoid call-site tracing and recompilation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended config. The caller sets the master and resources."""
    return SparkSession.builder.appName("trawline").config(map=RECOMMENDED_CONFIG)
