"""Readers for line-delimited inputs: seed lists and JSON Lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, monotonically_increasing_id, when

from trawline.functions.json_values import STRICT_JSON, is_single_object
from trawline.sources.inputs import Source, TextFiles, read_table
from trawline.sources.schemas import SCHEMAS, get_columns


def read_seed_lines(spark: SparkSession, source: Source | str) -> DataFrame:
    """Read `start_urls` from a table, or from text or JSON Lines files with generated line ids."""
    location = Source.of(source).locate(spark, "start_urls")
    if isinstance(location, TextFiles):
        return spark.read.text(location.path).select(
            monotonically_increasing_id().alias("line_id"), col("value").alias("line")
        )
    return read_table(spark, source, "start_urls")


def read_json_lines(
    spark: SparkSession, path: str, table: str, required_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse each line into the table's columns, or `corrupt_line` if invalid, plus `file_name`.

    A line is corrupt unless it is exactly one JSON object that matches the table's schema and has
    the required fields. Spark's JSON reader would skip blank lines, explode arrays and ignore
    trailing content, so row counts would not reconcile with line counts.
    """
    line = col("value")
    options = {
        **STRICT_JSON,
        "columnNameOfCorruptRecord": "unparsed",
        "timeZone": "UTC",
    }
    parsed = spark.read.text(path).select(
        line,
        from_json(line, f"{SCHEMAS[table]}, unparsed string", options).alias("row"),
        col("_metadata.file_path").alias("file_name"),
    )
    is_valid = col("row.unparsed").isNull() & is_single_object(line)
    for name in required_fields:
        is_valid &= col("row")[name].isNotNull()
    return parsed.withColumn("intact", is_valid).select(
        *[
            when(col("intact"), col("row")[name]).alias(name)
            for name in get_columns(table)
        ],
        when(~col("intact"), line).alias("corrupt_line"),
        "file_name",
    )
