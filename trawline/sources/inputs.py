"""Locate a job's input tables and read them with their declared schemas."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trawline.cluster.storage import Location
from trawline.sources.jdbc import JdbcTable
from trawline.sources.outputs import Output, VersionedTable
from trawline.sources.schemas import SCHEMAS, validate_schema, get_columns, get_schema


@dataclass(frozen=True)
class TextFiles:
    """Line-delimited text files: seeds, URL rules, or JSON Lines for any other table."""

    path: str


@dataclass(frozen=True)
class Source:
    """The inputs of a job.

    A table is looked up in `tables` and then in `folder`, as `<name>` or `<name>.parquet`. A path
    may hold plain Parquet or a table that a job published. `feeds` specifies the landing folders
    that streaming jobs watch for new Parquet files. If `checked` is set, each table's stored schema
    is validated against the declared schema on read.
    """

    folder: str | None = None
    tables: Mapping[str, str | TextFiles | JdbcTable] = field(default_factory=dict)
    feeds: Mapping[str, str] = field(default_factory=dict)
    checked: bool = False

    @classmethod
    def of(cls, source: Source | str, **overrides) -> Source:
        """Build a `Source` from an existing one or a folder path, applying any field overrides."""
        resolved = source if isinstance(source, Source) else cls(str(source))
        return dataclasses.replace(resolved, **overrides)

    def find(
        self, spark: SparkSession, table: str
    ) -> str | TextFiles | JdbcTable | None:
        """Return the table's location, or None if it is not in this source."""
        if table in self.tables:
            return self.tables[table]
        paths = [
            f"{self.folder}/{table}{suffix}"
            for suffix in ("", ".parquet")
            if self.folder
        ]
        return next((path for path in paths if _table_exists(spark, path)), None)

    def locate(self, spark: SparkSession, table: str) -> str | TextFiles | JdbcTable:
        """Return the table's location, or raise FileNotFoundError if it is missing."""
        if location := self.find(spark, table):
            return location
        raise FileNotFoundError(
            f"the table {table} is neither named nor in {self.folder}"
        )


def read_table(spark: SparkSession, source: Source | str, table: str) -> DataFrame:
    """Read a table with exactly its declared columns."""
    source = Source.of(source)
    location = source.locate(spark, table)
    if isinstance(location, str) and not VersionedTable(spark, location).exists():
        if source.checked:
            validate_schema(table, spark.read.parquet(location).schema)
        return spark.read.schema(SCHEMAS[table]).parquet(location)
    return read_stored(spark, source, table).select(get_columns(table))


def read_stored(spark: SparkSession, source: Source | str, table: str) -> DataFrame:
    """Read a table, validating and casting its declared columns and keeping any extra ones."""
    location = Source.of(source).locate(spark, table)
    if isinstance(location, JdbcTable):
        df = location.read(spark, key="url" if table == "frontier" else None)
    elif isinstance(location, TextFiles):
        df = spark.read.json(location.path, SCHEMAS[table], mode="FAILFAST")
    else:
        published = VersionedTable(spark, location)
        df = (
            published.read()
            if published.exists()
            else spark.read.parquet(published.path)
        )
    validate_schema(table, df.schema)
    return df.withColumns(
        {f.name: col(f.name).cast(f.dataType) for f in get_schema(table)}
    )


def read_optional(spark: SparkSession, source: Source | str, table: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it is not in the source."""
    if Source.of(source).find(spark, table):
        return read_table(spark, source, table)
    return empty_table(spark, table)


def read_state(source: Source | str, output: Output, table: str) -> DataFrame:
    """Read a state table from the source, falling back to the output, then an empty DataFrame."""
    if Source.of(source).find(output.spark, table):
        return read_stored(output.spark, source, table)
    if output.table(table).version:
        return output.table(table).read()
    return empty_table(output.spark, table)


def is_state_in_output(source: Source | str, output: Output, table: str) -> bool:
    """Return whether `read_state` reads the output table, so a job can update it in place."""
    output_table = output.table(table)
    spark = output.spark
    location = Source.of(source).find(spark, table) or output_table.path
    if not isinstance(location, str) or not output_table.version:
        return False
    return (
        Location(spark, location).qualified()
        == Location(spark, output_table.path).qualified()
    )


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return spark.createDataFrame([], SCHEMAS[table]).limit(0)


def _table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a table exists at `path`, ignoring files from an uncommitted first write."""
    published = VersionedTable(spark, path)
    return (
        published.version > 0 if published.exists() else Location(spark, path).exists()
    )
