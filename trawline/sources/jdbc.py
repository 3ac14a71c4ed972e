"""Read and write SQL database tables over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# Predicate templates, by SQL dialect, that hash-partition a read across tasks.
_HASH_PARTITION_PREDICATES = {
    "mariadb": "crc32({column}) % {tasks} = {task}",
    "mysql": "crc32({column}) % {tasks} = {task}",
    "oracle": "mod(ora_hash({column}), {tasks}) = {task}",
    "postgresql": "abs(hashtext({column}) % {tasks}) = {task}",
    "sqlserver": "abs(checksum({column}) % {tasks}) = {task}",
}


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table. The URL and options may contain credentials and are excluded from the repr.

    `options` are Spark's JDBC options, such as `user`, `password` and `fetchsize`. For supported
    dialects, the frontier is read in `tasks` partitions, split by URL hash. For other tables and
    dialects, provide one SQL predicate per partition in `predicates`.
    """

    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    predicates: tuple[str, ...] = ()
    tasks: int = 16

    def splits(self, key: str | None) -> list[str]:
        """Return partition predicates covering each row exactly once, or [] if unavailable."""
        template = _HASH_PARTITION_PREDICATES.get(
            self.url.removeprefix("jdbc:").partition(":")[0]
        )
        if self.predicates or not key or not template:
            return list(self.predicates)
        column = f"coalesce({key}, ' ')"
        tasks = self.tasks
        return [
            template.format(column=column, tasks=tasks, task=task)
            for task in range(tasks)
        ]

    def read(self, spark: SparkSession, key: str | None = None) -> DataFrame:
        """Read the table. Spark pushes filters and projections down to the database."""
        return spark.read.jdbc(
            self.url,
            self.table,
            predicates=self.splits(key) or None,
            properties=dict(self.options),
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite this staging table with `df` and read it back."""
        df.write.jdbc(
            self.url, self.table, "overwrite", {"truncate": "true", **self.options}
        )
        return self.read(df.sparkSession).select(
            [col(f.name).cast(f.dataType).alias(f.name) for f in df.schema]
        )
