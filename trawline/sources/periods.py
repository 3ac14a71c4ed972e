"""Partitioned streaming state, split into parts so that a batch reads and rewrites only a few.

Each part holds rows for one event-time period and one URL bucket. The table's commit marker stores
the min/max ID or timestamp of each part, so parts can be pruned without being read.
"""

from collections import defaultdict
from collections.abc import Collection
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds
from pyspark.sql.types import StructType

from trawline.functions.times import floor_to_interval
from trawline.sources.buckets import url_bucket
from trawline.sources.outputs import Output, VersionedTable
from trawline.sources.versions import Version

PERIOD_SECONDS = 6 * 3600
_MOST_FOLDERS_PER_PERIOD = 32
_FOLDER_COLUMNS = ("bucket", "period")


class Part(NamedTuple):
    """A data folder with its value range (`low` to `high`) and compaction count (`tier`)."""

    folder: str
    bucket: int
    period: int
    low: int
    high: int
    tier: int


class PeriodTable(VersionedTable):
    """A versioned table made of parts that can be replaced selectively.

    `span` gives the lower and upper bounds of the range each row covers. A table with a `url`
    column may have multiple `buckets`; the bucket count is fixed by the first write.
    """

    def __init__(
        self,
        output: Output,
        name: str,
        schema: str,
        time_column: str,
        span: tuple[Column, Column],
        buckets: int = 1,
    ) -> None:
        path = f"{output.folder}/{name}"
        super().__init__(output.spark, path, keep_versions=output.keep_versions)
        self._empty = Version(schema=StructType.fromDDL(schema).jsonValue())
        self._period = unix_seconds(floor_to_interval(col(time_column), PERIOD_SECONDS))
        self._span = span
        buckets = self.history.head().layout.get("buckets", buckets)
        self._buckets = buckets
        self._bucket = url_bucket(buckets) if buckets > 1 else lit(0)

    def parts(self) -> list[Part]:
        """Return the parts of the current version."""
        return _get_parts(self.history.head())

    def parts_spanning(
        self,
        df: DataFrame,
        number: Column,
        margin: int = 0,
        in_any_period: bool = False,
    ) -> list[Part]:
        """Return the parts whose range, widened by `margin`, contains `number` for a row of `df`.

        Rows match on bucket and, unless `in_any_period` is set, on period. Each returned part
        carries the min/max `number` of its matching rows. Collects one row per part to the driver.
        """
        if not (parts := self.parts()):
            return []
        parts_df = self.spark.createDataFrame(
            pa.Table.from_pylist([p._asdict() for p in parts])
        )
        join_keys = {"bucket": self._bucket} | (
            {} if in_any_period else {"period": self._period}
        )
        values_df = df.select(*join_keys.values(), number).toDF(*join_keys, "number")
        is_in_range = col("number").between(col("low") - margin, col("high") + margin)
        matched_df = values_df.join(parts_df, list(join_keys)).filter(is_in_range)
        ranges = (
            matched_df.groupBy("folder").agg(F.min("number"), F.max("number")).collect()
        )
        by_folder = {part.folder: part for part in parts}
        return sorted(
            by_folder[name]._replace(low=low, high=high) for name, low, high in ranges
        )

    def scan(self, parts: Collection[Part]) -> DataFrame:
        """Read the rows of the given parts."""
        return self._load([part.folder for part in parts], self._empty)

    def replace(self, parts: Collection[Part], df: DataFrame, tag: str) -> None:
        """Replace all rows of the given parts with `df`."""
        removed_folders = {part.folder for part in parts}

        def replace_parts(current: Version) -> Version:
            added = self._store_parts(df, tag, tier=0)
            retained = [
                part
                for part in _get_parts(current)
                if part.folder not in removed_folders
            ]
            compacted = self._with_crowds_merged(retained + added)
            return current.changed(
                schema=self._empty.schema,
                base=[part.folder for part in compacted],
                written=[part.folder for part in added],
                layout={
                    "buckets": self._buckets,
                    "parts": [part[1:] for part in compacted],
                },
            )

        if not self.has(tag):
            self._write(replace_parts, tag)

    def _with_crowds_merged(self, parts: list[Part]) -> list[Part]:
        """Compact each (tier, bucket, period) group with too many parts into one next-tier part.

        Tiered compaction keeps the part count low while rewriting each row only once per tier.
        """
        groups = defaultdict(list)
        for part in parts:
            groups[part.tier, part.bucket, part.period].append(part)
        oversized = [
            group for group in groups.values() if len(group) > _MOST_FOLDERS_PER_PERIOD
        ]
        if not oversized:
            return parts
        tier = min(group[0].tier for group in oversized)
        to_merge = {part for group in oversized for part in group if part.tier == tier}
        merged = self._store_parts(self.scan(to_merge), None, tier + 1)
        return self._with_crowds_merged(
            [part for part in parts if part not in to_merge] + merged
        )

    def _store_parts(self, df: DataFrame, tag: str | None, tier: int) -> list[Part]:
        """Write `df` as new parts sorted by lower bound, and return them with min/max stats."""
        low, high = self._span
        keyed_df = df.withColumns(
            dict(zip(_FOLDER_COLUMNS, (self._bucket, self._period)))
        )
        rebalanced_df = keyed_df.hint("rebalance", *_FOLDER_COLUMNS)
        sorted_df = rebalanced_df.sortWithinPartitions(*_FOLDER_COLUMNS, low)
        name = self._store(sorted_df, tag, _FOLDER_COLUMNS)
        stored_df = self.spark.read.schema(keyed_df.schema).parquet(
            f"{self.path}/{name}"
        )
        ranges = (
            stored_df.groupBy(*_FOLDER_COLUMNS).agg(F.min(low), F.max(high)).collect()
        )
        return [
            Part(f"{name}/bucket={row.bucket}/period={row.period}", *row, tier)
            for row in sorted(ranges)
        ]


def _get_parts(version: Version) -> list[Part]:
    entries = zip(version.base, version.layout.get("parts", []), strict=True)
    return [Part(folder, *metadata) for folder, metadata in entries]
