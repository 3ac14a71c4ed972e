"""Tables bucketed by URL hash, so that a merge rewrites only the affected buckets.

Every version has one row per URL, so readers do not need to deduplicate. Unaffected buckets are
shared with the previous version and are neither read nor written.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from trawline.cluster.parallel import estimate_file_bytes
from trawline.cluster.storage import Location
from trawline.sources.outputs import Output, VersionedTable, merge_schema
from trawline.sources.versions import Version

_PARTITION_COLUMN = "url_bucket"
# Buckets may grow to this multiple of their target size before the table is rebucketed.
_MAX_GROWTH_FACTOR = 2


def url_bucket(num_buckets: int) -> Column:
    """Return the bucket id for `url`. Hashing the full URL avoids skew from large hosts."""
    return pmod(xxhash64("url"), lit(num_buckets))


class BucketedTable(VersionedTable):
    """A versioned table with one row per `url`, in buckets of about `bucket_bytes`."""

    def __init__(self, output: Output, name: str, bucket_bytes: int) -> None:
        path = f"{output.folder}/{name}"
        super().__init__(output.spark, path, keep_versions=output.keep_versions)
        self._bucket_bytes = bucket_bytes

    def rewrite(
        self, df: DataFrame, expected_bytes: int, tag: str | None = None
    ) -> None:
        """Overwrite the table with `df`, deriving the bucket count from `expected_bytes`."""
        if not self.has(tag):
            self._write(
                lambda current: self._dealt(current, df, expected_bytes, tag), tag
            )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        tag: str | None = None,
    ) -> None:
        """Replace the stored rows with `merge_fn(stored, changes)`.

        `merge_fn` must handle each URL independently. Pending rows from `append` or `upsert` are
        also compacted into their buckets. The table is fully rewritten only if it has no buckets
        yet or has outgrown them.
        """

        def build_version(current: Version) -> Version:
            num_buckets = current.layout.get("buckets", 0)
            total_bytes = (
                current.layout["bytes"] if num_buckets else self._size(current.base)
            )
            total_bytes += self._size(current.later) + estimate_file_bytes(changes)
            if (
                not num_buckets
                or total_bytes > _MAX_GROWTH_FACTOR * self._bucket_bytes * num_buckets
            ):
                return self._dealt(
                    current, merge_fn(self._content(current), changes), total_bytes, tag
                )

            urls = changes.select("url").union(
                self._load(current.later, current).select("url")
            )
            affected_ids = {
                bucket
                for [bucket] in urls.select(url_bucket(num_buckets))
                .distinct()
                .collect()
            }
            affected_folders = [
                folder
                for folder in current.base
                if _parse_bucket_id(folder) in affected_ids
            ]
            unchanged_folders = [
                folder
                for folder in current.base
                if _parse_bucket_id(folder) not in affected_ids
            ]
            merged = merge_fn(
                self._content(current.changed(base=affected_folders)), changes
            )
            base_version = current.changed(
                base=unchanged_folders, schema=merge_schema(current, merged)
            )
            return self._with_buckets(base_version, merged, tag)

        if not self.has(tag):
            self._write(build_version, tag)

    def _dealt(
        self, current: Version, df: DataFrame, total_bytes: int, tag: str | None
    ) -> Version:
        layout = {
            "buckets": max(1, math.ceil(total_bytes / self._bucket_bytes)),
            "bytes": 0,
        }
        empty_version = current.changed(
            schema=df.schema.jsonValue(), base=[], layout=layout
        )
        return self._with_buckets(empty_version.changed(key=[], order=[]), df, tag)

    def _with_buckets(
        self, base_version: Version, df: DataFrame, tag: str | None
    ) -> Version:
        """Write `df` as new buckets and return `base_version` with them added.

        The table size is estimated from the mean size of the new buckets.
        """
        layout = dict(base_version.layout)
        bucketed = df.withColumn(_PARTITION_COLUMN, url_bucket(layout["buckets"]))
        rebalanced = bucketed.hint("rebalance", _PARTITION_COLUMN)
        ordered = rebalanced.sortWithinPartitions(_PARTITION_COLUMN, "url")
        name = self._store(ordered, tag, [_PARTITION_COLUMN])
        folder = Location(self.spark, f"{self.path}/{name}")
        written = [
            f"{name}/{bucket}" for bucket in folder.names(f"{_PARTITION_COLUMN}=*")
        ]
        base = [*base_version.base, *written]
        if written:
            layout["bytes"] = folder.size() * len(base) // len(written)
        return base_version.changed(base=base, later=[], written=written, layout=layout)


def _parse_bucket_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])
