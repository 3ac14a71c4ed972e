"""Versioned output tables with atomic writes.

Each write goes to a new folder and commits one new version (see `trawline.sources.versions`), so an
interrupted job leaves the previous version current. Tagged writes are idempotent: a write is
skipped if its tag is already committed, which makes jobs and micro-batches safe to retry.
"""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trawline.cluster.scratch import new_folder
from trawline.cluster.storage import Location
from trawline.operators.merging import is_large
from trawline.operators.ranking import latest_per
from trawline.operators.sieve import BloomFilter
from trawline.sources.versions import VersionHistory, Version

# Spark's default JSON timestamp format only has millisecond precision.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

COMPACTION_THRESHOLD = 50
_COMPACTION_GROWTH_RATIO = 0.1


class VersionedTable:
    """A table whose versions are either full snapshots or deltas on the previous version.

    If `keep_versions` is set, each write expires all but that many of the latest versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        keep_versions: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.history = VersionHistory(Location(spark, self.path))
        self._format = file_format
        self._keep_versions = keep_versions

    @property
    def version(self) -> int:
        """The current version number, or 0 before the first commit."""
        return self.history.head().number

    @property
    def notes(self) -> dict:
        """Custom metadata stored with the current version."""
        return self.history.head().notes

    def exists(self) -> bool:
        """Return whether the path is a versioned table, even one with no commits yet."""
        return self.history.exists()

    def has(self, tag: str | None) -> bool:
        """Return whether a write with this tag has been committed."""
        return tag is not None and self.history.has(tag)

    def publish(
        self,
        df: DataFrame,
        tag: str | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""

        def overwrite(current: Version) -> Version:
            snapshot = self._complete(current, df, tag, partition_by, sort_by)
            return snapshot.changed(
                written=snapshot.base, key=[], order=[], notes=notes or {}
            )

        if not self.has(tag):
            self._write(overwrite, tag)
        return self.read(tag)

    def append(
        self,
        df: DataFrame,
        tag: str | None = None,
        compact_after: int = COMPACTION_THRESHOLD,
    ) -> None:
        """Append `df` to the table. See `_compacted` for `compact_after`."""
        if not self.has(tag):
            self._write(
                lambda current: self._extended(current, df, tag, compact_after), tag
            )

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        tag: str | None = None,
        compact_after: int = COMPACTION_THRESHOLD,
    ) -> None:
        """Upsert `df` by `key`, keeping the row with the highest `order` for each key.

        This is merge-on-read: only the new rows are written, and readers deduplicate. Keys must be
        unique in the table's base, which is its last full snapshot.
        """

        def apply_upsert(current: Version) -> Version:
            updates_df = df if current.number else latest_per(df, key, order)
            keyed_version = current.changed(key=list(key), order=list(order))
            return self._extended(keyed_version, updates_df, tag, compact_after)

        if not self.has(tag):
            self._write(apply_upsert, tag)

    def read(self, version_or_tag: int | str | None = None) -> DataFrame:
        """Read the version with the given number or tag, defaulting to the latest."""
        return self._content(self.history.find(version_or_tag))

    def written(self, tag: str) -> DataFrame:
        """Return only the rows added by the write with this tag."""
        version = self.history.find(tag)
        return self._load(version.written, version)

    def folders(self, version_or_tag: int | str | None = None) -> list[str]:
        """Return the paths of a version's data folders, for external readers."""
        version = self.history.find(version_or_tag)
        return [f"{self.path}/{name}" for name in (*version.base, *version.later)]

    def _content(self, version: Version) -> DataFrame:
        """Merge a version's base and deltas. Unaffected rows of a large base skip deduplication."""
        base_df = self._load(version.base, version)
        if not version.later:
            return base_df
        delta_df = self._load(version.later, version)
        if not version.key or not is_large(base_df):
            return _deduplicate_by_key(base_df.union(delta_df), version)
        bloom = BloomFilter(delta_df, *version.key)
        return bloom.stopped(base_df).union(
            _deduplicate_by_key(bloom.passed(base_df).union(delta_df), version)
        )

    def _load(self, folders: Sequence[str], version: Version) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        paths = [f"{self.path}/{f}" for f in folders]
        df = self.spark.read.load(paths, version.file_format, schema, **JSON_OPTIONS)
        return df.select(schema.names)

    def _complete(
        self,
        current: Version,
        df: DataFrame,
        tag: str | None,
        partition_by: Sequence[str],
        sort_by: Sequence[str],
    ) -> Version:
        """Write `df` as a full snapshot and return the uncommitted version."""
        sorted_df = df.sortWithinPartitions(*partition_by, *sort_by) if sort_by else df
        return current.changed(
            schema=df.schema.jsonValue(),
            base=[self._store(sorted_df, tag, partition_by)],
            later=[],
            layout={"partition_by": list(partition_by), "sort_by": list(sort_by)},
        )

    def _extended(
        self, current: Version, df: DataFrame, tag: str | None, compact_after: int
    ) -> Version:
        """Append `df`, add any new columns to the schema and return the uncommitted version."""
        name = self._store(df, tag)
        version = current.changed(schema=merge_schema(current, df), written=[name])
        if not current.number:
            return version.changed(base=[name])
        return self._compacted(
            version.changed(later=[*current.later, name]), compact_after
        )

    def _compacted(self, version: Version, compact_after: int) -> Version:
        """Compact the version's deltas if there are too many or they are too large for the base.

        The table is rewritten as a new base once the deltas exceed 10% of a large base, or of any
        base after `compact_after` writes. Until then, deltas are only merged with each other.
        """
        is_compaction_due = len(version.later) >= compact_after
        if not is_compaction_due and not is_large(self._load(version.base, version)):
            return version
        if self._size(version.later) > _COMPACTION_GROWTH_RATIO * self._size(
            version.base
        ):
            layout = [
                version.layout.get(name, ()) for name in ("partition_by", "sort_by")
            ]
            return self._complete(version, self._content(version), None, *layout)
        if is_compaction_due and len(version.later) > 1:
            merged_df = _deduplicate_by_key(self._load(version.later, version), version)
            return version.changed(later=[self._store(merged_df, None)])
        return version

    def _size(self, folders: Sequence[str]) -> int:
        return sum(
            Location(self.spark, f"{self.path}/{folder}").size() for folder in folders
        )

    def _store(
        self, df: DataFrame, tag: str | None, partition_by: Sequence[str] = ()
    ) -> str:
        """Write `df` to a new, uncommitted folder and return the folder name."""
        name = self.history.new_folder(tag)
        folder = f"{self.path}/{name}"
        df.write.save(
            folder, self._format, partitionBy=list(partition_by), **JSON_OPTIONS
        )
        return name

    def _write(self, update_fn: Callable[[Version], Version], tag: str | None) -> None:
        """Apply `update_fn` to the current version, commit the result and expire old versions."""
        current = self.history.head().changed(file_format=self._format)
        version = self.history.commit(update_fn(current), tag)
        logging.getLogger(__name__).info(
            "published version %d of %s", version.number, self.path
        )
        if self._keep_versions and version.number > self._keep_versions:
            self.history.expire(self._keep_versions)


class Output:
    """The output folder holding the tables of a job run."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        keep_versions: int | None = None,
    ) -> None:
        self.spark = spark
        self.keep_versions = keep_versions
        self.folder = str(folder).rstrip("/") if folder else new_folder(spark, "output")
        self._tables: dict[str, VersionedTable] = {}

    def table(self, name: str, file_format: str = "parquet") -> VersionedTable:
        """Return the named table. Instances are cached because each tracks its own writes."""
        if name not in self._tables:
            path = f"{self.folder}/{name}"
            self._tables[name] = VersionedTable(
                self.spark, path, file_format, self.keep_versions
            )
        return self._tables[name]

    def run_tag(
        self, job: str, run_id: str | None, last_table: str = "frontier"
    ) -> str:
        """Return the write tag for a job whose final write goes to `last_table`.

        Without a run ID, the tag is derived from that table's next version number, so an
        interrupted run is resumed and a completed run is followed by a new one.
        """
        return (
            f"{run_id}-{job}"
            if run_id
            else f"{job}_{self.table(last_table).version + 1}"
        )


def merge_schema(version: Version, df: DataFrame) -> dict:
    """Return the version's schema with any new columns from `df` appended."""
    schema = StructType.fromJson(version.schema)
    return StructType(
        [*schema, *(f for f in df.schema if f.name not in schema.names)]
    ).jsonValue()


def _deduplicate_by_key(df: DataFrame, version: Version) -> DataFrame:
    return latest_per(df, version.key, version.order) if version.key else df
