"""The commit log of an output table, tracking its versions and their data folders.

    frontier/00000007-3fa9c1d2/part-*.parquet            immutable data files
    frontier/00000008-90b47e55.crawl-41/part-*.parquet
    frontier/_versions/00000007                          one commit marker per version
    frontier/_versions/00000008
    frontier/_versions/head                              latest version number
    frontier/_versions/oldest                            oldest retained version number

A version is committed once its marker has been renamed into place. The `head` pointer locates the
latest marker, which records the last batch of every stream, so reads and writes need no directory
listing however long the history is. A table supports only one writer at a time.

Expiry first advances `oldest`, so that readers can no longer open older versions, and then deletes
what the retained versions do not reference. A `VersionHistory` deletes only what it wrote itself,
so a wrong path cannot cause data loss. `reclaimable` lists orphaned files from earlier runs.
"""

from __future__ import annotations

import dataclasses
import json
import re
import uuid
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError

from trawline.cluster.storage import Location

_MARKERS_DIR = "_versions"
_VERSION_GLOB = "[0-9]" * 8
_TAG_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
_BATCH_TAG_PATTERN = re.compile(r"(?P<stream>.+)-(?P<batch>[0-9]+)")


class VersionExpired(FileNotFoundError):
    """Raised when the requested version was committed but is no longer retained."""

    def __init__(self, table: str, wanted: int | str) -> None:
        super().__init__(f"version {wanted} of {table} has expired")
        self.wanted = wanted


@dataclass(frozen=True)
class Version:
    """The metadata in a commit marker. The defaults describe a table before its first write."""

    number: int = 0
    tag: str | None = None
    file_format: str = "parquet"
    schema: dict = field(default_factory=lambda: {"type": "struct", "fields": []})
    # Data folders of the last full snapshot, the deltas since then, and this write alone.
    base: list[str] = field(default_factory=list)
    later: list[str] = field(default_factory=list)
    written: list[str] = field(default_factory=list)
    # Deduplication keeps the row with the highest `order` for each `key`.
    key: list[str] = field(default_factory=list)
    order: list[str] = field(default_factory=list)
    # How the base is partitioned and sorted.
    layout: dict = field(default_factory=dict)
    # The last committed batch ID of each stream, and small custom metadata set by the writer.
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def changed(self, **changes) -> Version:
        """Return a copy with the given fields replaced."""
        return dataclasses.replace(self, **changes)


class VersionHistory:
    """Reads, commits and expires the versions of a table for a single run."""

    def __init__(self, table: Location) -> None:
        self._table = table
        self._markers = table / _MARKERS_DIR
        self._head = Version()
        # Markers and folders (with their parts) that this run has written and not yet deleted.
        self._own_markers: set[int] = set()
        self._own_folders: dict[str, set[str]] = {}

    def exists(self) -> bool:
        """Return whether the location is a versioned table, even one with no commits yet."""
        return self._markers.exists()

    def head(self) -> Version:
        """Return the latest version, probing past the pointer in case a crash left it stale."""
        number = self._pointer("head") or max(
            map(int, self._markers.names(_VERSION_GLOB)), default=0
        )
        while self._marker(number + 1).exists():
            number += 1
        if number != self._head.number:
            self._head = self._read(number)
        return self._head

    def kept(self) -> range:
        """Return the range of retained version numbers."""
        return range(self._pointer("oldest") or 1, self.head().number + 1)

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag was committed, even if its version has expired.

        A tag of the form `<stream>-<number>` identifies a micro-batch. The batches of a stream
        must be committed in order.
        """
        if not _TAG_PATTERN.fullmatch(tag):
            raise ValueError(f"a tag may hold only letters, digits, - and _: {tag!r}")
        head = self.head()
        if batch_match := _BATCH_TAG_PATTERN.fullmatch(tag):
            return int(batch_match["batch"]) <= head.batches.get(
                batch_match["stream"], -1
            )
        return tag == head.tag or (self._markers / f"tags/{tag}").exists()

    def find(self, wanted: int | str | None = None) -> Version:
        """Return the version with the given number or tag, defaulting to the latest."""
        head = self.head()
        if head.number and wanted in (None, head.number, head.tag):
            return head
        if isinstance(wanted, str) and self.has(wanted):
            matches = (
                v for v in map(self._read, reversed(self.kept())) if v.tag == wanted
            )
        elif isinstance(wanted, int) and 0 < wanted < head.number:
            matches = map(self._read, [wanted] if wanted in self.kept() else [])
        else:
            raise FileNotFoundError(
                f"{self._table.path} has no complete version {wanted or 'yet'}"
            )
        if version := next(matches, None):
            return version
        raise VersionExpired(self._table.path, wanted)

    def new_folder(self, tag: str | None) -> str:
        """Allocate a unique data folder name for the next version."""
        name = f"{self.head().number + 1:08d}-{uuid.uuid4().hex[:8]}" + (
            f".{tag}" if tag else ""
        )
        self._markers.make_folder()
        self._own_folders[name] = set()
        return name

    def commit(self, staged: Version, tag: str | None) -> Version:
        """Commit `staged`, a modified copy of the latest version, as the next version."""
        batches = dict(staged.batches)
        if batch_match := _BATCH_TAG_PATTERN.fullmatch(tag or ""):
            batches[batch_match["stream"]] = int(batch_match["batch"])
        version = staged.changed(number=staged.number + 1, tag=tag, batches=batches)
        if self.head().number != staged.number:
            raise FileExistsError(
                f"{self._table.path} was written by another job meanwhile"
            )
        if staged.tag and not _BATCH_TAG_PATTERN.fullmatch(staged.tag):
            (self._markers / f"tags/{staged.tag}").write_text(
                str(staged.number), replace=True
            )

        pending = self._markers / f"pending-{uuid.uuid4().hex}"
        pending.write_text(json.dumps(vars(version)))
        pending.rename(self._marker(version.number))
        self._own_markers.add(version.number)
        for folder in _get_referenced_folders(version):
            self._own_folders.get(_get_top_level_folder(folder), set()).add(folder)
        (self._markers / "head").write_text(str(version.number), replace=True)
        return version

    def expire(self, keep_versions: int) -> list[str]:
        """Expire all but the latest `keep_versions` versions and return the deleted paths."""
        if keep_versions < 1:
            raise ValueError("at least one version must be kept")
        retained = self.kept()
        if len(retained) > keep_versions:
            retained = retained[-keep_versions:]
            (self._markers / "oldest").write_text(str(retained.start), replace=True)
        return self._sweep(retained.start) if retained.start > 1 else []

    def reclaimable(self) -> list[str]:
        """List the markers and folders not used by any retained version or in-progress write."""
        oldest = self.kept().start
        if oldest == 1:
            return []
        referenced = self._mark(oldest)

        def find_orphans(folder: str) -> list[str]:
            if folder not in referenced:
                return [folder]
            partitions = (
                [] if referenced[folder] else (self._table / folder).names("*=*")
            )
            return [
                path for name in partitions for path in find_orphans(f"{folder}/{name}")
            ]

        markers = [
            f"{_MARKERS_DIR}/{n}"
            for n in self._markers.names(_VERSION_GLOB)
            if int(n) < oldest
        ]
        candidates = [
            name
            for name in self._table.names(f"{_VERSION_GLOB}-*")
            if _parse_version_number(name) < oldest
        ]
        folders = [path for name in candidates for path in find_orphans(name)]
        return [f"{self._table.path}/{path}" for path in (*markers, *folders)]

    def _mark(self, oldest: int) -> dict[str, bool]:
        """Map each older folder still in use to True if fully referenced, or False if partially.

        A version inherits folders only from its predecessor, so the oldest retained version
        references all of them.
        """
        referenced = {}
        for folder in _get_referenced_folders(self._read(oldest)):
            referenced[folder] = True
            while folder := folder.rpartition("/")[0]:
                referenced.setdefault(folder, False)
        return referenced

    def _sweep(self, oldest: int) -> list[str]:
        """Delete this run's markers older than `oldest`, then its older unreferenced folders."""
        referenced, removed_paths = self._mark(oldest), []

        def remove(location: Location) -> None:
            location.remove()
            removed_paths.append(location.path)

        for number in sorted(self._own_markers):
            if number < oldest:
                remove(self._marker(number))
                self._own_markers.remove(number)
        for name, parts in list(self._own_folders.items()):
            if _parse_version_number(name) < oldest and name not in referenced:
                remove(self._table / name)
                del self._own_folders[name]
            elif _parse_version_number(name) < oldest:
                for part in sorted(parts - referenced.keys()):
                    remove(self._table / part)
                    parts.remove(part)
        return removed_paths

    def _marker(self, number: int) -> Location:
        return self._markers / f"{number:08d}"

    def _read(self, number: int) -> Version:
        return Version(**json.loads(self._marker(number).read_text()))

    def _pointer(self, name: str) -> int | None:
        """Return the version number in a pointer file, or None if missing or being rewritten."""
        pointer = self._markers / name
        try:
            return int(pointer.read_text()) if pointer.exists() else None
        except (ValueError, Py4JJavaError):
            return None


def _get_referenced_folders(version: Version) -> set[str]:
    return {*version.base, *version.later, *version.written}


def _get_top_level_folder(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_version_number(name: str) -> int:
    return int(name.partition("-")[0])
