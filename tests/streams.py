"""Test helpers for supplying streaming input and injecting job failures."""

import os
from contextlib import contextmanager

import pytest

from tests.tables import write_file
from trawline import PAGE_LIMITS, Source
from trawline.sources.outputs import VersionedTable

ONE_FILE_PER_BATCH = PAGE_LIMITS.updated({"streaming": {"files_per_batch": 1}})
FINAL_RUN_SETTINGS = ONE_FILE_PER_BATCH.updated({"streaming": {"feed_ended": True}})


@contextmanager
def stopping(table, version=1, after_write=False):
    """Inject a failure just before or after a table version is written; assert the block raises."""
    original_write = VersionedTable._write

    def failing_write(self, *args):
        is_target_write = (
            self.path.endswith(f"/{table}") and self.version == version - 1
        )
        if after_write or not is_target_write:
            original_write(self, *args)
        if is_target_write:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTable, "_write", failing_write)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


class StreamInputDir:
    """A streaming source directory that receives one Parquet file per batch of rows."""

    def __init__(self, base_dir, table, other_tables=None):
        self.folder, self.table = base_dir / "feed", table
        self.folder.mkdir()
        self.source = Source(other_tables, feeds={table: str(self.folder)})

    def add(self, *batches):
        for rows in batches:
            file_number = len(os.listdir(self.folder)) + 1
            write_file(self.folder / f"{file_number}.parquet", self.table, rows)
            os.utime(self.folder / f"{file_number}.parquet", (file_number, file_number))
