"""Fixtures for the sample corpus."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(request, sample_tables) -> str:
    """Return the input table directory for end-to-end report tests."""
    return request.config.getoption("--crawl", None) or str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def rows_of(corpus):
    """Return a function that reads a corpus table as a list of dicts."""
    return lambda table: pq.read_table(Path(corpus) / f"{table}.parquet").to_pylist()
