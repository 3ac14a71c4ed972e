"""Shared fixtures: a Spark session and a small sample crawl with edge-case rows added."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.odd_rows import EDGE_CASE_ROWS
from tests.tables import write_tables
from trawline.jobs import discover_jobs
from trawline.session import session_builder

SAMPLE_TABLES = [*EDGE_CASE_ROWS, "url_rules", "dial_plans"]


def pytest_addoption(parser):
    parser.addoption(
        "--crawl", help="compare the jobs on this folder of tables instead"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[4]")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # An unusual UTC offset exposes results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def crawl(request, spark, sample_tables, tmp_path_factory) -> str:
    """Return the input table directory for end-to-end job tests."""
    if crawl_dir := request.config.getoption("--crawl", None):
        return crawl_dir
    sample = _read(sample_tables / "sf0.001")
    edge_case_urls = {row["url"] for row in EDGE_CASE_ROWS["frontier"]}
    sample["frontier"] = [
        row for row in sample["frontier"] if row["url"] not in edge_case_urls
    ]
    combined = {
        name: rows + EDGE_CASE_ROWS.get(name, []) for name, rows in sample.items()
    }
    return write_tables(tmp_path_factory.mktemp("crawl"), **combined)


@pytest.fixture(scope="session")
def tables(crawl) -> dict[str, list[dict]]:
    """Return the crawl tables as lists of dicts."""
    return _read(Path(crawl))


@pytest.fixture(scope="session")
def database(crawl):
    """Return a DuckDB connection with a view for each crawl table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in SAMPLE_TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{crawl}/{table}.parquet'"
        )
    return connection


@pytest.fixture(scope="module")
def results(request, spark, crawl):
    """Map each `job` parameter in the module's tests to a future of its collected rows.

    On tables this small, single-threaded query planning dominates, so jobs run concurrently.
    """
    jobs = discover_jobs()
    tests = request.session.items
    job_names = [
        test.callspec.params["job"] for test in tests if test.module is request.module
    ]

    def run_job(name):
        return jobs[name](spark, crawl).collect()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def _read(data_dir: Path) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(data_dir / f"{name}.parquet").to_pylist()
        for name in SAMPLE_TABLES
    }
