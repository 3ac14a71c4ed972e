"""Test the command-line interface and settings validation."""

import pytest

from tests.odd_rows import SITE, page, queued, make_redirect, response
from tests.tables import assert_same_rows, at, write_tables
from trawline import Settings
from trawline.cli import main
from trawline.jobs import discover_jobs
from trawline.sources.outputs import Output


@pytest.fixture(autouse=True)
def keep_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "UTC"})


def test_seeds_and_runs_crawl_in_one_directory(spark, tmp_path):
    responses = [
        make_redirect(f"{SITE}/", "/home"),
        response(f"{SITE}/home", page(), seconds=20),
    ]
    data_dir = write_tables(tmp_path, responses=responses, robots_files=[])
    (tmp_path / "seeds.txt").write_text(f"{SITE}/\n")
    common_args = [
        "--input",
        data_dir,
        "--output",
        data_dir,
        "--as-of",
        "2024-01-16T00:01:00Z",
    ]

    main(
        [
            "inject_seeds",
            *common_args,
            "--table",
            f"start_urls=text:{tmp_path}/seeds.txt",
        ]
    )
    main(["crawl_round", *common_args])
    main(["crawl_round", *common_args])

    output = Output(spark, data_dir)
    assert_same_rows(
        output.table("frontier")
        .read()
        .select("url", "status", "nextfetchdate", "depth"),
        [
            (f"{SITE}/", "REDIRECT", at(60), 0),
            (f"{SITE}/home", "FETCHED", at(86_420), 1),
        ],
    )
    assert_same_rows(
        output.table("search_index").read().select("url"), [[f"{SITE}/home"]]
    )


def test_flags_override_settings_file(spark, tmp_path):
    rows = [
        queued(status, status, seconds=30) for status in ("NEW", "ERROR", "FETCHED")
    ]
    data_dir = write_tables(tmp_path, frontier=rows)
    toml_path = tmp_path / "crawl.toml"
    toml_path.write_text(
        'as_of = 2024-01-16T00:00:30Z\n[schedule]\ndue_statuses = ["FETCHED"]\n'
    )
    flags = [
        "--settings",
        str(toml_path),
        "--set",
        'schedule.due_statuses=["NEW", "ERROR"]',
    ]
    main(["due_urls", "--input", data_dir, "--output", data_dir, *flags])
    due_df = Output(spark, data_dir).table("due_urls").read()
    assert_same_rows(due_df.select("url"), [["NEW"], ["ERROR"]])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "changes, fault",
    [
        ({"admission": {"max_deph": 3}}, "unknown settings in Admission: max_deph"),
        ({"admission": {"max_depth": "three"}}, "max_depth must be of type int"),
        ({"admission": {"scope": "site"}}, "scope must be one of"),
        ({"politeness": {"list_count": 0}}, "list_count must be above 0"),
        ({"as_of": "2024-01-16T00:00:00"}, "needs a time zone"),
    ],
)
def test_rejects_invalid_settings(changes, fault):
    with pytest.raises(ValueError, match=fault):
        Settings().updated(changes)
