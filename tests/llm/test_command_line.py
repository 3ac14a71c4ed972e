"""Test publishing reports from the command line."""

from tests.tables import assert_same_rows
from trawline.llm.__main__ import main
from trawline.llm.queries import license_report
from trawline.llm.warc import read_warc
from trawline.sources.outputs import Output


def test_writes_reports_and_archives_to_output_dir(spark, configure, corpus, tmp_path):
    configure({"spark.sql.session.timeZone": "UTC"})
    for report in ("license_report", "archived_pages"):
        main([report, "--input", corpus, "--output", str(tmp_path)])

    output = Output(spark, tmp_path)
    assert_same_rows(
        output.table("license_report").read(), license_report(spark, corpus)
    )
    pages_df = output.table("archived_pages").read()
    assert not pages_df.isEmpty()
    assert_same_rows(
        pages_df, read_warc(spark, tmp_path / "archive").select(pages_df.columns)
    )
