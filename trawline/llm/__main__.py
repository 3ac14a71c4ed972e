"""CLI entry point: `python -m trawline.llm REPORT --input CORPUS --output FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from trawline.cluster.scratch import temporary_tables
from trawline.llm import queries
from trawline.session import session_builder
from trawline.sources.outputs import Output

REPORTS = (
    queries.quality_scores,
    queries.similar_documents,
    queries.embedding_duplicates,
    queries.nearest_embeddings,
    queries.secret_report,
    queries.license_report,
    queries.source_mix,
    queries.token_digests,
    queries.formatted_conversations,
    queries.conversation_repairs,
    queries.source_divergences,
    queries.shard_slots,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report and publish it as a new version of the table with the same name.

    Web archives are written to the `archive` subdirectory of the output directory.
    """
    args = _build_parser().parse_args(argv)
    spark = session_builder().getOrCreate()
    options = (
        {"output": f"{args.output}/archive"}
        if args.report is queries.archived_pages
        else {}
    )
    with temporary_tables(spark):
        report_df = args.report(spark, args.input, **options)
        Output(spark, args.output).table(args.report.__name__).publish(report_df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m trawline.llm")
    subparsers = parser.add_subparsers(metavar="REPORT", required=True)
    for report in REPORTS:
        description = inspect.getdoc(report)
        subparser = subparsers.add_parser(
            report.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", metavar="CORPUS", required=True, help="a corpus folder"
        )
        subparser.add_argument(
            "--output", metavar="FOLDER", required=True, help="where tables go"
        )
        subparser.set_defaults(report=report)
    return parser


if __name__ == "__main__":
    main()
