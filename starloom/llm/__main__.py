"""Run a corpus job on a folder of Parquet tables, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from starloom.llm import queries
from starloom.scratch import scratch_scope
from starloom.session import build_session

JOBS = (
    queries.page_texts,
    queries.document_quality,
    queries.document_licenses,
    queries.exact_duplicate_documents,
    queries.near_duplicate_documents,
    queries.contaminated_documents,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        args.job(spark, args.folder).write.parquet(args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        summary = job.__doc__
        job_parser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "folder", help="folder with documents, labels, benchmark or pages"
        )
        job_parser.add_argument(
            "output", help="folder for the result, which must not exist yet"
        )
    return parser


if __name__ == "__main__":
    main()
