"""Run a built-in corpus job on a directory of Parquet tables."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from loopmart.llm import queries
from loopmart.session import build_session

JOBS = (
    queries.url_verdicts,
    queries.archive_round_trip,
    queries.predicted_languages,
    queries.quality_verdicts,
    queries.secret_findings,
    queries.deduplicated_lines,
    queries.repeated_passages,
    queries.near_duplicates,
    queries.benchmark_overlap,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its full result as Parquet."""
    parser = ArgumentParser(prog="python -m loopmart.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; default: that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.split("\n")[0], description=description
        )
        subparser.add_argument("data_dir", help="folder of Parquet input tables")
        subparser.add_argument("output", help="new Parquet folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(args.master), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
