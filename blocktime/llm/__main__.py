"""Command-line interface: ``python -m blocktime.llm JOB SOURCE OUTPUT``."""

import argparse
from collections.abc import Sequence

from blocktime.llm.jobs import JOBS
from blocktime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "blocktime.llm", description="Text corpus jobs for Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument("source", help="folder with the input tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session(f"blocktime {args.job.__name__}")
    args.job(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
