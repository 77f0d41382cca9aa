"""Command-line interface: ``python -m blocktime JOB SOURCE OUTPUT``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from blocktime.catalog import discover_jobs
from blocktime.session import build_session
from blocktime.sources.output import Output, log_preview

# Help text for options that only some jobs accept.
OPTION_HELP = {
    "interval": 'keep running and look for new input this often, for example "5 minutes"',
    "model": "score with the model stored at this path instead of training one",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        "blocktime", description="Flight punctuality jobs for Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "source", help="folder with the input tables, or CSV file or folder"
        )
        subparser.add_argument(
            "output", help="folder for the result and the job's other tables"
        )
        for option, help_text in OPTION_HELP.items():
            if option in inspect.signature(job).parameters:
                subparser.add_argument(f"--{option}", help=help_text)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result to the ``result`` table, unless the job already wrote it."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("blocktime").setLevel(logging.INFO)

    job = discover_jobs()[args["job"]]
    job_params = inspect.signature(job).parameters.keys() & args.keys()
    spark = build_session(f"blocktime {args['job']}")
    try:
        result_df = job(spark, **{name: args[name] for name in job_params})
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from error
    output = Output(spark, args["output"])
    log_preview(
        "result",
        result_df if output.holds(result_df) else output.write("result", result_df),
    )
