"""Command-line interface for the corpus jobs: `python -m ticketloom.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from ticketloom.llm import jobs
from ticketloom.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a directory of tables, and write the result to Parquet or print it."""
    parser = argparse.ArgumentParser(prog="ticketloom.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if (
            list(inspect.signature(job).parameters) == ["spark", "data_dir"]
            and name[0] != "_"
        ):
            subparser = subparsers.add_parser(name, help=inspect.getdoc(job))
            subparser.add_argument(
                "data_dir", help="folder that holds the input tables"
            )
            subparser.add_argument(
                "--output", help="new folder for the result (default: print)"
            )
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result = args.job(get_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
