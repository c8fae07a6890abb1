"""Command-line interface. See `python -m ticketloom --help` for usage."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ticketloom.functions.scalars import TRUE_WORDS
from ticketloom.plans.catalog import JOBS
from ticketloom.session import get_session
from ticketloom.tickets import answers
from ticketloom.tickets.cleaning import DROP, FLIP, CleaningRules
from ticketloom.tickets.ingest import IncrementalLoader, load_clean, load_with_members
from ticketloom.tickets.report import Report


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("ticketloom").setLevel(logging.INFO)
    return arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ticketloom")
    commands = parser.add_subparsers(required=True)
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="new folder for the result as Parquet (default: print)"
    )
    rules = argparse.ArgumentParser(add_help=False)
    rules.add_argument(
        "--true-words", nargs="+", default=TRUE_WORDS, help="words that mean done"
    )
    rules.add_argument(
        "--date-layouts", nargs="+", default=(), help="such as dd.MM.yyyy"
    )
    rules.add_argument("--negative-hours", choices=(FLIP, DROP), default=FLIP)

    commands.add_parser("list", help="list the jobs").set_defaults(command=_list)

    clean = commands.add_parser(
        "clean", parents=[output, rules], help="clean a JSON export"
    )
    clean.add_argument("export", help="file, folder or glob of line-delimited JSON")
    clean.add_argument(
        "--all-members", action="store_true", help="keep members beyond the nine"
    )
    clean.set_defaults(command=_clean)

    load = commands.add_parser(
        "load", parents=[rules], help="append new files to a clean table"
    )
    load.add_argument("landing", help="folder in which the export files land")
    load.add_argument(
        "folder", help="folder for the table and the record of loaded files"
    )
    load.set_defaults(command=_load)

    report = commands.add_parser(
        "report", parents=[output], help="answer all standing questions"
    )
    report.add_argument("export", help="file, folder or glob of line-delimited JSON")
    report.add_argument(
        "--start", type=datetime.date.fromisoformat, default=answers.REPORT_START
    )
    report.add_argument(
        "--end", type=datetime.date.fromisoformat, default=answers.REPORT_END
    )
    report.add_argument("--repo", default=answers.REPORT_REPO)
    report.add_argument(
        "--verify", metavar="REPORT", help="earlier --output that must match"
    )
    report.set_defaults(command=_report)

    run = commands.add_parser(
        "run", parents=[output], help="run one job on the input tables"
    )
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir", help="folder that holds the input tables")
    run.add_argument("parameters", nargs="*", metavar="name=value")
    run.set_defaults(command=_run)
    return parser


def _list(_arguments: argparse.Namespace) -> int:
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _build_cleaning_rules(arguments: argparse.Namespace) -> CleaningRules:
    return CleaningRules(
        true_words=arguments.true_words,
        date_layouts=arguments.date_layouts,
        negative_hours=arguments.negative_hours,
    )


def _clean(arguments: argparse.Namespace) -> int:
    load = load_with_members if arguments.all_members else load_clean
    _write_or_show(
        load(get_session(), arguments.export, rules=_build_cleaning_rules(arguments)),
        arguments.output,
    )
    return 0


def _load(arguments: argparse.Namespace) -> int:
    loader = IncrementalLoader(
        get_session(),
        arguments.landing,
        arguments.folder,
        _build_cleaning_rules(arguments),
    )
    run_id = loader.run()
    print(f"run {run_id} is complete; the table lies in {arguments.folder}/table")
    return 0


def _report(arguments: argparse.Namespace) -> int:
    spark = get_session()
    report = Report.from_export(
        spark,
        arguments.export,
        start=arguments.start,
        end=arguments.end,
        repo=arguments.repo,
    )
    for name, result_df in {**report.results(), "digests": report.digests()}.items():
        print(name)
        _write_or_show(result_df, arguments.output and f"{arguments.output}/{name}")
    if not arguments.verify:
        return 0
    checks = report.verify(spark.read.parquet(f"{arguments.verify}/digests")).collect()
    mismatches = sorted(check.question for check in checks if not check.matches)
    print(f"answers that differ: {', '.join(mismatches) or 'none'}")
    return 1 if mismatches else 0


def _run(arguments: argparse.Namespace) -> int:
    job = JOBS[arguments.job]
    parameters = dict(
        _parse_parameter(job, assignment) for assignment in arguments.parameters
    )
    _write_or_show(
        job(get_session(), arguments.data_dir, **parameters), arguments.output
    )
    return 0


def _parse_parameter(job: Callable, assignment: str) -> tuple[str, object]:
    """Parse `name=value`, converting the value to the type of that parameter's default."""
    name, _, raw_value = assignment.partition("=")
    optional_params = list(inspect.signature(job).parameters.values())[2:]
    defaults = {param.name: param.default for param in optional_params}
    if name not in defaults:
        accepted = ", ".join(defaults) or "no parameters"
        raise SystemExit(f"{job.__name__} takes {accepted}, not {name}")
    converters = {
        datetime.date: datetime.date.fromisoformat,
        tuple: lambda value: tuple(filter(None, value.split(","))),
    }
    param_type = type(defaults[name])
    try:
        return name, converters.get(param_type, param_type)(raw_value)
    except ValueError as error:
        raise SystemExit(f"{name}: {error}") from error


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=60)
