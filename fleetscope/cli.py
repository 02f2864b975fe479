"""Command-line interface: ``python -m fleetscope list | describe | run | stream | scan``."""

import argparse
import dataclasses
import inspect
import json
import sys
import textwrap
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from fleetscope.jobs import BATCH_JOBS, STREAMING_JOBS
from fleetscope.options import parse_duration, parse_options
from fleetscope.session import build_session
from fleetscope.sources.jdbc import scan_sources
from fleetscope.sources.store import publish
from fleetscope.streaming.sinks import Sink
from fleetscope.validation import InvalidOptions

INVALID_OPTIONS_EXIT = 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except InvalidOptions as error:
        print("invalid options:", *error.problems, sep="\n  ", file=sys.stderr)
        return INVALID_OPTIONS_EXIT
    return 0


def _list_jobs(_: argparse.Namespace) -> None:
    streaming_jobs = {name: job.start for name, job in STREAMING_JOBS.items()}
    for subcommand, jobs in {"run": BATCH_JOBS, "stream": streaming_jobs}.items():
        for name, job in jobs.items():
            print(f"{subcommand} {name}".ljust(34), inspect.getdoc(job).splitlines()[0])


def _describe_job(arguments: argparse.Namespace) -> None:
    job = BATCH_JOBS.get(arguments.job) or STREAMING_JOBS[arguments.job].start
    print(f"{inspect.getdoc(job)}\n\nOptions and their defaults:")
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is not parameter.empty and name != "out_dir":
            _describe_option(name, parameter.default)


def _describe_option(name: str, default: object) -> None:
    if not dataclasses.is_dataclass(default):
        print(f"  {name} = {default}")
        return
    print(textwrap.indent(f"{name}: {inspect.getdoc(default)}", "  # ", lambda _: True))
    for field in dataclasses.fields(default):
        _describe_option(f"{name}.{field.name}", getattr(default, field.name))


def _run_batch_job(arguments: argparse.Namespace) -> None:
    job = BATCH_JOBS[arguments.job]
    options = _resolve_options(job, arguments)
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = arguments.out
    _output_result(
        job(build_session(arguments.job), arguments.data, **options), arguments
    )


def _run_streaming_job(arguments: argparse.Namespace) -> None:
    job = STREAMING_JOBS[arguments.job]
    options = _resolve_options(job.start, arguments)
    job.run(
        build_session(arguments.job),
        arguments.inbox,
        Sink(arguments.out, arguments.every),
        arguments.drain,
        files_per_batch=arguments.files_per_batch,
        **options,
    )


def _run_scan(arguments: argparse.Namespace) -> None:
    options = {"sources": (), **_resolve_options(scan_sources, arguments)}
    _output_result(scan_sources(build_session(arguments.job), **options), arguments)


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.out:
        [result] = publish(f"{arguments.out}/results", **{arguments.job: result})
    result.show(arguments.show, truncate=False)


def _resolve_options(job: Callable, arguments: argparse.Namespace) -> dict[str, object]:
    """Apply ``--set`` overrides to the ``--config`` values and parse them as typed job options."""
    config = arguments.config or {}
    for override in arguments.set:
        path, _, raw_value = override.partition("=")
        *parent_keys, name = path.split(".")
        section = config
        for key in parent_keys:
            section = section.setdefault(key, {})
        try:
            section[name] = json.loads(raw_value)
        except json.JSONDecodeError:
            section[name] = raw_value
    return parse_options(job, config)


def _load_config_file(path: str) -> dict:
    try:
        return dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    options_parser = argparse.ArgumentParser(add_help=False)
    options_parser.add_argument(
        "--config", type=_load_config_file, help="JSON file of options"
    )
    options_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one option, such as as_of=2024-04-01T06:00Z or policy.min_pages=500",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--out", help="folder for the result and all tables that the job writes"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="fleetscope", description="Jobs for a database fleet."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list all jobs").set_defaults(command=_list_jobs)

    describe = subparsers.add_parser("describe", help="explain a job and its options")
    describe.add_argument("job", choices=[*BATCH_JOBS, *STREAMING_JOBS], metavar="JOB")
    describe.set_defaults(command=_describe_job)

    run = subparsers.add_parser(
        "run", parents=[options_parser, output_parser], help="run a batch job"
    )
    run.add_argument("job", choices=BATCH_JOBS, metavar="JOB")
    run.add_argument(
        "--data", required=True, help="folder that holds the fleet's tables"
    )
    run.set_defaults(command=_run_batch_job)

    stream = subparsers.add_parser(
        "stream", parents=[options_parser], help="run or resume a streaming job"
    )
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder with arriving files for each table"
    )
    stream.add_argument(
        "--out", required=True, help="folder for tables and checkpoints"
    )
    stream.add_argument(
        "--every", type=parse_duration, help="keep running, a batch this often"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files to take in one batch"
    )
    stream.add_argument(
        "--drain", action="store_true", help="catch up, then end the feeds for good"
    )
    stream.set_defaults(command=_run_streaming_job)

    scan = subparsers.add_parser(
        "scan", parents=[options_parser, output_parser], help="read many databases"
    )
    scan.set_defaults(command=_run_scan, job="database_scan")
    return parser
