"""Command-line interface: ``python -m deskwatch JOB ARGUMENTS``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import inspect
import json
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass
from datetime import date, datetime
from pathlib import Path
from types import NoneType, UnionType
from typing import get_args, get_origin

from deskwatch.plans import (
    copy_trading,
    estimates,
    followup,
    groups,
    leaderboards,
    learning,
    ledger_upkeep,
    range_sync,
    risk,
    robots,
    statement_archive,
    statement_folders,
    surveillance,
)
from deskwatch.session import build_session
from deskwatch.sinks.reports import write_csv_report, write_report_table
from deskwatch.sources import snapshots, statements
from deskwatch.streaming import fast_trades, mail_snapshots, scalping, statement_intake
from deskwatch.streaming import groups as group_streams
from deskwatch.streaming import robots as robot_streams
from deskwatch.streaming.runtime import LiveTable

_JOB_MODULES = (
    statement_folders,
    statements,
    statement_archive,
    robots,
    snapshots,
    leaderboards,
    followup,
    groups,
    ledger_upkeep,
    range_sync,
    surveillance,
    risk,
    copy_trading,
    estimates,
    learning,
    robot_streams,
    fast_trades,
    scalping,
    statement_intake,
    mail_snapshots,
    group_streams,
)


def discover_jobs() -> dict[str, Callable]:
    """Return the job modules' public functions that take a ``spark`` parameter, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(member).parameters
    }


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _unwrap_optional(annotation: object) -> type:
    return get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _get_argparse_kwargs(annotation: object) -> dict:
    arg_type = _unwrap_optional(annotation)
    if arg_type is bool:
        return {"action": BooleanOptionalAction}
    if get_origin(arg_type) is Sequence:
        return _get_argparse_kwargs(get_args(arg_type)[0]) | {"nargs": "*"}
    # Read mappings from a file to keep passwords out of the process list.
    if get_origin(arg_type) is Mapping:
        return {"type": _read_json, "metavar": "JSON_FILE"}
    if is_dataclass(arg_type):
        return {
            "type": lambda path: arg_type(**_read_json(path)),
            "metavar": "JSON_FILE",
        }
    parse = arg_type.fromisoformat if arg_type in (date, datetime) else arg_type
    if NoneType in get_args(annotation):
        return {"type": lambda text: None if text == "none" else parse(text)}
    return {"type": parse}


def _add_option(
    parser: ArgumentParser, name: str, annotation: object, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    argparse_kwargs = _get_argparse_kwargs(annotation)
    parser.add_argument(
        flag, default=default, help="default: %(default)s", **argparse_kwargs
    )


def _configure_job_parser(parser: ArgumentParser, job: Callable) -> None:
    for parameter in _get_job_parameters(job):
        if parameter.default is parameter.empty:
            parser.add_argument(
                parameter.name, **_get_argparse_kwargs(parameter.annotation)
            )
        elif is_dataclass(parameter.default):
            for field in fields(parameter.default):
                _add_option(parser, field.name, field.type, field.default)
        else:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)
    parser.add_argument(
        "--save-in", metavar="FOLDER", help="store the result in this folder"
    )
    parser.add_argument(
        "--csv", action="store_true", help="store it as CSV, not as Parquet"
    )
    parser.set_defaults(job=job)


def build_parser() -> ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = ArgumentParser(
        "deskwatch", description="Trade surveillance and account reports."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job).replace("``", "")
        _configure_job_parser(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def get_job_kwargs(args: Namespace) -> dict:
    """Build the selected job's keyword arguments from the parsed CLI arguments."""

    def resolve_value(parameter: inspect.Parameter) -> object:
        if not is_dataclass(parameter.default):
            return getattr(args, parameter.name)
        field_values = {
            field.name: getattr(args, field.name) for field in fields(parameter.default)
        }
        return type(parameter.default)(**field_values)

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_job_parameters(args.job)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write its result or show the first rows."""
    args = build_parser().parse_args(argv)
    result = args.job(build_session(), **get_job_kwargs(args))
    if isinstance(result, LiveTable):
        result = result.finish()
    if args.save_in is None:
        result.show(truncate=40)
    elif args.csv:
        write_csv_report(result, f"{args.save_in}/{args.job.__name__}.csv")
    else:
        write_report_table(result, f"{args.save_in}/{args.job.__name__}.parquet")
