"""Command-line interface. Each job is a subcommand, and its keyword-only arguments become options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from enum import Enum
from functools import partial
from types import NoneType, UnionType
from typing import get_args, get_origin

from panelkit import jobs
from panelkit.errors import PanelkitError
from panelkit.session import build_session
from panelkit.sources.inputs import NAMED_ROLES, TABLE_NAMES, Inputs
from panelkit.sources.outputs import JobOutput
from panelkit.vocabulary import SOURCES, Spellings


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(_parser().parse_args(argv))
    job = getattr(jobs, options.pop("job"))
    show_rows = options.pop("show")
    file_columns = options.pop("file_columns")
    inputs = Inputs(
        options.pop("data"),
        **{name: options.pop(name) for name in [*TABLE_NAMES, "date_formats"]},
        **{name: dict(options.pop(name)) for name in ("year_columns", "count_columns")},
        spellings=Spellings(*map(options.pop, Spellings._fields)),
        file_columns={
            role: [name for col_role, name in file_columns if col_role == role]
            for role, _ in file_columns
        },
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelkit").setLevel(logging.INFO)
    spark = build_session(f"panelkit {job.__name__}")
    try:
        if "output" in inspect.signature(job).parameters:
            result_df = job(spark, inputs, **options)
        else:
            output_dir = options.pop("output")
            result_df = job(spark, inputs, **options)
            if output_dir:
                result_df = JobOutput(spark, job.__name__, output_dir).table(
                    result_df, job.__name__
                )
    except PanelkitError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if show_rows:
        result_df.show(show_rows)
    return 0


def year_list(text: str) -> list[int]:
    """Parse a year (``2005``), an inclusive range (``2000-2019``) or a list such as ``1991,2000-2004,2010``."""
    years: list[int] = []
    for year_range in text.split(","):
        start, _, end = year_range.partition("-")
        if int(end or start) < int(start):
            raise argparse.ArgumentTypeError(f"{year_range} ends before it starts")
        years += range(int(start), int(end or start) + 1)
    return years


def named_column(text: str, owners: Sequence[str] = SOURCES) -> tuple[str, str]:
    """Parse a ``SOURCE=NAME`` pair such as ``births=abs``, or a ``ROLE=NAME`` pair such as ``sex=jantina``."""
    owner, _, name = text.partition("=")
    if owner not in owners or not name:
        raise argparse.ArgumentTypeError(
            f"{text} isn't one of {', '.join(owners)}, followed by =NAME"
        )
    return owner, name


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelkit", description="Build and check demographic panels on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        job_parser = subparsers.add_parser(
            name,
            help=inspect.getdoc(job).splitlines()[0],
            description=inspect.getdoc(job),
        )
        job_parser.add_argument(
            "--output", metavar="FOLDER", help="where to write the results"
        )
        job_parser.add_argument(
            "--show",
            type=int,
            default=10,
            metavar="ROWS",
            help="how many result rows to print",
        )
        _add_job_options(job_parser, job)
        input_group = job_parser.add_argument_group(
            "inputs", "Parquet, headed CSV or table:NAME"
        )
        input_group.add_argument(
            "--data",
            metavar="FOLDER",
            help="holds the inputs that aren't given one by one",
        )
        for input_name, table in TABLE_NAMES.items():
            input_group.add_argument(
                f"--{input_name}", metavar="PATH", help=f"in place of FOLDER/{table}"
            )
        _add_spelling_options(job_parser)
    return parser


def _add_spelling_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("reading", "how the inputs are written")
    group.add_argument(
        "--date-formats",
        nargs="+",
        default=(),
        metavar="PATTERN",
        help="besides yyyy-MM-dd",
    )
    for flag in ("--year-columns", "--count-columns"):
        group.add_argument(
            flag, nargs="+", default=(), type=named_column, metavar="SOURCE=NAME"
        )
    parse_role_column = partial(named_column, owners=NAMED_ROLES)
    group.add_argument(
        "--file-columns",
        nargs="+",
        default=(),
        type=parse_role_column,
        metavar="ROLE=NAME",
    )
    for name, defaults in Spellings()._asdict().items():
        flag = "--" + name.replace("_", "-")
        group.add_argument(
            flag,
            nargs="*",
            default=defaults,
            metavar="TEXT",
            help=f"default: {list(defaults)}",
        )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            default = parameter.default
            display_default = (
                f"{default[0]}-{default[-1]}" if isinstance(default, range) else default
            )
            flag = "--" + parameter.name.replace("_", "-")
            kwargs = (
                {"type": year_list}
                if parameter.name == "years"
                else _get_argument_kwargs(parameter.annotation)
            )
            parser.add_argument(
                flag, default=default, help=f"default: {display_default}", **kwargs
            )


def _get_argument_kwargs(annotation: type) -> dict:
    if isinstance(annotation, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if get_origin(annotation) is Sequence:
        return _get_argument_kwargs(get_args(annotation)[0]) | {"nargs": "+"}
    if annotation is datetime:
        return {"type": datetime.fromisoformat}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if issubclass(annotation, Enum):
        return {"type": annotation, "choices": list(annotation)}
    return {"type": annotation}
