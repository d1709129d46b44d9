"""Run any job from the command line: python -m tillhouse JOB FOLDER... [options]."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import get_args

from tillhouse.clock import wall_clock
from tillhouse.jobs import DIRECTORY_PARAMS, Job, all_commands, get_directory_params
from tillhouse.models.warehouse import SilverNotValidatedError
from tillhouse.plans.daily import StageFailedError
from tillhouse.quality.suites import ChecksFailedError
from tillhouse.session import build_session


def _parse_date(text: str) -> date:
    return wall_clock().date() if text == "today" else date.fromisoformat(text)


def _parse_timestamp(text: str) -> datetime:
    parsed = wall_clock() if text == "now" else datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_OPTION_PARSERS = {date: _parse_date, datetime: _parse_timestamp}
# The CLI enforces blocking quality gates unless --override is passed.
_CLI_DEFAULTS = {"override": False}


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for param in inspect.signature(job).parameters.values():
        if param.kind == param.KEYWORD_ONLY:
            arg_type = (get_args(param.annotation) or (param.annotation,))[0]
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if arg_type is bool
                else {"type": _OPTION_PARSERS.get(arg_type, arg_type)}
            )
            flag = "--" + param.name.replace("_", "-")
            default = _CLI_DEFAULTS.get(param.name, param.default)
            parser.add_argument(
                flag, default=default, help="default: %(default)s", **kwargs
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Retail analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_commands().items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for dir_param in get_directory_params(job):
            subparser.add_argument(dir_param, help=DIRECTORY_PARAMS[dir_param])
        subparser.add_argument(
            "--master",
            help="Spark master, such as local[*]; by default spark-submit decides",
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; by default it is shown",
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in `argv`, then print its result or write it as Parquet."""
    options = vars(_build_parser().parse_args(argv))
    job_name, master, output = (
        options.pop(name) for name in ("job", "master", "output")
    )
    logging.basicConfig(
        level=logging.WARNING, format="%(levelname)s %(name)s: %(message)s"
    )
    try:
        result = all_commands()[job_name](build_session(master), **options)
    except (StageFailedError, ChecksFailedError, SilverNotValidatedError) as exc:
        raise SystemExit(f"{job_name}: {exc}") from exc
    if output:
        result.write.parquet(output)
    else:
        result.show(50, truncate=40)


if __name__ == "__main__":
    main()
