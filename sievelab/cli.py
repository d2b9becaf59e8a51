"""Command-line interface: `python -m sievelab JOB SOURCE [options]`. Options map to the job's keyword arguments."""

import argparse
import inspect
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from importlib import import_module
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from sievelab import plans
from sievelab.runtime import NoDataError, build_session
from sievelab.streaming import tables


def all_jobs() -> dict[str, Callable]:
    modules = [
        import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: getattr(module, name)
        for module in [*modules, tables]
        for name in getattr(module, "__all__", ())
    }


def _parsed_map(key_type: type, value_type: type, text: str) -> dict:
    return {
        key_type(key): value_type(value)
        for key, value in (entry.split("=") for entry in text.split(","))
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation = parameter.annotation
    default = parameter.default
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(annotation) is Mapping:
        kwargs = {
            "type": partial(_parsed_map, *get_args(annotation)),
            "metavar": "KEY=VALUE,...",
        }
    else:
        arg_type = next(iter(get_args(annotation)), annotation)
        kwargs = {
            "type": arg_type,
            "nargs": "+" if get_origin(annotation) is Sequence else None,
        }
    if default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        help_text = None if default in (None, ()) else "default: %(default)s"
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=default,
            help=help_text,
            **kwargs,
        )


def build_parser(jobs: dict[str, Callable] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sievelab", description="Run one of the library's Spark jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or all_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.partition("\n")[0].replace("%", "%%"),
            description=f"{docstring}\n\n{inspect.getdoc(inspect.getmodule(job))}",
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result",
            help="write the result table here as Parquet instead of showing its head",
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> int:
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    try:
        result_df = job(SparkSession.getActiveSession() or build_session(), **options)
    except NoDataError as error:
        print(error, file=sys.stderr)
        return 1
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=40)
    return 0
