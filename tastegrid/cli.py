"""Command-line interface: ``python -m tastegrid JOB FOLDER [--option value ...]``.

Each job's options are derived from its function signature.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tastegrid import plans, streaming
from tastegrid.runtime.log import log
from tastegrid.runtime.session import build_session

Job = Callable[..., DataFrame]


def find_jobs(modules: Iterable[ModuleType] = ()) -> dict[str, Job]:
    """Find public ``(spark, folder, ...)`` functions in ``modules`` (default: the job packages)."""
    modules = modules or (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def build_parser(modules: Iterable[ModuleType] = ()) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tastegrid", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(find_jobs(modules).items()):
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "folder", help="the folder of input tables, or of a saved model"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result", help="a new folder for the returned rows, as Parquet"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None, modules: Iterable[ModuleType] = ()) -> None:
    """Run the named job, then save its result or show the first rows."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("result")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    result_df = job(build_session(f"tastegrid {job.__name__}", spark_conf), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation = parameter.annotation
    is_required = parameter.default is parameter.empty
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=next(iter(typing.get_args(annotation)), annotation),
        nargs="+" if typing.get_origin(annotation) is tuple else None,
        default=parameter.default,
        required=is_required,
        help=(
            None if is_required or parameter.default is None else "default: %(default)s"
        ),
    )
