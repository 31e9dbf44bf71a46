"""Command-line interface. Each job is exposed as a subcommand, with its keyword parameters as options."""

import argparse
import inspect
import json
import logging
import sys
import types
from collections.abc import Callable, Mapping, Sequence
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from pullcast.errors import JobError
from pullcast.plans import (
    boosting,
    collect,
    datasets,
    evaluation,
    features,
    forecast,
    forests,
    keywords,
    linear,
    monitoring,
    networks,
    profiles,
    steps,
    storage,
    streams,
    studies,
    tuning,
)
from pullcast.session import build_session
from pullcast.sources.reports import read_reports
from pullcast.workspace import resolve_output_folder

Job = Callable[..., DataFrame]


def discover_jobs(*modules: types.ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` as jobs, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = {
    **discover_jobs(collect, storage, features, datasets),
    **discover_jobs(
        linear,
        keywords,
        forests,
        boosting,
        networks,
        forecast,
        tuning,
        studies,
        monitoring,
    ),
    **discover_jobs(evaluation, profiles, steps, streams),
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run a job and print the first rows of its reports and result."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, input_dir, result_path, num_rows = (
        options.pop(key) for key in ("job", "input", "result", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pullcast").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    try:
        if "output" in _get_option_types(jobs[name]):
            options["output"] = resolve_output_folder(
                spark, options.get("output"), name
            )
        result_df = jobs[name](spark, input_dir, **options)
    except JobError as error:
        print(f"{name}: {error}", file=sys.stderr)
        return 1
    if result_path:
        result_df.write.parquet(result_path)
        result_df = spark.read.parquet(result_path)
    reports = read_reports(spark, options["output"]) if "output" in options else {}
    for title, df in [*reports.items(), (name, result_df)] if num_rows else []:
        print(title)
        df.show(num_rows, truncate=40)
    return 0


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pullcast", description="Run one job on a folder of tables, with Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = "\n\n".join(
            inspect.getdoc(obj) for obj in (job, *_get_options_typeddicts(job))
        )
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("input", help="the folder that holds the input tables")
        parameters = inspect.signature(job).parameters
        for option, hint in _get_option_types(job).items():
            required = (
                option in parameters
                and parameters[option].default is inspect.Parameter.empty
            )
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                **_get_argparse_kwargs(hint),
            )
        subparser.add_argument(
            "--result", help="a new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print of each table",
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
    return parser


def _get_options_typeddicts(job: Job) -> tuple[type, ...]:
    """Return a tuple with the TypedDict that declares a job's ``**options``, or an empty tuple if it has none."""
    return get_args(get_type_hints(job).get("options"))


def _get_option_types(job: Job) -> dict[str, Any]:
    """Return the type hint of each keyword option that a job accepts."""
    hints = get_type_hints(job)
    option_types = {
        name: hints[name] for name in inspect.getfullargspec(job).kwonlyargs
    }
    for typed_dict in _get_options_typeddicts(job):
        option_types.update(get_type_hints(typed_dict))
    return option_types


def _get_argparse_kwargs(hint: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for parsing a value of type ``hint``."""
    origin = get_origin(hint)
    type_args = get_args(hint)
    if origin is types.UnionType:
        return _get_argparse_kwargs(type_args[0])
    if origin is Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return {"nargs": "*", **_get_argparse_kwargs(type_args[0])}
    if origin is tuple:
        return {"type": _number_pair, "metavar": "LOW,HIGH"}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    return (
        {"action": argparse.BooleanOptionalAction} if hint is bool else {"type": hint}
    )


def _number_pair(text: str) -> tuple[float, float]:
    low, high = map(float, text.split(","))
    return low, high
