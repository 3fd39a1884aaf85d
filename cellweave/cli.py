"""Command-line interface: ``python -m cellweave JOB --master URL --input DIR --output DIR``.

Each public function in the job modules becomes a subcommand. ``data_dir`` maps to ``--input``,
``output_dir`` maps to ``--output``, and ``period`` and keyword-only parameters become options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from types import ModuleType
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from cellweave.functions.geo import Plane
from cellweave.plans import (
    anomalies,
    call_graph,
    circles,
    data_use,
    deliveries,
    encounters,
    exchange,
    maps,
    mobility,
    models,
    origins,
    reviews,
    warehouse,
    windows,
)
from cellweave.session import build_session
from cellweave.sources.files import write_parquet
from cellweave.sources.folders import join_path
from cellweave.streaming import ingest, monitors

Job = Callable[..., DataFrame]

JOB_MODULES = (
    warehouse,
    exchange,
    deliveries,
    anomalies,
    call_graph,
    circles,
    data_use,
    mobility,
    encounters,
    origins,
    maps,
    models,
    reviews,
    windows,
    ingest,
    monitors,
)
TIME_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def parse_arguments(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> argparse.Namespace:
    """Parse ``argv``, defaulting to the process's command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="cellweave", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "").replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job.

    If the job does not write its own tables, write its result to ``<output>/<job>``. Without
    ``--output``, print the first rows instead.
    """
    parameters = [*inspect.signature(args.function).parameters, "start", "end"]
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    result_df = args.function(spark, **job_kwargs)
    if args.output_dir is None:
        result_df.show(args.rows, truncate=False)
    elif "output_dir" not in parameters:
        write_parquet(result_df, join_path(args.output_dir, args.job))


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Start a Spark session, run one job and stop the session."""
    args = parse_arguments(argv, modules)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cellweave").setLevel(logging.INFO)
    spark = build_session(f"cellweave-{args.job}", args.master, dict(args.conf))
    try:
        run(spark, args)
    finally:
        spark.stop()


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    required = {
        name for name, param in parameters.items() if param.default is param.empty
    }
    parser.set_defaults(function=job)
    add = parser.add_argument
    add("--master", help="cluster address; else SPARK_MASTER, spark-submit's, or local")
    if "data_dir" in parameters:
        add(
            "--input",
            dest="data_dir",
            required="data_dir" in required,
            help="where to read",
        )
    add(
        "--output",
        dest="output_dir",
        required="output_dir" in required,
        help="where to write",
    )
    add("--conf", action="append", default=[], type=_setting, metavar="KEY=VALUE")
    add("--rows", type=int, default=40, help="rows to print when there is no --output")
    if "period" in parameters:
        period_kwargs = {"type": datetime.fromisoformat, "default": argparse.SUPPRESS}
        add(
            "--start",
            **period_kwargs,
            metavar="ISO_TIME",
            help="leave out earlier records",
        )
        add(
            "--end",
            **period_kwargs,
            metavar="ISO_TIME",
            help="leave out records from then on",
        )
    for name, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            converter, metavar = _get_option_parser(parameter.annotation)
            add(
                "--" + name.replace("_", "-"),
                type=converter,
                metavar=metavar,
                required=name in required,
                default=parameter.default,
                help=None if name in required else "default: %(default)s",
            )


def _get_option_parser(annotation: Any) -> tuple[Callable[[str], Any], str | None]:
    """Return the argparse type converter and metavar for a type annotation."""
    option_type = (get_args(annotation) or (annotation,))[0]
    return {
        date: (date.fromisoformat, "YYYY-MM-DD"),
        datetime: (datetime.fromisoformat, "ISO_TIME"),
        timedelta: (_duration, "90s|30m|2h|1d"),
        Plane: (lambda text: Plane.at_latitude(float(text)), "LATITUDE"),
    }.get(option_type, (option_type, None))


def _duration(text: str) -> timedelta:
    if text[-1:] not in TIME_UNITS:
        raise argparse.ArgumentTypeError(
            f"expected a number and s, m, h or d, got {text!r}"
        )
    return timedelta(**{TIME_UNITS[text[-1]]: float(text[:-1])})


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
