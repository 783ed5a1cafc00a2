"""Run any job from the command line: ``python -m earshot <job> <source> [options]``.

CLI arguments are generated from each job's signature, and help text from its docstring.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from earshot import jobs
from earshot.functions.utc import as_utc
from earshot.plans.tenancy import tenant_folder, scope_source_to_tenant
from earshot.plans.warehouse.built import with_built_models
from earshot.session import build_session, cleanup_intermediates
from earshot.sizing import auto_size_shuffles
from earshot.sources.warehouse import Warehouse

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(jobs, name) for name in jobs.__all__
}


def _parse_timestamp(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else as_utc(datetime.fromisoformat(text))


def _parse_date(text: str) -> date:
    return datetime.now(UTC).date() if text == "today" else date.fromisoformat(text)


def _argparse_options(annotation: object) -> dict:
    """Return the ``add_argument`` options for a type annotation."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _argparse_options(next(arg for arg in type_args if arg is not NoneType))
    if origin is Sequence:
        return _argparse_options(type_args[0]) | {"nargs": "*"}
    if origin is Literal:
        return {"choices": type_args}
    if annotation is bool:
        return {"action": "store_true"}
    return {
        "type": {datetime: _parse_timestamp, date: _parse_date}.get(
            annotation, annotation
        )
    }


def _reads_tables(parameters: Sequence[inspect.Parameter]) -> bool:
    names = {parameter.name for parameter in parameters}
    return "source" in names and "live" not in names


def _add_source_options(subparser: argparse.ArgumentParser) -> None:
    group = subparser.add_mutually_exclusive_group()
    group.add_argument(
        "--models-from",
        metavar="WAREHOUSE_DIR",
        help="use the dimensions and the fact built there instead of deriving them",
    )
    group.add_argument(
        "--only-tenant",
        metavar="TENANT",
        help="hide the rows of all other tenants from the job",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="earshot", description="Podcast listening analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            options = _argparse_options(parameter.annotation)
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                help_text = "default: %(default)s" if parameter.default else None
                subparser.add_argument(
                    flag, default=parameter.default, help=help_text, **options
                )
        if _reads_tables(parameters):
            _add_source_options(subparser)
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
    return parser


class _ErrorCountHandler(logging.Handler):
    def __init__(self) -> None:
        super().__init__(logging.ERROR)
        self.errors = 0

    def emit(self, record: logging.LogRecord) -> None:
        self.errors += 1


def _run_job(
    spark: SparkSession,
    job: str,
    output: str | None,
    show: int,
    models_from: str | None = None,
    only_tenant: str | None = None,
    **arguments: object,
) -> None:
    if models_from:
        arguments["source"] = with_built_models(
            arguments["source"], Warehouse(spark, models_from)
        )
    if only_tenant is not None:
        arguments["source"] = scope_source_to_tenant(
            spark, arguments["source"], only_tenant
        )
        if arguments.get("warehouse_dir"):
            arguments["warehouse_dir"] = tenant_folder(
                arguments["warehouse_dir"], only_tenant
            )
    result_df = JOBS[job](spark, **arguments)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(show, truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if it logged an error and continued, otherwise 0."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("earshot")
    error_counter = _ErrorCountHandler()
    logger.setLevel(logging.INFO)
    logger.addHandler(error_counter)
    spark = build_session()
    try:
        with auto_size_shuffles(spark), cleanup_intermediates(spark):
            _run_job(spark, **arguments)
    finally:
        logger.removeHandler(error_counter)
    return 1 if error_counter.errors else 0
