"""Command-line interface with one subcommand per job; a job's keyword-only arguments become its options."""

import argparse
from collections.abc import Sequence
from datetime import datetime
from inspect import Parameter, getdoc, signature
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from stallbook.loading.layout import with_clustered_copies
from stallbook.plans.listings import get_first_page, get_page_size
from stallbook.plans.registry import JOBS, Job
from stallbook.session import build_session
from stallbook.sources.changes import Replace
from stallbook.sources.shop import Shop
from stallbook.sources.store import Store
from stallbook.streaming.runner import StreamOptions


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    result_df = run_job(spark, args)
    num_rows = get_page_size(args.job) if args.rows is None else args.rows
    get_first_page(args.job, result_df, num_rows).show(num_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each registered job."""
    parser = argparse.ArgumentParser(
        prog="stallbook", description="Marketplace reports and jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        parameters = signature(job).parameters
        if "source" in parameters:
            subparser.add_argument(
                "--input", required=True, help="folder of the exported tables"
            )
            subparser.add_argument(
                "--state",
                help="read tables as changed by the jobs that wrote to this folder",
            )
            subparser.add_argument(
                "--clustered",
                help="read the clustered and narrow copies in this folder",
            )
        if "output" in parameters:
            subparser.add_argument(
                "--output", required=True, help="folder that the job writes to"
            )
        else:
            subparser.add_argument(
                "--output", help="store the whole result in this folder"
            )
        subparser.add_argument("--rows", type=int, help="number of rows to print")
        subparser.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
        for option in _get_job_options(job):
            _add_option(subparser, option)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by ``args``; a report is saved only if an output directory is given."""
    job = JOBS[args.job]
    parameters = signature(job).parameters
    kwargs = {
        option.name: _get_option_value(option, args) for option in _get_job_options(job)
    }
    if "source" in parameters:
        kwargs["source"] = _load_shop(spark, args)
    if "output" in parameters:
        return job(spark, output=args.output, **kwargs)
    result_df = job(spark, **kwargs)
    if args.output is None:
        return result_df
    store = Store(spark, args.output)
    store.commit([Replace(args.job, result_df)])
    return store.read(args.job)


def _load_shop(spark: SparkSession, args: argparse.Namespace) -> Shop:
    shop = Shop.open(spark, args.input, args.state)
    return (
        with_clustered_copies(shop, Store(spark, args.clustered))
        if args.clustered
        else shop
    )


def _get_job_options(job: Job) -> list[Parameter]:
    return [
        option
        for option in signature(job).parameters.values()
        if option.kind is Parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, option: Parameter) -> None:
    option_type = option.annotation
    if option_type is StreamOptions:
        parser.add_argument(
            "--files-per-batch", type=int, help="most files in one micro-batch"
        )
        parser.add_argument(
            "--interval",
            help="keep running, looking for files this often, e.g. '1 minute'",
        )
        return
    flag = f"--{option.name.replace('_', '-')}"
    if option_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=option.default
        )
        return
    if isinstance(option_type, UnionType):
        option_type = get_args(option_type)[0]
    is_list = get_origin(option_type) is Sequence
    if is_list:
        (option_type,) = get_args(option_type)
    required = option.default is Parameter.empty
    parser.add_argument(
        flag,
        type=datetime.fromisoformat if option_type is datetime else option_type,
        nargs="+" if is_list else None,
        required=required,
        default=option.default,
        help=None if required else "default: %(default)s",
    )


def _get_option_value(option: Parameter, args: argparse.Namespace) -> object:
    if option.annotation is StreamOptions:
        return StreamOptions(args.files_per_batch, args.interval)
    return getattr(args, option.name)
