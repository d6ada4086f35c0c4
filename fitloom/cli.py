"""Run a job from the command line."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from fitloom.catalog import JOBS
from fitloom.session import build_session
from fitloom.sources.output import Output
from fitloom.sources.schemas import SchemaError

Job = Callable[..., DataFrame]


def run_job(
    spark: SparkSession,
    job: Job,
    input_dir: str,
    output: str | None = None,
    **options: object,
) -> DataFrame:
    """Run a job. If it does not write its own output, save its result under the job name in ``output``, if set."""
    if "output" in inspect.signature(job).parameters:
        return job(spark, input_dir, output, **options)
    return (
        Output(spark, output).table(job.__name__, job(spark, input_dir))
        if output
        else job(spark, input_dir)
    )


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fitloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", help="a name from 'fitloom list'")
    run_parser.add_argument(
        "--input", required=True, help="the folder with the input tables"
    )
    run_parser.add_argument("--output", help="the folder for the results")
    run_parser.add_argument(
        "--strict", action="store_true", help="stop at a cell that is no number"
    )
    run_parser.add_argument(
        "--model",
        metavar="FOLDER",
        help="use the model that an earlier run left in this output folder",
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    run_parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """List the jobs, or run one and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        lines = [
            f"{name:28} {inspect.getdoc(job).splitlines()[0]}\n"
            for name, job in jobs.items()
        ]
        sys.stdout.write("".join(lines).replace("``", ""))
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; see 'fitloom list'")
    options = {
        name: value for name in ("strict", "model") if (value := getattr(args, name))
    }
    for name in options.keys() - inspect.signature(jobs[args.job]).parameters.keys():
        parser.error(f"{args.job} does not take --{name}")
    spark = build_session(f"fitloom {args.job}", dict(args.conf))
    try:
        result_df = run_job(spark, jobs[args.job], args.input, args.output, **options)
    except (FileNotFoundError, SchemaError) as error:
        sys.exit(f"fitloom: {error}")
    if args.show:
        result_df.show(args.show, truncate=False)
