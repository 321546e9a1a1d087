"""Command-line interface: `python -m dealsieve JOB --input FOLDER [--output FOLDER]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dealsieve.plans import (
    audits,
    evaluation,
    ingestion,
    monitoring,
    pitches,
    preparation,
    profiling,
    releases,
    scoring,
    tracking,
    training,
)
from dealsieve.session import build_session
from dealsieve.sources.output import Output
from dealsieve.streaming import outcomes, predictions, requests
from dealsieve.streaming.runner import Pace

JOB_MODULES = (
    ingestion,
    profiling,
    pitches,
    preparation,
    training,
    evaluation,
    audits,
    releases,
    tracking,
    scoring,
    monitoring,
    requests,
    predictions,
    outcomes,
)

IMPORTABLE_TABLES = (
    "startups",
    "pitches",
    "stage_ranges",
    "applicants",
    "model_scores",
    "prediction_log",
    "outcomes",
)

# Job keyword parameters that are exposed as CLI options.
OPTIONS = {
    "model_dir": {"help": "folder of the deployed model (default: the input folder)"},
    "experiment": {"help": "name under which runs are recorded"},
    "table": {"choices": IMPORTABLE_TABLES, "help": "input table that the files hold"},
    "size": {"type": int, "help": "number of rows to draw"},
    "seed": {"type": int, "help": "seed of the draw"},
}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="dealsieve", description="Screen young companies with Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        summary = description.partition("\n\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument("--output", help="folder to write to")
        subparser.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
        for option, parameter in inspect.signature(job).parameters.items():
            if option in OPTIONS:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    default=parameter.default,
                    **OPTIONS[option],
                )
            elif option == "pace":
                subparser.add_argument(
                    "--interval",
                    help='keep running, with a batch every "5 minutes" or the like',
                )
                subparser.add_argument(
                    "--files-per-batch",
                    type=int,
                    help="most files to take into one batch",
                )
    return parser


def run(spark: SparkSession, argv: Sequence[str] | None = None) -> None:
    """Run one job and show its first rows.

    With `--output`, the result of a job that doesn't write its own output is saved as `<output>/<job>.parquet`.
    """
    args = build_parser().parse_args(argv)
    job = get_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    options = {
        option: getattr(args, option) for option in OPTIONS if option in parameters
    }
    if "pace" in parameters:
        options["pace"] = Pace(args.interval, args.files_per_batch)
    if "output_dir" in parameters:
        options["output_dir"] = args.output
    result = job(spark, args.input, **options)
    if args.output and "output_dir" not in parameters:
        result = Output(spark, args.output).table(args.job, result)
    result.show(truncate=40)


def main() -> None:
    """Validate the arguments, then start a Spark session and run the requested job."""
    master = build_parser().parse_args().master
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dealsieve").setLevel(logging.INFO)
    with build_session(master) as spark:
        run(spark)
