"""Command-line interface. Master, memory and shuffle settings come from ``spark-submit`` or the Spark defaults."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendmart.catalog import SOURCE_BY_NAME
from lendmart.jobs import batch_jobs, stream_jobs
from lendmart.plans.reports import summarize_tables
from lendmart.plans.run import run_datamart
from lendmart.session import session_builder
from lendmart.sources.tables import log_table_size, write_table
from lendmart.streaming.job import LandingZone

_OPTION_TYPES = {date: date.fromisoformat, int: int}
_MAX_DISPLAY_ROWS = 50


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, skipping the first two, which all jobs of its type share."""
    return list(inspect.signature(job).parameters.values())[2:]


def _get_job_options(arguments: argparse.Namespace) -> dict[str, object]:
    return {
        parameter.name: getattr(arguments, parameter.name)
        for parameter in _get_job_parameters(arguments.job)
    }


def _add_job_subcommands(
    command: argparse.ArgumentParser,
    jobs: Mapping[str, Callable],
    common_parser: argparse.ArgumentParser,
) -> None:
    """Add a subcommand for each job, exposing its parameters as options."""
    subparsers = command.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        parser = subparsers.add_parser(
            name, parents=[common_parser], help=job.__doc__, description=job.__doc__
        )
        parser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            required = parameter.default is parameter.empty
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=_OPTION_TYPES.get(parameter.annotation, str),
                required=required,
                default=parameter.default,
                help=None if required else "default: %(default)s",
            )


def _parse_source_file(text: str) -> tuple[str, str]:
    source, _, file_name = text.partition("=")
    if source not in SOURCE_BY_NAME or not file_name:
        raise argparse.ArgumentTypeError(
            f"expected SOURCE=NAME with a source out of {', '.join(SOURCE_BY_NAME)}"
        )
    return source, file_name


def _show(result: DataFrame) -> None:
    result.show(_MAX_DISPLAY_ROWS, truncate=40)


def _build(spark: SparkSession, arguments: argparse.Namespace) -> None:
    layers = run_datamart(
        spark,
        arguments.source_dir,
        arguments.base,
        file_names=dict(arguments.file),
        infer_types=arguments.infer_types,
    )
    _show(summarize_tables(layers).orderBy("layer", "table_name"))


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result = arguments.job(spark, arguments.data_dir, **_get_job_options(arguments))
    if arguments.output:
        log_table_size(write_table(result, arguments.output))
    else:
        _show(result)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    landing = LandingZone(spark, arguments.landing_dir, arguments.files_per_batch)
    arguments.job(landing, arguments.folder, **_get_job_options(arguments)).start(
        arguments.every
    ).awaitTermination()


def make_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="lendmart", description="Features, labels and reports for a lender."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    build_parser = subparsers.add_parser(
        "build", help="build the bronze, silver and gold tables from CSV exports"
    )
    build_parser.set_defaults(command=_build)
    build_parser.add_argument(
        "source_dir",
        help="folder with a CSV file, or a folder of them, for each source",
    )
    build_parser.add_argument("base", help="base folder of the datamart")
    build_parser.add_argument(
        "--file",
        type=_parse_source_file,
        action="append",
        default=[],
        metavar="SOURCE=NAME",
        help="name of a source's file",
    )
    build_parser.add_argument(
        "--infer-types",
        action="store_true",
        help="infer the types of measures and further columns",
    )

    batch_options = argparse.ArgumentParser(add_help=False)
    batch_options.add_argument(
        "data_dir",
        help="folder of raw Parquet exports, or the base folder of a datamart",
    )
    batch_options.add_argument(
        "--output",
        help="store the result here as Parquet instead of showing its first rows",
    )
    run_parser = subparsers.add_parser("run", help="run a batch job")
    run_parser.set_defaults(command=_run)
    _add_job_subcommands(run_parser, batch_jobs(), batch_options)

    stream_options = argparse.ArgumentParser(add_help=False)
    stream_options.add_argument(
        "landing_dir",
        help="folder in which Parquet files arrive, with a subfolder per source",
    )
    stream_options.add_argument(
        "folder", help="folder for the tables and the checkpoint of this job"
    )
    stream_options.add_argument(
        "--every",
        help='keep running at an interval such as "5 minutes" instead of catching up',
    )
    stream_options.add_argument(
        "--files-per-batch",
        type=int,
        default=LandingZone.files_per_batch,
        help="default: %(default)s",
    )
    stream_parser = subparsers.add_parser("stream", help="run a streaming job")
    stream_parser.set_defaults(command=_stream)
    _add_job_subcommands(stream_parser, stream_jobs(), stream_options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = make_parser()
    arguments = parser.parse_args(argv)
    # Overwriting the output would delete the target table before the result is read from it.
    output, target = (getattr(arguments, name, None) for name in ("output", "target"))
    if output and target and f"{target}/".startswith(f"{output.rstrip('/')}/"):
        parser.error("--target must lie outside --output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lendmart").setLevel(logging.INFO)
    arguments.command(session_builder().getOrCreate(), arguments)
