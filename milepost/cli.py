"""Command-line interface: ``python -m milepost <job> --source ... [--output ...] [options]``.

Each job's options are generated from its function signature, so the two always stay in sync.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from milepost.errors import MilepostError
from milepost.jobs import JOBS, Job
from milepost.rules import AwardPolicy
from milepost.session import build_session
from milepost.sources.database import PartitionSpec, load_table
from milepost.sources.outputs import Outputs
from milepost.sources.records import open_source
from milepost.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

# When run from the CLI, a rejected load must produce a non-zero exit code.
_FIXED_PARAMS = {"raise_if_refused": True}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=")
    return key, value


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if name == "direct_programs":
        parser.add_argument(
            flag, nargs="+", type=_parse_key_value, default=default, metavar="TYPE=CIP"
        )
    elif name == "target_names":
        parser.add_argument(
            flag, nargs="+", type=_parse_key_value, default=(), metavar="TABLE=NAME"
        )
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(flag, nargs="+", default=default)
    elif default is None:
        parser.add_argument(flag)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def _options(job: Job) -> dict[str, object]:
    """Return the job parameters that are exposed as CLI options, mapped to their defaults."""
    return {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if name not in ("spark", "source", "output", "policy", *_FIXED_PARAMS)
        and not callable(parameter.default)
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="milepost", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--source", required=True, help="a folder, snapshot or jdbc: URL"
        )
        subparser.add_argument(
            "--names",
            nargs="+",
            type=_parse_key_value,
            default=(),
            metavar="TABLE=NAME",
            help="the source's own names for tables",
        )
        subparser.add_argument(
            "--splits",
            nargs="+",
            type=_parse_key_value,
            default=(),
            metavar="TABLE=COLUMN[:PARTS[:LOW:HIGH]]",
            help="how to divide tables into key ranges",
        )
        subparser.add_argument(
            "--cuts-from",
            metavar="SNAPSHOT",
            help="cut database tables as this snapshot did",
        )
        subparser.add_argument("--output", required=True, help="the folder to write to")
        subparser.add_argument(
            "--load-into",
            nargs=2,
            metavar=("URL", "TABLE"),
            help="also replace a database table",
        )
        for option, default in _options(job).items():
            _add_option(subparser, option, default)
        if "policy" in inspect.signature(job).parameters:
            for field in fields(AwardPolicy):
                _add_option(subparser, field.name, field.default)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job and write its result to the ``results/<job>`` table in the output directory."""
    job, job_args = JOBS[args.job], {**vars(args), **_FIXED_PARAMS}
    partition_specs = {table: PartitionSpec.parse(text) for table, text in args.splits}
    job_args["target_names"] = dict(job_args.get("target_names", ()))
    job_params = inspect.signature(job).parameters
    reads_point_files = (
        job_args.get("delimited") or job_params["source"].annotation is str
    )
    if not reads_point_files:
        table_names = dict(args.names)
        cuts_from = args.cuts_from
        job_args["source"] = open_source(
            spark, args.source, table_names, partition_specs, cuts_from
        )
    if "policy" in job_params:
        job_args["policy"] = AwardPolicy(
            *(job_args[field.name] for field in fields(AwardPolicy))
        )
    table = Outputs(spark, args.output).table(f"results/{args.job}")
    with scratch_scope(spark):
        result_df = job(
            spark,
            **{name: value for name, value in job_args.items() if name in job_params},
        )
        stored_df = table.replace(result_df)
    logger.info("the result of %s is in %s", args.job, *table.current_folders())
    if args.load_into:
        load_table(stored_df, *args.load_into)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, or 1 if the job rejected its parameters or data."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        run(SparkSession.getActiveSession() or build_session(args.job), args)
    except MilepostError as error:
        logger.error("%s stopped: %s", args.job, error)
        return 1
    return 0
