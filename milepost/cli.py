"""Command-line interface for running batch and streaming reports on a text feed, or any plan on a data folder."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from milepost.jobs import reports as jobs
from milepost.plans.catalog import discover_plans
from milepost.reports import SpeedZone
from milepost.session import build_session
from milepost.sources import storage
from milepost.sources.tables import write_table
from milepost.streaming import reports as streams

# Required flags, each mapped to (job parameter, type, help text).
INPUT_ARGS = {
    "--input": (
        "input_path",
        str,
        "text file or folder; for a stream, the folder of deliveries",
    )
}
OUTPUT_ARGS = {"--output": ("output_path", str, "folder to write")}
SPEED_OUTPUT_ARGS = {
    "--averages": ("averages_path", str, "folder for every vehicle's hourly average"),
    "--fastest": (
        "fastest_path",
        str,
        "folder for the fastest vehicle per hour and expressway",
    ),
}
SEGMENT_ARGS = {"--segment": ("segment", int, "segment whose speeds are averaged")}
ZONE_ARGS = {
    "--speed-limit": ("speed_limit", int, "highest allowed average, in mph"),
    "--window": ("window_s", int, "seconds over which speeds are averaged"),
    "--start-segment": ("start_seg", int, "first segment of the stretch"),
    "--end-segment": ("end_seg", int, "last segment of the stretch"),
}

BATCH_COMMANDS = {
    "exit-counts": (jobs.run_exit_lane_counts, INPUT_ARGS | OUTPUT_ARGS),
    "speeders": (jobs.run_speeding_report, INPUT_ARGS | OUTPUT_ARGS | ZONE_ARGS),
    "segment-speeds": (
        jobs.run_segment_speeds,
        INPUT_ARGS | SPEED_OUTPUT_ARGS | SEGMENT_ARGS,
    ),
    "all-reports": (
        jobs.run_all_reports,
        INPUT_ARGS | OUTPUT_ARGS | ZONE_ARGS | SEGMENT_ARGS,
    ),
}
STREAM_COMMANDS = {
    "stream-exit-counts": (streams.stream_exit_lane_counts, INPUT_ARGS | OUTPUT_ARGS),
    "stream-speeders": (
        streams.stream_speeding_report,
        INPUT_ARGS | OUTPUT_ARGS | ZONE_ARGS,
    ),
    "stream-segment-speeds": (
        streams.stream_segment_speeds,
        INPUT_ARGS | SPEED_OUTPUT_ARGS | SEGMENT_ARGS,
    ),
}


def run_plan(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None
) -> None:
    """Run a plan on a data folder, and store its result as Parquet or show its first rows."""
    plan = discover_plans()[name]
    if output_path:
        storage.require_new_paths(spark, [output_path])
        write_table(plan(spark, data_dir), output_path)
    else:
        plan(spark, data_dir).show(truncate=80)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="milepost", description="Highway traffic analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable, **options) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(job),
            description=_docstring_summary(job),
            **options,
        )
        subparser.set_defaults(job=job)
        return subparser

    for name, (job, flags) in (BATCH_COMMANDS | STREAM_COMMANDS).items():
        add_argument = add_command(name, job).add_argument
        for flag, (parameter, arg_type, help_text) in flags.items():
            add_argument(
                flag, dest=parameter, type=arg_type, required=True, help=help_text
            )
        add_argument(
            "--quarantine", dest="quarantine_path", help="folder for invalid lines"
        )
        add_argument("--strict", action="store_true", help="fail on an invalid line")
        if name in STREAM_COMMANDS:
            add_argument(
                "--checkpoint",
                dest="checkpoint_path",
                help="folder from which the stream resumes",
            )
            add_argument(
                "--allowed-lateness",
                dest="allowed_lateness_s",
                type=int,
                default=0,
                help="in seconds",
            )
            add_argument(
                "--keep-open",
                dest="end_of_input",
                action="store_false",
                help="more deliveries will come",
            )
            add_argument("--state-partitions", type=int, help="fixed by the first run")

    plans = dict(sorted(discover_plans().items()))
    plans_help = "plans:\n" + "\n".join(
        f"  {name:32}{_docstring_summary(plan)}" for name, plan in plans.items()
    )
    plan_parser = add_command(
        "plan",
        run_plan,
        epilog=plans_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    plan_parser.add_argument(
        "name", choices=plans, metavar="name", help="one of the plans below"
    )
    plan_parser.add_argument(
        "--data", dest="data_dir", required=True, help="folder of the input tables"
    )
    plan_parser.add_argument(
        "--output", dest="output_path", help="Parquet folder to write"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    try:
        if "speed_limit" in arguments:
            arguments["zone"] = SpeedZone(
                **{field.name: arguments.pop(field.name) for field in fields(SpeedZone)}
            )
        job(build_session(), **arguments)
    except (AnalysisException, OSError, ValueError) as error:
        print(f"milepost: {error}", file=sys.stderr)
        return 1
    return 0


def _docstring_summary(function: Callable) -> str:
    """Return the first sentence of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0].split(". ")[0].rstrip(".")
