"""Command-line interface with one subcommand per job, taking sources and targets as arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tickgate.cli import commands
from tickgate.cli.options import OPTION_GROUPS, Options
from tickgate.plans.index import describe_plans
from tickgate.session import build_session

# Maps each subcommand to its handler and its space-separated option groups.
COMMANDS: dict[str, tuple[Callable[[Options], None], str]] = {
    "fetch": (commands.run_fetch, "path symbols service run"),
    "produce": (commands.run_produce, "input path topic load changes"),
    "poll": (commands.run_poll, "path symbols service topic schedule changes"),
    "republish": (commands.run_republish, "input path topic load"),
    "load": (commands.run_load, "path topic symbols store namespace consumer schedule"),
    "follow": (commands.run_follow, "follower path topic schedule"),
    "pipeline": (
        commands.run_pipeline,
        "input path topic symbols store namespace load",
    ),
    "backfill": (commands.run_backfill, "input path symbols store"),
    "recover": (commands.run_recover, "path symbols store"),
    "refill": (commands.run_refill, "input path symbols store"),
    "repair": (commands.run_repair, "input path symbols store repair"),
    "publish": (commands.run_publish, "input path"),
    "sync-catalog": (commands.run_sync_catalog, "path service"),
    "deliver": (commands.run_deliver, "input path service"),
    "alert": (commands.run_alert, "input path schedule"),
    "maintain": (commands.run_maintain, "derived input path"),
    "export": (commands.run_export, "input path store load"),
    "plan": (commands.run_plan, "plan input"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="tickgate", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, groups) in COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for group in groups.split():
            for flag, kwargs in OPTION_GROUPS[group].items():
                subparser.add_argument(flag, **kwargs)
    plan_parser = subparsers.choices["plan"]
    plan_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    plan_parser.epilog = f"plans:\n{describe_plans()}"
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickgate").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"tickgate {args.command}")
    args.run(Options(spark=spark, **vars(args)))
