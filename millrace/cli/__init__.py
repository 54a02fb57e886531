"""Command-line interface. Each command is a function whose parameters define its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.cli import batch, streams
from millrace.session import build_session
from millrace.sources.connectors import ObjectStore
from millrace.streaming.runs import Run, run_until_stopped

DEFAULT_TRIGGER = "30 seconds"


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    common_parser = argparse.ArgumentParser(add_help=False)
    session_group = common_parser.add_argument_group("session")
    session_group.add_argument(
        "--master", help="default: whatever spark-submit was given"
    )
    session_group.add_argument(
        "--conf", action="append", default=[], metavar="KEY=VALUE"
    )
    session_group.add_argument(
        "--s3-endpoint", help="the object store behind s3a:// paths"
    )
    session_group.add_argument(
        "--s3-access-key", help="default: the usual credential chain"
    )
    session_group.add_argument("--s3-secret-key")
    session_group.add_argument(
        "--s3-path-style", action=argparse.BooleanOptionalAction, default=True
    )

    parser = argparse.ArgumentParser(
        "millrace", description="Batch and streaming data jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*streams.COMMANDS, *batch.COMMANDS):
        name = command.__name__.replace("_", "-")
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=doc, description=doc
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def session_settings(args: argparse.Namespace) -> dict[str, str]:
    """Build the Spark configuration from the parsed ``args``."""
    settings = batch.parse_key_values(args.conf)
    if args.s3_endpoint:
        credentials = args.s3_access_key, args.s3_secret_key
        store = ObjectStore(args.s3_endpoint, *credentials, args.s3_path_style)
        settings = store.options() | settings
    return settings


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected command, then show its DataFrame or await its streaming queries."""
    arg_values = vars(args) | {"spark": spark}
    if "checkpoint" in arg_values:
        trigger_interval = None if args.once else args.every
        arg_values["run"] = Run(args.checkpoint, trigger_interval, args.batch_limit)
    parameters = inspect.signature(args.command).parameters
    result = args.command(**{name: arg_values[name] for name in parameters})
    if isinstance(result, DataFrame):
        result.show(100, truncate=False)
    elif result is not None:
        run_until_stopped(result)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    app_name = f"millrace {args.command.__name__}"
    spark = build_session(app_name, args.master, session_settings(args))
    try:
        execute(spark, args)
    finally:
        spark.stop()


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.annotation is Run:
            parser.add_argument(
                "--checkpoint", required=True, help="where progress is kept"
            )
            parser.add_argument(
                "--every", default=DEFAULT_TRIGGER, help="default: %(default)s"
            )
            parser.add_argument(
                "--once", action="store_true", help="end after the backlog"
            )
            parser.add_argument(
                "--batch-limit", type=int, help="only for jobs without a watermark"
            )
        elif parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                type=(
                    parameter.annotation
                    if parameter.annotation in (int, float)
                    else str
                ),
                nargs="+" if parameter.annotation == Sequence[str] else None,
                required=required,
                default=None if required else parameter.default,
                help=(
                    "default: %(default)s"
                    if not required and parameter.default
                    else None
                ),
            )
