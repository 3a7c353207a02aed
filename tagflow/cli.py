"""Run a tagflow job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tagflow.execution import SESSION_SETTINGS
from tagflow.jobs import JOBS, is_streaming
from tagflow.plans.feeds import print_topic, status_from_feeds
from tagflow.plans.wire import send_table
from tagflow.sinks.tables import TableStore
from tagflow.streaming.apps import run_rekey_app, run_status_app
from tagflow.streaming.merchant_app import run_merchant_table_app
from tagflow.streaming.roster_app import run_roster_app
from tagflow.streaming.run import StreamRun

# The applications and tools take a separate argument per input instead of a data directory.
COMMANDS = {
    **JOBS,
    "rekey_app": run_rekey_app,
    "status_app": run_status_app,
    "roster_app": run_roster_app,
    "merchant_table_app": run_merchant_table_app,
    "status_from_json_files": status_from_feeds,
    "print_topic": print_topic,
    "send_table": send_table,
}

_HELP = {
    "data": "folder with the input tables",
    "output": "folder for the job's tables",
    "checkpoint": "folder from which the job resumes after a stop",
    "merchants": "merchant topic: kafka://host:port/topic or landed files",
    "tags": "tag topic: kafka://host:port/topic or landed files",
    "topic": "kafka://host:port/topic or a folder of messages",
    "table": "name of a table in the output folder",
    "merchant_feed": "folder with merchant JSON lines",
    "tag_feed": "folder with tag JSON lines",
    "feed": "text files to load instead of the landed lines",
    "forward_to": "Kafka address or folder to which the output is also sent as messages",
    "composite_keys": "add the member to the key of forwarded messages, for consumers that compact by key",
    "interval": "keep running, with a batch this often, such as '10 seconds'",
    "batch_bytes": "most input bytes per batch",
    "batch_files": "most input files per batch",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("job")
    job = COMMANDS[name]
    if is_streaming(job):
        options["run"] = StreamRun(
            **{field.name: options.pop(field.name) for field in fields(StreamRun)}
        )
    spark = (
        SparkSession.builder.appName(f"tagflow {name}")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    if "output" in options and "output" not in inspect.signature(job).parameters:
        TableStore(spark, options.pop("output")).write(name, job(spark, **options))
    else:
        job(spark, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tagflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(COMMANDS.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, job)
    return parser


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a required option for each of the job's locations and an optional one for each setting."""
    parameters = dict(inspect.signature(job).parameters)
    if is_streaming(job):
        parameters |= inspect.signature(StreamRun).parameters
    parser.add_argument("--output", required=True, type=_location, help=_HELP["output"])
    for name, parameter in parameters.items():
        if name in ("spark", "run", "output"):
            continue
        flag = f"--{name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            parser.add_argument(flag, required=True, type=_location, help=_HELP[name])
        elif parameter.annotation is bool:
            parser.add_argument(flag, action="store_true", help=_HELP[name])
        else:
            arg_type = {int: int, int | None: int, float: float}.get(
                parameter.annotation, str
            )
            help_text = _HELP.get(name, "default: %(default)s")
            parser.add_argument(
                flag, type=arg_type, default=parameter.default, help=help_text
            )


def _location(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("a location cannot be empty")
    return text
