"""The commands' arguments and help texts."""

from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime

import airwarden
from airwarden.cli import commands
from airwarden.operators.windows import DEFAULT_WINDOW_CONFIG
from airwarden.operators.wire import READINGS_TOPIC
from airwarden.plans.catalog import all_queries
from airwarden.sources.numbered_topics import NumberedTopics
from airwarden.streaming.backlog import RECORDS_PER_BATCH
from airwarden.streaming.feed import ALERT_TOPICS

_LOCATION_HELP = f"a folder of topics, or {commands.KAFKA_SCHEME}HOST:PORT[,HOST:PORT]"

_KAFKA_AUTH_HELP = f"To sign in to Kafka, set {commands.USERNAME_VARIABLE} and {commands.PASSWORD_VARIABLE}."


def build_parser() -> ArgumentParser:
    """The parser of all commands. It sets `run` to the function that carries one out."""
    parser = ArgumentParser(prog="airwarden", description=airwarden.__doc__)
    parser.add_argument("--version", action="version", version=airwarden.__version__)
    choices = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable, *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        own = choices.add_parser(
            run.__name__.replace("_", "-"),
            help=_get_docstring_summary(run),
            description=_get_docstring_summary(run),
            formatter_class=RawDescriptionHelpFormatter,
        )
        own.set_defaults(run=run)
        for add_group in groups:
            add_group(own)
        return own

    alerts = command(commands.alerts, _sink, _kafka, _stream, _routes, _windows)
    _add_source_args(alerts, [READINGS_TOPIC])
    _rules(alerts, reloadable=True)
    _add_seconds_arg(
        alerts,
        "--lateness",
        DEFAULT_WINDOW_CONFIG.lateness_s,
        "how long a window stays open",
    )
    _add_seconds_arg(
        alerts,
        "--max-ahead",
        None,
        "ignore readings timed further ahead of their arrival",
    )

    flush = command(commands.flush, _sink, _kafka, _rules, _routes)
    flush.add_argument(
        "--checkpoint", required=True, help="the checkpoint of the stopped job"
    )

    feed = command(commands.feed, _kafka)
    _stream(feed, must_resume=False)
    _add_source_args(feed, ALERT_TOPICS)
    preview = "a preview on the console, which saves no position"
    feed.add_argument(
        "--output", help=f"the Parquet table to append to (default: {preview})"
    )

    publish = command(commands.publish, _readings, _sink, _kafka)
    publish.add_argument(
        "--topic", default=READINGS_TOPIC, help="(default: %(default)s)"
    )
    publish.add_argument(
        "--load-id", help="publish only once under this id, at the arrival times"
    )

    command(commands.backfill, _readings, _sink, _kafka, _rules, _routes, _windows)

    _add_source_args(command(commands.forward, _sink, _kafka, _stream, _routes), [])

    check_rules = command(commands.check_rules, _routes)
    check_rules.add_argument("path", help="a rule file, or a folder of them")

    command(commands.query, _query)
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.partition("\n")[0]


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not (name and equals):
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_key_value_arg(
    parser: ArgumentParser, flag: str, form: str, purpose: str
) -> None:
    note = f"{purpose}; may be repeated"
    parser.add_argument(
        flag, type=_pair, action="append", default=[], metavar=form, help=note
    )


def _add_seconds_arg(
    parser: ArgumentParser, flag: str, default: int | None, purpose: str
) -> None:
    note = purpose if default is None else f"{purpose} (default: {default})"
    parser.add_argument(flag, type=int, default=default, metavar="SECONDS", help=note)


def _readings(parser: ArgumentParser) -> None:
    parser.add_argument("--readings", required=True, help="a Parquet table of readings")


def _add_source_args(parser: ArgumentParser, topics: Sequence[str]) -> None:
    note = f"the topics to read (default: {' '.join(topics) or 'all in the folder'})"
    parser.add_argument("--source", required=True, help=_LOCATION_HELP)
    parser.add_argument(
        "--topics", nargs="+", default=topics, metavar="TOPIC", help=note
    )


def _sink(parser: ArgumentParser) -> None:
    parser.add_argument("--sink", required=True, help=_LOCATION_HELP)
    parser.add_argument(
        "--partitions",
        type=int,
        default=NumberedTopics.n_partitions,
        metavar="N",
        help="partitions of a topic in a folder (default: %(default)s); 0 for no positions",
    )


def _kafka(parser: ArgumentParser) -> None:
    parser.epilog = _KAFKA_AUTH_HELP
    _add_key_value_arg(
        parser, "--kafka-option", "NAME=VALUE", "an option for Spark's Kafka connector"
    )


def _stream(parser: ArgumentParser, must_resume: bool = True) -> None:
    parser.add_argument(
        "--checkpoint", required=must_resume, help="reuse this folder to resume"
    )
    parser.add_argument(
        "--catch-up", action="store_true", help="take what is there, then exit"
    )
    parser.add_argument(
        "--max-per-batch",
        type=int,
        default=RECORDS_PER_BATCH,
        metavar="N",
        help="records per micro-batch (default: %(default)s); 0 for all",
    )
    _add_seconds_arg(parser, "--interval", 0, "the time between micro-batches")


def _rules(parser: ArgumentParser, reloadable: bool = False) -> None:
    origin = parser.add_mutually_exclusive_group()
    origin.add_argument("--rules", help="a rule file (default: the built-in rules)")
    if reloadable:
        origin.add_argument(
            "--rule-folder", help="follow the newest accepted rule file here"
        )
    parser.add_argument(
        "--lenient-rules",
        action="store_true",
        help="read bad cells as null instead of failing",
    )


def _routes(parser: ArgumentParser) -> None:
    _add_key_value_arg(
        parser, "--route", "TOPIC=CODE,CODE", "replaces the standard routes"
    )


def _windows(parser: ArgumentParser) -> None:
    _add_seconds_arg(
        parser, "--window", DEFAULT_WINDOW_CONFIG.length_s, "the length of a window"
    )
    _add_seconds_arg(
        parser,
        "--slide",
        DEFAULT_WINDOW_CONFIG.slide_s,
        "the time between window starts",
    )


def _query(parser: ArgumentParser) -> None:
    queries = all_queries()
    listing = [
        f"  {name}\n      {_get_docstring_summary(query)}"
        for name, query in queries.items()
    ]
    parser.epilog = "\n".join(["queries:", *listing])
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--output", help="a new Parquet table for the result (default: print)"
    )
    parser.add_argument(
        "--split-at",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="the UTC time that parts training from testing, or a first run or load from the next",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: 20)"
    )
