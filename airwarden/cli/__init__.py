"""The `airwarden` CLI. The cluster and all Spark settings are configured via `spark-submit`."""

import sys
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from airwarden.cli.arguments import build_parser

_EXIT_FAILURE = 1
_EXIT_INTERRUPTED = 130


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 0 only if the job succeeded."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"airwarden {args.command}").getOrCreate()
    try:
        args.run(spark, args)
    except (PySparkException, OSError, ValueError) as error:
        print(f"airwarden {args.command}: {error}", file=sys.stderr)
        return _EXIT_FAILURE
    except KeyboardInterrupt:
        return _EXIT_INTERRUPTED
    return 0
