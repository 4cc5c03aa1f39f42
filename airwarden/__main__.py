"""CLI entry point for `python -m airwarden` and `spark-submit`."""

import sys

from airwarden.cli import main

if __name__ == "__main__":
    sys.exit(main())
