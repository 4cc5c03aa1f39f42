"""Revision history of the rule file, with one row per saved revision."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

# Sort keys that order revisions from oldest to newest.
REVISION_ORDER = ("saved_at", "revision_id")


def with_version(revisions: DataFrame) -> DataFrame:
    """Add `version`, counting from 1 for the oldest, and `n_versions`, the number of revisions.

    The unpartitioned window is safe because revisions are saved manually, so their number does
    not grow with the volume of readings.
    """
    window = Window.orderBy(*REVISION_ORDER)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return revisions.withColumns(
        {
            "version": row_number().over(window),
            "n_versions": F.count("*").over(full_window),
        }
    )


def get_latest_revisions(revisions: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` revisions, newest first."""
    return revisions.orderBy(*map(desc, REVISION_ORDER)).limit(count)
