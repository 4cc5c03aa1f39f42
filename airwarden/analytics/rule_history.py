"""Reports on how rule file revisions affect alerts, evaluated against window means."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    when,
)

from airwarden.functions.metrics import MEAN_COLUMN_BY_METRIC, has
from airwarden.functions.times import DAY, floor_time
from airwarden.operators.ordered import with_running_aggregates
from airwarden.operators.revisions import REVISION_ORDER
from airwarden.operators.rule_csv import parse_rules
from airwarden.operators.rules import (
    BOUND_COLUMNS,
    DEFAULT_ROUTES,
    Routes,
    match_codes,
    match_rules,
    route,
)
from airwarden.sources.storage import snapshot


def compute_revision_impact(means: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count firing windows gained, lost and kept per code between consecutive revisions."""
    # Revisions are saved manually, so there are few enough to sort in a single partition.
    window_spec = Window.orderBy(*REVISION_ORDER)
    has_predecessor = lag("revision_id").over(window_spec).isNotNull()
    rule_files = revisions.select(
        lead("revision_id").over(window_spec).alias("replaced_by"),
        when(has_predecessor, col("revision_id")).alias("introduced_by"),
        "csv_text",
    )
    # Each rule is evaluated for two edits: the one that replaced it and the one that introduced it.
    edits = posexplode(array("replaced_by", "introduced_by")).alias(
        "is_new", "revision_id"
    )
    rules = snapshot(
        parse_rules(rule_files)
        .select(edits, "code", *BOUND_COLUMNS)
        .filter(has("revision_id", "code"))
    )

    matches = match_codes(means, rules, label=("revision_id", "code", "is_new"))
    match_flags = matches.groupBy("revision_id", "code", "window_start").agg(
        (F.min("is_new") == 0).alias("before"), (F.max("is_new") == 1).alias("after")
    )
    fired_before = col("before")
    fired_after = col("after")
    return (
        match_flags.unionByName(
            rules.select("revision_id", "code"), allowMissingColumns=True
        )
        .groupBy("revision_id", "code")
        .agg(
            count_if(fired_after & ~fired_before).alias("n_gained"),
            count_if(fired_before & ~fired_after).alias("n_lost"),
            count_if(fired_before & fired_after).alias("n_kept"),
        )
    )


def compute_alerts_as_of(
    means: DataFrame, revisions: DataFrame, routes: Routes = DEFAULT_ROUTES
) -> DataFrame:
    """Compute each window's alerts using the rule revision in effect at the window end.

    The as-of join unions revision and window-end events into one timeline and forward-fills the
    latest revision. Each window is then matched against that revision's rules only.
    """

    def build_event(time_col: str, is_window: bool, revision_id: Column) -> Column:
        fields = {
            "at": col(time_col),
            "is_window": lit(is_window),
            "revision_id": revision_id,
        }
        return struct(*[field.alias(name) for name, field in fields.items()]).alias(
            "event"
        )

    revision_events = revisions.select(
        build_event("saved_at", False, col("revision_id"))
    )
    window_events = snapshot(means).select("*", build_event("window_end", True, lit(0)))
    timeline = with_running_aggregates(
        window_events.unionByName(revision_events, allowMissingColumns=True),
        [],
        "event",
        floor_time("event.at", DAY),
        F.max,
        in_force=when(~col("event.is_window"), col("event")),
    )
    windows = timeline.filter(has("window_start", "in_force")).select(
        "window_start", "in_force.revision_id", *MEAN_COLUMN_BY_METRIC.values()
    )
    rules = route(parse_rules(revisions.select("revision_id", "csv_text")), routes)
    return match_rules(windows, snapshot(rules), on=["revision_id"]).select(
        "window_start",
        "revision_id",
        "topic",
        "code",
        "message",
        *MEAN_COLUMN_BY_METRIC.values()
    )
