"""Match threshold rules against means and route the matches to topics.

A rule defines one open interval per metric, and these are the *alerting* ranges: the rule
matches if either mean lies strictly inside. The pair -999, -999 disables a metric only because
the interval is empty, so a single -999 is an ordinary bound.

Matching is a binned range join. Each metric's range is split into bands, each rule is exploded
to every band it overlaps, and each mean is joined on its own band. The result is a hash join
whose cost scales with the number of rules near a value, not the size of the rule table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from airwarden.functions.metrics import MEAN_COLUMN_BY_METRIC, METRICS, has
from airwarden.operators.joins import fits_broadcast, lookup_join
from airwarden.schemas import RULE_COLUMNS

Routes = Mapping[str, Sequence[str]]

# The topic that each alert code is published to. Other codes are not published.
DEFAULT_ROUTES: Routes = {
    "humidity_alerts": ("101", "102"),
    "temperature_alerts": ("103", "104"),
}

# The built-in rules, in the column order of a rule file.
DEFAULT_RULES = (
    (1, 0, 40, -999, -999, "101", "It's too dry"),
    (2, 60, 100, -999, -999, "102", "It's too wet"),
    (3, -999, -999, -300, 30, "103", "It's too cold"),
    (4, -999, -999, 40, 300, "104", "It's too hot"),
)

BOUND_COLUMNS = ("humidity_min", "humidity_max", "temperature_min", "temperature_max")

# Values outside this range are clamped to the first or last band.
_BANDED_RANGE = (-64, 128)
_BAND_WIDTH = 4


def default_rules(spark: SparkSession) -> DataFrame:
    """Return the four built-in rules: too dry, too wet, too cold and too hot."""
    schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in RULE_COLUMNS.items()
    )
    rows = [struct(*map(lit, rule)).cast(f"struct<{schema}>") for rule in DEFAULT_RULES]
    return spark.tvf.inline(array(*rows))


def has_nonempty_interval(metric: str) -> Column:
    """Return whether a rule's interval for `metric` is non-empty. Never null."""
    return expr(_nonempty_interval_sql(metric))


def can_fire() -> Column:
    """Return whether a rule could match any mean. Never null."""
    return expr(" OR ".join(map(_nonempty_interval_sql, METRICS)))


def matches_metric(metric: str, mean_prefix: str = "", rule_prefix: str = "") -> Column:
    """Return whether the mean of `metric` lies strictly inside a rule's interval. Never null.

    The prefixes select which columns to use when a row has several sets of means or bounds.
    """
    mean = mean_prefix + MEAN_COLUMN_BY_METRIC[metric]
    bounds = rule_prefix + metric
    in_range_sql = f"({bounds}_min < {mean} AND {mean} < {bounds}_max) IS TRUE"
    return expr(f"{in_range_sql} AND {_nonempty_interval_sql(bounds)}")


def rule_predicate(mean_prefix: str = "", rule_prefix: str = "") -> Column:
    """Whether a rule matches on either metric. Never null."""
    temperature, humidity = (
        matches_metric(metric, mean_prefix, rule_prefix) for metric in METRICS
    )
    return temperature | humidity


def _nonempty_interval_sql(bounds: str) -> str:
    # Spark sorts NaN above every number, but a NaN bound must match nothing.
    return f"({bounds}_min < {bounds}_max AND NOT isnan({bounds}_max)) IS TRUE"


def _band(metric: str, value_col: str) -> Column:
    """Return the band ID for `value_col`: even for temperature, odd for humidity."""
    low, high = _BANDED_RANGE
    clamped = f"least(greatest({value_col}, {low}), {high})"
    return expr(f"floor({clamped} / {_BAND_WIDTH}) * 2 + {METRICS.index(metric)}")


def _explode_bands(rules: DataFrame) -> DataFrame:
    band_ranges = [
        when(
            has_nonempty_interval(metric),
            sequence(
                _band(metric, f"{metric}_min"), _band(metric, f"{metric}_max"), lit(2)
            ),
        ).otherwise(array())
        for metric in METRICS
    ]
    return rules.withColumn("band", explode(concat(*band_ranges)))


def _join_on_band(
    means: DataFrame, banded_rules: DataFrame, on: Sequence[str], can_broadcast: bool
) -> DataFrame:
    bands = array(
        *[_band(metric, mean) for metric, mean in MEAN_COLUMN_BY_METRIC.items()]
    )
    # A rule that matches both metrics would join twice; keep only the temperature match.
    is_match = when(col("band") % 2 == 0, matches_metric("temperature")).otherwise(
        matches_metric("humidity") & ~matches_metric("temperature")
    )
    banded_means = means.withColumn("band", explode(bands))
    return lookup_join(
        banded_means,
        banded_rules,
        ["band", *on],
        condition=is_match,
        small=can_broadcast,
    ).drop("band")


def match_rules(
    means: DataFrame, rules: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each row of `means` (`t_avg`, `h_avg`) to its matching rules, keeping all columns.

    Duplicate rules produce duplicate matches; a rule that matches both metrics appears once.
    `on` lists additional equi-join keys.
    """
    banded_rules = _explode_bands(rules)
    return _join_on_band(means, banded_rules, on, fits_broadcast(banded_rules))


def match_codes(
    means: DataFrame, rules: DataFrame, label: Sequence[str] = ("code",)
) -> DataFrame:
    """Match `means` against `rules`, deduplicated to one row per input row and code.

    `label` names the rule columns that make up a code; rules with a null in them are ignored.
    Among a code's matching rules, only the one with the lowest bounds is kept. Using an anti
    join for this avoids shuffling the means and keeps the step stateless on a stream.
    """
    distinct_rules = (
        rules.filter(has(*label) & can_fire()).select(*label, *BOUND_COLUMNS).distinct()
    )
    banded_rules = _explode_bands(distinct_rules)
    can_broadcast = fits_broadcast(banded_rules)
    bound_aliases = {bound: f"rival_{bound}" for bound in BOUND_COLUMNS}
    has_lower_match = rule_predicate(rule_prefix="rival_") & (
        array(*bound_aliases.values()) < array(*BOUND_COLUMNS)
    )
    matches = _join_on_band(means, banded_rules, (), can_broadcast)
    other_rules = distinct_rules.withColumnsRenamed(bound_aliases)
    return lookup_join(
        matches, other_rules, label, "left_anti", has_lower_match, can_broadcast
    ).drop(*BOUND_COLUMNS)


def topic_for_code(routes: Routes = DEFAULT_ROUTES) -> Column:
    """Map the `code` column to its topic by exact string match, or to null if it has no route."""
    topic = lit(None).cast("string")
    for name, codes in reversed(list(routes.items())):
        topic = when(col("code").isin(*codes), name).otherwise(topic)
    return topic


def route(df: DataFrame, routes: Routes = DEFAULT_ROUTES) -> DataFrame:
    """Set `topic` on rules or alerts by their code, and drop those whose code has no topic."""
    return df.withColumn("topic", topic_for_code(routes)).filter(has("topic"))


def build_routed_alerts(
    means: DataFrame, rules: DataFrame, routes: Routes = DEFAULT_ROUTES
) -> DataFrame:
    """Build the alerts to publish: `means` with each match's `topic`, `code` and `message`."""
    matches = match_rules(means, route(rules, routes))
    return matches.select("topic", *means.columns, "code", "message")
