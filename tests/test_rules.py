"""Tests for matching window means against rules and routing the resulting alerts."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from airwarden import schemas
from airwarden.operators.rules import default_rules, match_codes, match_rules, route
from tests.builders import table
from tests.comparison import assert_rows_equal

AVERAGES_SCHEMA = "n int, t_avg double, h_avg double"

EDGE_CASE_RULES = [
    (5, 70, 80, 50, 60, "201", "either metric"),
    (6, -999, -999, -999, 10, "202", "a lone sentinel is a bound"),
    (7, -999, -999, 10, -999, "203", "inverted"),
    (8, None, 100, None, None, "204", "a null bound"),
    (9, 95, 101, -999, -999, "A1", "not a number"),
    (10, 0, math.nan, math.nan, 99, "205", "NaN bounds"),
]

# (mean temperature, mean humidity, expected default rule codes, expected edge-case rule codes)
CASES = [
    (35, 50, [], []),
    (30, 40, [], []),
    (40, 60, [], []),
    (29.99, 39.99, ["101", "103"], []),
    (40.01, 60.01, ["102", "104"], []),
    (35, 0, [], []),
    (35, 100, [], ["A1"]),
    (300, 50, [], []),
    (-300, 50, [], ["202"]),
    (-999, -999, [], []),
    (55, 50, ["104"], ["201"]),
    (55, 75, ["102", "104"], ["201"]),
    (None, 75, ["102"], ["201"]),
    (math.nan, 50, [], []),
    (math.inf, -math.inf, [], []),
]


@pytest.mark.usefixtures("either_join")
def test_bounds_are_exclusive_and_either_metric_can_match(spark):
    means_df = table(
        spark, AVERAGES_SCHEMA, [(n, t, h) for n, (t, h, _, _) in enumerate(CASES)]
    )
    edge_case_rules_df = table(spark, schemas.RULE_SCHEMA, EDGE_CASE_RULES)
    for rules_df, codes_index in ((default_rules(spark), 2), (edge_case_rules_df, 3)):
        expected = [
            (n, code) for n, case in enumerate(CASES) for code in case[codes_index]
        ]
        assert_rows_equal(match_rules(means_df, rules_df).select("n", "code"), expected)


_value_strategy = (
    st.none()
    | st.floats()
    | st.sampled_from([-999.0, -64.0, -0.0, 0.0, 4.0, 40.0, 128.0])
)
_rule_strategy = st.tuples(
    _value_strategy,
    _value_strategy,
    _value_strategy,
    _value_strategy,
    st.sampled_from(["a", "A", "b", None]),
)


@pytest.mark.usefixtures("either_join")
@given(
    st.lists(st.tuples(_value_strategy, _value_strategy), min_size=30),
    st.lists(_rule_strategy, min_size=15),
)
def test_rule_matching_equals_brute_force_reference(spark, means, rules):
    def is_within_bounds(low, value, high):
        return None not in (low, value, high) and low < value < high

    rules = [(rule_id, *rule) for rule_id, rule in enumerate(rules + rules[:5])]
    expected = [
        (n, rule_id, code)
        for n, (t, h) in enumerate(means)
        for rule_id, h_min, h_max, t_min, t_max, code in rules
        if is_within_bounds(t_min, t, t_max) or is_within_bounds(h_min, h, h_max)
    ]
    means_df = table(
        spark, AVERAGES_SCHEMA, [(n, *pair) for n, pair in enumerate(means)]
    )
    rules_df = table(spark, schemas.RULE_SCHEMA, rules)
    assert_rows_equal(
        match_rules(means_df, rules_df).select("n", "id", "code"), expected
    )
    expected_codes = {(n, code) for n, _, code in expected if code is not None}
    assert_rows_equal(
        match_codes(means_df, rules_df).select("n", "code"), expected_codes
    )


def test_routing_requires_exact_code_match(spark):
    codes_df = table(
        spark, "code string", [[c] for c in ("101", "104", "0103", " 104", "A1", None)]
    )
    assert_rows_equal(
        route(codes_df), [("101", "humidity_alerts"), ("104", "temperature_alerts")]
    )
    assert_rows_equal(route(codes_df, {"pager": ["A1"]}), [("A1", "pager")])
