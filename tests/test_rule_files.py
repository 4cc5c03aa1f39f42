"""Tests for parsing, validating and loading rule files. Typos in the test data are intentional."""

import pytest
from pyspark.errors import AnalysisException

from airwarden.operators.rule_csv import (
    find_invalid_rule_lines,
    check_rule_files,
    parse_rules,
)
from airwarden.operators.rules import DEFAULT_RULES
from airwarden.sources.rule_files import RuleFileError, load_rules
from tests.builders import RULE_HEADER, table
from tests.comparison import assert_rows_equal

DRY_RULE_CSV = "1,0,40,-999,-999,101,dry"
DRY_RULE_ROW = (1, 0.0, 40.0, -999.0, -999.0, "101", "dry")
SWAPPED_HEADER = (
    "id,temperature_min,temperature_max,humidity_min,humidity_max,code,message"
)


def create_rule_files_df(spark, *csv_texts):
    return table(spark, "file_no int, csv_text string", enumerate(csv_texts))


def test_parse_rules_maps_fields_by_position_and_nulls_invalid_values(spark):
    expected_by_line = {
        DRY_RULE_CSV: DRY_RULE_ROW,
        '2,"1.5",4e1,,,0103," a, ""b"" "': (
            2,
            1.5,
            40.0,
            None,
            None,
            "0103",
            ' a, "b" ',
        ),
        "x,4O,40F,1,2, 104 ,сухо,extra": (None, None, None, 1.0, 2.0, " 104 ", "сухо"),
        "2147483648,1": (None, 1.0, None, None, None, None, None),
        '#1,,,,,"",C:\\rooms': (None, None, None, None, None, None, "C:\\rooms"),
        '3,,,,, "a,b" ,x"y,"z"!"': (3, None, None, None, None, " a,b ", "xy,z!"),
        f'4,,,,,,"{"a, " * 9000}"': (4, None, None, None, None, None, "a, " * 9000),
        " ": (None,) * 7,
    }
    csv_text = "\r\n\n".join(["", SWAPPED_HEADER, *expected_by_line, DRY_RULE_CSV])
    assert_rows_equal(
        parse_rules(create_rule_files_df(spark, csv_text)).drop("file_no"),
        [*expected_by_line.values(), DRY_RULE_ROW],
    )


def test_file_is_accepted_when_header_and_lines_are_valid(spark):
    rule_files_df = create_rule_files_df(
        spark,
        f"{RULE_HEADER}\n{DRY_RULE_CSV}\n2,5,5,,,H7,paused",
        f"{SWAPPED_HEADER}\n{DRY_RULE_CSV}",
        f"{RULE_HEADER},note\n{DRY_RULE_CSV}",
        f"{RULE_HEADER}\n{DRY_RULE_CSV},extra\n1,0,4O,,,101,typo",
        RULE_HEADER,
        "",
    )
    expected = [
        (0, True, 2, 0, 1, 1, True),
        (1, False, 1, 0, 0, 0, False),
        (2, False, 1, 0, 0, 0, False),
        (3, True, 2, 2, 1, 0, False),
        (4, True, 0, 0, 0, 0, True),
        (5, False, 0, 0, 0, 0, False),
    ]
    assert_rows_equal(check_rule_files(rule_files_df), expected)
    invalid_lines = [
        (3, f"{DRY_RULE_CSV},extra", "cell_count"),
        (3, "1,0,4O,,,101,typo", "unreadable_number"),
    ]
    assert_rows_equal(find_invalid_rule_lines(rule_files_df), invalid_lines)


def test_load_rules_returns_defaults_without_path(spark):
    assert_rows_equal(load_rules(spark), DEFAULT_RULES)


def test_load_rules_raises_on_missing_file(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_rules(spark, str(tmp_path / "absent.csv"))


def test_loaded_rules_are_unaffected_by_later_file_changes(spark, tmp_path):
    rules_path = tmp_path / "rules.csv"
    rules_path.write_text(f"{RULE_HEADER}\n{DRY_RULE_CSV}\n", encoding="utf-8-sig")
    rules_df = load_rules(spark, str(rules_path), strict=True)
    rules_path.write_text(RULE_HEADER)
    assert_rows_equal(rules_df, [DRY_RULE_ROW])


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "empty"),
        (f"{SWAPPED_HEADER}\n{DRY_RULE_CSV}", "header"),
        (f"{RULE_HEADER}\n1,2", "1 bad line"),
    ],
)
def test_strict_mode_rejects_invalid_file(spark, tmp_path, text, complaint):
    rules_path = tmp_path / "rules.csv"
    rules_path.write_text(text)
    with pytest.raises(RuleFileError, match=complaint):
        load_rules(spark, str(rules_path), strict=True)
