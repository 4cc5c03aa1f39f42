"""Parse and validate rule files, which are CSV text with a header line.

The input DataFrame holds one whole file per row in `csv_text`. Its other columns identify the
file and are passed through. Cells are mapped by position, not by header name, so a file with
swapped columns parses without error; use `check_rule_files` to detect this.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    format_string,
    from_csv,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from airwarden.operators.rules import DEFAULT_ROUTES, Routes, can_fire, topic_for_code
from airwarden.schemas import RULE_COLUMNS

_RAW_RULE_SCHEMA = ", ".join(f"{name} string" for name in RULE_COLUMNS)

# Quotes in a quoted cell are escaped by doubling. A bare carriage return is not a line separator.
_CSV_OPTIONS = {"escape": '"', "lineSep": "\n"}

_CELL_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?'

# Stricter than a cast, which would read the typos `40F` and `40d` as 40.
_NUMBER_PATTERN = (
    r"(?i)\A\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan|inf|infinity)\s*\z"
)


def _split_lines() -> Column:
    return array_remove(split("csv_text", r"\r?\n"), "")


def _split_cells(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(_CELL_PATTERN))


def _cells(line: Column) -> Column:
    # Spark's parser honours a quote only at the very start of a cell, not after a space.
    def normalize_quotes(cell: Column) -> Column:
        return format_string('"%s"', regexp_replace(cell, _QUOTED_PATTERN, "$1"))

    normalized_line = array_join(transform(_split_cells(line), normalize_quotes), ",")
    return from_csv(normalized_line, _RAW_RULE_SCHEMA, _CSV_OPTIONS)


def _has_all_cells(line: Column) -> Column:
    return array_size(_split_cells(line)) == len(RULE_COLUMNS)


def _cast_cell(cell: Column, data_type: str) -> Column:
    if data_type == "string":
        return nullif(cell, lit(""))
    return when(cell.rlike(_NUMBER_PATTERN), cell.try_cast(data_type))


def _file_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "csv_text"]


def _parse_lines(files: DataFrame) -> DataFrame:
    """Return one row per rule line, or one row with a null `line` if a file has no rules."""
    data_lines = F.slice(_split_lines(), 2, size(_split_lines()))
    lines = files.select(*_file_columns(files), explode_outer(data_lines).alias("line"))
    cells = col("cells")
    values = {
        name: _cast_cell(cells[name], data_type)
        for name, data_type in RULE_COLUMNS.items()
    }
    cast_failures = [
        coalesce(cells[name] != "", lit(False)) & value.isNull()
        for name, value in values.items()
    ]
    error_reason = when(~_has_all_cells(col("line")), "cell_count").when(
        reduce(or_, cast_failures), "unreadable_number"
    )
    parsed = lines.withColumn("cells", _cells(col("line")))
    return parsed.withColumns({**values, "fault": error_reason}).drop("cells")


def parse_rules(files: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into a typed rule.

    An empty, missing or unparseable cell nulls only that field. Extra cells are ignored.
    """
    lines = _parse_lines(files).filter(col("line").isNotNull())
    return lines.select(*_file_columns(files), *RULE_COLUMNS)


def find_invalid_rule_lines(files: DataFrame) -> DataFrame:
    """Return each `line` with a wrong cell count or an unparseable number, and its `fault`."""
    lines = _parse_lines(files).filter(col("fault").isNotNull())
    return lines.select(*_file_columns(files), "line", "fault")


def check_rule_files(files: DataFrame, routes: Routes = DEFAULT_ROUTES) -> DataFrame:
    """Return one validation result per file, `accepted` if its header and all lines are valid.

    Rules that can never fire (`n_dead`) or have no topic (`n_unrouted`) are counted as
    warnings, since both are legitimate ways to disable a rule.
    """
    header_line = get(_split_lines(), 0)
    expected_header = struct(*[lit(name).alias(name) for name in RULE_COLUMNS])
    header_ok = _has_all_cells(header_line) & (_cells(header_line) == expected_header)
    lines = _parse_lines(files.withColumn("header_ok", coalesce(header_ok, lit(False))))
    is_rule = col("line").isNotNull()
    file_stats = lines.groupBy(*_file_columns(files), "header_ok").agg(
        count("line").alias("n_rules"),
        count("fault").alias("n_bad_lines"),
        count_if(is_rule & ~can_fire()).alias("n_dead"),
        count_if(is_rule & topic_for_code(routes).isNull()).alias("n_unrouted"),
    )
    return file_stats.withColumn(
        "accepted", col("header_ok") & (col("n_bad_lines") == 0)
    )
