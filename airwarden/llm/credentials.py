"""Detect and redact leaked credentials, including multi-part credentials.

Some matches are conclusive on their own. Weak matches, such as a user name, a high-entropy string
or an address, are reported only if a complementary match is nearby in the same scope, because they
grant access only in combination.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    length,
    sequence,
    sort_array,
    struct,
    udf,
    when,
)

from airwarden.llm.corpus import deduplicate_by_id, select_texts
from airwarden.llm.tasks import Columns, as_columns, map_batches
from airwarden.operators.joins import lookup_join
from airwarden.sources.storage import snapshot

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
PLACEHOLDER = "[REDACTED]"

# Maximum gap, in code points, between two parts of the same credential.
MAX_PAIR_DISTANCE = 200


@dataclass(frozen=True)
class Detector:
    """Detects one `kind` of credential part: capture group 1 of `pattern`, validated by `accepts`.

    Patterns must use syntax supported by both Python and RE2, because RE2 is used to prefilter
    the texts.
    """

    kind: str
    role: str
    pattern: str
    accepts: Callable[[str], bool] = bool
    conclusive: bool = False


def _has_min_length(value: str) -> bool:
    return len(value) >= 6


def _is_high_entropy(value: str) -> bool:
    """Check for mixed case, digits and at least 3.5 bits of entropy per character."""
    if not all(
        re.search(char_class, value) for char_class in ("[0-9]", "[A-Z]", "[a-z]")
    ):
        return False
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= 3.5


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

# Order matters: a weak match is ignored if earlier detectors' matches already cover it.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        _has_min_length,
        conclusive=True,
    ),
    Detector("access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})", conclusive=True),
    Detector("hex", SECRET, r"([0-9a-f]{24,})", conclusive=True),
    Detector("url_user", IDENTIFIER, r"://([^\s:/@\[]+):[^\s/@]+@"),
    Detector("url_password", SECRET, r"://[^\s:/@]*:([^\s/@\[]+)@"),
    Detector("url", ENDPOINT, r"""://(?:[^\s/@]+@)?([^\s"'<>\[\],;@]+)"""),
    Detector(
        "host",
        ENDPOINT,
        rf"(?:\b|_)(?i:host|hostname|server|endpoint){_ASSIGNMENT_PATTERN}([\w.:-]+)",
    ),
    Detector("address", ENDPOINT, r"\b(\d{1,3}(?:\.\d{1,3}){3}:\d{2,5})\b"),
    Detector("session_access", IDENTIFIER, r"\b(ASIA[A-Z0-9]{16})\b"),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?:\b|_)(?i:user|username|uid|login|(?:client|account|key|app)_?id){_ASSIGNMENT_PATTERN}([\w.@+-]+)",
    ),
    Detector(
        "passphrase",
        SECRET,
        rf"""(?:\b|_)(?i:password|passwd|passphrase|pass|pwd|pin|secret){_ASSIGNMENT_PATTERN}"""
        r"""([^\s"',;<>\[\]{}]{3,})""",
    ),
    Detector("random", SECRET, r"([A-Za-z0-9+/_-]{20,}={0,2})", _is_high_entropy),
)

CONCLUSIVE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.conclusive)

# A scope ends at a blank line, a line of dashes or a configuration section header.
_SCOPE_DELIMITER = re.compile(r"\n[ \t]*(?:-{3,}[ \t]*|\[[\w .-]+\][ \t]*)?\r?(?=\n)")

_MATCH_SCHEMA = (
    "doc_id bigint, scope int, match_start int, start int, end int, detector int, kind string, "
    "is_secret boolean, conclusive boolean"
)
_MATCH_COLUMNS = tuple(column.split()[0] for column in _MATCH_SCHEMA.split(","))


def find_credentials(
    documents: DataFrame, max_distance: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Return one row per finding with `doc_id`, `kind`, `detector` (its index) and offsets.

    Offsets are zero-based and count code points. The value spans `start` to `end` (exclusive). The
    full match, such as an assignment including its name, begins at `match_start`.

    Conclusive findings are always reported, and those of different kinds may overlap. A weak
    secret is reported if an identifier or endpoint is within `max_distance` in the same scope.
    Likewise, a weak identifier or endpoint requires a nearby secret.

    Null and empty texts have no findings. Rows are deduplicated by id, and rows with a null id are
    dropped.
    """
    matches = snapshot(
        map_batches(select_texts(documents), _find_matches_in_batch, _MATCH_SCHEMA)
    )
    findings = matches.filter("conclusive").unionByName(
        _find_corroborated_matches(matches, max_distance)
    )
    return findings.select("doc_id", "kind", "detector", "start", "end", "match_start")


def _find_corroborated_matches(matches: DataFrame, max_distance: int) -> DataFrame:
    """Return weak matches that have a complementary match nearby, using a bucketed interval join.

    Including the bucket in the join key keeps the work linear, even for a pure credential dump.
    """

    def to_bucket(position: Column) -> Column:
        return floor(position / (max_distance + 1))

    start, end = col("start"), col("end")
    weak_matches = matches.filter(~col("conclusive")).withColumn(
        "stretch", explode(array_distinct(array(to_bucket(start), to_bucket(end))))
    )
    candidates = matches.withColumn(
        "stretch",
        explode(
            sequence(to_bucket(start - max_distance), to_bucket(end + max_distance))
        ),
    )
    gap = greatest(
        col("partner.start") - col("weak.end"), col("weak.start") - col("partner.end")
    )
    join_keys = ("doc_id", "scope", "stretch")
    join_conditions = [
        *(col(f"weak.{key}") == col(f"partner.{key}") for key in join_keys),
        col("weak.is_secret") != col("partner.is_secret"),
        gap.between(0, max_distance),
    ]
    corroborated = weak_matches.alias("weak").join(
        candidates.alias("partner"), join_conditions, "left_semi"
    )
    return corroborated.drop("stretch").distinct()


def _find_matches_in_batch(batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].cast(pa.large_binary())
    hits = np.column_stack(
        [pc.match_substring_regex(texts, detector.pattern) for detector in DETECTORS]
    )
    matches = (
        (batch["doc_id"][row].as_py(), *match)
        for row in np.flatnonzero(hits.any(axis=1))
        for match in _find_matches_in_text(
            texts[row].as_py().decode(errors="replace"), hits[row]
        )
    )
    return as_columns(_MATCH_COLUMNS, matches)


def _find_matches_in_text(text: str, detector_mask: np.ndarray) -> Iterator[tuple]:
    scope_boundaries = [match.start() for match in _SCOPE_DELIMITER.finditer(text)]
    is_covered = np.zeros(len(text), bool)
    for index, detector in compress(enumerate(DETECTORS), detector_mask):
        detector_fields = (
            index,
            detector.kind,
            detector.role == SECRET,
            detector.conclusive,
        )
        for match in re.finditer(detector.pattern, text, re.ASCII):
            start, end = match.span(1)
            if detector.accepts(match[1]) and (
                detector.conclusive or not is_covered[start:end].all()
            ):
                is_covered[start:end] = True
                yield bisect_right(
                    scope_boundaries, start
                ), match.start(), start, end, *detector_fields


def group_spans_by_document(findings: DataFrame) -> DataFrame:
    """Collect findings into a `spans` array per `doc_id`, sorted by start, then detector index."""
    span = struct("start", "detector", "end", "kind")
    return findings.groupBy("doc_id").agg(sort_array(collect_list(span)).alias("spans"))


def redact_credentials(
    documents: DataFrame,
    max_distance: int = MAX_PAIR_DISTANCE,
    placeholder: str = PLACEHOLDER,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span from `find_credentials` with `placeholder`, merging overlapping spans.

    If given, `length_column` is set to the new length of each redacted text. All other columns and
    rows without findings, including those with null text, are unchanged. Rows are deduplicated by
    id, and rows with a null id are dropped.
    """

    @udf("string", useArrow=True)
    def redact(text: str | None, spans: list | None) -> str | None:
        if spans is None:
            return None
        segments, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                segments += [text[cursor : span["start"]], placeholder]
            cursor = max(cursor, span["end"])
        return "".join([*segments, text[cursor:]])

    spans = snapshot(group_spans_by_document(find_credentials(documents, max_distance)))
    packed = deduplicate_by_id(documents).select("doc_id", struct("*").alias("row"))
    # Only send texts with findings to the Python UDF.
    flagged_text = when(col("spans").isNotNull(), col("row.text"))
    joined = lookup_join(packed, spans, ["doc_id"], "left").withColumn(
        "safe", redact(flagged_text, "spans")
    )
    redacted = col("row").withField("text", col("safe"))
    if length_column:
        redacted = redacted.withField(length_column, length("safe"))
    row = when(col("spans").isNull(), col("row")).otherwise(redacted)
    return joined.select(row.alias("row")).select("row.*")
