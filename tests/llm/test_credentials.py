"""Tests for credential detection and redaction. All keys, passwords and addresses are fake."""

import hashlib
import random
import re

import pytest

from airwarden.llm.credentials import (
    CONCLUSIVE_KINDS,
    MAX_PAIR_DISTANCE,
    find_credentials,
    redact_credentials,
)
from airwarden.llm.queries import credential_report
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, create_documents_df, table

AWS_ACCESS_KEY_ID = "AKIA" + "EXAMPLE234567890"
HIGH_ENTROPY_STRING = "q7Zp2LmX9vBt4KdR8sWc3NyH6fJg1UaE5oTi0MbV"
HEX_STRING = "0123456789abcdef" * 2

CASES = {
    "nothing": ("The password policy was a secret to the user.", []),
    "an assignment": ("PassWord : 'hunter22'", [("assign", "hunter22")]),
    "overlapping kinds": (
        f'token = "{HEX_STRING}"',
        [("assign", HEX_STRING), ("hex", HEX_STRING)],
    ),
    "all too short": (f"token=abcde {AWS_ACCESS_KEY_ID[:-1]} {HEX_STRING[:23]}", []),
    "only ASCII letters fold": ("to\u212aen=abcdefgh ſecret=abcdefgh", []),
    "a random string alone": (f"build {HIGH_ENTROPY_STRING} passed", []),
    "a user and a host alone": ("user=alice host=db.example.com", []),
    "a key id and its secret": (
        f"{AWS_ACCESS_KEY_ID} {HIGH_ENTROPY_STRING}",
        [("access", AWS_ACCESS_KEY_ID), ("random", HIGH_ENTROPY_STRING)],
    ),
    "a blank line between": (
        f"{AWS_ACCESS_KEY_ID}\n \n{HIGH_ENTROPY_STRING}",
        [("access", AWS_ACCESS_KEY_ID)],
    ),
    "another section": (
        f"{AWS_ACCESS_KEY_ID}\r\n[other]\r\n{HIGH_ENTROPY_STRING}",
        [("access", AWS_ACCESS_KEY_ID)],
    ),
    "just within reach": (
        f"{HIGH_ENTROPY_STRING}{' ' * MAX_PAIR_DISTANCE}{AWS_ACCESS_KEY_ID}",
        [("random", HIGH_ENTROPY_STRING), ("access", AWS_ACCESS_KEY_ID)],
    ),
    "just out of reach": (
        f"{HIGH_ENTROPY_STRING}{' ' * (MAX_PAIR_DISTANCE + 1)}{AWS_ACCESS_KEY_ID}",
        [("access", AWS_ACCESS_KEY_ID)],
    ),
    "two secrets complete nothing": (
        f"{HEX_STRING} {HIGH_ENTROPY_STRING}",
        [("hex", HEX_STRING)],
    ),
    "three weak parts": (
        "😀 host: db.example.com\ndb_user: alice\npwd: h@ck!",
        [("host", "db.example.com"), ("account", "alice"), ("passphrase", "h@ck!")],
    ),
    "a connection string": (
        "postgres://bob:s3cr%t@db.example.com:5432/shop",
        [
            ("url_user", "bob"),
            ("url_password", "s3cr%t"),
            ("url", "db.example.com:5432/shop"),
        ],
    ),
    "links with random paths": (
        f"http://example.com/{HIGH_ENTROPY_STRING} http://example.org/{HIGH_ENTROPY_STRING}",
        [],
    ),
    "a link with a random query": (
        f"see http://example.com/watch?v={HIGH_ENTROPY_STRING}",
        [],
    ),
}


def collect_findings(spark, texts):
    findings = {doc_id: [] for doc_id in texts}
    for row in (
        find_credentials(create_documents_df(spark, texts))
        .orderBy("start", "detector")
        .collect()
    ):
        findings[row.doc_id].append((row.kind, row.start, row.end))
    return findings


@pytest.fixture(scope="module")
def found_in_cases(spark):
    findings = collect_findings(
        spark, {doc_id: text for doc_id, (text, _) in enumerate(CASES.values())}
    )
    return dict(zip(CASES, findings.values()))


@pytest.mark.parametrize("case", CASES)
def test_low_confidence_matches_are_reported_only_when_paired(found_in_cases, case):
    text, expected = CASES[case]
    assert [
        (kind, text[start:end]) for kind, start, end in found_in_cases[case]
    ] == expected


def test_conclusive_findings_match_reference_regexes(spark):
    assignment_pattern = (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
    )
    rules = {
        "assign": (assignment_pattern + "([A-Za-z0-9+/_.=-]+)", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    fragments = [
        *"=: '\"\né😀",
        "token",
        "API_key",
        "passwd",
        "AKIA",
        "AB12CD34",
        "0123456789ab",
        "x",
    ]
    rng = random.Random(0)
    texts = {doc_id: "".join(rng.choices(fragments, k=300)) for doc_id in range(300)}
    findings = collect_findings(spark, texts)
    for doc_id, text in texts.items():
        expected = {
            (kind, *match.span(1))
            for kind, (pattern, min_length) in rules.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        }
        assert {
            span for span in findings[doc_id] if span[0] in CONCLUSIVE_KINDS
        } == expected


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = {
        "😀 PassWord : 'hunter22'": (1, 0, 0, "assign:2:22"),
        f"token={HEX_STRING}": (1, 0, 1, "assign:0:38,hex:6:38"),
        f"{HEX_STRING}api_key={AWS_ACCESS_KEY_ID}": (
            1,
            1,
            1,
            "hex:0:33,assign:32:60,access:40:60",
        ),
        "secret=token: abcdefgh": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    create_documents_df(spark, dict(enumerate(cases))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(credential_report(spark, str(tmp_path)).collect()) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]


def test_each_credential_in_large_dump_is_reported_once(spark):
    dump = "".join(f"user=u{line} pin={line:04d}\n" for line in range(5000))
    assert len(collect_findings(spark, {1: dump})[1]) == 10_000


def test_redaction_removes_all_findings_and_updates_lengths(spark, either_join):
    rows = [(doc_id, text, -1) for doc_id, (text, _) in enumerate(CASES.values())]
    documents = table(spark, rows, "doc_id bigint, text string, n_chars bigint")
    redacted = redact_credentials(documents, length_column="n_chars")
    assert redacted.dtypes == documents.dtypes
    assert find_credentials(redacted).collect() == []
    redacted_by_case = dict(zip(CASES, sorted(redacted.collect())))
    assert redacted_by_case["overlapping kinds"][1:] == ('token = "[REDACTED]"', 20)
    assert all(
        redacted_by_case[case][1:] == (text, -1)
        for case, (text, findings) in CASES.items()
        if not findings
    )


def test_redaction_preserves_edge_case_texts_and_handles_empty_input(
    odd_documents, no_documents
):
    redacted = redact_credentials(odd_documents)
    assert redacted.columns == odd_documents.columns
    assert {
        doc_id: row.text for doc_id, row in index_by_id(redacted).items()
    } == EDGE_CASE_TEXTS
    assert redact_credentials(no_documents).collect() == []
