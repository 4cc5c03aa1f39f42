"""Test WARC round trips. Pages with embedded or fake records and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib

import pytest
from pyspark.errors import PythonException

from airwarden.llm.warc_reading import index_pages, read_archives
from airwarden.llm.warc_records import encode_record
from airwarden.llm.warc_writing import write_archives
from tests.llm.corpora import index_by_id, generate_text, table

PAGE_SCHEMA = "page_id bigint, url string, html string"

EMBEDDED_WARC_RECORD = encode_record(
    {"WARC-Type": "response", "WARC-Page-ID": "666"}, b"fake", False
).decode()
HTML_BY_PAGE_ID = {
    **{page_id: f"<p>{generate_text(page_id, 30)}</p>" for page_id in range(10, 30)},
    1: None,
    2: "",
    3: "<p>é漢😀\r\n\r\nsecond part</p>",
    4: EMBEDDED_WARC_RECORD * 40,
    # This fake record shares the enclosing record's terminator, so a real record follows it.
    5: EMBEDDED_WARC_RECORD.removesuffix("\r\n\r\n"),
    6: "WARC/1.0\r\nContent-Length: 999999999999\r\n\r\n" + "WARC/1.1\r\n" * 200,
    7: generate_text(7, 4000),
    8: "<p>é漢😀\r\n\r\nsecond part</p>",
    -9: generate_text(7, 4000),
}


def build_expected_index(min_revisit_bytes):
    index, first_id_by_payload = {}, {}
    for page_id in sorted(HTML_BY_PAGE_ID):
        payload = (HTML_BY_PAGE_ID[page_id] or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        is_revisit = original_id != page_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        index[page_id] = (page_id, len(payload), digest, *type_and_reference)
    return index


@pytest.fixture(scope="module")
def pages(spark):
    urls = {1: None, 2: "http://example.com/a b\r\nWARC-Type: forged"}
    rows = [
        (
            page_id,
            urls.get(page_id, f"http://example.com/{page_id}"),
            html,
            "extra",
            "extra",
        )
        for page_id, html in HTML_BY_PAGE_ID.items()
    ]
    edge_case_rows = [*rows[:3], (None, "http://example.com", "no id", None, None)]
    return table(
        spark, rows + edge_case_rows, f"{PAGE_SCHEMA}, payload string, original string"
    )


@pytest.mark.parametrize("gzipped", [False, True])
@pytest.mark.parametrize("range_bytes", [97, 4096, 2**25])
def test_round_trip_preserves_pages_with_embedded_records(
    spark, pages, tmp_path, gzipped, range_bytes
):
    archive_dir = str(tmp_path / "with space")
    assert write_archives(pages, archive_dir, gzipped=gzipped) == len(HTML_BY_PAGE_ID)
    records_df = read_archives(spark, archive_dir, range_bytes)
    assert index_by_id(index_pages(records_df)) == build_expected_index(0)
    for record in records_df.filter("fields['warc-type'] = 'response'").collect():
        assert record.payload.decode() == (
            HTML_BY_PAGE_ID[int(record.fields["warc-page-id"])] or ""
        )


def test_small_payloads_are_not_deduplicated(spark, pages, tmp_path, either_join):
    write_archives(pages, str(tmp_path), revisit_from_bytes=100)
    assert index_by_id(
        index_pages(read_archives(spark, str(tmp_path)))
    ) == build_expected_index(100)


def test_writer_emits_standard_gzip_and_prevents_url_header_injection(pages, tmp_path):
    write_archives(pages, str(tmp_path))
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: re")
    assert (
        b"WARC-Target-URI: http://example.com/a%20b%0D%0AWARC-Type:%20forged\r\n"
        in content
    )
    assert b"WARC-Target-URI: urn:page:1\r\n" in content


def test_nested_gzip_archive_is_read_as_opaque_payload(spark, tmp_path):
    inner_archive = b"".join(
        encode_record(
            {"WARC-Type": "response"}, random.Random(seed).randbytes(300), True
        )
        for seed in range(20)
    )
    outer_record = zlib.compress(
        encode_record({"WARC-Type": "resource"}, inner_archive, False), 0, 31
    )
    assert inner_archive in outer_record
    (tmp_path / "nested.warc.gz").write_bytes(outer_record * 3)
    records = (
        read_archives(spark, str(tmp_path), 500).select("offset", "payload").collect()
    )
    assert sorted(records) == [(i * len(outer_record), inner_archive) for i in range(3)]


def test_reads_records_from_third_party_writers(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type:metadata\r\nNote: folded\r\n\tline\r\ncontent-length: 2\r\n"
    (tmp_path / "other.warc").write_bytes(header + b"\r\nhi\r\n\r\n")
    (tmp_path / "empty.warc").touch()
    [record] = read_archives(spark, str(tmp_path)).collect()
    assert (record.fields["note"], record.payload) == ("folded line", b"hi")


@pytest.mark.parametrize(
    ("content", "place"),
    [
        (
            EMBEDDED_WARC_RECORD * 5 + EMBEDDED_WARC_RECORD[:-6],
            5 * len(EMBEDDED_WARC_RECORD),
        ),
        ("junk" + EMBEDDED_WARC_RECORD * 5, 0),
    ],
)
def test_corrupt_archive_raises_error_with_byte_offset(spark, tmp_path, content, place):
    (tmp_path / "damaged.warc").write_bytes(content.encode())
    with pytest.raises(PythonException, match=f"damaged at byte {place}:"):
        read_archives(spark, str(tmp_path), 100).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path)) == 0
    assert index_pages(read_archives(spark, str(tmp_path))).collect() == []
