"""Write web pages to WARC archives with payload deduplication."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, sha2, unhex

from airwarden.llm.copies import with_canonical_id
from airwarden.llm.corpus import deduplicate_by_id
from airwarden.llm.files import atomic_writer, create_output_folder
from airwarden.llm.tasks import Columns, map_partitions
from airwarden.llm.warc_records import PAGE_ID_FIELD, encode_record, payload_digest
from airwarden.operators.joins import lookup_join
from airwarden.sources.storage import snapshot

# Standard WARC profile for a revisit whose payload is identical to the referenced record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 0,
    gzipped: bool = True,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per page (`page_id`, `url`, `html`) to an empty folder; return the count.

    Identical payloads of at least `revisit_from_bytes` are deduplicated: the page with the lowest
    id is written as a response and the rest as revisits of it. Each task atomically writes one
    file, whose name is stable across task retries.

    Null HTML becomes an empty payload, a null URL becomes `urn:page:<id>`, and whitespace in URLs
    is percent-encoded. Rows are deduplicated by page id, and rows with a null id are dropped.
    """
    folder = create_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    columns = (col("page_id").cast("bigint"), col("url").cast("string"), payload)
    pages = deduplicate_by_id(pages.select(*columns), "page_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        filename = (
            f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' if gzipped else ''}"
        )
        n_records = 0
        with atomic_writer(f"{folder}/{filename}") as archive:
            for batch in chain([first_batch], batches):
                for page in batch.to_pylist():
                    archive.write(encode_record(*_build_record(date, **page), gzipped))
                n_records += len(batch)
        yield {"n_records": [n_records]}

    joined = lookup_join(
        pages, _find_revisits(pages, revisit_from_bytes), ["page_id"], "left"
    )
    return (
        map_partitions(joined, write, "n_records bigint")
        .agg(F.sum("n_records"))
        .first()[0]
        or 0
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicate payload to its `original` page id.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    eligible = pages.filter(octet_length("payload") >= min_bytes)
    digests = snapshot(
        eligible.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    canonical_ids = with_canonical_id(digests, "digest", "page_id").drop("digest")
    return snapshot(canonical_ids.filter(col("original") != col("page_id")))


def _record_id(page_id: int, date: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{date}')}>"


def _build_record(
    date: str, page_id: int, url: str | None, payload: bytes, original: int | None
) -> tuple[dict[str, str], bytes]:
    uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or f"urn:page:{page_id}"
    )
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, date),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        PAGE_ID_FIELD: str(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return fields, _HTTP_HEADER % len(payload) + payload
    reference = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, date),
    }
    return fields | reference, _HTTP_HEADER % len(payload)
