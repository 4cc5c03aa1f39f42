"""Read WARC archives in parallel byte ranges, validating record boundaries.

A payload may contain embedded WARC records, so a task that starts mid-file cannot identify the
first real record. Each task therefore only reports candidate offsets and their successors. A
candidate is a real record if it is reachable from the start of the file by following successors.
Pointer jumping resolves that chain in a logarithmic number of steps: first within each range, then
across ranges using joins.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    sequence,
)

from airwarden.llm.clusters import find_roots
from airwarden.llm.files import to_absolute_path, open_reader
from airwarden.llm.tasks import BATCH_BYTES, Columns, as_columns, map_partitions
from airwarden.llm.warc_records import (
    PAGE_ID_FIELD,
    InvalidRecordError,
    find_candidate_records,
    payload_digest,
    read_record,
)
from airwarden.operators.joins import lookup_join
from airwarden.sources.storage import snapshot

_CANDIDATE_SCHEMA = "path string, offset bigint, successor bigint, exit bigint"
_RECORD_SCHEMA = "path string, offset bigint, fields map<string,string>, payload binary, payload_digest string"
_RECORD_KEY = ["path", "offset"]


class _RecordRow(NamedTuple):
    path: str
    offset: int
    fields: dict[str, str]
    payload: bytes
    payload_digest: str


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = 32 * 2**20
) -> DataFrame:
    """Read records from the `.warc` and `.warc.gz` files at `path` in ranges of `range_bytes`.

    Each row has the file `path`, record `offset`, header `fields` keyed by lowercase name,
    `payload` and computed `payload_digest`. Empty folders and files produce no rows. A broken
    record chain raises an error with the file path and byte offset.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = (
        reader.load(to_absolute_path(path))
        .filter(col("length") > 0)
        .select("path", "length")
    )
    total_bytes, max_file_bytes = files.agg(F.sum("length"), F.max("length")).first()
    task_bytes = max(range_bytes, BATCH_BYTES)
    n_tasks = max(
        (total_bytes or 0) // task_bytes, spark.sparkContext.defaultParallelism
    )
    starts = sequence(lit(0), col("length") - 1, lit(range_bytes))
    ranges = files.withColumn("offset", explode(starts)).select(
        *_RECORD_KEY, least(col("offset") + range_bytes, "length").alias("end")
    )
    candidates = snapshot(
        map_partitions(ranges.repartition(n_tasks), _scan_ranges, _CANDIDATE_SCHEMA)
    )
    entries = _find_entry_offsets(
        candidates, n_hops=((max_file_bytes or 1) - 1) // range_bytes
    )
    return map_partitions(
        _with_range_end(entries, files, range_bytes).repartition(n_tasks),
        _read,
        _RECORD_SCHEMA,
    )


def _scan_ranges(ranges: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each range's candidates and the `exit` offset where each chain leaves that set."""
    for split in (split for batch in ranges for split in batch.to_pylist()):
        path = split["path"]
        with open_reader(path) as stream:
            links = list(
                find_candidate_records(
                    stream, split["offset"], split["end"], path.endswith(".gz")
                )
            )
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
        next_idx = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
        pointers = np.where(
            offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
        )
        yield {
            "path": [path] * len(offsets),
            "offset": offsets,
            "successor": successors,
            "exit": successors[find_roots(pointers)],
        }


def _find_entry_offsets(candidates: DataFrame, n_hops: int) -> DataFrame:
    """Find the offsets where the chain from the start of each file enters a later range or ends."""
    exits = candidates.select("path", col("exit").alias("offset")).distinct()
    hops = candidates.join(exits, _RECORD_KEY, "left_semi").select(*_RECORD_KEY, "exit")
    reached = candidates.filter(col("offset") == 0).select(
        "path", col("exit").alias("offset")
    )
    for iteration in range(n_hops.bit_length()):
        if iteration:
            next_hops = hops.toDF("path", "exit", "further")
            hops = hops.join(next_hops, ["path", "exit"]).select(
                *_RECORD_KEY, "further"
            )
            hops = snapshot(hops.toDF(*_RECORD_KEY, "exit"))
        reached = snapshot(
            reached.union(reached.join(hops, _RECORD_KEY).select("path", "exit"))
        )
    return reached


def _with_range_end(
    entries: DataFrame, files: DataFrame, range_bytes: int
) -> DataFrame:
    """Build input splits from each file start and entry offset to the `end` of its byte range."""
    starts = files.select("path", lit(0).alias("offset"))
    range_end = col("offset") - col("offset") % range_bytes + range_bytes
    in_bounds = (
        entries.union(starts).join(files, "path").filter(col("offset") < col("length"))
    )
    return in_bounds.select(*_RECORD_KEY, least(range_end, "length").alias("end"))


def _read(stretches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows, n_bytes = [], 0
    for split in (split for batch in stretches for split in batch.to_pylist()):
        for row in _follow_chain(**split):
            rows.append(row)
            if (n_bytes := n_bytes + len(row.payload)) >= BATCH_BYTES:
                yield as_columns(_RecordRow._fields, rows)
                rows, n_bytes = [], 0
    yield as_columns(_RecordRow._fields, rows)


def _follow_chain(path: str, offset: int, end: int) -> Iterator[_RecordRow]:
    with open_reader(path) as stream:
        stream.seek(offset)
        while (offset := stream.tell()) < end:
            try:
                record = read_record(stream, path.endswith(".gz"))
            except InvalidRecordError as error:
                raise InvalidRecordError(
                    f"{path} is damaged at byte {offset}: {error}"
                ) from error
            payload = record.payload
            yield _RecordRow(
                path, offset, record.fields, payload, payload_digest(payload)
            )


def index_pages(records: DataFrame) -> DataFrame:
    """Build an index of archived pages from response and revisit records.

    Each row has `page_id`, `record_type`, the `payload_bytes` and `payload_digest` of the full
    payload and, for revisits, the original page id in `refers_to`. Size and digest are computed
    from the response payload; they are null for a revisit whose response is missing.
    """
    fields = col("fields")
    index = snapshot(
        records.select(
            fields[PAGE_ID_FIELD.lower()].try_cast("bigint").alias("page_id"),
            octet_length("payload").cast("bigint").alias("payload_bytes"),
            "payload_digest",
            fields["warc-type"].alias("record_type"),
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response_id"
            ),
        )
    )
    record_type = col("record_type")
    responses = index.filter(record_type == "response")
    revisits = index.filter(record_type == "revisit").drop(
        "payload_bytes", "payload_digest"
    )
    referenced_ids = revisits.select("response_id").distinct()
    revisited = responses.join(referenced_ids, "response_id", "left_semi")
    originals = snapshot(
        revisited.drop("record_type").withColumnRenamed("page_id", "refers_to")
    )
    resolved = lookup_join(revisits, originals, ["response_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")
