"""Binary file I/O for Spark tasks on a mounted disk, HDFS or an object store."""

import io
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession

from airwarden.sources import storage

_BUFFER_BYTES = 2**18


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"(?!file:)\w+://", path):
        return fs.FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", path), safe=":/@"))
    return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)


def to_absolute_path(folder: str) -> str:
    """Return an absolute URI for `folder` that is independent of a task's working directory."""
    return (
        folder.rstrip("/")
        if re.match(r"\w+:/", folder)
        else f"file:{os.path.abspath(folder)}"
    )


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its absolute path. An existing folder must be empty."""
    folder = to_absolute_path(folder)
    if storage.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    storage.make_folder(spark, folder)
    return folder


@contextmanager
def atomic_writer(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temp file and rename it, so a failed task leaves no partial output."""
    filesystem, target = _resolve_filesystem(path)
    folder, _, name = target.rpartition("/")
    temp_path = f"{folder}/.{name}-{uuid.uuid4().hex}"
    try:
        with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            yield stream
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, target)


def open_reader(path: str) -> BinaryIO:
    """Open a file for buffered random-access reads."""
    filesystem, source = _resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(source), _BUFFER_BYTES)


def iter_parquet_batches(folder: str) -> Iterator[pa.RecordBatch]:
    """Yield record batches from all Parquet files under `folder`, or nothing if it is missing."""
    filesystem, source = _resolve_filesystem(folder)
    selector = fs.FileSelector(source, allow_not_found=True, recursive=True)
    for entry in filesystem.get_file_info(selector):
        if entry.extension == "parquet":
            with pq.ParquetFile(entry.path, filesystem=filesystem) as file:
                yield from file.iter_batches(use_threads=False)
