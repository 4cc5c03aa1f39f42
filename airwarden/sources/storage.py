"""File utilities for Hadoop-compatible file systems and the cluster's shared storage."""

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on a locally mounted file system, not HDFS or an object store."""
    fs, _ = _resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. Raise `FileExistsError` if `target` exists or is created concurrently."""
    fs, origin = _resolve_hadoop_path(spark, source)
    _, destination = _resolve_hadoop_path(spark, target)
    if fs.exists(destination):
        raise FileExistsError(target)
    fs.mkdirs(destination.getParent())
    with _translate_conflict_errors(spark, target):
        if is_mounted(spark, target):
            os.rename(_mounted_path(spark, source), _mounted_path(spark, target))
        else:
            _rename_no_overwrite(spark, origin, destination)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Only the first writer to `path` succeeds."""
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    fs, origin = _resolve_hadoop_path(spark, temp_path)
    with _translate_conflict_errors(spark, path):
        if is_mounted(spark, path):
            # Unlike a rename, a hard link does not overwrite an existing file.
            os.link(_mounted_path(spark, temp_path), _mounted_path(spark, path))
            fs.delete(origin, False)
        else:
            _rename_no_overwrite(spark, origin, _resolve_hadoop_path(spark, path)[1])


def _mounted_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def _rename_no_overwrite(spark: SparkSession, origin, destination) -> None:
    """Rename via `FileContext`, as `FileSystem.rename` nests a folder in an existing target."""
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    hadoop_conf = sc._jsc.hadoopConfiguration()
    fs_uri = destination.getFileSystem(hadoop_conf).getUri()
    file_context = hadoop.FileContext.getFileContext(fs_uri, hadoop_conf)
    file_context.rename(
        origin, destination, sc._gateway.new_array(hadoop.Options.Rename, 0)
    )


@contextmanager
def _translate_conflict_errors(spark: SparkSession, path: str) -> Iterator[None]:
    """Raise `FileExistsError` for a write conflict on `path`, regardless of the file system."""
    try:
        yield
    except (OSError, Py4JJavaError) as error:
        if exists(spark, path):
            raise FileExistsError(path) from error
        raise


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    A local session that has none is given a temporary one. On a cluster that would be a
    different folder on each machine, so there the missing setting is an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
            )
        folder = tempfile.mkdtemp(prefix="airwarden-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_run_folder(spark: SparkSession, label: str) -> str:
    """Create a unique subfolder of the shared folder for one run's outputs and checkpoints."""
    folder = f"{get_shared_folder(spark)}/airwarden/{label}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary folder from `create_run_folder` and delete it on exit."""
    folder = create_run_folder(spark, label)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the block exits. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def snapshot(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, truncating the lineage.

    Unlike a cache, a checkpoint survives executor loss and is never recomputed from a
    source that has since changed.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written_table(rows: DataFrame, folder: str, compression: str = "zstd") -> DataFrame:
    """Materialise `rows` as Parquet in `folder` and read them back.

    Use this instead of `snapshot` for large data that benefits from column pruning.
    """
    path = f"{folder}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
