"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import functools
import re
import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_cleanup: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)
_scratch_tables: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files in a directory recursively."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()


def list_empty_file_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of non-hidden zero-byte files in ``folder``, which Spark's readers skip."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    empty_files = (
        status
        for status in fs.listStatus(hadoop_path)
        if not status.getLen() and status.isFile()
    )
    names = (status.getPath().getName() for status in empty_files)
    return [name for name in names if not name.startswith(("_", "."))]


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)


def rename(spark: SparkSession, draft: str, path: str) -> None:
    """Move a temporary file or directory to its final ``path``, which must not exist."""
    fs, target = _resolve_hadoop_path(spark, path)
    if fs.exists(target) or not fs.rename(
        _resolve_hadoop_path(spark, draft)[1], target
    ):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Glob ``pattern`` under ``folder`` and return each match's first path component, sorted."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    fs, glob_path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    paths = (status.getPath().toString() for status in fs.globStatus(glob_path) or ())
    return sorted(path.split("/")[-1 - pattern.count("/")] for path in paths)


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file or directory is rewritten or grows."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{qualify_path(spark, path)} {modified_at} {fs.getContentSummary(hadoop_path).getLength()}"


@functools.cache
def _get_local_shared_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="listenlab-", ignore_cleanup_errors=True)


def get_application_folder(spark: SparkSession) -> str:
    """This application's place in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session, whose tasks all see one disk, may leave the setting out.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        shared_dir = _get_local_shared_folder().name
    return f"{shared_dir.rstrip('/')}/listenlab/{sc.applicationId}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared directory for intermediate data that is deleted on application exit."""
    path = f"{get_application_folder(spark)}/scratch/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (cleanup_stack := _scratch_cleanup.get()) is not None:
        cleanup_stack.callback(_remove_scratch_folder, spark, path)
    return path


def _remove_scratch_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in this context. For long-running jobs."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(
            _scratch_cleanup.reset, _scratch_cleanup.set(cleanup_stack)
        )
        yield


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics for broadcast decisions. Pass ``spark`` to read the result in another
    session, for example to leave a stateful micro-batch's session, in which adaptive query
    execution is disabled.
    """
    spark = spark or rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _scratch_tables[materialized_df] = folder
    return materialized_df


def discard(materialized_df: DataFrame) -> None:
    """Delete the files of a DataFrame returned by ``materialize``. It must not be read again."""
    _remove_scratch_folder(
        materialized_df.sparkSession, _scratch_tables.pop(materialized_df)
    )


def replace_checkpoint(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next state of an iteration, then delete the previous checkpoint."""
    next_df = materialize(next_df)
    discard(previous_df)
    return next_df
