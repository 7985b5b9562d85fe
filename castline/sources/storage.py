"""Hadoop file system helpers and scratch storage shared by all executors."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_partitioned(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains Hive-style `column=value` partition directories."""
    fs, pattern = _resolve_hadoop_path(spark, f"{path}/*=*")
    return bool(fs.globStatus(pattern))


def make_folder(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def entries(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small file, or an empty string if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TempFolderRegistry:
    """Tracks the directories created by this run, so that cleanup never deletes any others."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def create(self, path: str) -> str:
        if not exists(self._spark, path):
            self._made.add(make_folder(self._spark, path))
        return path

    def publish(self, path: str, final_path: str) -> None:
        """Rename a tracked directory to `final_path`, which must not exist, and exclude it from cleanup."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
        if exists(self._spark, final_path) or not fs.rename(
            hadoop_path, _resolve_hadoop_path(self._spark, final_path)[1]
        ):
            raise OSError(f"could not rename {path} to {final_path}")
        self._made.discard(path)

    def keep_only(self, retained_paths: set[str]) -> None:
        for path in self._made - retained_paths:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
        self._made &= retained_paths


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, registering it for `checkpoint()` and MLlib if needed.

    If none is configured, only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="castline-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    path = f"{get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, preserving partitioning and order."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` as a scratch Parquet table that is deleted when the application exits."""
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def staged(rows: DataFrame, purpose: str, plain: bool = False) -> Iterator[DataFrame]:
    """Materialize `rows` as a scratch table scoped to the `with` block, so each step reads only the data it needs.

    `plain` disables dictionary encoding: files are larger, but faster to write with many high-cardinality columns.
    """
    spark = rows.sparkSession
    temp_dirs = TempFolderRegistry(spark)
    path = temp_dirs.create(f"{create_scratch_folder(spark, purpose)}/rows")
    try:
        yield _write_and_reload(rows, path, plain)
    finally:
        temp_dirs.keep_only(set())


def _write_and_reload(
    rows: DataFrame, empty_dir: str, plain: bool = False
) -> DataFrame:
    options = {"parquet.enable.dictionary": False} if plain else {}
    rows.write.options(**options).mode("append").parquet(empty_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(empty_dir)
