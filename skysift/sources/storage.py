"""Helpers for the cluster's shared working directory and small files on any Hadoop file system."""

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder that lasts as long
    as the process.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="skysift-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/skysift/{purpose}-{uuid.uuid4().hex}"


def scratch_dir(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Provide a temporary directory for a job's intermediate tables, deleted on context exit."""
    return staging_folder(spark, f"{get_shared_dir(spark)}/skysift", f"{purpose}-")


@contextmanager
def staging_folder(
    spark: SparkSession, parent: str, prefix: str = "staging-"
) -> Iterator[str]:
    """Yield a path under ``parent`` for staging files before a move, deleted on context exit."""
    path = f"{parent}/{prefix}{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        _remove(spark, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost blocks are recomputed from lineage."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, matching how Spark reports file paths."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def find_existing_paths(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Return the paths of the ``names`` that exist in ``folder``, without listing it."""
    fs, _ = _resolve_hadoop_path(spark, folder)
    path_class = _path_class(spark)
    paths = (f"{folder}/{name}" for name in names)
    return [path for path in paths if fs.exists(path_class(path))]


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode() + b"\n")
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file. Return None if it is missing or invalid, as after a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    try:
        return json.loads(content)
    except ValueError:
        return None


def write_metadata(spark: SparkSession, path: str, content: Any) -> None:
    """Update a small metadata record so readers always see a complete version, old or new.

    Writes alternate between two numbered files, so no atomic rename is required.
    """
    version = _read_latest_version(spark, path)["turn"] + 1
    write_json(
        spark, f"{path}-{version % 2}.json", {"turn": version, "content": content}
    )


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Return the content last committed by ``write_metadata``, or None if there is none."""
    return _read_latest_version(spark, path)["content"]


def _read_latest_version(spark: SparkSession, path: str) -> dict:
    records = filter(None, (read_json(spark, f"{path}-{slot}.json") for slot in (0, 1)))
    return max(
        records,
        key=lambda record: record["turn"],
        default={"turn": -1, "content": None},
    )


def _path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _remove(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
