"""Read and write files with exact names, which Spark's readers and writers do not support.

Executors access the files through Arrow file systems: a mounted directory, HDFS, S3, GCS or Azure.
Task functions are nested so they are pickled by value and run on executors without this package.
"""

import os
import posixpath
import shutil
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skysift.operators.frames import union_all, create_string_df
from skysift.sources import storage

_COPY_BUFFER_BYTES = 8 * 2**20
# Byte ranges are aligned to this size so no two tasks write to the same block of a shared disk.
_RANGE_BYTES = 16 * 2**20
_SEGMENT_SCHEMA = (
    "joined string, range long, offset long, part string, start long, length long"
)


def make_path_resolver() -> Callable[[str], tuple[FileSystem, str]]:
    """Return a function that tasks can use to resolve a URI to a file system and path."""

    def resolve_path(uri: str) -> tuple[FileSystem, str]:
        scheme, _, rest = uri.partition(":")
        scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
        return FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")

    return resolve_path


def concat_part_files(jobs_df: DataFrame) -> None:
    """For each row, concatenate ``header`` and the part files under ``parts`` into ``path``.

    Both paths must be fully qualified and on the same file system. In a mounted directory, tasks
    write byte ranges in parallel. Arrow writes to other stores only sequentially, so they use one
    task per file. The output is moved into place once complete, so readers see either the old or
    the new file and retries are safe. ``jobs_df`` is evaluated twice and must be deterministic.
    """
    resolve_path = make_path_resolver()
    temp_name = f"_joined-{uuid.uuid4().hex}"

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (row for batch in batches for row in batch.to_pylist())

    def prepare_job(job: dict) -> tuple[FileSystem, str, bytes, list[FileInfo]]:
        fs, parts_dir = resolve_path(job["parts"])
        fs.create_dir(parts_dir)
        entries = sorted(
            fs.get_file_info(FileSelector(parts_dir)), key=lambda file: file.path
        )
        parts = [file for file in entries if file.base_name.startswith("part-")]
        return fs, f"{parts_dir}/{temp_name}", job["header"].encode() + b"\n", parts

    def plan_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fs, temp_path, header, parts in map(prepare_job, iter_rows(batches)):
            if not isinstance(fs, LocalFileSystem):
                continue
            # Write the header without truncating: a retry must preserve other tasks' output.
            with open(
                os.open(temp_path, os.O_WRONLY | os.O_CREAT, 0o666), "wb"
            ) as target:
                target.write(header)
            offset, segments = len(header), []
            for part in parts:
                start = 0
                while start < part.size:
                    length = min(
                        part.size - start, _RANGE_BYTES - offset % _RANGE_BYTES
                    )
                    dest = {
                        "joined": temp_path,
                        "range": offset // _RANGE_BYTES,
                        "offset": offset,
                    }
                    segments.append(
                        dest | {"part": part.path, "start": start, "length": length}
                    )
                    start, offset = start + length, offset + length
            if segments:
                yield pa.RecordBatch.from_pylist(segments)

    def copy_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in iter_rows(batches):
            with open(segment["part"], "rb") as source, open(
                segment["joined"], "r+b"
            ) as target:
                source.seek(segment["start"])
                target.seek(segment["offset"])
                if target.write(source.read(segment["length"])) != segment["length"]:
                    raise OSError(
                        f"{segment['part']} is shorter than when it was listed"
                    )
        yield from ()

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for job in iter_rows(batches):
            fs, temp_path, header, parts = prepare_job(job)
            if not isinstance(fs, LocalFileSystem):
                with fs.open_output_stream(temp_path, compression=None) as target:
                    target.write(header)
                    for part in parts:
                        with fs.open_input_stream(
                            part.path, compression=None
                        ) as source:
                            shutil.copyfileobj(source, target, _COPY_BUFFER_BYTES)
            path = resolve_path(job["path"])[1]
            size = len(header) + sum(part.size for part in parts)
            # An earlier attempt of this task may have moved the file already.
            if fs.get_file_info(temp_path).size == size:
                fs.move(temp_path, path)
            elif fs.get_file_info(path).size != size:
                raise OSError(f"{temp_path} does not hold all of its {size} bytes")
        yield from ()

    num_partitions = jobs_df.sparkSession.sparkContext.defaultParallelism
    segments_df = jobs_df.mapInArrow(plan_segments, _SEGMENT_SCHEMA).repartition(
        num_partitions, "joined", "range"
    )
    for step_df in (
        segments_df.mapInArrow(copy_segments, "path string"),
        jobs_df.mapInArrow(commit_files, "path string"),
    ):
        step_df.write.format("noop").mode("append").save()


def read_files(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """Return the ``path`` (relative to ``root``) and ``content`` of every file.

    Spark's own scan would skip empty files and names that start with ``_`` or a dot. Executors
    list the directory tree breadth-first, so the file list is never collected on a single node.
    """
    resolve_path = make_path_resolver()
    root_uri = storage.qualify_path(spark, root)

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_path(root_uri)
        for directory in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            if entries := fs.get_file_info(
                FileSelector(posixpath.join(base_path, directory))
            ):
                paths = [
                    posixpath.join(directory, entry.base_name) for entry in entries
                ]
                yield pa.record_batch(
                    {"path": paths, "is_file": [entry.is_file for entry in entries]}
                )

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_path(root_uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with fs.open_input_stream(f"{base_path}/{path}", compression=None) as file:
                yield pa.record_batch({"path": [path], "content": [file.read()]})

    num_partitions = spark.sparkContext.defaultParallelism
    level_dfs = []
    dirs_df = create_string_df(spark, "path", [""])
    while not level_dfs or recursive and not dirs_df.isEmpty():
        entries_df = dirs_df.repartition(num_partitions).mapInArrow(
            list_directories, "path string, is_file boolean"
        )
        level_dfs.append(storage.checkpoint(entries_df))
        dirs_df = level_dfs[-1].filter(~col("is_file"))
    paths_df = (
        union_all(level_dfs).filter("is_file").repartition(num_partitions, "path")
    )
    return paths_df.mapInArrow(read_contents, "path string, content binary")
