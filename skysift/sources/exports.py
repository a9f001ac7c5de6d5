"""Read export directories into a DataFrame with one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    substr,
    substring_index,
    when,
    xxhash64,
)

from skysift.sources import storage
from skysift.sources.named_files import read_files

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_export_files(
    spark: SparkSession, root: str, recursive: bool = True
) -> DataFrame:
    """Return ``file_id, folder, file_name, file_bytes`` for every file under ``root``.

    Hidden files are included. ``folder`` is relative to ``root``, and is ``.`` for top-level files.
    """
    return _as_file_rows(read_files(spark, root, recursive))


def stream_export_files(
    spark: SparkSession, root: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the files that arrive under ``root``, with the schema of ``read_export_files``.

    Like any Spark file stream, this ignores empty files and any file or directory whose name
    starts with ``_`` or a dot. Producers use such names until a file is fully written.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    prefix = storage.qualify_path(spark, root).rstrip("/") + "/"
    files_df = reader.load(root, "binaryFile", _BINARY_FILE_SCHEMA)
    return _as_file_rows(
        files_df.withColumn("path", substr("path", lit(len(prefix) + 1)))
    )


def _as_file_rows(files_df: DataFrame) -> DataFrame:
    folder = regexp_extract("path", "(?s)(.*)/", 1)
    return files_df.select(
        xxhash64("path").alias("file_id"),
        when(folder == "", ".").otherwise(folder).alias("folder"),
        substring_index("path", "/", -1).alias("file_name"),
        col("content").alias("file_bytes"),
    )
