"""Single-file CSV exports from tables or from folders of CSV files with mixed formats."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    lit,
    regexp_replace,
    sha2,
    url_encode,
    when,
    zeroifnull,
)

from skysift.functions.delimited import format_record
from skysift.operators import csv_files
from skysift.operators.joins import Lookup
from skysift.sources import csv, storage
from skysift.sources.exports import read_export_files
from skysift.sources.named_files import concat_part_files
from skysift.sources.tables import overwrite_table


@dataclass(frozen=True)
class MergedFolders:
    """Merge result: the parsed files, a per-folder ``status`` report and the skipped CSV files."""

    parsed: DataFrame
    folders: DataFrame
    skipped: DataFrame


def merge_folders(files: DataFrame, output_dir: str) -> MergedFolders:
    """Union each folder's readable files by column name, preserving field text.

    Overwrites three outputs under ``output_dir``:

    - ``merged``: one ``<folder>.csv`` per folder, regardless of size, with a URL-encoded name.
    - ``skipped``: the unreadable files and the reason each was skipped.
    - ``folders``: each folder's output file and status, either ``merged`` or, if it has no
      readable files, ``failed``.
    """
    spark = files.sparkSession
    parsed = storage.checkpoint(csv_files.parse_files(files))
    headers = csv_files.merge_folder_headers(parsed)
    folders = Lookup.of(
        csv_files.summarize_folders(parsed).join(headers, "folder", "left"), ["folder"]
    )
    is_merged = col("n_files") > 0
    partition_key = sha2("folder", 256)

    merged_dir = storage.qualify_path(spark, f"{output_dir}/merged")
    with storage.staging_folder(spark, merged_dir, prefix="parts=") as parts_dir:
        # Multiple tasks may format a large folder; their part files are concatenated afterwards.
        (
            csv_files.format_aligned_csv(parsed, folders)
            .withColumn("key", partition_key)
            .hint("rebalance", "key")
            .sortWithinPartitions("key", "file_name", "file_id")
            .select(lit(parts_dir.rpartition("=")[2]).alias("parts"), "key", "text")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("parts", "key")
            .text(merged_dir, compression="none")
        )
        concat_jobs = folders.rows.filter(is_merged).select(
            concat(lit(f"{parts_dir}/key="), partition_key).alias("parts"),
            concat(lit(f"{merged_dir}/"), _output_file_name()).alias("path"),
            format_record(col("columns")).alias("header"),
        )
        concat_part_files(
            concat_jobs.repartition(spark.sparkContext.defaultParallelism)
        )

    report = folders.rows.select(
        "folder",
        when(is_merged, "merged").otherwise("failed").alias("status"),
        "n_files",
        "n_skipped",
        "n_records",
        zeroifnull(array_size("columns")).alias("n_columns"),
        when(is_merged, _output_file_name()).alias("merged_file"),
    )
    return MergedFolders(
        parsed,
        overwrite_table(report, f"{output_dir}/folders"),
        overwrite_table(csv_files.get_skipped_files(parsed), f"{output_dir}/skipped"),
    )


def export_csv(
    spark: SparkSession, source: DataFrame | str, path: str
) -> DataFrame | None:
    """Export a DataFrame or a folder of CSV files to a single CSV file at exactly ``path``.

    A folder is read non-recursively and merged as in ``merge_folders``, and its skipped files
    are returned.
    """
    if isinstance(source, DataFrame):
        csv.write_csv_file(source, path)
        return None
    files = read_export_files(spark, source, recursive=False)
    parsed = storage.checkpoint(csv_files.parse_files(files))
    headers = Lookup.of(csv_files.merge_folder_headers(parsed), ["folder"])
    if (header_row := headers.rows.first()) is None:
        raise FileNotFoundError(f"{source} holds no readable CSV file")
    with csv.single_file(spark, path, header_row.columns) as parts_dir:
        csv_files.format_aligned_csv(parsed, headers).select("text").write.text(
            parts_dir, "none"
        )
    return csv_files.get_skipped_files(parsed)


def _output_file_name() -> Column:
    # A leading dot or underscore would hide the file from Spark.
    escaped = regexp_replace(url_encode("folder"), r"\A\.", "%2E")
    return concat(regexp_replace(escaped, r"\A_", "%5F"), lit(".csv"))
