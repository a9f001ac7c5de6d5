"""Helpers for inspecting the files a local Spark session writes to disk."""

from pathlib import Path

from pyspark.sql import SparkSession


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the paths of all shuffle files that have not been cleaned up."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = map(Path, disk_manager.localDirsString())
    return {file for local_dir in local_dirs for file in local_dir.glob("*/shuffle_*")}
