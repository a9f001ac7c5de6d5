"""Read and write Parquet tables, stored in one directory as ``<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skysift import schema
from skysift.functions.parsing import quoted
from skysift.operators.frames import create_empty_df
from skysift.session import map_concurrently
from skysift.sources import storage

TABLE_SCHEMAS = {
    "city_attributes": schema.CITY_SCHEMA,
    "station_reports": schema.REPORT_SCHEMA,
    "training_set": schema.OBSERVATION_SCHEMA,
    "testing_set": schema.OBSERVATION_SCHEMA,
    "predictions": schema.PREDICTION_SCHEMA,
    "csv_files": schema.FILE_SCHEMA,
    "model_files": schema.MODEL_FILE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its fixed schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_series(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the six wide tables, keyed by name. City columns are inferred from the files."""
    paths = [f"{data_dir}/{name}.parquet" for name in schema.SERIES]
    wide_tables = map_concurrently(spark, lambda path: spark.read.parquet(path), paths)
    return dict(zip(schema.SERIES, wide_tables))


def read_table_or_empty(
    spark: SparkSession, path: str, layout: StructType
) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist yet."""
    if not storage.exists(spark, path):
        return create_empty_df(spark, layout)
    return spark.read.schema(layout).parquet(path).select(*map(quoted, layout.names))


def read_folders(
    spark: SparkSession, folders: Sequence[str], layout: StructType, **options: str
) -> DataFrame:
    """Read the given partition directories without listing the rest of the table."""
    if not folders:
        return create_empty_df(spark, layout)
    df = spark.read.schema(layout).options(**options).parquet(*folders)
    return df.select(*map(quoted, layout.names))


def overwrite_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite everything at ``path`` with ``rows`` and return the written table.

    Each file is sorted by ``sort_by``, which enables data skipping for filters on those columns.
    """
    _overwrite(rows, path, partition_by, sort_by, "static")
    return read_table_or_empty(rows.sparkSession, path, rows.schema)


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _overwrite(rows, path, partition_by, sort_by, "dynamic")


def list_partition_values(spark: SparkSession, path: str, column: str) -> set[int]:
    """Return the existing values of a table's first partition column, which must hold integers."""
    prefix = f"{column}="
    names = storage.list_directory(spark, path)
    return {int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)}


def _overwrite(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    scope: str,
) -> None:
    if partition_by:
        # Rebalance so a small partition becomes one file and a large one is split across tasks.
        rows = rows.hint("rebalance", *partition_by)
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", scope)
    writer.parquet(path, partitionBy=list(partition_by) or None)
