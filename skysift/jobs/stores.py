"""Incremental updates to stored observation tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import IntegerType, StructField, StructType

from skysift.functions.parsing import parse_time
from skysift.operators.frames import create_empty_df, union_tagged
from skysift.operators.joins import Lookup
from skysift.operators.observations import build_archive_observations, get_clean_reports
from skysift.operators.series import WideTables
from skysift.schema import CLEAN_REPORT_SCHEMA, OBSERVATION_SCHEMA
from skysift.sources import storage, tables
from skysift.sources.keyed_table import KeyedTable

YEAR = "obs_year"
YEARLY_SCHEMA = StructType([*OBSERVATION_SCHEMA, StructField(YEAR, IntegerType())])


def current_observations(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table storing the most recently received clean report per city and timestamp."""
    return KeyedTable(
        spark,
        path,
        CLEAN_REPORT_SCHEMA,
        keys=("city", "datetime"),
        version=("received_at", "report_id"),
        time_column="datetime",
    )


def upsert_reports(reports: DataFrame, cities: Lookup, path: str) -> DataFrame:
    """Upsert a batch of raw reports into the current observations and return the updated table.

    Reports that fail validation are ignored.
    """
    table = current_observations(reports.sparkSession, path)
    table.merge(get_clean_reports(reports, cities))
    return table.read()


@dataclass(frozen=True)
class StoredYears:
    """All stored observations, plus counts of out-of-range input rows by series and year."""

    observations: DataFrame
    strays: DataFrame


def store_archive_years(
    series: WideTables,
    city_attributes: DataFrame,
    path: str,
    first_year: int,
    last_year: int,
) -> StoredYears:
    """Overwrite the observation partitions from ``first_year`` to ``last_year``, inclusive.

    ``series`` must contain the complete data for those years. Out-of-range input rows are
    reported but not written. Other partitions are untouched, so the job is idempotent and safe
    to rerun after an interruption.
    """
    spark = city_attributes.sparkSession
    years_to_replace = (
        y
        for y in tables.list_partition_values(spark, path, YEAR)
        if first_year <= y <= last_year
    )
    old_files_by_partition = {
        partition_dir: storage.list_directory(spark, partition_dir)
        for partition_dir in (f"{path}/{YEAR}={year}" for year in years_to_replace)
    }
    year = F.year(parse_time(col("datetime"))).alias(YEAR)
    in_range_series = {
        name: df.filter(year.between(first_year, last_year))
        for name, df in series.items()
    }
    observations = build_archive_observations(in_range_series, city_attributes)
    tables.replace_partitions(
        observations.withColumn(YEAR, F.year("datetime")), path, [YEAR]
    )
    # A partition that received no rows still has its stale files and must be cleared explicitly.
    for partition_dir, old_files in old_files_by_partition.items():
        if storage.list_directory(spark, partition_dir) == old_files:
            tables.overwrite_table(
                create_empty_df(spark, OBSERVATION_SCHEMA), partition_dir
            )

    input_years = union_tagged(
        {name: df.select(year) for name, df in series.items()}, "series"
    )
    out_of_range_df = input_years.filter(~col(YEAR).between(first_year, last_year))
    return StoredYears(
        tables.read_table_or_empty(spark, path, YEARLY_SCHEMA),
        out_of_range_df.groupBy("series", YEAR).agg(count("*").alias("n")),
    )
