"""A Parquet table that supports reading one city without a full scan.

Partitioning by city would create many small files for the long tail of low-volume cities. Instead,
cities are hashed into a fixed number of buckets and sorted within each for Parquet data skipping.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from skysift.sources.tables import overwrite_table

NUM_CITY_BUCKETS = 32

_BUCKET_COLUMN = "city_group"


def write_by_city(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path``, partitioning by city bucket, and return the written table."""
    bucketed_df = df.withColumn(_BUCKET_COLUMN, _city_bucket(col("city")))
    return overwrite_table(bucketed_df, path, [_BUCKET_COLUMN], sort_by=["city"]).drop(
        _BUCKET_COLUMN
    )


def read_city(spark: SparkSession, path: str, city: str) -> DataFrame:
    """Read the rows for one city, scanning only its bucket."""
    predicate = (col(_BUCKET_COLUMN) == _city_bucket(lit(city))) & (col("city") == city)
    return spark.read.parquet(path).filter(predicate).drop(_BUCKET_COLUMN)


def _city_bucket(city: Column) -> Column:
    return pmod(F.hash(city), lit(NUM_CITY_BUCKETS))
