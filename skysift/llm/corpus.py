"""Document preprocessing helpers and storage for intermediate tables shared by the operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from skysift.sources import storage

Store = Callable[[DataFrame], DataFrame]


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full sanitized text of every row."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(col("doc_id").isNotNull())


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared storage and reload it, so it is readable after its job returns."""
    return _write_and_reload(df, storage.new_shared_path(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in shared storage until the context exits.

    A materialized table survives executor loss and has a known size, so Spark broadcasts it only
    if it is small. Materializing an aggregate before joining it back to its input also gives both
    sides of the join a dedicated shuffle, which adaptive query execution (AQE) needs in order to
    split a skewed key.
    """
    with storage.scratch_dir(spark, purpose) as scratch_path:
        yield lambda df: _write_and_reload(df, f"{scratch_path}/{uuid.uuid4().hex}")


def compact_partitions(df: DataFrame) -> DataFrame:
    """Limit the number of partitions to avoid writing many small files.

    AQE partition coalescing normally handles this. When it is disabled, a small table would produce
    one file per shuffle partition, so the output is repartitioned to one partition per core.
    """
    spark = df.sparkSession
    aqe_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    if all(spark.conf.get(key) == "true" for key in aqe_keys):
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    # Small row groups limit writer memory and let multiple tasks read a file in parallel.
    writer = compact_partitions(df).write.option("parquet.block.size", 16 * 2**20)
    writer.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
