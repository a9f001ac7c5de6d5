"""Parquet tables partitioned by batch ID, so a replayed batch overwrites its earlier output."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, unix_date
from pyspark.sql.types import IntegerType, LongType, StructType

from skysift.operators.frames import isin_integers
from skysift.schema import make_fields
from skysift.sources import storage
from skysift.sources.tables import (
    read_folders,
    read_table_or_empty,
    replace_partitions,
    overwrite_table,
)

BATCH_ID = "batch_id"


@dataclass(frozen=True)
class BatchTable:
    """An append-only table written by a streaming query."""

    path: str
    layout: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""
        overwrite_table(
            df.select(*self.layout.names), f"{self.path}/{BATCH_ID}={batch_id}"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows from all micro-batches."""
        return read_table_or_empty(spark, self.path, self.layout)


@dataclass(frozen=True)
class DatedBatchTable(BatchTable):
    """A batch table that also supports lookups by the date of ``time_column``.

    It is partitioned by the ``period`` of that column and then by batch ID, so a lookup lists and
    reads only the matching periods, however long the stream has run. Files are sorted by day,
    which enables data skipping within multi-day periods. Any ``clustered_by`` columns come first
    in the sort order, so filters on those columns can skip data too.
    """

    time_column: str
    period: Callable[[Column], Column]
    clustered_by: tuple[str, ...] = ()

    def write(self, df: DataFrame, batch_id: int) -> None:
        dated_df = self._dated(df.select(*self.layout.names)).withColumn(
            BATCH_ID, lit(batch_id)
        )
        replace_partitions(
            dated_df, self.path, ["period", BATCH_ID], [*self.clustered_by, "day"]
        )

    def read_days_of(self, df: DataFrame) -> DataFrame:
        """Read the stored rows, with their ``batch_id``, for every date present in ``df``."""
        spark = df.sparkSession
        periods, days = (
            self._dated(df).agg(collect_set("period"), collect_set("day")).first()
        )
        paths = storage.find_existing_paths(
            spark, self.path, [f"period={period}" for period in periods]
        )
        extra_fields = make_fields(IntegerType(), "period", "day") + make_fields(
            LongType(), BATCH_ID
        )
        existing_df = read_folders(
            spark, paths, StructType([*self.layout, *extra_fields]), basePath=self.path
        )
        return existing_df.filter(isin_integers("day", days)).select(
            *self.layout.names, BATCH_ID
        )

    def _dated(self, df: DataFrame) -> DataFrame:
        date = col(self.time_column).cast("date")
        return df.withColumns({"period": self.period(date), "day": unix_date(date)})
