"""A partitioned Parquet table with one row per key that supports batch upserts."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_set, desc, row_number, struct
from pyspark.sql.types import StructType

from skysift.functions.parsing import year_month_day
from skysift.operators.frames import isin_integers
from skysift.sources import storage
from skysift.sources.tables import read_folders, replace_partitions, overwrite_table


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the row with the highest ``version`` for each value of ``keys``.

    The table is partitioned by the ``period`` of ``time_column``, which must be one of the keys.
    Each partition is double-buffered under ``side=0`` and ``side=1``, and metadata tracks the
    active side. A merge writes the inactive side and commits by updating the metadata, so readers
    always see a complete table, even after a crash. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    layout: StructType
    keys: tuple[str, ...]
    version: tuple[str, ...]
    time_column: str
    period: Callable[[Column], Column] = year_month_day

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        active_sides = self._live_sides()
        return self._read(active_sides, active_sides)

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch, reading only the affected partitions.

        Merges are idempotent and independent of batch order. A partition is rewritten only if it
        changes.
        """
        active_sides = self._live_sides()
        period_col = self.period(col(self.time_column))
        with storage.scratch_dir(self.spark, "batch") as temp_dir:
            changes_df = overwrite_table(self._latest(batch_df), f"{temp_dir}/latest")
            periods = changes_df.agg(collect_set(period_col)).first()[0]
            if not active_sides.keys().isdisjoint(periods):
                newer_df = self._newer(changes_df, self._read(active_sides, periods))
                changes_df = overwrite_table(newer_df, f"{temp_dir}/newer")
                periods = changes_df.agg(collect_set(period_col)).first()[0]
            if not periods:
                return
            new_sides = {period: 1 - active_sides.get(period, 1) for period in periods}
            unchanged_df = self._read(active_sides, periods).join(
                changes_df.select(*self.keys), list(self.keys), "anti"
            )
            side_col = isin_integers(
                "period", (period for period in periods if new_sides[period])
            ).cast("int")
            merged_df = (
                unchanged_df.unionByName(changes_df)
                .withColumn("period", period_col)
                .withColumn("side", side_col)
            )
            replace_partitions(merged_df, self.path, ["side", "period"])
        storage.write_metadata(
            self.spark, f"{self.path}/_live", list((active_sides | new_sides).items())
        )

    def _live_sides(self) -> dict[int, int]:
        return dict(storage.read_metadata(self.spark, f"{self.path}/_live") or [])

    def _read(
        self, active_sides: Mapping[int, int], periods: Iterable[int]
    ) -> DataFrame:
        paths = [
            f"{self.path}/side={active_sides[p]}/period={p}"
            for p in periods
            if p in active_sides
        ]
        return read_folders(self.spark, paths, self.layout)

    def _latest(self, batch_df: DataFrame) -> DataFrame:
        # Spark also applies the top-1 limit per key before the shuffle, so hot keys cause no skew.
        window = Window.partitionBy(*self.keys).orderBy(*map(desc, self.version))
        ranked_df = batch_df.select(
            *self.layout.names, row_number().over(window).alias("_age")
        )
        return ranked_df.filter(col("_age") == 1).drop("_age")

    def _newer(self, latest_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        versions_df = existing_df.select(
            *self.keys, struct(*self.version).alias("_stored")
        )
        is_newer = col("_stored").isNull() | (struct(*self.version) > col("_stored"))
        return (
            latest_df.join(versions_df, list(self.keys), "left")
            .filter(is_newer)
            .drop("_stored")
        )
