"""Streaming sources and sinks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from skysift.session import clone_session
from skysift.sources import storage


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = 1000,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories with an explicit schema.

    ``state_partitions`` sets the number of state stores for a query on this stream and defaults to
    the session's shuffle partitions. Running totals are pre-aggregated before the shuffle and need
    few. When it is set, the stream uses a cloned session so that other jobs are unaffected.
    """
    if state_partitions is not None:
        spark = clone_session(
            spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
        )
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


@dataclass(frozen=True)
class StreamTarget:
    """The directory for a streaming job's tables and checkpoint, and the job's trigger interval.

    With an ``interval`` such as ``"1 minute"`` the job keeps running. Without one it processes
    all available data in micro-batches and stops.
    """

    folder: str
    interval: str | None = None

    def path(self, table_name: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{self.folder}/{table_name}"

    def pin(self, spark: SparkSession, name: str, value: object) -> None:
        """Persist a setting the output depends on; raise ``ValueError`` if it differs on restart."""
        path = self.path(f"{name}.json")
        stored_value = storage.read_json(spark, path)
        if stored_value is None:
            storage.write_json(spark, path, value)
        elif stored_value != value:
            raise ValueError(
                f"the stream at {self.folder} was started with {name} {stored_value!r}"
            )

    def append(self, df: DataFrame, table_name: str) -> StreamingQuery:
        """Append a stream to a Parquet table with exactly-once semantics."""
        return self._writer(df).format("parquet").start(self.path(table_name))

    def for_each_batch(
        self, df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch and its ID to ``batch_fn``, which must be idempotent."""
        return self._writer(df).foreachBatch(batch_fn).start()

    def for_each_total(
        self,
        aggregated_df: DataFrame,
        output_mode: str,
        batch_fn: Callable[[DataFrame], object],
    ) -> StreamingQuery:
        """Pass an aggregation's complete or updated rows to ``batch_fn`` after each micro-batch."""
        writer = self._writer(aggregated_df).outputMode(output_mode)
        return writer.foreachBatch(lambda batch_df, _: batch_fn(batch_df)).start()

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.option("checkpointLocation", self.path("checkpoint"))
        return writer.trigger(**trigger)
