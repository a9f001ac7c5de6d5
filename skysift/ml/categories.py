"""Frequency-ordered category indexing, backed by a lookup table to support any cardinality."""

from dataclasses import dataclass

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit

from skysift.functions.parsing import named, quoted
from skysift.operators.frames import with_row_numbers
from skysift.operators.joins import Lookup
from skysift.sources import storage


@dataclass(frozen=True)
class Categories:
    """Maps a column's ``size`` distinct values to zero-based indices by descending frequency.

    Ties are broken by code point. Null and unseen values get the index ``size``.
    """

    column: str
    numbers: Lookup
    size: int

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "Categories":
        """Cast the column's values to strings and index them by frequency."""
        grouped = (
            df.select(named(column).cast("string").alias("_value"))
            .dropna()
            .groupBy("_value")
        )
        indexed_df = with_row_numbers(
            grouped.count(), [desc("count"), col("_value")], "_number"
        )
        return cls._of(column, indexed_df.drop("count"))

    @classmethod
    def load(cls, spark: SparkSession, column: str, path: str) -> "Categories":
        """Load the index mapping written by ``save``."""
        return cls._of(column, spark.read.parquet(path))

    @classmethod
    def _of(cls, column: str, mapping_df: DataFrame) -> "Categories":
        lookup = Lookup.of(mapping_df, ["_value"])
        return cls(column, lookup, lookup.rows.count())

    @property
    def index_column(self) -> str:
        """The name of the output index column."""
        return f"{self.column}_index"

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Add the index column, with Spark ML metadata recording the number of categories."""
        metadata = {"ml_attr": {"type": "nominal", "num_vals": self.size + 1}}
        index = coalesce("_number", lit(self.size)).cast("int")
        keyed_df = df.withColumn("_value", named(self.column).cast("string"))
        return self.numbers.attach_to(keyed_df, "left").select(
            *map(quoted, df.columns), index.alias(self.index_column, metadata=metadata)
        )

    def save(self, path: str) -> None:
        """Write the index mapping as a Parquet table."""
        self.numbers.rows.write.parquet(path, mode="overwrite")

    def stage(self, spark: SparkSession, path: str) -> SQLTransformer:
        """Return ``attach_to`` as a standard Spark ML stage joining the table saved at ``path``."""
        statement = f"""
            SELECT given.*,
                CAST(coalesce(_number, {self.size}) AS INT) AS {quoted(self.index_column)}
            FROM __THIS__ AS given LEFT JOIN parquet.{quoted(storage.qualify_path(spark, path))}
            ON CAST(given.{quoted(self.column)} AS STRING) = _value"""
        return SQLTransformer(statement=statement)
