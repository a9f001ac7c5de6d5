"""Per-city encoders, all fitted in a single aggregation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from skysift.functions.conditions import CLASSES
from skysift.functions.statistics import sample_stddev
from skysift.ml.encoder import LABEL
from skysift.ml.features import SCALED
from skysift.operators.joins import Lookup
from skysift.schema import CONDITION, FEATURES


@dataclass(frozen=True)
class CityEncoders:
    """One row per city, with its ``classes`` in label order and feature standard deviations."""

    table: Lookup

    @classmethod
    def fit(cls, df: DataFrame) -> "CityEncoders":
        """Fit on each city's usable rows. Classes are ordered by descending count, then name."""
        ranks = (
            struct((-count_if(col(CONDITION) == c)).alias("rank"), lit(c).alias("name"))
            for c in CLASSES
        )
        scales = (sample_stddev(col(name)).alias(name) for name in FEATURES)
        classes = F.filter(sort_array("ranks"), lambda entry: entry["rank"] < 0)["name"]
        encoders_df = (
            SCALED.usable(df)
            .groupBy("city")
            .agg(array(*ranks).alias("ranks"), struct(*scales).alias("scales"))
            .select("city", classes.alias("classes"), "scales")
        )
        return cls(Lookup.of(encoders_df, ["city"]))

    def encode(self, df: DataFrame) -> DataFrame:
        """Return usable rows of fitted cities, with ``label`` and a ``scaled_`` column per feature.

        The label is null for a class unseen in that city. Zero-variance features are scaled to 0.
        """
        position = array_position("classes", col(CONDITION)).cast("int")
        scaled_cols = (
            zeroifnull(try_divide(name, col("scales")[name])).alias(f"scaled_{name}")
            for name in FEATURES
        )
        return self.table.attach_to(SCALED.usable(df)).select(
            *df.columns, when(position > 0, position - 1).alias(LABEL), *scaled_cols
        )
