"""Encode observations as labels and feature vectors for Spark ML."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    struct,
    unwrap_udt,
    when,
)

from skysift.ml.categories import Categories
from skysift.ml.features import SCALED, FeatureSpec
from skysift.session import map_concurrently
from skysift.sources import storage

LABEL = "label"
RAW_VECTOR = "features"
SCALED_VECTOR = "scaled_features"


def count_labels(df: DataFrame, target: str) -> dict[str, int]:
    """Count rows per non-null class, ordered by descending count, then by code point."""
    counts = df.groupBy(col(target).cast("string")).count().dropna().collect()
    return dict(sorted(counts, key=lambda row: (-row[1], row[0])))


def fit_categories(df: DataFrame, columns: Sequence[str]) -> tuple[Categories, ...]:
    """Fit a category indexer for each column."""
    return tuple(
        map_concurrently(df.sparkSession, lambda c: Categories.fit(df, c), columns)
    )


def with_numbers(df: DataFrame, categories: Sequence[Categories]) -> DataFrame:
    """Add ``<column>_index`` for each categorical column."""
    for indexer in categories:
        df = indexer.attach_to(df)
    return df


def build_one_hot_encoder(categories: Sequence[Categories]) -> OneHotEncoder:
    """Build the ``<column>_vector`` encoder. The last element represents null and unseen values."""
    return OneHotEncoder(
        inputCols=[indexer.index_column for indexer in categories],
        outputCols=[f"{indexer.column}_vector" for indexer in categories],
        dropLast=False,
    )


@dataclass(frozen=True)
class Encoder:
    """A fitted feature and label encoder. ``spec.classes`` lists its classes in label order.

    ``pipeline`` builds the feature vectors and requires the category index columns as input.
    """

    spec: FeatureSpec
    n_rows: int
    categories: tuple[Categories, ...]
    pipeline: PipelineModel

    @classmethod
    def fit(cls, df: DataFrame, spec: FeatureSpec = SCALED) -> "Encoder":
        """Fit label indices, category indices, means and standard deviations on the valid rows."""
        valid_df = spec.usable(df).select(*spec.columns)
        counts = count_labels(valid_df, spec.target)
        if not counts:
            raise ValueError("there are no usable rows to learn from")
        categories = fit_categories(valid_df, spec.categorical)
        ohe_cols = [f"{name}_vector" for name in spec.categorical]
        stages = [build_one_hot_encoder(categories)] if categories else []
        stages.append(
            VectorAssembler(inputCols=[*ohe_cols, *spec.numeric], outputCol=RAW_VECTOR)
        )
        if spec.scale or spec.centre:
            scaler = StandardScaler(inputCol=RAW_VECTOR, outputCol=SCALED_VECTOR)
            stages.append(scaler.setWithStd(spec.scale).setWithMean(spec.centre))
        pipeline = Pipeline(stages=stages).fit(with_numbers(valid_df, categories))
        return cls(
            replace(spec, classes=list(counts)),
            sum(counts.values()),
            categories,
            pipeline,
        )

    @property
    def width(self) -> int:
        """The length of a feature vector."""
        return sum(indexer.size + 1 for indexer in self.categories) + len(
            self.spec.numeric
        )

    @property
    def model_input(self) -> str:
        """The name of the vector column to use as a model's ``featuresCol``."""
        return SCALED_VECTOR if self.spec.scale or self.spec.centre else RAW_VECTOR

    def with_numbers(self, df: DataFrame) -> DataFrame:
        """Add an index column for each categorical feature."""
        return with_numbers(df, self.categories)

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add the raw and scaled vectors. Features must be finite; the target is not required."""
        scaled = col(self.model_input).alias(SCALED_VECTOR)
        vectorized_df = self.pipeline.transform(self.with_numbers(df))
        return vectorized_df.select(*df.columns, RAW_VECTOR, scaled)

    def encode(self, df: DataFrame) -> DataFrame:
        """Keep rows with finite features and a known class, and add both vectors and the label."""
        return self.vectorize(self.spec.usable(df)).select("*", self.label())

    def label(self) -> Column:
        """Return the label index of a row's class, which must have been seen during fitting."""
        classes = list(self.spec.classes)
        label = array_position(lit(classes), col(self.spec.target).cast("string")) - 1
        # The metadata gives a model the full class count even if its training split lacks a class.
        metadata = {
            "ml_attr": {"type": "nominal", "name": LABEL, "num_vals": len(classes)}
        }
        return label.cast("int").alias(LABEL, metadata=metadata)

    def class_name(self, label: Column) -> Column:
        """Map a label or prediction index to its class name."""
        return get(lit(list(self.spec.classes)), label.cast("int"))

    def numeric_slots(self, vector_col: str) -> dict[str, Column]:
        """Map each numeric feature name to its element of a vector column."""
        values = vector_to_array(col(vector_col))
        offset = self.width - len(self.spec.numeric)
        return {
            name: values[index] for index, name in enumerate(self.spec.numeric, offset)
        }

    def scaling_variants(self) -> Column:
        """Return an array of each numeric feature's raw, centred, scaled and standardised values."""
        if self.model_input == RAW_VECTOR:
            raise ValueError(
                "an encoder that neither scales nor centres knows no moments"
            )
        scaler = self.pipeline.stages[-1]
        offset = self.width - len(self.spec.numeric)
        means = scaler.mean.toArray().tolist()
        stddevs = scaler.std.toArray().tolist()

        def build_variants(index: int, name: str) -> Column:
            raw = col(name)
            centred = col(name) - means[index]
            stddev = stddevs[index]
            return struct(
                lit(name).alias("feature"),
                raw.alias("raw_value"),
                centred.alias("centred"),
                (raw / stddev if stddev else lit(0.0)).alias("scaled"),
                (centred / stddev if stddev else lit(0.0)).alias("centred_scaled"),
            )

        return array(
            *(build_variants(*item) for item in enumerate(self.spec.numeric, offset))
        )

    def save(
        self, spark: SparkSession, path: str, then: Sequence[Transformer] = ()
    ) -> None:
        """Save a standard ``PipelineModel`` that takes raw columns, appending the ``then`` stages.

        Overwrites an existing model at ``path``, but refuses any other non-empty directory.
        Categories are saved as lookup tables under ``path``. The leading join stages reference
        them by full path.
        """
        if (names := storage.list_directory(spark, path)) and "metadata" not in names:
            raise FileExistsError(f"{path} holds something other than a saved model")
        tables = [f"{path}/categories/{index}" for index in range(len(self.categories))]
        joins = [
            indexer.stage(spark, table)
            for indexer, table in zip(self.categories, tables)
        ]
        PipelineModel([*joins, *self.pipeline.stages, *then]).write().overwrite().save(
            path
        )
        for indexer, table in zip(self.categories, tables):
            indexer.save(table)
        metadata = {"spec": asdict(self.spec), "n_rows": self.n_rows}
        metadata["n_stages"] = len(joins) + len(self.pipeline.stages)
        storage.write_json(spark, f"{path}/encoder.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        """Load an encoder saved on its own or as part of a classifier."""
        return cls.load_with_rest(spark, path)[0]

    @classmethod
    def load_with_rest(
        cls, spark: SparkSession, path: str
    ) -> tuple["Encoder", list[Transformer]]:
        """Load a saved encoder and its downstream pipeline stages."""
        metadata = storage.read_json(spark, f"{path}/encoder.json")
        if metadata is None:
            raise FileNotFoundError(f"no encoder is saved at {path}")
        spec = FeatureSpec(**metadata["spec"])
        stages = PipelineModel.load(path).stages
        categories = tuple(
            Categories.load(spark, column, f"{path}/categories/{index}")
            for index, column in enumerate(spec.categorical)
        )
        pipeline = PipelineModel(stages[len(categories) : metadata["n_stages"]])
        return (
            cls(spec, metadata["n_rows"], categories, pipeline),
            stages[metadata["n_stages"] :],
        )


def nonzero_slots(encoded_df: DataFrame) -> DataFrame:
    """Explode non-zero raw vector elements into ``slot``, ``raw_value`` and ``scaled_value``.

    Reads the underlying UDT structs to avoid densifying wide sparse vectors.
    """
    raw = col("_raw")
    scaled = col("_scaled")
    position = col("_place")
    feature_index = coalesce(get(raw["indices"], position), position)
    scaled_position = when(scaled["indices"].isNull(), feature_index).otherwise(
        position
    )
    return (
        encoded_df.withColumn("_raw", unwrap_udt(RAW_VECTOR))
        .withColumn("_scaled", unwrap_udt(SCALED_VECTOR))
        .select("*", posexplode(raw["values"]).alias("_place", "raw_value"))
        .filter(col("raw_value") != 0)
        .select(
            *(
                name
                for name in encoded_df.columns
                if name not in (RAW_VECTOR, SCALED_VECTOR)
            ),
            feature_index.alias("slot"),
            "raw_value",
            scaled["values"][scaled_position].alias("scaled_value"),
        )
    )
