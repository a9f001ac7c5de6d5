"""A fitted weather classifier, bundled with everything needed for inference."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Model
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, lit

from skysift.functions.draws import DEFAULT_SEED
from skysift.ml.encoder import Encoder
from skysift.ml.examples import cached_examples
from skysift.ml.features import FeatureSpec
from skysift.ml.learners import LEARNER_KINDS, Learner
from skysift.schema import PREDICTED
from skysift.sources import storage


@dataclass(frozen=True)
class Classifier:
    """An encoder, the model fitted on its feature vectors, and the model's hyperparameters."""

    learner: Learner
    encoder: Encoder
    model: Model

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        learner: Learner,
        spec: FeatureSpec | None = None,
        seed: int = DEFAULT_SEED,
    ) -> "Classifier":
        """Fit the encoder and model on the usable rows."""
        encoder = Encoder.fit(df, spec or learner.default_spec)
        with cached_examples(df, encoder, learner) as examples:
            return cls(learner, encoder, learner.fit(examples, encoder, seed))

    def predict(self, df: DataFrame) -> DataFrame:
        """Score a batch or streaming DataFrame with finite features. No target column is required.

        Adds the predicted class index as ``prediction``, its name, its probability as
        ``confidence``, and all ``probabilities`` in class index order.
        """
        probabilities = vector_to_array(col("probability"))
        return self.model.transform(self.encoder.vectorize(df)).select(
            *df.columns,
            col("prediction").cast("int"),
            self.encoder.class_name(col("prediction")).alias(PREDICTED),
            confidence(),
            probabilities.alias("probabilities"),
        )

    def class_probabilities(self, classes: Sequence[str]) -> list[Column]:
        """Return ``p_<class>`` columns to select from predictions, with 0 for unseen classes."""
        fitted_classes = enumerate(self.encoder.spec.classes)
        columns = {name: col("probabilities")[label] for label, name in fitted_classes}
        return [columns.get(name, lit(0.0)).alias(f"p_{name}") for name in classes]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier, overwriting any existing one. An interrupted save cannot be loaded.

        The directory is a standard ``PipelineModel`` mapping raw feature columns to the class
        name, so it can be loaded and applied without this library.
        """
        classes = list(self.encoder.spec.classes)
        label_decoder = IndexToString(
            inputCol="prediction", outputCol=PREDICTED, labels=classes
        )
        self.encoder.save(spark, path, then=[self.model, label_decoder])
        manifest = {
            "version": uuid.uuid4().hex,
            "learner": describe_learner(self.learner),
        }
        storage.write_json(spark, f"{path}/classifier.json", manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a saved classifier. The training data is not needed."""
        learner = restore_learner(_read_manifest(spark, path)["learner"])
        encoder, (model, _) = Encoder.load_with_rest(spark, path)
        return cls(learner, encoder, model)


def confidence(probability_col: str = "probability") -> Column:
    """Return the highest class probability from a Spark ML classifier's output."""
    return array_max(vector_to_array(col(probability_col))).alias("confidence")


def saved_version(spark: SparkSession, path: str) -> str:
    """Return a version id that changes whenever a classifier is saved at ``path``."""
    return _read_manifest(spark, path)["version"]


def describe_learner(learner: Learner) -> dict:
    """Serialize a learner to a JSON-compatible dict."""
    return {"kind": type(learner).__name__, "settings": asdict(learner)}


def restore_learner(config: dict) -> Learner:
    """Deserialize a learner from the output of ``describe_learner``."""
    return LEARNER_KINDS[config["kind"]](**config["settings"])


def _read_manifest(spark: SparkSession, path: str) -> dict:
    manifest = storage.read_json(spark, f"{path}/classifier.json")
    if manifest is None:
        raise FileNotFoundError(f"no complete classifier is saved at {path}")
    return manifest
