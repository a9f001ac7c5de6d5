"""Load and score with Spark ML models saved by other applications or earlier Spark versions."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel, Transformer, classification, feature
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from skysift.ml.classifier import confidence
from skysift.ml.features import RAW
from skysift.operators import metrics
from skysift.operators.frames import create_literal_df
from skysift.schema import FEATURES, PREDICTED
from skysift.session import map_concurrently
from skysift.sources import storage

# Class names, in label order, for a classifier saved without its pipeline.
DEFAULT_CLASSES = ("cloudy", "snowy", "sunny", "thunderstorm", "foggy", "rainy")

# Each classifier's display name in comparisons, and its hyperparameters' Spark ML param names.
_MODEL_KINDS = {
    "RandomForestClassificationModel": (
        "forest",
        {"max_depth": "maxDepth", "num_trees": "numTrees"},
    ),
    "LogisticRegressionModel": (
        "softmax",
        {
            "max_iter": "maxIter",
            "reg_param": "regParam",
            "elastic_net": "elasticNetParam",
        },
    ),
}
_MODEL_INFO_SCHEMA = """model string, kind string, scaling string, max_depth int, num_trees int, max_iter int,
    reg_param double, elastic_net double, n_settings int, cv_accuracy double"""
_PREDICTION_TYPE = f"struct<model string, {PREDICTED} string, confidence double>"
_LOAD_ERRORS = (PySparkException, Py4JJavaError, OSError, LookupError, ValueError)


@dataclass(frozen=True)
class SavedModel:
    """A pipeline that maps raw features to class names, with model metadata in ``facts``."""

    pipeline: PipelineModel
    facts: dict


@dataclass(frozen=True)
class _Stage:
    """Metadata for a saved pipeline stage that has not been loaded yet."""

    path: str
    kind: str
    settings: dict

    def columns(self, *param_names: str) -> set[str]:
        values = (self.settings.get(param_name, []) for param_name in param_names)
        return {
            name
            for names in values
            for name in ([names] if isinstance(names, str) else names)
        }

    def load(self) -> Transformer:
        module = classification if self.kind in classification.__all__ else feature
        return vars(module)[self.kind].load(self.path)


def load_model(
    spark: SparkSession, path: str, classes: Sequence[str] = DEFAULT_CLASSES
) -> SavedModel:
    """Load a saved pipeline, tuning result or classifier.

    Only the stages required for prediction are loaded, so all other files may be missing.
    A standalone classifier takes the seven raw features as input, and ``classes`` maps its
    predictions to class names.
    """
    is_tuned = storage.exists(spark, f"{path}/bestModel")
    model_path = f"{path}/bestModel" if is_tuned else path
    stages = list(_iter_stages(spark, model_path))
    classifiers = [stage for stage in stages if stage.kind in classification.__all__]
    if not classifiers:
        raise ValueError(
            f"{path} is not a classifier, or the classifier's description is unreadable"
        )
    model = classifiers[-1]
    params = classifiers[-1].settings

    if model.path == model_path:
        feature_stages = [
            feature.VectorAssembler(
                inputCols=list(FEATURES), outputCol=params["featuresCol"]
            )
        ]
    else:
        index = stages.index(model)
        feature_stages = [
            stage.load()
            for stage in _find_required_stages(stages[:index], params["featuresCol"])
        ]
        decoders = [stage for stage in stages[index:] if stage.kind == "IndexToString"]
        classes = decoders[0].settings["labels"] if decoders else ()
    if not classes:
        raise ValueError(f"the model at {path} does not know its class names")
    label_decoder = feature.IndexToString(
        inputCol=params["predictionCol"], labels=list(classes)
    )

    kind, param_names = _MODEL_KINDS.get(model.kind, (model.kind, {}))
    model_info = {"kind": kind, "scaling": _detect_scaling(feature_stages)}
    model_info |= {
        name: model.settings.get(spark_name) for name, spark_name in param_names.items()
    }
    if is_tuned and (tuning_metadata := _read_metadata(spark, path)):
        model_info["n_settings"] = len(
            tuning_metadata["paramMap"]["estimatorParamMaps"]
        )
        model_info["cv_accuracy"] = max(
            tuning_metadata.get("avgMetrics", []), default=None
        )
    return SavedModel(
        PipelineModel([*feature_stages, model.load(), label_decoder]), model_info
    )


def load_models(
    spark: SparkSession, models_dir: str, classes: Sequence[str] = DEFAULT_CLASSES
) -> dict[str, SavedModel]:
    """Load the models directly under a directory, keyed by name. Log and skip any that fail."""

    def try_load(name: str) -> SavedModel | None:
        try:
            return load_model(spark, f"{models_dir}/{name}", classes)
        except _LOAD_ERRORS as error:
            logging.getLogger(__name__).warning(
                "skipping the model %s: %.300s", name, error
            )
            return None

    if not storage.exists(spark, models_dir):
        raise FileNotFoundError(f"there is no folder {models_dir}")
    names = storage.list_directory(spark, models_dir)
    models = map_concurrently(spark, try_load, names)
    return {name: model for name, model in zip(names, models) if model}


def score_with_models(df: DataFrame, models: Mapping[str, SavedModel]) -> DataFrame:
    """Score valid rows in one pass, returning a class and ``confidence`` per row and ``model``."""
    scored_df = RAW.usable(df)
    pred_cols = [f"answer_{index}" for index in range(len(models))]
    for column, (name, saved_model) in zip(pred_cols, models.items()):
        *_, model, label_decoder = saved_model.pipeline.stages
        fields = (
            lit(name),
            label_decoder.getOutputCol(),
            confidence(model.getProbabilityCol()),
        )
        prediction = struct(*fields).cast(_PREDICTION_TYPE).alias(column)
        scored_df = saved_model.pipeline.transform(scored_df).select(
            *scored_df.columns, prediction
        )
    return scored_df.select(
        *df.columns, inline(array(*pred_cols).cast(f"array<{_PREDICTION_TYPE}>"))
    )


def compare_models(df: DataFrame, models: Mapping[str, SavedModel]) -> DataFrame:
    """Return each model's metadata, tuning results and four evaluation metrics on valid rows."""
    records = [
        {"model": name, **saved_model.facts} for name, saved_model in models.items()
    ]
    confusion_df = metrics.count_confusion_pairs(
        score_with_models(df, models), ["model"]
    )
    metrics_df = metrics.compute_overall_metrics(confusion_df, ["model"])
    return create_literal_df(df.sparkSession, records, _MODEL_INFO_SCHEMA).join(
        metrics_df, "model"
    )


def _read_metadata(spark: SparkSession, path: str) -> dict | None:
    """Read a saved object's JSON metadata, or return None if it is missing or unreadable."""
    part_files = [
        name
        for name in storage.list_directory(spark, f"{path}/metadata")
        if name.startswith("part-")
    ]
    metadata = (
        storage.read_json(spark, f"{path}/metadata/{part_files[0]}")
        if part_files
        else None
    )
    return metadata if isinstance(metadata, dict) and "class" in metadata else None


def _iter_stages(spark: SparkSession, path: str) -> Iterator[_Stage]:
    """Yield the readable stages in order, flattening nested pipelines."""
    stage_dirs = [
        (name.partition("_")[0], name)
        for name in storage.list_directory(spark, f"{path}/stages")
    ]
    if stage_dirs:
        for _, name in sorted(
            (int(index), name) for index, name in stage_dirs if index.isdigit()
        ):
            yield from _iter_stages(spark, f"{path}/stages/{name}")
    elif metadata := _read_metadata(spark, path):
        params = metadata.get("defaultParamMap", {}) | metadata.get("paramMap", {})
        yield _Stage(path, metadata["class"].rpartition(".")[2], params)


def _find_required_stages(stages: Sequence[_Stage], vector_col: str) -> list[_Stage]:
    """Return the stages required to build a vector column from the raw features."""
    required_stages, required_cols = [], {vector_col}
    for stage in reversed(stages):
        if required_cols & (output_cols := stage.columns("outputCol", "outputCols")):
            required_stages.insert(0, stage)
            required_cols = required_cols - output_cols | stage.columns(
                "inputCol", "inputCols"
            )
    if missing := required_cols - set(FEATURES):
        raise ValueError(
            f"no readable stage makes {', '.join(sorted(missing))} from the features"
        )
    return required_stages


def _detect_scaling(feature_stages: Sequence[Transformer]) -> str:
    scalers = [
        stage
        for stage in feature_stages
        if isinstance(stage, feature.StandardScalerModel)
    ]
    if not scalers:
        return "raw"
    return "centred_scaled" if scalers[-1].getWithMean() else "scaled"
