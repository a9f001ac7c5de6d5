"""Test saved Spark ML models: legacy models against NumPy, newly trained models against Spark."""

import io
import json
import shutil
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.tuning import CrossValidator

from skysift.ml.features import RAW
from skysift.ml.spark_models import (
    DEFAULT_CLASSES,
    compare_models,
    load_model,
    load_models,
    score_with_models,
)
from skysift.plans.encoding import read_splits
from skysift.schema import CONDITION, FEATURES
from tests.comparison import assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def saved(sample_dir) -> dict[str, dict[str, bytes]]:
    """Return the sample models' file contents, keyed by model name and relative path."""
    files_by_model = defaultdict(dict)
    for model_name, path, content in run_sql(
        sample_dir, "SELECT model, path, file_bytes FROM model_files"
    ):
        files_by_model[model_name][path] = content
    return files_by_model


def write_model_files(files_by_model: dict, output_dir) -> str:
    for model_name, files in files_by_model.items():
        for path, content in files.items():
            (output_dir / model_name / path).parent.mkdir(parents=True, exist_ok=True)
            (output_dir / model_name / path).write_bytes(content)
    return str(output_dir)


def reference_predictions(files: dict[str, bytes], rows: list[dict]) -> list[tuple]:
    """Compute each row's predicted class and probability from the model files, without Spark."""

    def read_stage(class_suffix: str) -> tuple[dict, list[dict]]:
        for path in (path for path in files if path.endswith("metadata/part-00000")):
            metadata, stage_dir = json.loads(files[path]), path.removesuffix(
                "metadata/part-00000"
            )
            if metadata["class"].endswith(class_suffix) and not path.startswith(
                "estimator"
            ):
                data = [
                    files[name]
                    for name in files
                    if name.startswith(f"{stage_dir}data/part")
                ]
                return (
                    metadata["paramMap"],
                    data and pq.read_table(io.BytesIO(data[0])).to_pylist(),
                )
        return {}, []

    def predict_tree_proba(tree_id: int, x: np.ndarray) -> np.ndarray:
        node = nodes[tree_id, 0]
        while node["leftChild"] >= 0:
            left = (
                x[node["split"]["featureIndex"]]
                <= node["split"]["leftCategoriesOrThreshold"][0]
            )
            node = nodes[tree_id, node["leftChild" if left else "rightChild"]]
        return np.array(node["impurityStats"]) / sum(node["impurityStats"])

    input_cols = read_stage("VectorAssembler")[0].get("inputCols", FEATURES)
    features = np.array([[row[name] for name in input_cols] for row in rows])
    forest = read_stage("ForestClassificationModel")
    softmax = read_stage("LogisticRegressionModel")
    if (forest[0] or softmax[0])["featuresCol"] == "scaled_features":
        scaler_params, (scaler_stats,) = read_stage("StandardScalerModel")
        offset = np.array(scaler_stats["mean"]["values"]) * scaler_params["withMean"]
        features = (features - offset) / scaler_stats["std"]["values"]
    if nodes := {
        (row["treeID"], row["nodeData"]["id"]): row["nodeData"] for row in forest[1]
    }:
        tree_ids = {tree_id for tree_id, _ in nodes}
        scores = np.array(
            [sum(predict_tree_proba(i, x) for i in tree_ids) for x in features]
        )
    else:
        weights = np.reshape(
            softmax[1][0]["coefficientMatrix"]["values"], (-1, len(input_cols))
        )
        logits = features @ weights.T + softmax[1][0]["interceptVector"]["values"]
        scores = np.exp(logits - logits.max(axis=1, keepdims=True))
    classes = read_stage("IndexToString")[0].get("labels", DEFAULT_CLASSES)
    return [(classes[row.argmax()], float(row.max() / row.sum())) for row in scores]


def test_legacy_models_match_reference_predictions(spark, sample_dir, saved, tmp_path):
    test_df = RAW.usable(read_splits(spark, sample_dir)[1])
    models = load_models(spark, write_model_files(saved, tmp_path))
    rows = test_df.toArrow().to_pylist()
    expected = [
        (*row.values(), name, *prediction)
        for name, files in saved.items()
        for row, prediction in zip(rows, reference_predictions(files, rows))
    ]
    assert_same_rows(collect_rows(score_with_models(test_df, models)), expected)

    summaries = {row.model: row for row in compare_models(test_df, models).collect()}
    assert summaries["forest_bare"][1:10] == ("forest", "raw", 5, 20, *[None] * 5)
    assert summaries["softmax_tuned"][1:9] == (
        "softmax",
        "raw",
        None,
        None,
        1000,
        0,
        0,
        27,
    )
    assert summaries["forest_tuned_scaled"].scaling == "scaled"
    assert summaries["forest_tuned_centred"].scaling == "centred_scaled"
    assert summaries["tree_tuned"][1:] == pytest.approx(summaries["forest_tuned"][1:])
    cv_metadata = json.loads(saved["forest_tuned"]["metadata/part-00000"])
    assert summaries["forest_tuned"].cv_accuracy == max(cv_metadata["avgMetrics"])
    for name, summary in summaries.items():
        n_correct = sum(row[-4] == row[-2] for row in expected if row[-3] == name)
        assert summary.accuracy == n_correct / len(rows)


def test_load_models_requires_only_inference_files(spark, sample_dir, saved, tmp_path):
    def omit_files(model: str, *parts: str) -> dict:
        return {
            path: c
            for path, c in saved[model].items()
            if not any(p in path for p in parts)
        }

    # The "cut" cases truncate files on purpose to simulate corruption.
    incomplete_models = {
        "spare": omit_files(
            "softmax_tuned", "estimator", "_SUCCESS", "Scaler", "Indexer", "OneHot"
        ),
        "no scaler": omit_files("forest_tuned_scaled", "Scaler"),
        "no names": omit_files("softmax_tuned", "IndexToString"),
        "no assembler": omit_files("softmax_tuned", "Assembler"),
        "cut weights": {
            path: content[:900] for path, content in saved["forest_bare"].items()
        },
        "cut description": {
            path: content[:90] for path, content in saved["forest_bare"].items()
        },
    }
    assert list(load_models(spark, write_model_files(incomplete_models, tmp_path))) == [
        "spare"
    ]
    assert compare_models(read_splits(spark, sample_dir)[1], {}).count() == 0


def test_loads_standalone_classifier_and_cv_model_without_evaluator(
    spark, odd_dir, tmp_path
):
    train_df, test_df = read_splits(spark, odd_dir)
    train_df = RAW.usable(train_df)
    indexer = StringIndexer(inputCol=CONDITION, outputCol="label").fit(train_df)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    preprocessor = Pipeline(stages=[indexer, assembler]).fit(train_df)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="guess", labels=indexer.labels
    )
    forest_model = RandomForestClassifier(numTrees=3).fit(
        preprocessor.transform(train_df)
    )
    cv_model = CrossValidator(
        estimator=Pipeline(
            stages=[preprocessor, LogisticRegression(maxIter=2), label_decoder]
        ),
        estimatorParamMaps=[{}],
        evaluator=MulticlassClassificationEvaluator(),
        numFolds=2,
    ).fit(train_df)
    forest_model.save(str(tmp_path / "bare"))
    cv_model.save(str(tmp_path / "tuned"))
    shutil.rmtree(tmp_path / "tuned" / "evaluator")

    valid_df = RAW.usable(test_df)
    predictions_by_model = {
        "bare": label_decoder.transform(
            forest_model.transform(preprocessor.transform(valid_df))
        ),
        "tuned": cv_model.transform(valid_df),
    }
    expected = [
        (*row[:-1], name, row[-1])
        for name, predictions_df in predictions_by_model.items()
        for row in collect_rows(predictions_df.select(*test_df.columns, "guess"))
    ]
    models = load_models(spark, str(tmp_path), indexer.labels)
    assert_same_rows(collect_rows(score_with_models(test_df, models)), expected)
    with pytest.raises(ValueError, match="does not know its class names"):
        load_model(spark, str(tmp_path / "bare"), classes=())


def test_rejects_missing_directory_and_non_classifiers(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_models(spark, str(tmp_path / "missing"))
    VectorAssembler().save(str(tmp_path / "assembler"))
    with pytest.raises(ValueError, match="not a classifier"):
        load_model(spark, str(tmp_path / "assembler"))
    assert load_models(spark, str(tmp_path)) == {}
