"""Queries that train and tune classifiers on the valid training rows and score data with them."""

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from skysift.functions.conditions import CLASSES
from skysift.ml import inspection
from skysift.ml.city_forests import CityForests
from skysift.ml.classifier import Classifier, confidence
from skysift.ml.features import RAW, SCALED, STANDARDISED
from skysift.ml.learners import (
    FOREST_GRID,
    SCORING_FOREST,
    SOFTMAX_GRID,
    Forest,
    Learner,
    Softmax,
)
from skysift.ml.tuning import TunedClassifier, cross_validate, tune
from skysift.operators import metrics
from skysift.operators.frames import union_tagged, ensure_min_partitions
from skysift.operators.observations import get_scorable_reports, get_clean_reports
from skysift.plans.encoding import LOCATION_COLUMNS, read_splits
from skysift.plans.feed import read_feed
from skysift.schema import CONDITION, PREDICTED
from skysift.session import map_concurrently
from skysift.sources.storage import checkpoint, new_shared_path
from skysift.sources.tables import read_table, overwrite_table

_ID_COLUMNS = ("datetime", "city", CONDITION)

# Inspecting coefficients or loss values requires tighter convergence than prediction does.
_CONVERGED_SOFTMAX = Softmax(max_iter=5000, tolerance=1e-9)


def _read_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_set")


def _predict_test_probabilities(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    train_df, test_df = read_splits(spark, data_dir)
    classifier = Classifier.fit(train_df, learner)
    scored_df = classifier.predict(RAW.usable(test_df))
    return scored_df.select(
        *_ID_COLUMNS, PREDICTED, *classifier.class_probabilities(CLASSES)
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class and six probabilities of each valid test row with a default forest."""
    return _predict_test_probabilities(spark, data_dir, Forest())


def random_forest_cv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return five-fold CV accuracy per forest grid point, and refit and save the best model."""
    tuned = tune(_read_training(spark, data_dir), FOREST_GRID)
    tuned.save(spark, output or new_shared_path(spark, "forest"))
    return tuned.search.grid_scores(spark)


def cv_fold_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the forest for every fold and grid point, and return their validation scores."""
    search = cross_validate(
        _read_training(spark, data_dir), FOREST_GRID, keep_models=True
    )
    search.save(spark, output or new_shared_path(spark, "fold-forests"))
    return search.fold_scores(spark)


def scaling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest grid's accuracy on raw, scaled and standardised features."""
    train_df = _read_training(spark, data_dir)
    variants = {"raw": RAW, "scaled": SCALED, "centred_scaled": STANDARDISED}
    searches = map_concurrently(
        spark,
        lambda spec: cross_validate(train_df, FOREST_GRID, spec),
        variants.values(),
    )
    scores = {
        name: search.grid_scores(spark) for name, search in zip(variants, searches)
    }
    return union_tagged(scores, "variant")


def batch_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return forest predictions for reports with all measures, ignoring descriptions."""
    classifier = Classifier.fit(_read_training(spark, data_dir), SCORING_FOREST)
    reports_df, cities_df = read_feed(spark, data_dir)
    scored_df = classifier.predict(
        get_scorable_reports(ensure_min_partitions(reports_df), cities_df)
    )
    predictions_df = scored_df.select(
        "report_id", "datetime", "city", "prediction", PREDICTED
    )
    return overwrite_table(
        predictions_df, output or new_shared_path(spark, "predictions")
    )


def model_persistence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune and save a forest, then score the test set with the original and reloaded models."""
    train_df, test_df = read_splits(spark, data_dir)
    output = output or new_shared_path(spark, "forest")
    fitted = tune(train_df, FOREST_GRID, keep_models=True)
    fitted.save(spark, output)
    loaded = TunedClassifier.load(spark, output)
    if not loaded.search.has_same_scores(fitted.search):
        raise RuntimeError(
            f"the grid scores loaded from {output} differ from the saved ones"
        )
    scored_df = RAW.usable(test_df)
    for suffix, tuned in {"before": fitted, "after": loaded}.items():
        renames = {
            PREDICTED: f"predicted_{suffix}",
            "confidence": f"confidence_{suffix}",
        }
        scored_df = tuned.best.predict(scored_df).select(*scored_df.columns, *renames)
        scored_df = scored_df.withColumnsRenamed(renames)
    return scored_df.select(
        *_ID_COLUMNS,
        "predicted_before",
        "predicted_after",
        "confidence_before",
        "confidence_after",
    )


def export_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export a forest as a ``PipelineModel`` and score the test set using only Spark ML."""
    train_df, test_df = read_splits(spark, data_dir)
    output = output or new_shared_path(spark, "classifier")
    Classifier.fit(train_df, SCORING_FOREST).save(spark, output)
    scored_df = PipelineModel.load(output).transform(RAW.usable(test_df))
    return scored_df.select(
        *_ID_COLUMNS, scored_df["prediction"].cast("int"), PREDICTED, confidence()
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and return its feature importances."""
    forest = Classifier.fit(_read_training(spark, data_dir), SCORING_FOREST)
    return inspection.feature_importances(spark, forest)


def forest_with_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a forest that also uses city and country, allowing unseen values."""
    train_df, test_df = read_splits(spark, data_dir)
    classifier = Classifier.fit(
        train_df, Forest(), replace(RAW, categorical=LOCATION_COLUMNS)
    )
    return classifier.predict(RAW.usable(test_df)).select(
        *_ID_COLUMNS, PREDICTED, "confidence"
    )


def forest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with one forest per city; cities with no training rows get null."""
    train_df, test_df = read_splits(spark, data_dir)
    scored_df = CityForests.fit(train_df, Forest()).predict(
        RAW.usable(ensure_min_partitions(test_df))
    )
    return scored_df.select(*_ID_COLUMNS, "n_train", PREDICTED)


def forest_on_natural_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on balanced classes and return its confusion matrix on the imbalanced feed."""
    classifier = Classifier.fit(_read_training(spark, data_dir), Forest())
    reports_df, cities_df = read_feed(spark, data_dir)
    scored_df = classifier.predict(
        get_clean_reports(ensure_min_partitions(reports_df), cities_df)
    )
    return metrics.build_confusion_matrix(
        checkpoint(metrics.count_confusion_pairs(scored_df)), classes=CLASSES
    )


def softmax_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class and six probabilities of each valid test row with unregularised softmax."""
    return _predict_test_probabilities(spark, data_dir, Softmax())


def softmax_regression_cv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return five-fold CV accuracy per softmax grid point, and refit and save the best model."""
    tuned = tune(_read_training(spark, data_dir), SOFTMAX_GRID)
    tuned.save(spark, output or new_shared_path(spark, "softmax"))
    return tuned.search.grid_scores(spark)


def softmax_coefficients(
    spark: SparkSession, data_dir: str, penalty: float = 0.05
) -> DataFrame:
    """Return L2-regularised odds ratios per standard deviation for each feature and class."""
    learner = replace(_CONVERGED_SOFTMAX, reg_param=penalty)
    return inspection.odds_ratios(
        spark, Classifier.fit(_read_training(spark, data_dir), learner)
    )


def softmax_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the softmax grid's regularisation path: the converged loss and weights per penalty."""
    learners = dict.fromkeys(
        replace(
            _CONVERGED_SOFTMAX,
            reg_param=params.reg_param,
            elastic_net=params.elastic_net,
        )
        for params in SOFTMAX_GRID
    )
    return inspection.regularisation_path(
        _read_training(spark, data_dir), list(learners)
    )
