"""Tests for classifier training, tuning and persistence, using labels derived from humidity."""

from dataclasses import replace

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, spark_partition_id

from skysift.functions.conditions import CLASSES
from skysift.ml.classifier import Classifier
from skysift.ml.encoder import Encoder
from skysift.ml.examples import cached_examples
from skysift.ml.features import STANDARDISED
from skysift.ml.learners import Forest, Perceptron, Softmax, build_param_grid
from skysift.operators.sampling import assign_folds
from skysift.schema import CONDITION, PREDICTED
from skysift.sources.tables import read_table
from tests.builders import make_df, make_labelled_rows
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def training(spark):
    return make_df(spark, make_labelled_rows(400, seed=1), "training_set")


@pytest.fixture(scope="module")
def testing(spark):
    return make_df(spark, make_labelled_rows(100, seed=2), "testing_set")


@pytest.fixture(scope="module")
def noisy(spark, sample_dir):
    """Return noisy data that no model fits perfectly, so different models score differently."""
    return read_table(spark, sample_dir, "training_set")


def n_correct(predictions) -> int:
    return predictions.filter(col(CONDITION) == col(PREDICTED)).count()


@pytest.mark.parametrize(
    "learner", [Forest(), Softmax(max_iter=30), Perceptron()], ids=repr
)
def test_classifier_accuracy_and_save_load_round_trip(
    spark, training, testing, learner, tmp_path
):
    classifier = Classifier.fit(training, learner)
    assert n_correct(classifier.predict(testing)) >= 90
    classifier.save(spark, str(tmp_path))
    loaded = Classifier.load(spark, str(tmp_path))
    unlabelled_df = testing.drop(CONDITION)
    assert loaded.learner == learner
    assert collect_rows(loaded.predict(unlabelled_df)) == collect_rows(
        classifier.predict(unlabelled_df)
    )


@pytest.mark.parametrize("learner", [Forest(), Softmax(), Perceptron()], ids=repr)
def test_single_class_model_always_predicts_that_class(training, testing, learner):
    classifier = Classifier.fit(training.filter(col(CONDITION) == "foggy"), learner)
    predictions = classifier.predict(testing).select(
        PREDICTED, *classifier.class_probabilities(CLASSES)
    )
    assert set(collect_rows(predictions)) == {("foggy", 0, 1, 0, 0, 0, 0)}


def test_random_forest_depends_on_seed_but_not_partitioning(noisy):
    def fit_and_predict(df, seed):
        return collect_rows(Classifier.fit(df, Forest(), seed=seed).predict(noisy))

    baseline = fit_and_predict(noisy, 1)
    assert (
        fit_and_predict(noisy.repartition(5, "humidity"), 1)
        == baseline
        != fit_and_predict(noisy, 2)
    )


@pytest.mark.parametrize(
    "categorical", [(), ("city", "country")], ids=["numeric", "with places"]
)
@pytest.mark.parametrize("learner", [Forest(), Softmax(max_iter=5)], ids=repr)
def test_saved_classifier_is_compatible_with_pipeline_model(
    spark, noisy, learner, categorical, tmp_path
):
    spec = replace(learner.default_spec, categorical=categorical)
    classifier = Classifier.fit(noisy.filter("city < 'v'"), learner, spec)
    classifier.save(spark, str(tmp_path))
    raw_df = noisy.select(*spec.numeric, *categorical)
    actual_df = PipelineModel.load(str(tmp_path)).transform(raw_df)
    expected_df = classifier.predict(raw_df)
    assert_same_rows(
        *(
            collect_rows(df.select(*raw_df.columns, PREDICTED))
            for df in (actual_df, expected_df)
        )
    )


@pytest.mark.parametrize("learner", [Softmax(), Perceptron()], ids=repr)
def test_gradient_learners_use_at_least_one_partition_per_core(spark, noisy, learner):
    with cached_examples(noisy, Encoder.fit(noisy, STANDARDISED), learner) as examples:
        n_partitions = examples.select(spark_partition_id()).distinct().count()
    assert n_partitions >= spark.sparkContext.defaultParallelism


def test_shared_softmax_fits_match_independent_fits(noisy):
    encoder = Encoder.fit(noisy, STANDARDISED)
    param_grid = build_param_grid(
        Softmax, max_iter=(3, 200, 1000), elastic_net=(0.0, 1.0)
    )
    with cached_examples(noisy, encoder, param_grid[0]) as examples:
        models = Softmax.fit_family(param_grid, examples, encoder, 1)
        assert len(set(models.values())) == 2
        for learner in (param_grid[1], param_grid[2]):
            expected = learner.fit(examples, encoder, 1).coefficientMatrix.toArray()
            assert models[learner].coefficientMatrix.toArray() == pytest.approx(
                expected
            )
