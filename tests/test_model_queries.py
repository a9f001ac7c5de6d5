"""Tests for model queries on sample tables: held-out accuracy and softmax parity with NumPy."""

from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel

from skysift.functions.conditions import CLASSES
from skysift.ml.classifier import Classifier
from skysift.ml.encoder import Encoder
from skysift.operators.sampling import assign_folds
from skysift.plans import models
from skysift.plans import sql_terms as sql
from skysift.plans.feed import CLASSIFY_CONDITION_SQL
from skysift.schema import CONDITION, FEATURES
from skysift.session import map_concurrently
from skysift.sources.storage import checkpoint
from skysift.sources.tables import read_table
from tests import builders
from tests.comparison import collect_rows, run_sql

MIN_ACCURACY = 0.45


def assert_scores_every_usable_row(rows, data_dir) -> None:
    query = f"SELECT datetime, city, weather_condition FROM {sql.usable('testing_set')}"
    assert Counter(row[:3] for row in rows) == Counter(run_sql(data_dir, query))


def accuracy(rows) -> float:
    return fmean(row[2] == row[3] for row in rows)


def check_best_mean(scores) -> float:
    """Assert only the best grid row is flagged (sort order breaks ties); return its mean accuracy."""
    best = max(sorted(scores), key=lambda row: row[-2])
    assert [row for row in scores if row[-1]] == [best]
    assert best[-2] >= MIN_ACCURACY
    return best[-2]


def solve_reference_softmax(data_dir, penalty, l1_ratio) -> tuple[float, np.ndarray]:
    """Return the minimum loss and class-by-feature weights, using proximal gradient descent."""
    query = f"SELECT {CONDITION}, {sql.expand_template('@', FEATURES)} FROM {sql.usable('training_set')}"
    rows = run_sql(data_dir, query)
    x = np.array([row[1:] for row in rows])
    x = (x - x.mean(0)) / x.std(0, ddof=1)
    y = np.array([[row[0] == name for name in CLASSES] for row in rows])
    weights = np.zeros((len(CLASSES), len(FEATURES)))
    intercepts = np.zeros(len(CLASSES))
    l1 = penalty * l1_ratio
    l2 = penalty * (1 - l1_ratio)
    for _ in range(4000):
        exp_logits = np.exp(x @ weights.T + intercepts)
        p = exp_logits / exp_logits.sum(1, keepdims=True)
        weights -= (p - y).T @ x / len(x) + l2 * weights
        weights = np.sign(weights) * np.maximum(np.abs(weights) - l1, 0)
        intercepts -= (p - y).mean(0)
    loss = (
        -np.log(p[y]).mean()
        + l1 * np.abs(weights).sum()
        + l2 / 2 * np.square(weights).sum()
    )
    return loss, weights


@pytest.fixture(scope="module")
def forest_scores(spark, sample_dir):
    return collect_rows(models.random_forest_cv(spark, sample_dir))


@pytest.fixture(scope="module")
def fold_forests(spark, sample_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("folds"))
    return model_dir, models.cv_fold_models(spark, sample_dir, model_dir).collect()


@pytest.mark.parametrize("query", [models.random_forest, models.softmax_regression])
def test_probabilities_and_accuracy(spark, sample_dir, query):
    rows = collect_rows(query(spark, sample_dir))
    assert_scores_every_usable_row(rows, sample_dir)
    assert accuracy(rows) >= MIN_ACCURACY
    for _, _, _, predicted, *probabilities in rows:
        assert sum(probabilities) == pytest.approx(1)
        assert probabilities[CLASSES.index(predicted)] == max(probabilities)


def test_forest_with_categories(spark, sample_dir, odd_dir):
    assert (
        accuracy(collect_rows(models.forest_with_categories(spark, sample_dir))) >= 0.4
    )
    edge_case_rows = collect_rows(models.forest_with_categories(spark, odd_dir))
    assert_scores_every_usable_row(edge_case_rows, odd_dir)
    assert all(row[3] in CLASSES[:5] and 1 / 5 <= row[4] <= 1 for row in edge_case_rows)


def test_forest_per_city(spark, sample_dir):
    rows = collect_rows(models.forest_per_city(spark, sample_dir))
    assert_scores_every_usable_row(rows, sample_dir)
    label_counts = Counter(
        run_sql(sample_dir, "SELECT city, weather_condition FROM training_set")
    )
    city_counts = Counter(city for city, _ in label_counts.elements())
    for _, city, _, n_train, predicted in rows:
        assert n_train == city_counts[city]
        assert (city, predicted) in label_counts if n_train else predicted is None
    assert fmean(row[2] == row[4] for row in rows if row[4]) >= 0.3


def test_fold_forests_load_as_spark_ml_models_with_expected_params(
    spark, sample_dir, fold_forests
):
    model_dir, folds = fold_forests
    training_df = assign_folds(read_table(spark, sample_dir, "training_set"))
    examples_df = checkpoint(
        Encoder.load(spark, f"{model_dir}/encoder").encode(training_df)
    )

    def load_and_evaluate(row) -> tuple:
        name = f"fold-{row.fold}/max_depth-{row.max_depth}_num_trees-{row.num_trees}"
        forest = RandomForestClassificationModel.load(f"{model_dir}/models/{name}")
        scored_df = forest.transform(examples_df.filter(examples_df.fold == row.fold))
        depth = max(tree.depth for tree in forest.trees[:10])
        return (
            depth,
            len(forest.treeWeights),
            scored_df.filter("prediction = label").count(),
        )

    expected = [(row.max_depth, row.num_trees, row.n_correct) for row in folds]
    assert map_concurrently(spark, load_and_evaluate, folds) == expected


def test_exported_classifier_returns_class_indices_and_labels(spark, sample_dir):
    rows = collect_rows(models.export_classifier(spark, sample_dir))
    assert_scores_every_usable_row(rows, sample_dir)
    label_index = run_sql(
        sample_dir, f"SELECT number, {CONDITION} FROM {sql.string_index(CONDITION)}"
    )
    assert {row[3:5] for row in rows} == set(label_index)
    assert fmean(row[2] == row[4] for row in rows) >= MIN_ACCURACY
    assert all(1 / 6 <= row[5] <= 1 for row in rows)


def test_predictive_feature_has_highest_importance(spark, tmp_path):
    training = builders.table("training_set", builders.make_labelled_rows(300, seed=1))
    data_dir = builders.write_tables({"training_set": training}, tmp_path)
    rows = sorted(
        collect_rows(models.forest_feature_importance(spark, data_dir)),
        key=lambda row: row[3],
    )
    assert rows[0][:2] == ("humidity", 300) and rows[0][2] > 0.8
    assert rows[-2:] == [("latitude", 300, 0, 6), ("longitude", 300, 0, 7)]
    assert sum(row[2] for row in rows) == pytest.approx(1)


def test_grid_scores_equal_mean_of_fold_scores(forest_scores, fold_forests):
    check_best_mean(forest_scores)
    _, folds = fold_forests
    assert (len(folds), len(forest_scores)) == (45, 9)
    for depth, num_trees, n_rows, mean_accuracy, _ in forest_scores:
        fold_rows = [
            row for row in folds if (row.max_depth, row.num_trees) == (depth, num_trees)
        ]
        assert {row.n_train + row.n_held_out for row in fold_rows} == {n_rows}
        assert sum(row.n_held_out for row in fold_rows) == n_rows
        assert fmean(
            row.n_correct / row.n_held_out for row in fold_rows
        ) == pytest.approx(mean_accuracy)


def test_forest_accuracy_is_insensitive_to_feature_scaling(
    spark, sample_dir, forest_scores
):
    rows = collect_rows(models.scaling_variants(spark, sample_dir))
    names = ("raw", "scaled", "centred_scaled")
    variants = [[row[1:] for row in rows if row[0] == name] for name in names]
    assert variants[0] == forest_scores
    assert np.ptp([check_best_mean(scores) for scores in variants]) <= 0.05


def test_forest_predictions_are_unchanged_after_save_and_load(spark, sample_dir):
    rows = collect_rows(models.model_persistence(spark, sample_dir))
    assert_scores_every_usable_row(rows, sample_dir)
    assert accuracy(rows) >= MIN_ACCURACY
    assert all(row[3] == row[4] and row[5] == row[6] for row in rows)


def test_softmax_tuning_saves_best_model(spark, sample_dir, tmp_path):
    scores = collect_rows(
        models.softmax_regression_cv(spark, sample_dir, str(tmp_path))
    )
    check_best_mean(scores)
    assert len(scores) == 27
    assert len({(row[0], row[-2]) for row in scores if row[1] == 0}) == 3
    saved_params = tuple(
        Classifier.load(spark, str(tmp_path)).learner.settings.values()
    )
    assert [row[:3] for row in scores if row[-1]] == [saved_params]


def test_batch_scoring_labels_every_report_with_complete_measures(spark, sample_dir):
    rows = collect_rows(models.batch_score(spark, sample_dir))
    complete_reports_sql = f"""SELECT report_id, datetime, city FROM {sql.TYPED_REPORTS}
        WHERE datetime IS NOT NULL AND country IS NOT NULL AND {sql.ALL_MEASURES_NOT_NULL}"""
    assert Counter(row[:3] for row in rows) == Counter(
        run_sql(sample_dir, complete_reports_sql)
    )
    label_index = run_sql(
        sample_dir, f"SELECT number, {CONDITION} FROM {sql.string_index(CONDITION)}"
    )
    assert {row[3:] for row in rows} == set(label_index)
    labels = {row[0]: row[2] for row in run_sql(sample_dir, CLASSIFY_CONDITION_SQL)}
    recalls = [
        fmean(row[4] == name for row in rows if labels[row[0]] == name)
        for name in CLASSES
    ]
    assert fmean(recalls) >= 0.5


def test_natural_distribution_confusion_matrix_covers_all_clean_reports(
    spark, sample_dir
):
    cells = collect_rows(models.forest_on_natural_mix(spark, sample_dir))
    totals_sql = f"SELECT {CONDITION}, count(*) FROM {sql.CLEAN_REPORTS} GROUP BY ALL"
    assert len(cells) == 36
    assert {(cell[0], cell[3]) for cell in cells} == set(
        run_sql(sample_dir, totals_sql)
    )
    assert (
        fmean(rate for actual, predicted, *_, rate in cells if actual == predicted)
        >= 0.5
    )


def test_softmax_coefficients_match_reference_optimum(spark, sample_dir):
    _, weights = solve_reference_softmax(sample_dir, 0.05, 0)
    expected = {
        (CLASSES[c], FEATURES[f]): np.exp(w) for (c, f), w in np.ndenumerate(weights)
    }
    actual = {
        row[:2]: row[2]
        for row in collect_rows(models.softmax_coefficients(spark, sample_dir))
    }
    assert actual == pytest.approx(expected, rel=1e-3)


def test_regularization_path_matches_reference_optima(spark, sample_dir):
    path_rows = collect_rows(models.softmax_penalty_path(spark, sample_dir))
    assert len({row[:2] for row in path_rows}) == len(path_rows) == 9
    for penalty, l1_ratio, _, objective, n_weights in path_rows:
        loss, weights = solve_reference_softmax(sample_dir, penalty, l1_ratio)
        assert objective == pytest.approx(loss, rel=1e-5)
        assert n_weights == np.count_nonzero(weights)
