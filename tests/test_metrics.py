"""Tests for metrics on a hand-computed matrix where foggy is only predicted and snowy never is."""

import pytest

from skysift.operators import metrics
from skysift.schema import CONDITION, PREDICTED
from tests.builders import make_df
from tests.comparison import collect_rows


@pytest.fixture
def pairs(spark):
    rows = [("rainy", "rainy")] * 2 + [("sunny", "sunny")] * 3
    rows += [
        ("snowy", "rainy"),
        ("sunny", "foggy"),
        ("sunny", "rainy"),
        (None, "cloudy"),
    ]
    return metrics.count_confusion_pairs(
        make_df(spark, rows, f"{CONDITION} string, {PREDICTED} string")
    )


def test_f1_is_harmonic_mean_of_macro_precision_and_recall(pairs):
    scores = tuple(metrics.compute_overall_metrics(pairs).first())
    assert scores == pytest.approx((8, 0.625, 0.375, 0.4, 2 * 0.375 * 0.4 / 0.775))


def test_absent_class_is_reported_but_excluded_from_macro_averages(pairs):
    report = {
        row[0]: row[1:]
        for row in collect_rows(metrics.build_classification_report(pairs, ["cloudy"]))
    }
    assert report["cloudy"][:5] == (0, 0, 0, 0.625, 0.375)
    assert report["rainy"][:3] == (2, 4, 2)


def test_confusion_matrix_has_actual_rows_and_predicted_columns(pairs):
    matrix_df = metrics.build_confusion_matrix(pairs)
    classes = ["sunny", "snowy", "rainy", "foggy"]
    assert collect_rows(metrics.pivot_confusion_matrix(matrix_df, classes)) == [
        ("foggy", 0, 0, 0, 0),
        ("rainy", 0, 2, 0, 0),
        ("snowy", 0, 1, 0, 0),
        ("sunny", 1, 1, 0, 3),
    ]
    normalized = collect_rows(
        metrics.pivot_confusion_matrix(matrix_df, classes, normalize=True)
    )
    assert normalized[0] == ("foggy", None, None, None, None)
    assert normalized[3] == ("sunny", 0.2, 0.2, 0.0, 0.6)
