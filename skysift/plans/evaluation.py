"""Queries that compute model metrics from logged predictions. Only labelled rows are evaluated."""

from pyspark.sql import DataFrame, SparkSession

from skysift.operators import metrics
from skysift.schema import CONDITION, PREDICTED
from skysift.sources.storage import checkpoint
from skysift.sources.tables import read_table

_MODEL_KEY = ("model",)

_LABELLED = """(
    SELECT *, weather_condition = predicted_weather_condition AS correct
    FROM predictions WHERE weather_condition IS NOT NULL)"""


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def _build_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    pair_counts_df = checkpoint(
        metrics.count_confusion_pairs(_read_predictions(spark, data_dir), _MODEL_KEY)
    )
    return metrics.build_confusion_matrix(pair_counts_df, _MODEL_KEY)


def _class_scores_sql(group_by: str) -> str:
    return f"""
    SELECT *, coalesce(n_correct / nullif(n_predicted, 0), 0) AS class_precision,
           coalesce(n_correct / nullif(n_actual, 0), 0) AS class_recall
    FROM (
        SELECT {group_by}, weather_condition, count(*) FILTER (actual) AS n_actual,
               count(*) FILTER (NOT actual) AS n_predicted,
               count(*) FILTER (actual AND correct) AS n_correct
        FROM (SELECT {group_by}, weather_condition, true AS actual, correct FROM {_LABELLED}
              UNION ALL SELECT {group_by}, predicted_weather_condition, false, correct FROM {_LABELLED})
        GROUP BY ALL)"""


def _overall_scores_sql(group_by: str) -> str:
    return f"""
    SELECT *, 2 * macro_precision * macro_recall / nullif(macro_precision + macro_recall, 0) AS f1
    FROM (
        SELECT {group_by}, sum(n_actual)::BIGINT AS n, sum(n_correct) / sum(n_actual) AS accuracy,
               avg(class_precision) AS macro_precision, avg(class_recall) AS macro_recall
        FROM ({_class_scores_sql(group_by)}) GROUP BY ALL)"""


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro precision, macro recall and F1 for each model."""
    return metrics.compute_overall_metrics(
        metrics.count_confusion_pairs(_read_predictions(spark, data_dir), _MODEL_KEY),
        _MODEL_KEY,
    )


EVALUATE_PREDICTIONS_SQL = _overall_scores_sql("model")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of correct predictions for each model."""
    return evaluate_predictions(spark, data_dir).select("model", "n", "accuracy")


ACCURACY_SQL = f"""
SELECT model, count(*) AS n, avg(correct::DOUBLE) AS accuracy FROM {_LABELLED} GROUP BY model
"""


def macro_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro precision per model; a class that is never predicted scores 0."""
    return evaluate_predictions(spark, data_dir).select("model", "macro_precision")


MACRO_PRECISION_SQL = f"SELECT model, macro_precision FROM ({EVALUATE_PREDICTIONS_SQL})"


def macro_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro recall per model; a class that appears only as a prediction scores 0."""
    return evaluate_predictions(spark, data_dir).select("model", "macro_recall")


MACRO_RECALL_SQL = f"SELECT model, macro_recall FROM ({EVALUATE_PREDICTIONS_SQL})"


def macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the harmonic mean of each model's macro precision and macro recall."""
    return evaluate_predictions(spark, data_dir).select("model", "f1")


MACRO_F1_SQL = f"SELECT model, f1 FROM ({EVALUATE_PREDICTIONS_SQL})"


def city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the evaluation metrics per model and city, to show where a model underperforms."""
    group_by = ("model", "city")
    return metrics.compute_overall_metrics(
        metrics.count_confusion_pairs(_read_predictions(spark, data_dir), group_by),
        group_by,
    )


CITY_METRICS_SQL = _overall_scores_sql("model, city")


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, precision and recall per model and class, before macro averaging."""
    return metrics.compute_class_metrics(
        metrics.count_confusion_pairs(_read_predictions(spark, data_dir), _MODEL_KEY),
        _MODEL_KEY,
    )


CLASS_PRECISION_RECALL_SQL = _class_scores_sql("model")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's rows by actual and predicted class, including zero counts."""
    return _build_confusion_matrices(spark, data_dir).select(
        "model", CONDITION, PREDICTED, "n"
    )


CONFUSION_MATRIX_SQL = f"""
WITH classes AS (
    SELECT model, weather_condition AS name FROM {_LABELLED}
    UNION SELECT model, predicted_weather_condition FROM {_LABELLED})
SELECT model, weather_condition, predicted_weather_condition, count(correct) AS n
FROM (SELECT model, name AS weather_condition FROM classes)
JOIN (SELECT model, name AS predicted_weather_condition FROM classes) USING (model)
LEFT JOIN {_LABELLED} USING (model, weather_condition, predicted_weather_condition)
GROUP BY ALL
"""


def confusion_matrix_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix, normalized by actual class."""
    return _build_confusion_matrices(spark, data_dir).select(
        "model", CONDITION, PREDICTED, "share"
    )


CONFUSION_MATRIX_NORMALIZED_SQL = f"""
SELECT * EXCLUDE (n), n / nullif(sum(n) OVER (PARTITION BY model, weather_condition), 0) AS share
FROM ({CONFUSION_MATRIX_SQL})
"""


def monthly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly and cumulative accuracy to monitor drift."""
    return metrics.compute_monthly_accuracy(
        _read_predictions(spark, data_dir), _MODEL_KEY
    )


MONTHLY_ACCURACY_SQL = """
SELECT model, month_start, n_scored, n_labelled, n_correct / nullif(n_labelled, 0) AS accuracy,
       sum(n_correct) OVER so_far / nullif(sum(n_labelled) OVER so_far, 0) AS accuracy_to_date
FROM (
    SELECT model, date_trunc('month', datetime)::DATE AS month_start, count(*) AS n_scored,
           count(weather_condition) AS n_labelled,
           count(*) FILTER (weather_condition = predicted_weather_condition) AS n_correct
    FROM predictions GROUP BY ALL)
WINDOW so_far AS (PARTITION BY model ORDER BY month_start)
"""


def cv_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tuning candidates by mean accuracy over the logged held-out folds."""
    return metrics.rank_models(_read_predictions(spark, data_dir))


CV_MODEL_RANKING_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY round(mean_accuracy, 9) DESC, model))::INTEGER AS place
FROM (
    SELECT model, count(*)::INTEGER AS n_folds, avg(accuracy) AS mean_accuracy,
           min(accuracy) AS min_accuracy, max(accuracy) AS max_accuracy
    FROM (SELECT model, fold, avg(correct::DOUBLE) AS accuracy
          FROM {_LABELLED} WHERE fold IS NOT NULL GROUP BY ALL)
    GROUP BY model)
"""
