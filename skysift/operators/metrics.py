"""Classification metrics.

``count_confusion_pairs`` is the only step that scans the predictions. The confusion matrix,
per-class metrics and four overall metrics all derive from its small result, which a streaming
query can also maintain incrementally.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    first,
    lit,
    row_number,
    trunc,
    try_divide,
    when,
)

from skysift.operators.frames import fill_missing_counts, create_string_df
from skysift.schema import CONDITION, PREDICTED

METRICS = ("accuracy", "macro_precision", "macro_recall", "f1")
CLASS_COUNTS = ("n_actual", "n_predicted", "n_correct")

# Mean accuracies that agree to this many decimals are tied.
RANKING_DECIMALS = 9


def count_confusion_pairs(
    predictions_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count labelled rows as ``n`` per group and observed (actual, predicted) class pair."""
    labelled_df = predictions_df.filter(col(CONDITION).isNotNull())
    return labelled_df.groupBy(*group_by, CONDITION, PREDICTED).agg(
        count("*").alias("n")
    )


def compute_class_metrics(
    pair_counts_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, precision and recall per actual or predicted class, treating 0/0 as 0."""

    def sum_counts_if(predicate: Column) -> Column:
        return F.sum(when(predicate, col("n")).otherwise(0))

    def fraction_correct(total_column: str) -> Column:
        return coalesce(try_divide("n_correct", total_column), lit(0.0))

    class_label = explode(array_distinct(array(CONDITION, PREDICTED)))
    return (
        pair_counts_df.withColumn("involved", class_label)
        .groupBy(*group_by, "involved")
        .agg(
            sum_counts_if(col(CONDITION) == col("involved")).alias("n_actual"),
            sum_counts_if(col(PREDICTED) == col("involved")).alias("n_predicted"),
            sum_counts_if(_is_correct()).alias("n_correct"),
        )
        .withColumnRenamed("involved", CONDITION)
        .withColumn("class_precision", fraction_correct("n_predicted"))
        .withColumn("class_recall", fraction_correct("n_actual"))
    )


def compute_overall_metrics(
    pair_counts_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count ``n``, accuracy, macro precision, macro recall and F1 per group.

    F1 is the harmonic mean of the two macro scores, or null if both are 0. This differs from
    both the mean of the per-class F1 scores and the weighted F1 of Spark's evaluator.
    """
    precision = avg("class_precision")
    recall = avg("class_recall")
    return (
        compute_class_metrics(pair_counts_df, group_by)
        .groupBy(*group_by)
        .agg(
            F.sum("n_actual").alias("n"),
            try_divide(F.sum("n_correct"), F.sum("n_actual")).alias("accuracy"),
            precision.alias("macro_precision"),
            recall.alias("macro_recall"),
            try_divide(2 * precision * recall, precision + recall).alias("f1"),
        )
    )


def build_classification_report(
    pair_counts_df: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Return one model's overall metrics and class counts, zero-filling missing ``classes``."""
    overall_metrics = compute_overall_metrics(pair_counts_df).first()
    counts_df = compute_class_metrics(pair_counts_df).select(CONDITION, *CLASS_COUNTS)
    return fill_missing_counts(
        counts_df, create_string_df(pair_counts_df.sparkSession, CONDITION, classes)
    ).withColumns({name: lit(overall_metrics[name]).cast("double") for name in METRICS})


def build_confusion_matrix(
    pair_counts_df: DataFrame, group_by: Sequence[str] = (), classes: Sequence[str] = ()
) -> DataFrame:
    """Build a dense confusion matrix with ``n``, the row total ``n_actual`` and ``share``.

    Each group's labels are its actual and predicted classes, plus ``classes``. ``share`` is null
    for a class that never occurs as an actual label.
    """
    observed_labels = array_union(collect_set(CONDITION), collect_set(PREDICTED))
    all_labels = array_union(observed_labels, lit(list(classes)).cast("array<string>"))
    zero_counts_df = (
        pair_counts_df.groupBy(*group_by)
        .agg(all_labels.alias("axis"))
        .select(*group_by, explode("axis").alias(CONDITION), "axis")
        .select(
            *group_by, CONDITION, explode("axis").alias(PREDICTED), lit(0).alias("n")
        )
    )
    n_actual = F.sum("n").over(Window.partitionBy(*group_by, CONDITION))
    return (
        pair_counts_df.unionByName(zero_counts_df)
        .groupBy(*group_by, CONDITION, PREDICTED)
        .agg(F.sum("n").alias("n"))
        .withColumns({"n_actual": n_actual, "share": try_divide("n", n_actual)})
    )


def pivot_confusion_matrix(
    matrix_df: DataFrame, classes: Sequence[str], normalize: bool = False
) -> DataFrame:
    """Pivot one model's dense matrix for display: actual classes as rows, predicted as columns."""
    cell_value = first("share" if normalize else "n")
    return (
        matrix_df.groupBy(CONDITION)
        .pivot(PREDICTED, sorted(classes))
        .agg(cell_value)
        .orderBy(CONDITION)
    )


def compute_monthly_accuracy(
    predictions_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Compute scored and labelled counts, accuracy and cumulative accuracy per group and month."""
    window = Window.partitionBy(*group_by).orderBy("month_start")
    monthly_df = predictions_df.groupBy(
        *group_by, trunc(col("datetime").cast("date"), "month").alias("month_start")
    ).agg(
        count("*").alias("n_scored"),
        count(CONDITION).alias("n_labelled"),
        count_if(_is_correct()).alias("n_correct"),
    )
    cumulative_accuracy = try_divide(
        F.sum("n_correct").over(window), F.sum("n_labelled").over(window)
    )
    return monthly_df.withColumns(
        {
            "accuracy": try_divide("n_correct", "n_labelled"),
            "accuracy_to_date": cumulative_accuracy,
        }
    ).drop("n_correct")


def rank_models(predictions_df: DataFrame) -> DataFrame:
    """Rank models by unweighted mean accuracy across held-out folds, breaking ties by name."""
    rank_window = Window.orderBy(
        F.round("mean_accuracy", RANKING_DECIMALS).desc(), "model"
    )
    return (
        predictions_df.filter(col("fold").isNotNull() & col(CONDITION).isNotNull())
        .groupBy("model", "fold")
        .agg((count_if(_is_correct()) / count("*")).alias("accuracy"))
        .groupBy("model")
        .agg(
            count("*").cast("int").alias("n_folds"),
            avg("accuracy").alias("mean_accuracy"),
            F.min("accuracy").alias("min_accuracy"),
            F.max("accuracy").alias("max_accuracy"),
        )
        .withColumn("place", row_number().over(rank_window))
    )


def _is_correct() -> Column:
    return col(CONDITION) == col(PREDICTED)
