"""Streaming aggregations that maintain summary tables. State grows with keys, not input rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructType

from skysift.functions.parsing import year_month
from skysift.operators import metrics, sampling
from skysift.operators.joins import Lookup
from skysift.operators.observations import get_clean_reports
from skysift.operators.profiles import describe_raw_measures
from skysift.schema import CONDITION, MEASURES, make_fields
from skysift.sources import storage
from skysift.sources.keyed_table import KeyedTable
from skysift.sources.tables import overwrite_table
from skysift.streaming.io import StreamTarget


def read_summary(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the class balance, measure profile or model metrics as of the last completed batch."""
    active_side = storage.read_metadata(spark, target.path("summary/_live"))
    if active_side is None:
        raise FileNotFoundError(f"no batch has finished at {target.folder}")
    return spark.read.parquet(target.path(f"summary/side={active_side}"))


def daily_table(spark: SparkSession, target: StreamTarget) -> KeyedTable:
    """Return the ``track_daily_conditions`` table. Counts only grow, so the highest is the latest."""
    schema = StructType(
        make_fields(DateType(), "report_date")
        + make_fields(StringType(), "country", CONDITION)
        + make_fields(LongType(), "n", "n_late")
    )
    keys = ("report_date", "country", CONDITION)
    return KeyedTable(
        spark, target.path("days"), schema, keys, ("n",), "report_date", year_month
    )


def track_class_balance(
    reports_df: DataFrame, city_lookup: Lookup, target: StreamTarget
) -> StreamingQuery:
    """Maintain the clean report count and balanced sampling fraction for each of the six classes."""

    def refresh_summary(counts_df: DataFrame) -> None:
        _write_summary(
            sampling.with_sampling_fractions(sampling.fill_missing_classes(counts_df)),
            target,
        )

    counts_df = sampling.count_classes(get_clean_reports(reports_df, city_lookup))
    return target.for_each_total(counts_df, "complete", refresh_summary)


def track_measure_profile(
    reports_df: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Maintain a profile of each raw measure, including missing and unparseable values."""
    profile_df = describe_raw_measures(reports_df, MEASURES)
    return target.for_each_total(
        profile_df, "complete", lambda df: _write_summary(df, target)
    )


def track_model_metrics(
    predictions_df: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Maintain each model's four metrics. State is one count per model and confusion matrix cell."""

    def refresh_summary(confusion_df: DataFrame) -> None:
        _write_summary(metrics.compute_overall_metrics(confusion_df, ["model"]), target)

    return target.for_each_total(
        metrics.count_confusion_pairs(predictions_df, ["model"]),
        "complete",
        refresh_summary,
    )


def track_daily_conditions(
    reports_df: DataFrame, city_lookup: Lookup, target: StreamTarget
) -> StreamingQuery:
    """Count total and late-arriving clean reports by observation date, country and class.

    Each batch upserts only the counts it changed, and only the affected months are rewritten.
    """
    report_date = col("datetime").cast("date")
    counts_df = (
        get_clean_reports(reports_df, city_lookup)
        .groupBy(report_date.alias("report_date"), "country", CONDITION)
        .agg(
            count("*").alias("n"),
            count_if(col("received_at").cast("date") > report_date).alias("n_late"),
        )
    )
    return target.for_each_total(
        counts_df, "update", daily_table(reports_df.sparkSession, target).merge
    )


def _write_summary(summary_df: DataFrame, target: StreamTarget) -> None:
    """Double-buffer the summary: overwrite the inactive side, then point readers to it."""
    spark = summary_df.sparkSession
    pointer_path = target.path("summary/_live")
    next_side = 1 if storage.read_metadata(spark, pointer_path) == 0 else 0
    overwrite_table(summary_df, target.path(f"summary/side={next_side}"))
    storage.write_metadata(spark, pointer_path, next_side)
