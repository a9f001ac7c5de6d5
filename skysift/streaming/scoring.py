"""Streaming inference of the weather class for incoming reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from skysift.ml.classifier import Classifier, saved_version
from skysift.operators.joins import Lookup
from skysift.operators.observations import get_scorable_reports
from skysift.schema import CLEAN_REPORT_SCHEMA, PREDICTED
from skysift.sources.tables import read_table_or_empty
from skysift.streaming.io import StreamTarget

SCORED_REPORT_SCHEMA = StructType(
    [CLEAN_REPORT_SCHEMA[name] for name in ("report_id", "datetime", "city")]
    + [StructField(PREDICTED, StringType())]
)


def score_reports(
    reports_df: DataFrame, city_lookup: Lookup, model_path: str, target: StreamTarget
) -> StreamingQuery:
    """Append a saved classifier's prediction for every report with no missing measures.

    Restarting with a different classifier fails, so a table never mixes output from two models.
    """
    spark = reports_df.sparkSession
    target.pin(spark, "model", saved_version(spark, model_path))
    scored_df = Classifier.load(spark, model_path).predict(
        get_scorable_reports(reports_df, city_lookup)
    )
    return target.append(scored_df.select(*SCORED_REPORT_SCHEMA.names), "predictions")


def read_scores(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the predictions written by ``score_reports``."""
    return read_table_or_empty(spark, target.path("predictions"), SCORED_REPORT_SCHEMA)
