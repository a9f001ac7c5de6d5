"""Queries that read and write tables as CSV, and inspect and merge folders of CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from skysift.jobs.merging import export_csv, merge_folders
from skysift.ml.features import RAW
from skysift.operators import csv_files
from skysift.operators.frames import union_tagged
from skysift.operators.joins import Lookup
from skysift.plans import sql_terms as sql
from skysift.schema import (
    CONDITION,
    FEATURES,
    OBSERVATION_COLUMNS,
    OBSERVATION_SCHEMA,
    REPORT_TEXT_COLUMNS,
)
from skysift.session import map_concurrently
from skysift.sources import csv, storage
from skysift.sources.tables import read_table

_STRING_COLUMNS = ("city", "country", CONDITION)
_EMPTY_AS_NULL = "nullif(@, '') AS @"


def _parse_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_files.parse_files(read_table(spark, data_dir, "csv_files"))


def csv_scan_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the raw reports as CSV and read them back with all columns as strings."""
    output = output or storage.new_shared_path(spark, "reports-csv")
    csv.write_csv(
        read_table(spark, data_dir, "station_reports").drop("received_at"), output
    )
    return csv.read_text_csv(spark, output)


CSV_SCAN_TEXT_SQL = f"""
SELECT report_id::VARCHAR AS report_id, {sql.expand_template(_EMPTY_AS_NULL, REPORT_TEXT_COLUMNS)}
FROM station_reports
"""


def csv_scan_typed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the usable training rows as CSV and read them back with schema inference."""
    output = output or storage.new_shared_path(spark, "training-csv")
    csv.write_csv(RAW.usable(read_table(spark, data_dir, "training_set")), output)
    return csv.read_inferred_csv(spark, output, numeric=FEATURES)


CSV_SCAN_TYPED_SQL = f"""
SELECT * REPLACE ({sql.expand_template(_EMPTY_AS_NULL, _STRING_COLUMNS)}) FROM {sql.usable("training_set")}
"""


def csv_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training set as CSV, overwrite it with the test set and read the result back."""
    output = output or storage.new_shared_path(spark, "set-csv")
    for table_name in ("training_set", "testing_set"):
        csv.write_csv(read_table(spark, data_dir, table_name), output)
    return csv.read_typed_csv(spark, output, OBSERVATION_SCHEMA)


CSV_SINK_SQL = f"SELECT * REPLACE ({sql.expand_template(_EMPTY_AS_NULL, _STRING_COLUMNS)}) FROM testing_set"


def export_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the splits to the files ``training.csv`` and ``testing.csv`` and read them back."""
    output = output or storage.new_shared_path(spark, "exported")
    tables = {"training.csv": "training_set", "testing.csv": "testing_set"}

    def export_split(file_name: str) -> DataFrame:
        export_csv(
            spark,
            read_table(spark, data_dir, tables[file_name]),
            f"{output}/{file_name}",
        )
        return csv.read_typed_csv(spark, f"{output}/{file_name}", OBSERVATION_SCHEMA)

    return union_tagged(
        dict(zip(tables, map_concurrently(spark, export_split, tables))), "file_name"
    )


EXPORT_CSV_FILES_SQL = f"""
SELECT * REPLACE ({sql.expand_template(_EMPTY_AS_NULL, _STRING_COLUMNS)})
FROM (SELECT 'training.csv' AS file_name, * FROM training_set
      UNION ALL SELECT 'testing.csv', * FROM testing_set)
"""


def csv_encoding_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export file's encoding, column count and record count, or its read error."""
    return csv_files.summarize_files(_parse_exports(spark, data_dir))


def csv_folder_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each folder's merged schema, with the type and completeness of each column."""
    return csv_files.infer_folder_schemas(_parse_exports(spark, data_dir))


def stacked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record with its ``fields`` aligned to its folder's merged ``columns``."""
    parsed_df = storage.checkpoint(_parse_exports(spark, data_dir))
    headers = Lookup.of(csv_files.merge_folder_headers(parsed_df), ["folder"])
    records_df = csv_files.align_records(parsed_df, headers)
    return records_df.select("folder", "file_id", "record_no", "columns", "fields")


def combine_csv_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each export folder into one CSV and return the observation columns as strings."""
    files_df = read_table(spark, data_dir, "csv_files")
    merge_result = merge_folders(
        files_df, output or storage.new_shared_path(spark, "merged")
    )
    records_df = csv_files.extract_records(merge_result.parsed, OBSERVATION_COLUMNS)
    return records_df.select("folder", *OBSERVATION_COLUMNS)


def merge_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each export folder into one CSV and return its merge status and output summary."""
    files_df = read_table(spark, data_dir, "csv_files")
    return merge_folders(
        files_df, output or storage.new_shared_path(spark, "merged")
    ).folders
