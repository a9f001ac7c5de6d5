"""Append-only streaming ingestion of CSV records, observations and clean reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, year
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType

from skysift.functions.parsing import year_month_day
from skysift.operators import csv_files
from skysift.operators.frames import union_tagged
from skysift.operators.joins import Lookup, join_all
from skysift.operators.observations import build_aligned_observations, get_clean_reports
from skysift.operators.series import (
    get_archive_cities,
    pack_city_columns,
    explode_city_arrays,
)
from skysift.schema import (
    CLEAN_REPORT_SCHEMA,
    OBSERVATION_COLUMNS,
    OBSERVATION_SCHEMA,
    SERIES,
    make_fields,
)
from skysift.sources import storage
from skysift.streaming.batch_tables import BATCH_ID, BatchTable, DatedBatchTable
from skysift.streaming.io import StreamTarget


def record_table(target: StreamTarget) -> BatchTable:
    """Return the table of records written by ``ingest_csv_files``."""
    fields = make_fields(LongType(), "file_id", "record_no") + make_fields(
        StringType(), *OBSERVATION_COLUMNS
    )
    return BatchTable(target.path("records"), StructType(fields))


def skipped_file_table(target: StreamTarget) -> BatchTable:
    """Return the table of files ``ingest_csv_files`` could not read, with the reason for each."""
    fields = make_fields(LongType(), "file_id") + make_fields(
        StringType(), "folder", "file_name", "reason"
    )
    return BatchTable(target.path("skipped"), StructType(fields))


def observation_table(target: StreamTarget) -> BatchTable:
    """Return the table of observations written by ``ingest_series``."""
    return BatchTable(target.path("observations"), OBSERVATION_SCHEMA)


def clean_report_table(target: StreamTarget) -> DatedBatchTable:
    """Return the table of reports written by ``ingest_reports``."""
    path = target.path("reports")
    return DatedBatchTable(path, CLEAN_REPORT_SCHEMA, "received_at", year_month_day)


def ingest_csv_files(files_df: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append the records of each incoming CSV file as strings, and record unreadable files."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with storage.cached(csv_files.parse_files(batch_df)) as parsed_df:
            records_df = csv_files.extract_records(parsed_df, OBSERVATION_COLUMNS)
            record_table(target).write(records_df, batch_id)
            skipped_file_table(target).write(
                csv_files.get_skipped_files(parsed_df), batch_id
            )

    return target.for_each_batch(files_df, write_batch)


def ingest_reports(
    reports_df: DataFrame, city_lookup: Lookup, target: StreamTarget
) -> StreamingQuery:
    """Append clean reports, deduplicated by ID no matter how late a duplicate arrives.

    Stateful deduplication would have to retain every ID forever, and a heavily duplicated ID would
    skew one task. Deduplicate against the output table instead: duplicates carry the original
    ``received_at``, so only the ID column for the receipt dates in the batch has to be read.
    """
    table = clean_report_table(target)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with storage.cached(get_clean_reports(batch_df, city_lookup)) as clean_df:
            existing_ids_df = (
                table.read_days_of(clean_df)
                .filter(col(BATCH_ID) < batch_id)
                .select("report_id")
            )
            # Both steps share one shuffle on report_id, with map-side deduplication before it.
            new_df = clean_df.dropDuplicates(["report_id"]).join(
                existing_ids_df, "report_id", "left_anti"
            )
            table.write(new_df, batch_id)

    return target.for_each_batch(reports_df, write_batch)


def ingest_series(
    series_dfs: Mapping[str, DataFrame],
    city_attributes_df: DataFrame,
    target: StreamTarget,
) -> StreamingQuery:
    """Append an observation as soon as its timestamp has arrived in all six wide streams.

    A matching row can arrive years later, so chained stream-stream joins would hold several copies
    of the whole archive in state. Incoming rows are logged to a table instead. Each batch joins
    the logged rows for its timestamps and keeps the results that include one of its own rows.

    Nothing is cached: packed cells take many times their Parquet size in memory, and every series
    would scan the whole cache. Uncached, each series reads only its own pages of the log.
    """
    cities = get_archive_cities(series_dfs)
    target.pin(city_attributes_df.sparkSession, "cities", cities)
    packed_df = union_tagged(
        {name: pack_city_columns(series_dfs[name], cities, "cells") for name in SERIES},
        "series",
    )
    arrival_log = DatedBatchTable(
        target.path("arrivals"), packed_df.schema, "datetime", year, ("series",)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrival_log.write(batch_df, batch_id)
        timestamp_lookup = Lookup.of(
            batch_df.select("datetime").distinct(), ["datetime"]
        )
        matched_df = timestamp_lookup.attach_to(
            arrival_log.read_days_of(timestamp_lookup.rows)
        )
        join_inputs = {name: _select_logged_series(matched_df, name) for name in SERIES}
        latest_batch_id = greatest(*(f"{name}_batch" for name in SERIES))
        aligned_df = explode_city_arrays(
            join_all(join_inputs, "datetime").filter(latest_batch_id == batch_id),
            cities,
        )
        observations_df = build_aligned_observations(
            aligned_df, city_attributes_df, cities
        )
        observation_table(target).write(observations_df, batch_id)

    return target.for_each_batch(packed_df, write_batch)


def _select_logged_series(log_df: DataFrame, name: str) -> DataFrame:
    return log_df.filter(col("series") == name).select(
        "datetime", col("cells").alias(name), col(BATCH_ID).alias(f"{name}_batch")
    )
