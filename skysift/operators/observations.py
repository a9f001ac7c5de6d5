"""Turn raw readings into typed, classified observations enriched with city attributes.

A reading is a row with a ``city``, the five measures as strings and a description. Archive
readings are built by aligning the series; the report feed provides them directly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, when

from skysift.functions.conditions import classify
from skysift.functions.parsing import has_text, parse_number, parse_time
from skysift.operators.cities import get_valid_cities
from skysift.operators.frames import (
    fill_missing_counts,
    create_string_df,
    with_columns_no_pushdown,
)
from skysift.operators.joins import Lookup
from skysift.operators.series import WideTables, align_series, get_archive_cities
from skysift.schema import (
    CLEAN_REPORT_SCHEMA,
    CONDITION,
    DESCRIPTION,
    MEASURES,
    OBSERVATION_COLUMNS,
)


def parse_measures() -> dict[str, Column]:
    """Return expressions that parse each measure as a number, or null if missing or invalid."""
    return {name: parse_number(col(name)) for name in MEASURES}


def build_archive_observations(
    series: WideTables, city_attributes_df: DataFrame
) -> DataFrame:
    """Align the series and keep readings with a known city, five valid measures and a class."""
    return build_aligned_observations(
        align_series(series), city_attributes_df, get_archive_cities(series)
    )


def build_aligned_observations(
    aligned_df: DataFrame, city_attributes_df: DataFrame, cities: Sequence[str]
) -> DataFrame:
    """Build observations from readings already aligned for the given city columns."""
    return (
        with_columns_no_pushdown(aligned_df, parse_measures() | _condition_column())
        .dropna(subset=[*MEASURES, CONDITION])
        .join(_get_city_attributes(city_attributes_df, cities), "city")
        .select(*OBSERVATION_COLUMNS)
    )


def compute_archive_funnel(
    series: WideTables, city_attributes_df: DataFrame
) -> DataFrame:
    """Count each city's rows at every funnel stage: aligned, located, complete and classified."""
    cities = get_archive_cities(series)
    has_known_city = col("country").isNotNull()
    is_complete = has_known_city & has_text(col(DESCRIPTION))
    for name in MEASURES:
        is_complete &= col(name).isNotNull()
    funnel_df = (
        with_columns_no_pushdown(
            align_series(series), parse_measures() | _condition_column()
        )
        .join(_get_city_attributes(city_attributes_df, cities), "city", "left")
        .groupBy("city")
        .agg(
            count("*").alias("n_aligned"),
            count_if(has_known_city).alias("n_located"),
            count_if(is_complete).alias("n_complete"),
            count_if(is_complete & col(CONDITION).isNotNull()).alias("n_classified"),
        )
    )
    return fill_missing_counts(
        funnel_df, create_string_df(funnel_df.sparkSession, "city", cities)
    )


def parse_reports(reports_df: DataFrame, city_lookup: Lookup) -> DataFrame:
    """Parse each report's timestamp and measures (null if invalid); left-join city attributes."""
    parsed_columns = {"datetime": parse_time(col("datetime")), **parse_measures()}
    return city_lookup.attach_to(
        with_columns_no_pushdown(reports_df, parsed_columns), "left"
    )


def get_scorable_reports(reports_df: DataFrame, city_lookup: Lookup) -> DataFrame:
    """Return reports a model can score: a valid timestamp, five valid measures and a known city."""
    matched_df = parse_reports(reports_df, city_lookup).filter(
        col("country").isNotNull()
    )
    return matched_df.dropna(subset=["datetime", *MEASURES])


def classify_readings(readings_df: DataFrame) -> DataFrame:
    """Add each reading's class, dropping rows whose description matches no rule."""
    return with_columns_no_pushdown(readings_df, _condition_column()).filter(
        col(CONDITION).isNotNull()
    )


def get_clean_reports(reports_df: DataFrame, city_lookup: Lookup) -> DataFrame:
    """Return the reports that are scorable and have a class. Duplicates are kept."""
    return get_scorable_reports(classify_readings(reports_df), city_lookup).select(
        *CLEAN_REPORT_SCHEMA.names
    )


def get_rejected_reports(reports_df: DataFrame, city_lookup: Lookup) -> DataFrame:
    """Return the raw reports that fail validation, with the first applicable ``reason``.

    When the reason is ``bad_measure``, ``bad_column`` names the first invalid measure.
    """
    first_bad_measure = coalesce(*(when(col(name).isNull(), name) for name in MEASURES))
    reason = (
        when(col("datetime").isNull(), "bad_time")
        .when(col("country").isNull(), "unknown_city")
        .when(first_bad_measure.isNotNull(), "bad_measure")
        .when(~has_text(col(DESCRIPTION)), "no_description")
        .when(col(CONDITION).isNull(), "unclassified")
    )
    with_raw_df = reports_df.withColumns(
        {f"raw_{name}": col(name) for name in reports_df.columns}
    )
    return (
        parse_reports(
            with_columns_no_pushdown(with_raw_df, _condition_column()), city_lookup
        )
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .select(
            *(col(f"raw_{name}").alias(name) for name in reports_df.columns),
            "reason",
            when(col("reason") == "bad_measure", first_bad_measure).alias("bad_column"),
        )
    )


def _condition_column() -> dict[str, Column]:
    return {CONDITION: classify(col(DESCRIPTION))}


def _get_city_attributes(
    city_attributes_df: DataFrame, cities: Sequence[str]
) -> DataFrame:
    """Return the valid attributes for ``cities`` with a broadcast hint.

    There is at most one row per wide-table column, so the header bounds the broadcast size.
    """
    return broadcast(
        get_valid_cities(city_attributes_df.filter(col("city").isin(list(cities))))
    )
