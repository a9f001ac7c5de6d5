"""Queries that parse, classify, clean and profile the report feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from skysift.functions.conditions import RULES, match_classes, classify
from skysift.operators import descriptions, observations, profiles
from skysift.operators.cities import build_city_lookup, get_valid_cities
from skysift.operators.joins import Lookup
from skysift.plans import sql_terms as sql
from skysift.schema import (
    CONDITION,
    DESCRIPTION,
    MEASURES,
    OBSERVATION_COLUMNS,
    REPORT_TEXT_COLUMNS,
)
from skysift.sources.storage import new_shared_path
from skysift.sources.tables import read_table, overwrite_table

_LOCATION_COLUMNS = ("city", "country", "latitude", "longitude")


def read_feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Lookup]:
    """Read the raw reports and build the city lookup."""
    return _read_reports(spark, data_dir), build_city_lookup(
        _read_city_attributes(spark, data_dir)
    )


def read_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``report_id`` and the observation columns for reports that pass validation."""
    clean_df = observations.get_clean_reports(*read_feed(spark, data_dir))
    return clean_df.select("report_id", *OBSERVATION_COLUMNS)


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_reports")


def _read_city_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_attributes")


def city_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row for each city with a complete record in ``city_attributes``."""
    return get_valid_cities(_read_city_attributes(spark, data_dir))


CITY_LOOKUP_SQL = f"SELECT * FROM {sql.KNOWN_CITIES}"


def attach_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join country and coordinates to reports from known cities, with no other validation."""
    reports_df, cities = read_feed(spark, data_dir)
    return cities.attach_to(reports_df).select(
        "report_id", "datetime", *_LOCATION_COLUMNS
    )


ATTACH_CITY_SQL = f"""
SELECT report_id, datetime, city, country, latitude, longitude
FROM station_reports JOIN {sql.KNOWN_CITIES} USING (city)
"""


def observation_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every report into the typed schema, with nulls for missing or unparseable values."""
    parsed_df = observations.parse_reports(*read_feed(spark, data_dir))
    return parsed_df.select(
        "report_id", "datetime", *_LOCATION_COLUMNS, *MEASURES, DESCRIPTION
    )


OBSERVATION_PROJECTION_SQL = f"SELECT * EXCLUDE (received_at) FROM {sql.TYPED_REPORTS}"


def complete_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed reports with no missing values, without classifying their descriptions."""
    return (
        observation_projection(spark, data_dir).dropna().filter(col(DESCRIPTION) != "")
    )


COMPLETE_REPORTS_SQL = f"""
SELECT * FROM ({OBSERVATION_PROJECTION_SQL})
WHERE COLUMNS(*) IS NOT NULL AND weather_description <> ''
"""


def condition_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each class that a report's description matches; several flags may be true."""
    matches = match_classes(col(DESCRIPTION))
    flags = (is_match.alias(f"is_{name}") for name, is_match in matches.items())
    return _read_reports(spark, data_dir).select("report_id", *flags)


CONDITION_FLAGS_SQL = f"""
SELECT report_id, {", ".join(f"{sql.matches_class(name)} AS is_{name}" for name in RULES)}
FROM station_reports
"""


def classify_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each report's description, using an empty string when no rule matches."""
    condition = coalesce(classify(col(DESCRIPTION)), lit("")).alias(CONDITION)
    return _read_reports(spark, data_dir).select("report_id", DESCRIPTION, condition)


CLASSIFY_CONDITION_SQL = f"""
SELECT report_id, weather_description, coalesce({sql.CLASS_EXPR}, '') AS weather_condition
FROM station_reports
"""


def classified_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description and class of reports that match a rule, with no other validation."""
    matched_df = observations.classify_readings(_read_reports(spark, data_dir))
    return matched_df.select("report_id", DESCRIPTION, CONDITION)


CLASSIFIED_REPORTS_SQL = (
    f"SELECT * FROM ({CLASSIFY_CONDITION_SQL}) WHERE weather_condition <> ''"
)


def clean_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the complete, classified reports as observations and return them."""
    output = output or new_shared_path(spark, "clean-reports")
    return overwrite_table(read_clean_reports(spark, data_dir), output)


CLEAN_REPORTS_SQL = f"SELECT * EXCLUDE (received_at) FROM {sql.CLEAN_REPORTS}"


def rejected_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid reports with all columns for later repair; return rejection reasons."""
    rejected_df = observations.get_rejected_reports(*read_feed(spark, data_dir))
    quarantined_df = overwrite_table(
        rejected_df, output or new_shared_path(spark, "quarantine")
    )
    return quarantined_df.select(
        "report_id", "datetime", "city", "reason", "bad_column"
    )


_FIRST_BAD_MEASURE = sql.expand_template(
    f"WHEN {sql.parse_number('@')} IS NULL THEN '@'", MEASURES, " "
)

REJECTED_REPORTS_SQL = f"""
SELECT report_id, datetime, city, reason,
       CASE WHEN reason = 'bad_measure' THEN first_bad END AS bad_column
FROM (
    SELECT *, CASE {_FIRST_BAD_MEASURE} END AS first_bad,
           CASE WHEN {sql.parse_timestamp("datetime")} IS NULL THEN 'bad_time'
                WHEN country IS NULL THEN 'unknown_city'
                WHEN first_bad IS NOT NULL THEN 'bad_measure'
                WHEN coalesce(weather_description, '') = '' THEN 'no_description'
                WHEN {sql.CLASS_EXPR} IS NULL THEN 'unclassified' END AS reason
    FROM station_reports LEFT JOIN {sql.KNOWN_CITIES} USING (city))
WHERE reason IS NOT NULL
"""


def unclassified_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each unmatched description, to identify missing rules."""
    return descriptions.find_unmatched_descriptions(_read_reports(spark, data_dir))


UNCLASSIFIED_DESCRIPTIONS_SQL = f"""
SELECT {sql.ascii_lower(DESCRIPTION)} AS wording, count(*) AS n, count(DISTINCT city) AS n_cities,
       count(*) / sum(count(*)) OVER () AS share
FROM station_reports WHERE weather_description <> '' AND {sql.CLASS_EXPR} IS NULL GROUP BY wording
"""


def condition_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each keyword's matches, overrides by a higher-priority class, and sole matches."""
    return descriptions.count_rule_hits(_read_reports(spark, data_dir))


_RULE_LIST = [
    {"keyword": keyword, "owner": name} for name in RULES for keyword in RULES[name]
]

CONDITION_RULE_HITS_SQL = f"""
WITH reports AS (
    SELECT {sql.CLASS_EXPR} AS winner, {sql.ascii_lower(DESCRIPTION)} AS text FROM station_reports),
hits AS (
    SELECT winner, len(found) AS n_found, unnest(found, recursive := true)
    FROM (SELECT winner, [r FOR r IN {_RULE_LIST} IF contains(text, r.keyword)] AS found
          FROM reports))
SELECT keyword, owner AS weather_condition, count(winner) AS n_matched,
       count(*) FILTER (winner <> owner) AS n_overridden, count(*) FILTER (n_found = 1) AS n_alone
FROM (SELECT unnest({_RULE_LIST}, recursive := true)) LEFT JOIN hits USING (keyword, owner)
GROUP BY ALL
"""


def city_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min and max per city and measure over the clean reports."""
    return profiles.describe_measures(
        read_clean_reports(spark, data_dir), MEASURES, ["city"]
    )


CITY_PROFILES_SQL = f"""
SELECT city, measure, count(*) AS n, avg(value) AS mean, {sql.stddev("value")} AS stddev,
       min(value) AS min_number, max(value) AS max_number
FROM {sql.CLEAN_REPORTS} UNPIVOT (value FOR measure IN ({sql.expand_template("@", MEASURES)}))
GROUP BY city, measure
"""


def approx_city_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of all valid measure values per known city; robust to outliers."""
    reports_df, cities = read_feed(spark, data_dir)
    parsed_df = reports_df.withColumns(observations.parse_measures())
    quartiles_df = profiles.approx_quartiles(parsed_df, MEASURES, ["city"])
    return cities.attach_to(quartiles_df).select(*quartiles_df.columns)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count and exact value count of each raw string column."""
    return profiles.approx_distinct_counts(
        _read_reports(spark, data_dir), REPORT_TEXT_COLUMNS
    )
