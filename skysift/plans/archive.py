"""Queries that profile and align the wide-format archive and summarize its observations."""

from pyspark.sql import DataFrame, SparkSession

from skysift.operators import observations, series
from skysift.operators.completeness import profile_completeness
from skysift.operators.profiles import describe_columns
from skysift.operators.sampling import count_classes
from skysift.plans import sql_terms as sql
from skysift.schema import CONDITION, FEATURES, SERIES
from skysift.sources.tables import read_series, read_table

_ALL_CELLS = sql.expand_template(
    f"SELECT '@' AS series, * FROM {sql.unpivot_cells('@')}", SERIES, " UNION ALL "
)
_CITY_COLUMNS = """
SELECT '@' AS series, column_name AS city FROM (DESCRIBE @) WHERE column_name <> 'datetime'
"""
_ALL_CITY_COLUMNS = sql.expand_template(_CITY_COLUMNS, SERIES, " UNION ALL ")
_TIMESTAMPED_CELLS = f"(SELECT * REPLACE ({sql.parse_timestamp('datetime')} AS datetime) FROM ({_ALL_CELLS}))"


def _read_archive(
    spark: SparkSession, data_dir: str
) -> tuple[series.WideTables, DataFrame]:
    return read_series(spark, data_dir), read_table(spark, data_dir, "city_attributes")


def city_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the six wide tables to one row per cell, without validating or filtering."""
    return series.unpivot_series(read_series(spark, data_dir))


CITY_SERIES_SQL = f"SELECT series, datetime, city, cell FROM ({_ALL_CELLS})"


def series_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest readings per series and city as a preview of the raw values."""
    return series.get_earliest_readings(read_series(spark, data_dir))


SERIES_PREVIEW_SQL = f"""
SELECT series, city, (row_number() OVER earliest)::INTEGER AS row_no, datetime, cell
FROM {_TIMESTAMPED_CELLS} WHERE datetime IS NOT NULL
WINDOW earliest AS (PARTITION BY series, city ORDER BY datetime, cell NULLS LAST)
QUALIFY row_no <= 5
"""


def series_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile completeness and the longest gap per series and city, to guide city selection."""
    return profile_completeness(read_series(spark, data_dir))


SERIES_COMPLETENESS_SQL = f"""
WITH judged AS (
    SELECT *, CASE WHEN datetime IS NULL THEN 'untimed'
                   WHEN coalesce(cell, '') = '' THEN 'missing'
                   WHEN series = 'weather_description' THEN 'good'
                   WHEN {sql.parse_number("cell")} IS NOT NULL THEN 'good'
                   ELSE 'bad' END AS state
    FROM {_TIMESTAMPED_CELLS}),
stepped AS (
    SELECT *, lag(datetime) OVER (PARTITION BY series, city, state ORDER BY datetime) AS previous
    FROM judged)
SELECT series, city,
       {sql.expand_template("count(*) FILTER (state = '@') AS n_@", ["missing", "good", "bad"])},
       min(datetime) FILTER (state = 'good') AS first_good,
       max(datetime) FILTER (state = 'good') AS last_good,
       max(date_diff('second', previous, datetime)) FILTER (state = 'good') AS longest_gap_seconds
FROM ({_ALL_CITY_COLUMNS}) LEFT JOIN stepped USING (series, city)
GROUP BY series, city
"""


def align_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the description and the five measures by city and timestamp, as raw strings."""
    return series.align_series(read_series(spark, data_dir))


ALIGN_MEASURES_SQL = f"SELECT * FROM {sql.ALIGNED_SERIES}"


def alignment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps that the join drops or fans out because a table lacks or duplicates them."""
    return series.find_irregular_timestamps(read_series(spark, data_dir))


_TABLE_TIMES = (
    f"SELECT '@' AS series, {sql.parse_timestamp('datetime')} AS datetime FROM @"
)

ALIGNMENT_GAPS_SQL = f"""
SELECT *, {sql.expand_template("n_@", SERIES, " * ")} AS n_aligned
FROM (
    SELECT datetime, {sql.expand_template("count(*) FILTER (series = '@') AS n_@", SERIES)}
    FROM ({sql.expand_template(_TABLE_TIMES, SERIES, " UNION ALL ")})
    WHERE datetime IS NOT NULL GROUP BY datetime)
WHERE {sql.expand_template("n_@ <> 1", SERIES, " OR ")}
"""


def preparation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining per city after each data preparation stage."""
    return observations.compute_archive_funnel(*_read_archive(spark, data_dir))


PREPARATION_FUNNEL_SQL = f"""
WITH readings AS (
    SELECT city, datetime, weather_condition,
           {sql.ALL_MEASURES_NOT_NULL} AND weather_description <> '' AS complete
    FROM (SELECT city, datetime, weather_description, {sql.PARSED_MEASURES},
                 {sql.CLASS_EXPR} AS weather_condition
          FROM {sql.ALIGNED_SERIES}))
SELECT city, count(datetime) AS n_aligned,
       count(datetime) FILTER (country IS NOT NULL) AS n_located,
       count(country) FILTER (complete) AS n_complete,
       count(country) FILTER (complete AND weather_condition IS NOT NULL) AS n_classified
FROM (SELECT DISTINCT city FROM ({_ALL_CITY_COLUMNS}))
LEFT JOIN readings USING (city) LEFT JOIN {sql.KNOWN_CITIES} USING (city)
GROUP BY city
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min and max for each column of the archive observations."""
    return describe_columns(
        observations.build_archive_observations(*_read_archive(spark, data_dir))
    )


_NUMBER_PROFILE = f"""
SELECT '@' AS column_name, count(*) AS n, avg(@) AS mean, {sql.stddev("@")} AS stddev,
       min(@) AS min_number, max(@) AS max_number, NULL AS min_text, NULL AS max_text
FROM observations"""
_TEXT_PROFILE = """
SELECT '@', count(*), NULL, NULL, NULL, NULL, min(@::VARCHAR), max(@::VARCHAR) FROM observations"""

COLUMN_PROFILE_SQL = f"""
WITH observations AS MATERIALIZED {sql.ARCHIVE_OBSERVATIONS}
{sql.expand_template(_NUMBER_PROFILE, FEATURES, " UNION ALL ")}
UNION ALL {sql.expand_template(_TEXT_PROFILE, ["datetime", "city", "country", CONDITION], " UNION ALL ")}
"""


def archive_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's complete observations by city and weather class."""
    observations_df = observations.build_archive_observations(
        *_read_archive(spark, data_dir)
    )
    return count_classes(observations_df, ["city"])


ARCHIVE_CLASS_COUNTS_SQL = f"""
SELECT city, weather_condition, count(*) AS n FROM {sql.ARCHIVE_OBSERVATIONS} GROUP BY ALL
"""
