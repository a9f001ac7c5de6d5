"""DuckDB SQL fragments for the domain definitions, used to build the reference queries.

They follow the definitions literally and share no logic with the Spark code they validate.
"""

from collections.abc import Iterable

from skysift.functions.conditions import CLASSES, RULES
from skysift.schema import FEATURES, MEASURES, SERIES


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def parse_timestamp(expr: str) -> str:
    """Return SQL that strictly parses a ``yyyy-MM-dd HH:mm:ss`` timestamp; null if invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'
        THEN TRY_CAST({expr} AS TIMESTAMP) END"""


def parse_number(expr: str) -> str:
    """Return SQL that trims spaces and parses a decimal as a finite double; null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    number = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({number}), {number}, NULL)"


def ascii_lower(expr: str) -> str:
    """Return SQL that lowercases ASCII letters only."""
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def matches_class(class_name: str) -> str:
    """Return a predicate for whether the description contains any of the class's keywords."""
    predicate = expand_template(
        f"contains({ascii_lower('weather_description')}, '@')",
        RULES[class_name],
        " OR ",
    )
    return f"coalesce({predicate}, false)"


def stddev(expr: str) -> str:
    """Return SQL for the sample standard deviation, exactly 0 when all values are equal."""
    return f"""CASE WHEN count({expr}) > 1 AND min({expr}) = max({expr}) THEN 0
        ELSE stddev_samp({expr}) END"""


def usable(table: str) -> str:
    """Return a subquery selecting the rows with finite features and one of the six classes."""
    all_finite = expand_template("isfinite(@)", FEATURES, " AND ")
    return (
        f"(SELECT * FROM {table} WHERE {all_finite} AND weather_condition IN {CLASSES})"
    )


def string_index(column: str) -> str:
    """Return a subquery indexing a column's values by descending count in valid training rows."""
    return f"""(
        SELECT {column}, count(*) AS n,
               (row_number() OVER (ORDER BY count(*) DESC, {column}) - 1)::INTEGER AS number
        FROM {usable("training_set")} GROUP BY {column})"""


def unpivot_cells(table: str) -> str:
    """Return a subquery unpivoting a wide table to ``datetime`` (string), ``city`` and ``cell``."""
    return f"""(SELECT * FROM {table}
        UNPIVOT INCLUDE NULLS (cell FOR city IN (COLUMNS(* EXCLUDE (datetime)))))"""


CLASS_EXPR = (
    "CASE "
    + " ".join(f"WHEN {matches_class(name)} THEN '{name}'" for name in RULES)
    + " END"
)

UNNEST_CLASSES = f"unnest({list(CLASSES)}) AS weather_condition"

FEATURE_SCALES = expand_template(f"nullif({stddev('@')}, 0) AS @_scale", FEATURES)

SCALED_FEATURES = expand_template("coalesce(@ / @_scale, 0) AS scaled_@", FEATURES)

PARSED_MEASURES = expand_template(f"{parse_number('@')} AS @", MEASURES)

ALL_MEASURES_NOT_NULL = expand_template("@ IS NOT NULL", MEASURES, " AND ")

KNOWN_CITIES = f"""(
    SELECT * FROM (
        SELECT city, country, {parse_number("latitude")} AS latitude,
               {parse_number("longitude")} AS longitude
        FROM city_attributes WHERE city <> '' AND country <> '')
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY country, latitude, longitude) = 1)"""

_TIMESTAMPED_SERIES = f"(SELECT {parse_timestamp('datetime')} AS datetime, city, cell AS @ FROM {unpivot_cells('@')})"

ALIGNED_SERIES = f"""(
    SELECT datetime, city, {expand_template("@", SERIES)}
    FROM {expand_template(_TIMESTAMPED_SERIES, SERIES[:1])}
    {expand_template(f"JOIN {_TIMESTAMPED_SERIES} USING (datetime, city)", SERIES[1:], " ")})"""

ARCHIVE_OBSERVATIONS = f"""(
    SELECT datetime, city, country, latitude, longitude, {expand_template("@", MEASURES)}, weather_condition
    FROM (SELECT datetime, city, {PARSED_MEASURES}, {CLASS_EXPR} AS weather_condition FROM {ALIGNED_SERIES})
    JOIN {KNOWN_CITIES} USING (city)
    WHERE {ALL_MEASURES_NOT_NULL} AND weather_condition IS NOT NULL)"""

TYPED_REPORTS = f"""(
    SELECT report_id, received_at, {parse_timestamp("datetime")} AS datetime, city, country,
           latitude, longitude, {PARSED_MEASURES}, weather_description
    FROM station_reports LEFT JOIN {KNOWN_CITIES} USING (city))"""

CLEAN_REPORTS = f"""(
    SELECT * EXCLUDE (weather_description), {CLASS_EXPR} AS weather_condition FROM {TYPED_REPORTS}
    WHERE datetime IS NOT NULL AND country IS NOT NULL AND {ALL_MEASURES_NOT_NULL}
      AND weather_condition IS NOT NULL)"""
