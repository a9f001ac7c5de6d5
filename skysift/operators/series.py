"""The wide archive: six tables, each with a time column and one text column per city."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    explode,
    least,
    lit,
    posexplode,
    row_number,
    try_multiply,
    when,
)

from skysift.functions.parsing import parse_time, quoted
from skysift.operators.frames import constant, union_tagged
from skysift.operators.joins import join_all, count_rows_by_key
from skysift.schema import SERIES

WideTables = Mapping[str, DataFrame]

PREVIEW_ROWS = 5


def get_city_columns(wide: DataFrame) -> list[str]:
    """The cities of one wide table."""
    return [name for name in wide.columns if name != "datetime"]


def get_archive_cities(series: WideTables) -> list[str]:
    """The cities that have a column in any of the tables, in header order."""
    return list(
        dict.fromkeys(
            city for wide in series.values() for city in get_city_columns(wide)
        )
    )


def select_cities(series: WideTables, cities: Sequence[str]) -> dict[str, DataFrame]:
    """Keep only these cities' columns, refusing a city that one of the tables lacks."""
    for name, wide in series.items():
        if missing := sorted(set(cities) - set(get_city_columns(wide))):
            raise ValueError(
                f"{name} has no column for {', '.join(map(repr, missing))}"
            )
    columns = [quoted(city) for city in dict.fromkeys(cities)]
    return {name: wide.select("datetime", *columns) for name, wide in series.items()}


def unpivot_series(series: WideTables) -> DataFrame:
    """Every cell as ``series, datetime, city, cell``. Nothing is validated or dropped."""
    cells = {name: unpivot(wide).drop("place") for name, wide in series.items()}
    return union_tagged(cells, "series")


def pack_city_columns(wide: DataFrame, cities: Sequence[str], name: str) -> DataFrame:
    """The rows with a valid time, their cells in an array column ``name`` ordered as ``cities``."""
    present = set(wide.columns)
    cells = array(*(quoted(city) if city in present else lit(None) for city in cities))
    return parse_valid_timestamps(wide).select(
        "datetime", cells.cast("array<string>").alias(name)
    )


def explode_city_arrays(joined: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Turn rows with one packed array per series into a row per city."""
    each_city = posexplode(constant(cities, "array<string>")).alias("place", "city")
    return joined.select("*", each_city).select(
        "datetime", "city", *(col(name)[col("place")].alias(name) for name in SERIES)
    )


def align_series(series: WideTables) -> DataFrame:
    """``datetime, city`` and the six raw cells, for every valid time that all tables have.

    Repeated times multiply. The tables are joined while still wide and unpivoted afterwards,
    so the shuffle carries one row per time rather than one per time and city.
    """
    cities = get_archive_cities(series)
    packed = {name: pack_city_columns(series[name], cities, name) for name in SERIES}
    return explode_city_arrays(join_all(packed, "datetime"), cities)


def find_irregular_timestamps(series: WideTables) -> DataFrame:
    """The valid times that are not in every table exactly once, with their row counts.

    ``n_aligned`` is how many rows alignment gives each city at that time; null beyond 64 bits.
    """
    counts = [col(f"n_{name}") for name in series]
    return (
        count_rows_by_key(
            {name: parse_valid_timestamps(wide) for name, wide in series.items()},
            "datetime",
        )
        .filter(reduce(or_, (count != 1 for count in counts)))
        .withColumn(
            "n_aligned",
            when(least(*counts) == 0, 0).otherwise(reduce(try_multiply, counts)),
        )
    )


def get_earliest_readings(series: WideTables, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` readings of every series and city, by time and then by cell.

    They all lie at a table's ``n`` earliest times, so only those rows are unpivoted and ranked.
    """

    def earliest(wide: DataFrame) -> DataFrame:
        timed = parse_valid_timestamps(wide)
        first_times = timed.select("datetime").orderBy("datetime").limit(n)
        return timed.join(broadcast(first_times), "datetime", "left_semi")

    order = Window.partitionBy("series", "city").orderBy(
        "datetime", asc_nulls_last("cell")
    )
    return (
        unpivot_series({name: earliest(wide) for name, wide in series.items()})
        .select(
            "series",
            "city",
            row_number().over(order).alias("row_no"),
            "datetime",
            "cell",
        )
        .filter(col("row_no") <= n)
    )


def parse_valid_timestamps(wide: DataFrame) -> DataFrame:
    """The rows with a valid time, parsed."""
    # The generator acts as in ``with_computed``, without having to list every city column.
    parsed = wide.withColumn("datetime", explode(array(parse_time(col("datetime")))))
    return parsed.filter(col("datetime").isNotNull())


def unpivot(wide: DataFrame) -> DataFrame:
    """Every cell of one table, with its ``city`` and that city's ``place`` among the columns."""
    cities = get_city_columns(wide)
    cells = posexplode(array(*map(quoted, cities))).alias("place", "cell")
    city = constant(cities, "array<string>")[col("place")]
    return wide.select("datetime", cells).select(
        "datetime", city.alias("city"), "cell", "place"
    )
