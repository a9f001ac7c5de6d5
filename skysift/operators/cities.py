"""Validate, parse and deduplicate raw city attributes into one typed row per city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from skysift.functions.parsing import has_text, parse_number
from skysift.operators.frames import with_columns_no_pushdown
from skysift.operators.joins import Lookup


def get_valid_cities(city_attributes: DataFrame) -> DataFrame:
    """Return ``city, country, latitude, longitude`` for each city with a complete record.

    Deduplicates by exact city name, keeping the whole record that sorts first by country,
    latitude and longitude, so the result does not depend on row order.
    """
    filtered_df = city_attributes.filter(
        has_text(col("city")) & has_text(col("country"))
    )
    coordinates = {name: parse_number(col(name)) for name in ("latitude", "longitude")}
    return (
        with_columns_no_pushdown(filtered_df, coordinates)
        .dropna(subset=list(coordinates))
        .groupBy("city")
        .agg(F.min(struct("country", "latitude", "longitude")).alias("least"))
        .select("city", "least.*")
    )


def build_city_lookup(city_attributes: DataFrame) -> Lookup:
    """Build a lookup table of valid cities with ``city`` as the join key."""
    return Lookup.of(get_valid_cities(city_attributes), ["city"])
