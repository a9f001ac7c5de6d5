"""Completeness and longest-gap statistics for each city's raw time series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_or,
    call_function,
    col,
    collect_list,
    count_if,
    floor,
    get,
    getbit,
    greatest,
    inline,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from skysift.functions.parsing import epoch_seconds, has_text, parse_number
from skysift.operators.frames import (
    create_literal_df,
    union_tagged,
    with_columns_no_pushdown,
)
from skysift.operators.series import (
    WideTables,
    get_city_columns,
    parse_valid_timestamps,
    unpivot,
)
from skysift.schema import DESCRIPTION

_COUNT_COLUMNS = ("n_missing", "n_good", "n_bad")
_MASK_BITS = 64
_WEEK_SECONDS = 7 * 24 * 3600


def profile_completeness(series: WideTables) -> DataFrame:
    """Count missing, valid and invalid values per series and city.

    Also reports the time range and longest gap of the valid values. Rows with an invalid
    timestamp are ignored. A value is valid if it parses as a number or is a non-blank description.
    """
    long_df = union_tagged(
        {name: _unpivot_with_validity_flags(name, series[name]) for name in series},
        "series",
    )
    has_value = col("filled")
    is_valid = col("good")
    counts_df = long_df.groupBy("series", "place").agg(
        count_if(~has_value).alias("n_missing"),
        count_if(is_valid).alias("n_good"),
        count_if(has_value & ~is_valid).alias("n_bad"),
        F.min(when(is_valid, col("datetime"))).alias("first_good"),
        F.max(when(is_valid, col("datetime"))).alias("last_good"),
    )
    city_columns = [
        {"series": name, "place": city_index, "city": city}
        for name, wide_df in series.items()
        for city_index, city in enumerate(get_city_columns(wide_df))
    ]
    return (
        create_literal_df(
            long_df.sparkSession, city_columns, "series string, place int, city string"
        )
        .join(counts_df, ["series", "place"], "left")
        .join(_longest_gaps(long_df.filter(is_valid)), ["series", "place"], "left")
        .fillna(0, list(_COUNT_COLUMNS))
        .drop("place")
    )


def _unpivot_with_validity_flags(series_name: str, wide_df: DataFrame) -> DataFrame:
    has_value = has_text(col("cell"))
    is_valid = (
        has_value
        if series_name == DESCRIPTION
        else parse_number(col("cell")).isNotNull()
    )
    return with_columns_no_pushdown(
        unpivot(parse_valid_timestamps(wide_df)),
        {"filled": has_value, "good": is_valid},
    )


def _longest_gaps(long_df: DataFrame) -> DataFrame:
    """Return the longest gap in seconds per series and city.

    Gaps within and between weeks are computed separately, so no task sorts an entire series.
    """
    gaps = transform("seconds", lambda second, i: second - get("seconds", i - 1))
    previous_week_last = lag("last").over(
        Window.partitionBy("series", "place").orderBy("first")
    )
    return (
        _weekly_seconds(long_df)
        .select(
            "series",
            "place",
            array_min("seconds").alias("first"),
            array_max("seconds").alias("last"),
            array_max(gaps).alias("gap_within"),
        )
        .withColumn("gap_before", col("first") - previous_week_last)
        .groupBy("series", "place")
        .agg(F.max(greatest("gap_within", "gap_before")).alias("longest_gap_seconds"))
    )


def _weekly_seconds(long_df: DataFrame) -> DataFrame:
    """Collect the sorted, distinct epoch ``seconds`` per series, city and week.

    Array size is bounded by the number of seconds in a week. Cities are packed into a bitmask
    so that the shuffle carries one row per timestamp rather than one per value.
    """
    bit_index = col("place") % _MASK_BITS
    mask_offset = (col("place") - bit_index).alias("first_place")
    return (
        long_df.groupBy("series", mask_offset, "datetime")
        .agg(
            bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias(
                "mask"
            )
        )
        .withColumn("second", epoch_seconds(col("datetime")))
        .groupBy("series", "first_place", floor(col("second") / _WEEK_SECONDS))
        .agg(
            sort_array(collect_list(struct("second", "mask"))).alias("times"),
            bit_or("mask").alias("present"),
        )
        .select("series", inline(_times_by_city()))
    )


def _times_by_city() -> Column:
    def extract_city_times(bit_index: Column) -> Column:
        seconds = F.filter(
            "times", lambda entry: getbit(entry["mask"], bit_index) == 1
        )["second"]
        return struct(
            (col("first_place") + bit_index).alias("place"), seconds.alias("seconds")
        )

    bit_indices = sequence(lit(0), lit(_MASK_BITS - 1))
    return transform(
        F.filter(bit_indices, lambda i: getbit("present", i) == 1), extract_city_times
    )
