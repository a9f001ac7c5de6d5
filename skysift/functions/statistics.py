"""Aggregate expressions, all of which support partial aggregation before a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    coalesce,
    count,
    greatest,
    least,
    lit,
    stddev_samp,
    when,
)

from skysift.functions.parsing import has_text, is_number, parse_time

_INTEGER, _DECIMAL, _TIME, _TEXT = 1, 2, 4, 8


def clamped_mean(value: Column) -> Column:
    """Return the mean, clamped to [min, max] to guard against accumulated floating-point error."""
    return greatest(F.min(value), least(F.max(value), avg(value)))


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation, or null if there are fewer than two values.

    A constant column returns exactly 0. Merging partial moments would otherwise leave a tiny
    floating-point error, which produces huge values when used as a divisor.
    """
    is_constant = (count(value) > 1) & (F.min(value) == F.max(value))
    return when(is_constant, 0.0).otherwise(stddev_samp(value))


def numeric_summary(value: Column) -> list[Column]:
    """Return ``mean``, ``stddev``, ``min_number`` and ``max_number`` of the non-null values."""
    return [
        clamped_mean(value).alias("mean"),
        sample_stddev(value).alias("stddev"),
        F.min(value).alias("min_number"),
        F.max(value).alias("max_number"),
    ]


def infer_type(text: Column, for_casting: bool = False) -> Column:
    """Infer the narrowest type that fits all non-empty values.

    Types are tried in order: empty, integer, number, time, text. If ``for_casting`` is true,
    follow Spark's type limits: timestamps may have fractional seconds, and integers that
    overflow 64 bits are inferred as ``number``.
    """
    is_integer = ~(text.contains(".") | text.contains("e") | text.contains("E"))
    if for_casting:
        is_integer &= text.try_cast("bigint").isNotNull()
    type_flag = (
        when(~has_text(text), 0)
        .when(is_number(text), when(is_integer, _INTEGER).otherwise(_DECIMAL))
        .when(parse_time(text, fraction=for_casting).isNotNull(), _TIME)
        .otherwise(_TEXT)
    )
    type_mask = coalesce(bit_or(type_flag), lit(0))
    return (
        when(type_mask == 0, "empty")
        .when(type_mask == _INTEGER, "integer")
        .when(type_mask.isin(_DECIMAL, _INTEGER | _DECIMAL), "number")
        .when(type_mask == _TIME, "time")
        .otherwise("text")
    )
