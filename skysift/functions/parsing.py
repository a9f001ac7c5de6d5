"""Strict parsing of raw text. Malformed input returns null instead of failing the job."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    day,
    length,
    lit,
    lower,
    month,
    nullif,
    octet_length,
    substring,
    translate,
    trim,
    when,
    year,
)

_TIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_NUMBER = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
_FRACTION = r"(?:\.[0-9]{1,6})?"


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, escaping special characters."""
    return col(quoted(name))


def has_text(text: Column) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def is_finite(number: Column) -> Column:
    """Return whether a double is neither NaN nor infinite, or null for null input."""
    return number.between(-sys.float_info.max, sys.float_info.max)


def parse_time(text: Column, fraction: bool = False) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, for years 1 to 9999.

    If ``fraction`` is true, allow up to six digits of fractional seconds.
    """
    pattern = rf"\A{_TIME}{_FRACTION if fraction else ''}\z"
    return when(text.rlike(pattern), text).try_cast("timestamp_ntz")


def is_number(text: Column) -> Column:
    """Return whether text is a finite decimal, with optional sign, exponent and space padding."""
    return text.rlike(rf"\A{_NUMBER}\z") & (F.abs(text.try_cast("double")) < math.inf)


def parse_number(text: Column) -> Column:
    """Parse text as a double if ``is_number`` accepts it, otherwise return null.

    Spark's cast accepts three additional forms: control-character padding, a type suffix as in
    ``1.5f``, and hexadecimal. On mostly numeric data, rejecting those directly is much cheaper
    than a regex, which matters because this runs on every cell of every table.
    """
    trimmed = trim(text)
    has_valid_start = trimmed >= "+"
    has_valid_end = substring(trimmed, -1, 1).between(".", "9")
    is_hex = trimmed.contains("x") | trimmed.contains("X")
    number = when(has_valid_start & has_valid_end & ~is_hex, trimmed).try_cast("double")
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, using the faster built-in ``lower`` for pure ASCII text."""
    return when(length(text) == octet_length(text), lower(text)).otherwise(
        translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )


def epoch_seconds(time: Column) -> Column:
    """Convert a ``timestamp_ntz`` to Unix epoch seconds, regardless of the session time zone."""
    return (time - lit("1970-01-01").cast("timestamp_ntz")).cast("long")


def year_month(time: Column) -> Column:
    """Convert a timestamp or date to a ``yyyyMM`` integer, such as 202403."""
    return year(time) * 100 + month(time)


def year_month_day(time: Column) -> Column:
    """Convert a timestamp or date to a ``yyyyMMdd`` integer, such as 20240310."""
    return year_month(time) * 100 + day(time)
