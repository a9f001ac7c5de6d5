"""Column expressions for decoding and parsing delimited text.

Spark's CSV reader uses one encoding, separator and header for an entire scan and cannot reject
individual files, so files with mixed formats are parsed with expressions instead.

Records end in LF or CRLF. A field that starts with a quote extends to its closing quote and may
contain separators, line breaks and doubled quotes. Other quotes and backslashes are literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    decode,
    is_valid_utf8,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rlike,
    size,
    split,
    substr,
    transform,
    when,
)

# In these patterns ";" is a placeholder for the separator. Every repetition is possessive, so
# matching takes linear time and constant stack space regardless of field length.
_QUOTED_BODY = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_BODY}"|(?!"))(?:[^;\r\n]++|\r(?!\n))*+'
_NEXT_FIELD = rf"\G({_FIELD});"
_NEXT_RECORD = rf"\G({_FIELD}(?:;{_FIELD})*+)(?:\r?\n|\z)"
_CLOSED_TEXT = rf"\A{_FIELD}(?:(?:;|\r?\n){_FIELD})*+\z"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_BODY})"(.*)'

# Hex-encoded UTF-16: a byte-order mark (BOM), then surrogate pairs or non-surrogate code units.
_UTF16_LE = r"FFFE(?:..D[89AB]..D[C-F]|..(?!D[89A-F])..)*+"
_UTF16_BE = r"FEFF(?:D[89AB]..D[C-F]..|(?!D[89A-F])....)*+"


def detect_encoding(content: Column) -> Column:
    """Return ``utf8`` for valid UTF-8, ``utf16`` for valid UTF-16 with a BOM, otherwise null."""
    is_valid_utf16 = F.hex(content).rlike(rf"\A(?:{_UTF16_LE}|{_UTF16_BE})\z")
    return when(is_valid_utf8(content.cast("string")), "utf8").when(
        is_valid_utf16, "utf16"
    )


def decode_text(content: Column, encoding: Column) -> Column:
    """Decode bytes using the detected encoding and strip the BOM."""
    utf8 = content.cast("string")
    return (
        when(encoding == "utf16", decode(content, "UTF-16"))
        .when(encoding.isNull(), None)
        .when(utf8.startswith("\ufeff"), substr(utf8, lit(2)))
        .otherwise(utf8)
    )


def has_unclosed_quote(text: Column, separator: Column) -> Column:
    """Return whether the text ends inside a quoted field."""
    return text.contains('"') & ~rlike(text, _build_pattern(_CLOSED_TEXT, separator))


def split_records(text: Column, separator: Column) -> Column:
    """Split text into records, each an array of unquoted fields. Empty lines are skipped."""
    lines = array_remove(
        regexp_extract_all(text, _build_pattern(_NEXT_RECORD, separator)), ""
    )
    return transform(lines, lambda line: _split_fields(line, separator))


def format_record(fields: Column) -> Column:
    """Format an array of fields as a comma-separated line. Nulls become empty fields."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike('[",\r\n\ufeff]'), quoted).otherwise(field)

    line = array_join(transform(fields, quote_if_needed), ",", "")
    # Quote a single empty field so it does not become an empty line, which readers skip.
    is_blank = (size(fields) == 1) & (array_join(fields, "") == "")
    return when(is_blank, '""').otherwise(line)


def _split_fields(line: Column, separator: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(line, separator), _build_pattern(_NEXT_FIELD, separator)
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, separator)
    )


def _unquote(field: Column) -> Column:
    body, suffix = (regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2))
    unquoted = concat(replace(body, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)


def _build_pattern(template: str, separator: Column) -> Column:
    return replace(lit(template), lit(";"), separator)
