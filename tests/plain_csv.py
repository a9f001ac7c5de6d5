"""Character-by-character reference CSV parser, used to verify the Spark implementation."""

import codecs


def split(text: str, separator: str) -> list[list[str]] | None:
    """Split CSV text into records, or return None if a quoted field is unterminated."""
    records = []
    fields = []
    field = ""
    state = "start"
    for pos, char in enumerate(text):
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == '"' and state != "plain":
            state, field = "quoted", field + ('"' if state == "closed" else "")
        elif char == separator:
            fields = [*fields, field]
            field = ""
            state = "start"
        elif char == "\n":
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        elif not text.startswith("\r\n", pos):
            state, field = "plain", field + char
    if fields or state != "start":
        records.append([*fields, field])
    return None if state == "quoted" else records


def read(
    filename: str, content: bytes
) -> tuple[str, list[str] | None, list[list[str]] | None]:
    """Decode and parse a file, returning its status, header and data records."""
    if not filename.endswith(".csv"):
        return "ignored", None, None
    has_utf16_bom = content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
    status, codec, separator = (
        ("utf16", "utf-16", "\t") if has_utf16_bom else ("utf8", "utf-8-sig", ",")
    )
    try:
        records = split(content.decode(codec), separator)
    except UnicodeDecodeError:
        return "undecodable", None, None
    if records == []:
        return "empty", None, None
    if records is None or max(map(len, records)) > len(records[0]):
        return "malformed", None, None
    return status, records[0], records[1:]


def parse_records(filename: str, content: bytes) -> list[dict[str, str]]:
    """Return each record's non-empty fields keyed by column, or [] if the file is unreadable."""
    _, header, records = read(filename, content)
    column_indices = {column: header.index(column) for column in header or []}
    return [
        {
            column: record[i]
            for column, i in column_indices.items()
            if i < len(record) and record[i]
        }
        for record in records or []
    ]
