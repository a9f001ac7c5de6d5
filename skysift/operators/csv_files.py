"""Parse folders of CSV files with mixed encodings and column orders, stored as one row per file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from skysift.functions import delimited
from skysift.functions.parsing import has_text
from skysift.functions.statistics import infer_type
from skysift.operators.frames import with_columns_no_pushdown
from skysift.operators.joins import Lookup

FILE_KEYS = ("file_id", "folder", "file_name")
SUPPORTED_ENCODINGS = ("utf8", "utf16")


def parse_files(files_df: DataFrame) -> DataFrame:
    """Return each file's ``status``, plus the ``header`` and ``records`` of readable files.

    UTF-8 is comma-separated; UTF-16 is the fallback and tab-separated. The status is the first
    match among ``ignored`` (not named ``*.csv``), ``undecodable``, ``empty`` (no header) and
    ``malformed`` (an unclosed quote, or a record longer than the header). If none applies, the
    status is the detected encoding.
    """
    content, encoding, text, table = map(
        col, ("file_bytes", "encoding", "text", "table")
    )
    is_csv = col("file_name").endswith(".csv")
    separator = when(encoding == "utf16", "\t").otherwise(",")
    field_counts = transform(table, lambda record: size(record))
    status = (
        when(~is_csv, "ignored")
        .when(encoding.isNull(), "undecodable")
        .when(delimited.has_unclosed_quote(text, separator), "malformed")
        .when(size(table) == 0, "empty")
        .when(array_max(field_counts) > size(get(table, 0)), "malformed")
        .otherwise(encoding)
    )
    is_readable = col("status").isin(*SUPPORTED_ENCODINGS)
    decoded_df = files_df.withColumn(
        "encoding", when(is_csv, delimited.detect_encoding(content))
    )
    decoded_df = decoded_df.withColumn("text", delimited.decode_text(content, encoding))
    tables_df = decoded_df.withColumn("table", delimited.split_records(text, separator))
    return with_columns_no_pushdown(tables_df, {"status": status}).select(
        *FILE_KEYS,
        "status",
        when(is_readable, get(table, 0)).alias("header"),
        when(is_readable, F.slice(table, 2, size(table))).alias("records"),
    )


def summarize_files(parsed_df: DataFrame) -> DataFrame:
    """Return each file's status, with column and record counts for readable files."""
    return parsed_df.select(
        *FILE_KEYS,
        "status",
        array_size("header").alias("n_columns"),
        array_size("records").cast("bigint").alias("n_records"),
    )


def get_skipped_files(parsed_df: DataFrame) -> DataFrame:
    """Return the unreadable CSV files with the ``reason`` each was skipped."""
    unreadable_df = parsed_df.filter(
        ~col("status").isin("ignored", *SUPPORTED_ENCODINGS)
    )
    return unreadable_df.select(*FILE_KEYS, col("status").alias("reason"))


def extract_records(parsed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per record, with a 1-based ``record_no`` and ``columns`` as strings.

    Columns are matched by exact header name, using the first occurrence of a duplicate name.
    Empty fields, fields past the end of a short record and columns missing from a file are null.
    """
    records_df = _explode_records(
        _filter_readable(parsed_df).withColumn("columns", lit(list(columns)))
    )
    fields = (_field_at(col("places")[i]).alias(name) for i, name in enumerate(columns))
    return records_df.select(*FILE_KEYS, "record_no", *fields)


def merge_folder_headers(parsed_df: DataFrame) -> DataFrame:
    """Merge the headers of each folder's readable files into ``columns``, in first-seen order."""
    return (
        _filter_readable(parsed_df)
        .select("folder", "file_name", posexplode("header").alias("place", "name"))
        .groupBy("folder", "name")
        .agg(F.min(struct("file_name", "place")).alias("first_seen"))
        .groupBy("folder")
        .agg(
            sort_array(collect_list(struct("first_seen", "name")))["name"].alias(
                "columns"
            )
        )
    )


def align_records(parsed_df: DataFrame, header_lookup: Lookup) -> DataFrame:
    """Return one row per record, with ``fields`` aligned to its folder's merged ``columns``."""
    records_df = _explode_records(header_lookup.attach_to(_filter_readable(parsed_df)))
    return records_df.withColumn("fields", transform("places", _field_at)).drop(
        "places", "record"
    )


def format_aligned_csv(parsed_df: DataFrame, header_lookup: Lookup) -> DataFrame:
    """Format each file with records as CSV ``text`` aligned to its folder's merged ``columns``."""

    def format_line(record: Column) -> Column:
        return delimited.format_record(
            transform("places", lambda place: get(record, place))
        )

    files_df = header_lookup.attach_to(
        _filter_readable(parsed_df).filter(size("records") > 0)
    )
    text = array_join(transform("records", format_line), "\n")
    return with_columns_no_pushdown(files_df, {"places": _column_indices()}).select(
        *FILE_KEYS, text.alias("text")
    )


def summarize_folders(parsed_df: DataFrame) -> DataFrame:
    """Count readable files, skipped CSV files and parsed records per folder."""
    return parsed_df.groupBy("folder").agg(
        count_if(col("status").isin(*SUPPORTED_ENCODINGS)).alias("n_files"),
        count_if(~col("status").isin("ignored", *SUPPORTED_ENCODINGS)).alias(
            "n_skipped"
        ),
        zeroifnull(F.sum(array_size("records"))).alias("n_records"),
    )


def infer_folder_schemas(parsed_df: DataFrame) -> DataFrame:
    """Infer each column's type per folder, and count its files, values and missing values.

    Each file also emits its record count under a null column name. This gives the folder's
    total in the same pass, so the files are parsed only once.
    """
    column_name = col("column_name")
    header_names = array_append(array_distinct("header"), lit(None).cast("string"))

    def extract_column(header_name: Column) -> Column:
        index = array_position("header", header_name).cast("int") - 1
        values = transform("records", lambda record: get(record, index))
        return struct(header_name.alias("column_name"), values.alias("values"))

    values_df = (
        _filter_readable(parsed_df)
        .select("folder", inline(transform(header_names, extract_column)))
        .select("folder", column_name, posexplode_outer("values").alias("row", "value"))
    )
    column_stats_df = values_df.groupBy("folder", column_name).agg(
        count_if(zeroifnull("row") == 0).alias("n_files"),
        count("row").alias("n_records"),
        count_if(has_text(col("value"))).alias("n_values"),
        infer_type(col("value")).alias("inferred_type"),
    )
    n_missing = F.max("n_records").over(Window.partitionBy("folder")) - col("n_values")
    return column_stats_df.select(
        "folder",
        column_name,
        "n_files",
        "n_values",
        n_missing.alias("n_missing"),
        "inferred_type",
    ).filter(column_name.isNotNull())


def _filter_readable(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("status").isin(*SUPPORTED_ENCODINGS)).drop("status")


def _column_indices() -> Column:
    """Return the 0-based header index of each name in ``columns``, or -1 if it is missing."""
    return transform(
        "columns", lambda name: array_position("header", name).cast("int") - 1
    )


def _explode_records(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per record, with the file's column indices in ``places``."""
    return (
        files_df.withColumn("places", _column_indices())
        .select("*", posexplode("records").alias("record_no", "record"))
        .withColumn("record_no", col("record_no").cast("bigint") + 1)
        .drop("header", "records")
    )


def _field_at(place: Column) -> Column:
    field = get("record", place)
    return when(field != "", field)
