"""DataFrame helpers shared by several operators."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    from_json,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from skysift.functions.parsing import quoted
from skysift.sources.storage import checkpoint

# Maximum duplicates per chunk, so that heavily duplicated rows can be spread across partitions.
_DUPLICATE_CHUNK_SIZE = 1000

# monotonically_increasing_id stores the row offset in this many low bits, the partition ID above.
_ROW_OFFSET_BITS = 33


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union named DataFrames, prepending a ``tag_column`` with each row's source name."""
    return union_all(
        df.select(lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )


def constant(value: object, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM in one call where ``lit`` makes one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def isin_integers(column: str, values: Iterable[int]) -> Column:
    """Build an ``isin`` predicate for many integers, using one JVM call instead of one each."""
    in_list = ", ".join(str(int(value)) for value in values)
    return expr(f"{quoted(column)} IN ({in_list})") if in_list else lit(False)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows and a DDL schema without starting a Python worker."""
    rows_array = constant(list(rows), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(inline(rows_array))


def create_string_df(
    spark: SparkSession, column: str, values: Iterable[str]
) -> DataFrame:
    """Create a small DataFrame with ``values`` in a single string column."""
    return create_literal_df(
        spark, [{column: value} for value in values], f"{column} string"
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*columns).limit(0)


def fill_missing_counts(counts_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add a row of zero counts for each key in ``keys_df`` that is missing from ``counts_df``."""
    count_columns = [name for name in counts_df.columns if name not in keys_df.columns]
    return (
        counts_df.unionByName(keys_df, allowMissingColumns=True)
        .groupBy(*keys_df.columns)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_columns))
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown so later filters reuse the results.

    Catalyst pushes a filter below a projection by copying the projected expressions into it,
    which would parse every field several times. It cannot push one through a generator.
    Predicate pushdown and pruning still apply to the other columns.
    """
    computed_df = df.withColumns(dict(columns))
    other_columns = (quoted(name) for name in df.columns if name not in columns)
    barrier_df = computed_df.select(
        *other_columns, inline(array(struct(*map(quoted, columns))))
    )
    return barrier_df.select(*map(quoted, computed_df.columns))


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Add 0-based row numbers in global sort order without moving all rows to one partition."""
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_column, monotonically_increasing_id())
    )
    partition_id = shiftright(output_column, _ROW_OFFSET_BITS)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = constant(list(partition_offsets), "array<long>")[partition_id]
    return sorted_df.withColumn(
        output_column, offset + col(output_column) % 2**_ROW_OFFSET_BITS
    )


def chunk_duplicates(df: DataFrame) -> DataFrame:
    """Return one row per chunk of identical rows, covering indices ``_first`` to ``_last``."""
    last_index = col("_copies") - 1
    return (
        df.groupBy(*map(quoted, df.columns))
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_first", explode(sequence(lit(0), last_index, lit(_DUPLICATE_CHUNK_SIZE)))
        )
        .withColumn(
            "_last", least(col("_first") + _DUPLICATE_CHUNK_SIZE - 1, last_index)
        )
        .drop("_copies")
    )


def with_duplicate_index(df: DataFrame, n_partitions: int) -> DataFrame:
    """Add a 0-based ``_copy`` index that distinguishes identical rows.

    The result's partitioning and order are deterministic, depending only on row content.
    """
    columns = [quoted(name) for name in df.columns]
    return (
        chunk_duplicates(df)
        .repartition(n_partitions, *columns, "_first")
        .sortWithinPartitions(*columns, "_first")
        .select(*columns, explode(sequence("_first", "_last")).alias("_copy"))
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, ahead of expensive per-row work.

    Large scans already have enough partitions and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def aggregate_to_rows(
    df: DataFrame,
    group_by: Sequence[str],
    tag_column: str,
    aggregates: Mapping[str, Sequence[Column]],
) -> DataFrame:
    """Compute sets of aggregates with matching aliases in one pass, one row per group and set.

    Unpivoting after the aggregation is much cheaper than exploding the input rows before it.
    """
    structs = (
        struct(lit(name).alias(tag_column), *columns)
        for name, columns in aggregates.items()
    )
    return (
        df.groupBy(*group_by)
        .agg(array(*structs).alias("sets"))
        .select(*group_by, inline("sets"))
    )
