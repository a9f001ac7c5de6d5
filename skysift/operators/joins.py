"""Joins that handle skewed keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from skysift.functions.parsing import quoted
from skysift.operators.frames import union_all
from skysift.sources import storage

MAX_BROADCAST_BYTES = 64 * 2**20
LOOKUP_SALTS = 32
MAX_ROWS_PER_KEY = 100_000


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table of known size, with one row per key, to join to large tables."""

    rows: DataFrame
    keys: tuple[str, ...]
    size_bytes: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Build a lookup, checkpointing it so the size is measured on exactly the rows joined."""
        checkpointed_df = storage.checkpoint(rows)
        size_bytes = checkpointed_df.agg(
            F.sum(octet_length(to_json(struct("*"))))
        ).collect()[0][0]
        return cls(checkpointed_df, tuple(keys), size_bytes or 0)

    def attach_to(self, fact_df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the lookup's columns to ``fact_df`` with an inner or left join.

        A lookup within ``MAX_BROADCAST_BYTES`` is broadcast to avoid shuffling the fact table.
        A larger one uses a salted sort-merge join, so that a hot key is spread over many tasks,
        which adaptive query execution can split further.
        """
        if self.size_bytes <= MAX_BROADCAST_BYTES:
            return fact_df.join(broadcast(self.rows), list(self.keys), how)
        salts = sequence(lit(0), lit(LOOKUP_SALTS - 1))
        replicated_df = self.rows.withColumn("_salt", explode(salts)).hint("merge")
        salted_df = fact_df.withColumn(
            "_salt", pmod(spark_partition_id(), lit(LOOKUP_SALTS))
        )
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")


def count_rows_by_key(dfs: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count each DataFrame's rows per key as ``n_<name>``, for keys found in any of them."""
    keys_df = union_all(
        df.select(key, lit(side).alias("side")) for side, df in enumerate(dfs.values())
    )
    return keys_df.groupBy(key).agg(
        *(
            count_if(col("side") == side).alias(f"n_{name}")
            for side, name in enumerate(dfs)
        )
    )


def join_all(dfs: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Inner-join large DataFrames on one key, shuffling each once. Duplicate keys multiply rows.

    Adaptive query execution cannot split a skewed chain of joins that share one shuffle, so a
    first pass finds the keys that would overload a task. For each skewed key, the inputs are
    split into buckets, largest input first, until every combination of one bucket per input is
    small enough. Each combination is a slice that is joined independently.
    """
    skew_lookup = Lookup.of(_find_skewed_keys(dfs, key), [key])
    if skew_lookup.size_bytes == 0:
        return _merge_join(list(dfs.values()), [key])
    annotated_dfs = [skew_lookup.attach_to(df, "left") for df in dfs.values()]
    non_skewed_dfs = [
        df.filter(col("_shares").isNull()).drop("_shares") for df in annotated_dfs
    ]
    sliced_dfs = [_slice(df, side, key) for side, df in enumerate(annotated_dfs)]
    skew_joined_df = _merge_join(sliced_dfs, [key, "_slice"]).drop("_slice")
    return _merge_join(non_skewed_dfs, [key]).unionByName(skew_joined_df)


def _merge_join(dfs: list[DataFrame], keys: list[str]) -> DataFrame:
    return reduce(lambda left, right: left.join(right.hint("merge"), keys), dfs)


def _find_skewed_keys(dfs: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Find keys with too many input or output rows, with per-input bucket counts in ``_shares``.

    A key missing from any input gets zero buckets, so its rows are dropped before the shuffle.
    """
    row_counts = [col(f"n_{name}").cast("double") for name in dfs]

    def count_buckets(side: int, n_rows: Column) -> Column:
        # Larger inputs count as 1: only the output left after splitting them into single rows
        # still needs to be divided.
        factors = (
            when(
                n_other < n_rows if other_side < side else n_other <= n_rows, n_other
            ).otherwise(1)
            for other_side, n_other in enumerate(row_counts)
        )
        return ceil(least(n_rows, reduce(mul, factors) / MAX_ROWS_PER_KEY))

    return (
        count_rows_by_key(dfs, key)
        .filter(greatest(*row_counts, reduce(mul, row_counts)) > MAX_ROWS_PER_KEY)
        .select(
            key,
            array(*(count_buckets(*pair) for pair in enumerate(row_counts))).alias(
                "_shares"
            ),
        )
    )


def _slice(annotated_df: DataFrame, side: int, key: str) -> DataFrame:
    """Split one input's skewed rows into buckets and replicate each to every slice that uses it.

    Identical rows are counted and distributed round-robin, starting from a bucket chosen by
    their content hash. This spreads them evenly regardless of input partitioning and keeps the
    assignment deterministic across task retries.
    """

    def array_product(values: Column) -> Column:
        return aggregate(values, lit(1).cast("long"), lambda acc, x: acc * x)

    columns = [quoted(name) for name in annotated_df.columns if name != "_shares"]
    n_buckets, n_copies, offset, replica = map(
        col, ("_n_shares", "_copies", "_turn", "_other")
    )
    bucket = (pmod(xxhash64(*columns), n_buckets) + offset) % n_buckets
    copies_in_bucket = expr("_copies div _n_shares") + (
        offset < n_copies % n_buckets
    ).cast("long")
    # The slice ID is a mixed-radix number with one digit per input: that input's bucket index.
    stride = array_product(F.slice("_shares", 1, side))
    slice_id = (
        (replica - replica % stride) * n_buckets + bucket * stride + replica % stride
    )
    n_replicas = stride * array_product(F.slice("_shares", side + 2, size("_shares")))
    # An explicit partition count stops AQE coalescing slices with small input but large output.
    n_partitions = int(
        annotated_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        annotated_df.filter(array_min("_shares") > 0)
        .groupBy(*columns, "_shares")
        .agg(count("*").alias("_copies"))
        .withColumn("_n_shares", col("_shares")[side])
        .withColumn("_turn", explode(sequence(lit(0), least(n_copies, n_buckets) - 1)))
        .withColumn("_other", explode(sequence(lit(0), n_replicas - 1)))
        .select(*columns, copies_in_bucket.alias("_copies"), slice_id.alias("_slice"))
        .repartition(n_partitions, key, "_slice")
        .withColumn("_copy", explode(sequence(lit(1), n_copies)))
        .select(*columns, "_slice")
    )
