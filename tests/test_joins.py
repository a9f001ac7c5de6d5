"""Tests that joins on large lookups and skewed keys return correct rows in balanced partitions."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id

from skysift.operators import joins
from skysift.plans import archive, feed
from skysift.sources.storage import checkpoint
from tests.builders import make_df
from tests.comparison import assert_matches_sql, get_physical_plan, collect_rows


def max_partition_fraction(df) -> float:
    sizes = Counter(
        partition for (partition,) in collect_rows(df.select(spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_shuffle_join_matches_broadcast_join(spark, monkeypatch, how):
    facts_df = spark.range(0, 600, numPartitions=6).select(
        nullif(col("id") % 5, lit(4))
    )
    lookup = joins.Lookup.of(
        make_df(spark, [(0, "a"), (1, "b")], "key long, name string"), ["key"]
    )
    broadcast_df = lookup.attach_to(facts_df.toDF("key"), how)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", lookup.size_bytes - 1)
    salted_df = lookup.attach_to(facts_df.toDF("key"), how)
    assert "Broadcast" in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert Counter(collect_rows(salted_df)) == Counter(collect_rows(broadcast_df))


def test_skewed_join_returns_each_combination_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 10)
    key_counts = {
        "hot": (40, 1, 2),
        "square": (1, 9, 9),
        "unmatched": (50, 50, 0),
        "plain": (1, 1, 1),
    }
    key_counts["cube"] = (12, 13, 12)
    sides = [
        [
            (key, i // 2)
            for key, counts in key_counts.items()
            for i in range(counts[side])
        ]
        for side in range(3)
    ]
    dfs = {
        name: make_df(spark, rows, f"key string, {name} int")
        for name, rows in zip("abc", sides)
    }
    expected = [
        (a[0], a[1], b[1], c[1]) for a, b, c in product(*sides) if a[0] == b[0] == c[0]
    ]
    assert Counter(collect_rows(joins.join_all(dfs, "key"))) == Counter(expected)


def test_duplicates_in_one_input_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 100)
    skewed_df = checkpoint(
        spark.range(0, 8000, numPartitions=1).selectExpr("0L AS key")
    )
    joined_df = joins.join_all(
        {"flood": skewed_df, "few": spark.range(3).toDF("key")}, "key"
    )
    assert joined_df.count() == 8000
    assert max_partition_fraction(joined_df) < 0.4


def test_duplicates_in_all_inputs_are_spread_across_partitions(spark):
    base_df = spark.range(0, 12, numPartitions=1)
    dfs = {
        name: base_df.selectExpr("id div 12 AS key", f"1 AS {name}")
        for name in "abcdef"
    }
    partition_ids_df = joins.join_all(dfs, "key").select(
        spark_partition_id().alias("task")
    )
    sizes = [size for _, size in partition_ids_df.groupBy("task").count().collect()]
    assert sum(sizes) == 12**6
    assert len(sizes) >= 7 and max(sizes) <= 0.3 * 12**6


def test_query_results_are_unchanged_with_broadcast_disabled(
    spark, monkeypatch, odd_dir
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 1)
    assert_matches_sql(
        archive.align_measures(spark, odd_dir), archive.ALIGN_MEASURES_SQL, odd_dir
    )
    assert_matches_sql(
        feed.rejected_reports(spark, odd_dir), feed.REJECTED_REPORTS_SQL, odd_dir
    )
