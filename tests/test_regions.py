"""Tests that grid search on a large dataset co-locates similar rows without dropping any."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from skysift.ml import examples, learners
from skysift.ml.encoder import LABEL, RAW_VECTOR, Encoder
from skysift.ml.features import RAW
from skysift.ml.learners import Forest
from skysift.ml.regions import repartition_by_region
from tests.builders import make_df, make_labelled_rows
from tests.comparison import collect_rows


@pytest.fixture
def many_rows(monkeypatch):
    """Treat every dataset as large and split it into six partitions."""
    monkeypatch.setattr(learners, "MANY_ROWS", 1)
    monkeypatch.setattr(examples, "partition_count", lambda _: 6)


def test_region_partitioning_keeps_duplicates_limits_skew_and_is_deterministic(
    spark, tmp_path
):
    rows = make_labelled_rows(600, seed=1)
    df = make_df(spark, rows + rows[:1] * 12_000, "training_set").select(*RAW.columns)
    encoder = Encoder.fit(df, RAW)

    def repartition_and_collect(source_df, name: str) -> list[tuple]:
        partitioned_df = repartition_by_region(
            source_df, encoder, 4, str(tmp_path / name)
        )
        return collect_rows(partitioned_df.withColumn("task", spark_partition_id()))

    first_result = repartition_and_collect(df, "first")
    assert Counter(row[:-1] for row in first_result) == Counter(collect_rows(df))
    assert max(Counter(row[-1] for row in first_result).values()) < 5000
    assert repartition_and_collect(df.repartition(3), "again") == first_result


def test_grid_search_partitions_contain_similar_rows(spark, many_rows):
    df = make_df(spark, make_labelled_rows(600, seed=1), "training_set")
    with examples.cached_examples(
        df, Encoder.fit(df, RAW), Forest(), many_fits=True
    ) as cached_df:
        humidity = vector_to_array(col(RAW_VECTOR))[RAW.numeric.index("humidity")]
        stats_df = cached_df.groupBy(spark_partition_id()).agg(
            F.variance(humidity), count(LABEL)
        )
        within_partition_variance = (
            sum(variance * n for _, variance, n in stats_df.collect()) / 600
        )
    assert within_partition_variance < df.agg(F.variance("humidity")).first()[0] / 2
