"""Feature encoder tests using a custom feature spec and four rows with hand-computed results."""

import math
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    lpad,
    spark_partition_id,
    when,
)

from skysift.ml.categories import Categories
from skysift.ml.encoder import Encoder, nonzero_slots
from skysift.ml.examples import repartition_by_content
from skysift.ml.features import FeatureSpec
from tests.builders import make_df
from tests.comparison import collect_rows

INPUT_SCHEMA = "kind string, site string, x double, constant double"
SPEC = FeatureSpec(
    numeric=["x", "constant"], categorical=["site"], target="kind", classes=()
)
EXPECTED_STDDEV = math.sqrt(14 / 3)


@pytest.fixture(scope="module")
def training(spark):
    rows = [(name, name, x, 5.0) for name, x in zip("bbca", (1.0, 2.0, 3.0, 6.0))]
    return make_df(
        spark, [*rows, ("z", "z", math.inf, 0.0), (None, "z", 1.0, 0.0)], INPUT_SCHEMA
    )


@pytest.mark.parametrize(
    ("scale", "centre", "expected"),
    [
        (False, False, [1, 5]),
        (True, False, [1 / EXPECTED_STDDEV, 0]),
        (False, True, [-2, 0]),
        (True, True, [-2 / EXPECTED_STDDEV, 0]),
    ],
)
def test_scaling_and_centring(training, scale, centre, expected):
    encoder = Encoder.fit(training, replace(SPEC, scale=scale, centre=centre))
    encoded_df = encoder.encode(training).filter("x = 1")
    assert list(encoded_df.first().features.toArray()) == [1, 0, 0, 0, 1, 5]
    slots = collect_rows(
        nonzero_slots(encoded_df).select("slot", "raw_value", "scaled_value")
    )
    assert [slot[:2] for slot in slots] == [(0, 1), (4, 1), (5, 5)]
    assert [slot[2] for slot in slots[1:]] == pytest.approx(expected)


def test_loaded_encoder_keeps_unseen_categories_and_rejects_invalid_rows(
    spark, training, tmp_path
):
    Encoder.fit(training, SPEC).save(spark, str(tmp_path))
    encoder = Encoder.load(spark, str(tmp_path))
    assert (encoder.spec.classes, encoder.n_rows) == (("b", "a", "c"), 4)
    valid_rows = [("a", "new", 0.0, 0.0), ("c", None, 0.0, 0.0)]
    invalid_label_rows = [("z", "a", 0.0, 0.0), (None, "a", 0.0, 0.0)]
    invalid_feature_rows = [("a", "a", None, 0.0), ("z", "", math.nan, 0.0)]
    df = make_df(
        spark, valid_rows + invalid_label_rows + invalid_feature_rows, INPUT_SCHEMA
    )
    encoded = [
        (row.label, list(row.features.toArray()))
        for row in encoder.encode(df).collect()
    ]
    assert encoded == [(1, [0, 0, 0, 1, 0, 0]), (2, [0, 0, 0, 1, 0, 0])]
    reasons = [row.reason for row in encoder.spec.refused(df).collect()]
    assert reasons == ["unseen_label", "unseen_label", "bad_feature", "bad_feature"]


def test_rejects_invalid_specs_and_paths(spark, training, tmp_path):
    with pytest.raises(ValueError, match="no usable rows"):
        Encoder.fit(training, replace(SPEC, classes=["other"]))
    with pytest.raises(ValueError, match="cannot also be a feature"):
        replace(SPEC, target="site")
    with pytest.raises(FileNotFoundError):
        Encoder.load(spark, str(tmp_path))
    (tmp_path / "notes.txt").write_text("not a model")
    with pytest.raises(FileExistsError):
        Encoder.fit(training, SPEC).save(spark, str(tmp_path))


def test_indexes_high_cardinality_categories_across_partitions(spark):
    site = lpad(least("id", lit(1_100_000)).cast("string"), 7, "0")
    df = spark.range(1_100_002).select("id", site.alias("site"))
    categories = Categories.fit(df, "site")
    assert categories.size == 1_100_001
    assert categories.numbers.rows.rdd.getNumPartitions() > 1
    expected = when(col("id") < 1_100_000, col("id") + 1).otherwise(0)
    assert (
        categories.attach_to(df).filter(col("site_index") == expected).count()
        == 1_100_002
    )


def test_repartition_by_content_preserves_rows_and_avoids_skew_from_duplicates(spark):
    df = spark.range(60_500).select(greatest("id", lit(60_000)).alias("x"))
    actual = collect_rows(
        repartition_by_content(df, 4).withColumn("task", spark_partition_id())
    )
    assert Counter(row[:1] for row in actual) == Counter(collect_rows(df))
    assert max(
        Counter(partition_id for _, partition_id in actual).values()
    ) < 0.4 * len(actual)
    rerun_df = repartition_by_content(df.repartition(3), 4).withColumn(
        "task", spark_partition_id()
    )
    assert collect_rows(rerun_df) == actual
