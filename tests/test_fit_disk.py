"""Tests that model fitting leaves no unnecessary files on executor disks."""

import time

import pytest
from pyspark import StorageLevel
from skysift.ml.encoder import Encoder
from skysift.ml.examples import cached_examples
from skysift.ml.features import RAW
from skysift.ml.learners import Forest
from tests.builders import make_df, make_labelled_rows
from tests.local_disk import list_shuffle_files


@pytest.fixture(scope="module")
def training(spark):
    return make_df(spark, make_labelled_rows(200, seed=1), "training_set")


def test_shuffle_files_are_cleaned_up_while_examples_are_cached(spark, training):
    encoder = Encoder.fit(training, RAW)
    forest = Forest(max_depth=3, num_trees=2)
    existing_files = list_shuffle_files(spark)
    with cached_examples(training, encoder, forest) as examples_df:
        forest.fit(examples_df, encoder, 1)
        deadline = time.monotonic() + 90
        while (
            list_shuffle_files(spark) - existing_files and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        assert not list_shuffle_files(spark) - existing_files
        assert examples_df.count() == 200


def test_examples_are_cached_in_memory_only_and_recomputed_consistently(training):
    encoder = Encoder.fit(training, RAW)
    forest = Forest(max_depth=3, num_trees=2)

    def fit_and_describe_trees(examples_df) -> str:
        return forest.fit(examples_df, encoder, 1).toDebugString.partition("\n")[2]

    with cached_examples(training, encoder, forest) as examples_df:
        assert (
            examples_df.storageLevel.useMemory and not examples_df.storageLevel.useDisk
        )
        expected_trees = fit_and_describe_trees(examples_df)
        assert (
            fit_and_describe_trees(examples_df.unpersist(blocking=True))
            == expected_trees
        )


def test_only_bagged_rdds_on_disk_are_unpersisted(spark, training):
    sc = spark.sparkContext

    def make_cached_rdd(name: str, level: StorageLevel):
        rdd = sc.parallelize(range(10), 1).setName(name).persist(level)
        rdd.count()
        return rdd

    def is_cached(rdd) -> bool:
        return sc._jsc.getPersistentRDDs().containsKey(rdd.id())

    with cached_examples(training, Encoder.fit(training, RAW), Forest()):
        in_memory = make_cached_rdd("bagged tree points", StorageLevel.MEMORY_AND_DISK)
        unrelated = make_cached_rdd("another cache", StorageLevel.DISK_ONLY)
        on_disk = make_cached_rdd("bagged tree points", StorageLevel.DISK_ONLY)
        deadline = time.monotonic() + 30
        while is_cached(on_disk) and time.monotonic() < deadline:
            time.sleep(0.2)
    assert [is_cached(rdd) for rdd in (in_memory, unrelated, on_disk)] == [
        True,
        True,
        False,
    ]
    assert {rdd.unpersist().sum() for rdd in (in_memory, unrelated, on_disk)} == {45}
