"""Tests that forests fitted on large datasets shuffle their histograms in small batches."""

import random
from dataclasses import replace

from skysift.functions.conditions import CLASSES
from skysift.ml.encoder import Encoder
from skysift.ml.examples import cached_examples
from skysift.ml.features import RAW
from skysift.ml.learners import Forest
from tests.builders import make_df, make_labelled_rows


def test_wide_tree_level_takes_multiple_passes_on_large_dataset(spark):
    rng = random.Random(1)
    noisy_rows = [
        (*row[:-1], rng.choice(CLASSES)) for row in make_labelled_rows(1500, seed=1)
    ]
    df = make_df(spark, noisy_rows, "training_set")
    encoder = Encoder.fit(df, RAW)
    forest = Forest(8, 100)
    sc = spark.sparkContext

    def count_fit_jobs(encoded_df, n_rows: int) -> int:
        sc.setLocalProperty("spark.jobGroup.id", f"forest-{n_rows}")
        try:
            model = forest.fit(encoded_df, replace(encoder, n_rows=n_rows), 1)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert (len(model.treeWeights), model.trees[0].depth) == (100, 8)
        return len(sc.statusTracker().getJobIdsForGroup(f"forest-{n_rows}"))

    with cached_examples(df, encoder, forest) as encoded_df:
        assert (
            count_fit_jobs(encoded_df, 8_000_000) > count_fit_jobs(encoded_df, 1500) + 1
        )
