"""Test word splitting, calibration, sampling and connected components against plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skysift.llm import words
from skysift.llm.calibration import Calibration
from skysift.llm.components import connected_components
from skysift.llm.corpus import scratch_tables, select_texts
from skysift.llm.examples import SampleLimits, sample_examples
from tests.builders import make_df
from tests.comparison import collect_rows
from tests.llm import corpora


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZ9_ \t\n\x0b\x1c\x00É 😀-"), min_size=1, max_size=6))
def test_word_splitting_matches_reference_regexes(texts):
    sliced = pa.array(["skipped", *texts])[1:]
    normalized_words = words.split_normalized_words(sliced)
    lowercase_words = words.split_lowercase_words(sliced)
    for i, text in enumerate(texts):
        assert normalized_words[i].to_pylist() == corpora.reference_words(text)
        assert lowercase_words[i].to_pylist() == re.findall(
            r"[^\x20\x09-\x0D]+", corpora.ascii_lower(text)
        )


def test_replaces_invalid_utf8_bytes(spark):
    # The bytes are deliberately corrupted.
    corrupted_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert collect_rows(select_texts(corrupted_df)) == [(1, "a�b")]


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(1)
    scores = rng.random(20_000)
    outcomes = rng.random(20_000) < scores**2
    test_scores = np.array([0.2, 0.5, 0.8])
    unweighted = Calibration.fit(scores, outcomes, np.ones(20_000))
    assert unweighted(test_scores) == pytest.approx(test_scores**2, abs=0.04)
    weighted = Calibration.fit(scores, outcomes, np.where(outcomes, 3.0, 1.0))
    assert weighted(test_scores) == pytest.approx(
        3 * test_scores**2 / (1 + 2 * test_scores**2), abs=0.06
    )


def test_sampled_examples_are_bounded_balanced_and_deduplicated(spark):
    rows = [(n, f"text {n:04}") for n in range(520)] + [
        (n, "a copy") for n in range(520, 900)
    ]
    label_rows = [(n, int(n < 20)) for n in range(900)] + [(None, 1), (3, None), (4, 1)]
    docs_df = corpora.make_documents(spark, rows + rows[:50])
    labels_df = corpora.labels(spark, label_rows)
    with scratch_tables(spark, "test") as store:
        sample = sample_examples(
            docs_df, labels_df, SampleLimits(100, 10**6), store
        ).collect()
        repartitioned_sample = sample_examples(
            docs_df.repartition(5), labels_df, SampleLimits(100, 10**6), store
        ).collect()
        size_limited_sample = sample_examples(
            docs_df, labels_df, SampleLimits(100, 180), store
        ).collect()
    assert Counter(row.label for row in sample) == {1: 20, 0: 80}
    assert len({row.text for row in sample}) == 100
    assert sum(row.weight for row in sample) == pytest.approx(521)
    assert sorted(sample) == sorted(repartitioned_sample)
    assert 170 < sum(len(row.text) for row in size_limited_sample) <= 180


def test_connected_components_of_chains_stars_and_cycles(spark):
    nodes = random.Random(2).sample(range(-500, 500), 130)
    chain = nodes[:40]
    star = nodes[40:120]
    cycle = nodes[120:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], n) for n in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    with scratch_tables(spark, "test") as store:
        edges_df = make_df(spark, edges * 2, "left_id long, right_id long")
        actual = collect_rows(connected_components(edges_df, store))
    components = (chain, star, cycle)
    assert sorted(actual) == sorted(
        (n, min(component))
        for component in components
        for n in component
        if n != min(component)
    )
