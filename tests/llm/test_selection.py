"""Tests for selecting documents by key without shuffling their text. All texts are synthetic."""

import random
from contextlib import suppress

import pytest

from skysift.llm import selection
from skysift.llm.corpus import scratch_tables
from skysift.llm.examples import SampleLimits, sample_examples
from skysift.llm.shingles import Similarity
from skysift.session import clone_session
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.local_disk import list_shuffle_files


@pytest.mark.parametrize("filter_words", [1, selection.MAX_FILTER_WORDS])
def test_bloom_semi_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(selection, "MAX_FILTER_WORDS", filter_words)
    doc_rows = [(n % 400, n % 3, f"text {n % 600}") for n in range(1500)] + [
        (None, 0, "no id")
    ]
    key_rows = [(n, 0) for n in range(0, 600, 2)] * 2 + [(None, 0)]
    docs = make_df(spark, doc_rows, "doc_id long, draw long, text string")
    keys_df = make_df(spark, key_rows, "doc_id int, draw long")
    with scratch_tables(spark, "test") as store:
        actual = collect_rows(selection.bloom_semi_join(docs, keys_df, store))
        assert selection.bloom_semi_join(docs, keys_df.limit(0), store).isEmpty()
    assert_same_rows(actual, [row for row in doc_rows[:-1] if row[:2] in key_rows])


def test_near_duplicate_detection_does_not_shuffle_unlabelled_text(spark):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    rows = [(n, rng.randbytes(20 if n < 20 else 10_000).hex()) for n in range(220)]
    docs = make_df(session, rows, "doc_id long, text string")
    labels_df = make_df(
        session, [(n, n % 2) for n in range(20)], "doc_id long, label int"
    )
    existing_files = list_shuffle_files(spark)
    shuffle_sizes = {}
    with scratch_tables(session, "test") as store:

        def store_and_track_shuffle(df):
            stored_df = store(df)
            for file in list_shuffle_files(spark) - existing_files:
                with suppress(FileNotFoundError):
                    shuffle_sizes[file] = file.stat().st_size
            return stored_df

        sampled = sample_examples(
            docs,
            labels_df,
            SampleLimits(100, 10**6),
            store_and_track_shuffle,
            Similarity(),
        ).collect()
    assert sorted(row.doc_id for row in sampled) == list(range(20))
    assert 0 < sum(shuffle_sizes.values()) < sum(len(text) for _, text in rows) / 10
