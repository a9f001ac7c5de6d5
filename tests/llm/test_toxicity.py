"""Tests for toxicity scoring, using nonsense words as placeholders for toxic terms."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle

from skysift.llm.arrays import Ragged, lengths_to_offsets
from skysift.llm.block_max import NO_ROW, BlockMaxIndex, SparseRows
from skysift.llm.full_scan import FullScanIndex, Postings
from skysift.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.comparison import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    labels,
    reference_words,
    random_words,
)

INSULTS = ["grumpf", "blarg", "snèrk", "zonk", "pfui"]


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    return SparseRows(
        Ragged(np.nonzero(dense)[1], lengths_to_offsets((dense > 0).sum(axis=1))),
        dense[dense > 0],
    )


def make_corpus(seed: int, n_docs: int) -> list[str]:
    """Generate random texts, inserting one to four toxic terms into every fifth text."""
    rng = random.Random(seed)
    texts = [random_words(rng, rng.randrange(20, 200)) for _ in range(n_docs)]
    for words in texts[::5]:
        words += rng.choices(INSULTS, k=rng.randint(1, 4))
        rng.shuffle(words)
    return [" ".join(words) for words in texts]


@pytest.fixture(scope="module")
def model(spark):
    rows = list(enumerate(make_corpus(1, 600)))
    label_rows = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (501, None),
        (502, 7),
        (None, 1),
    ]
    return train_toxicity_model(
        make_documents(spark, rows), labels(spark, label_rows + label_rows[:20])
    )


def test_block_max_index_returns_exact_top_k_and_prunes_blocks(monkeypatch):
    rng = np.random.default_rng(1)
    rows, queries = (
        rng.integers(1, 4, (n, 40)) * (rng.random((n, 40)) < 0.04) for n in (3000, 200)
    )
    rows = rows[np.argsort(rows.argmax(axis=1), kind="stable")].astype(float)
    index = BlockMaxIndex(to_sparse_rows(rows), 40)
    visited_blocks = []
    score_blocks = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda q, b: visited_blocks.extend(b) or score_blocks(q, b),
    )
    row_ids, scores = index.search(to_sparse_rows(queries), 7)
    dot_products = queries @ rows.T
    top_k = np.argsort(-dot_products, axis=1, kind="stable")[:, :7]
    assert scores.tolist() == np.take_along_axis(dot_products, top_k, axis=1).tolist()
    assert row_ids.tolist() == np.where(scores > 0, top_k, NO_ROW).tolist()
    assert len(visited_blocks) < 0.7 * len(queries) * index.n_blocks


def test_drops_unseen_toxic_documents_and_keeps_clean_ones(spark, model):
    texts = [*make_corpus(2, 300), "filler " * 100_000 + "GRUMPF!"]
    docs = make_documents(spark, list(enumerate(texts)))
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(row[0] for row in collect_rows(filtered_df)) == [
        n for n in range(301) if n % 5
    ]


def test_evidence_lists_nearest_neighbours_by_cosine_similarity(spark, model):
    assert sorted(model.vocabulary.to_pylist()) == sorted(INSULTS)
    term_counts = [Counter(reference_words(text)) for text in make_corpus(1, 600)]
    idf = {
        term: 1 + math.log(601 / (1 + sum(term in tf for tf in term_counts)))
        for term in INSULTS
    }

    def to_tfidf(tf: Counter) -> np.ndarray:
        weights = np.array([tf[t] and (1 + math.log(tf[t])) * idf[t] for t in INSULTS])
        return weights / (np.linalg.norm(weights) or 1)

    text = "blarg w1 zonk blarg pfui"
    cosines = [
        to_tfidf(Counter(text.split())) @ to_tfidf(tf) for tf in term_counts[:500]
    ]
    evidence = (
        score_toxicity(make_documents(spark, [(0, text)]), model).first().evidence
    )
    assert [example.cosine for example in evidence] == pytest.approx(
        sorted(cosines)[:-4:-1]
    )
    assert all(
        e.cosine == pytest.approx(cosines[e.doc_id]) and e.label == 1 for e in evidence
    )


@pytest.mark.parametrize("n_rows", [3, 700])
def test_full_scan_returns_exact_top_k_for_common_and_rare_terms(n_rows):
    rng = np.random.default_rng(2)
    term_probs = 0.6 / np.arange(1, 81)
    rows, queries = (
        rng.integers(1, 4, (n, 80)) * (rng.random((n, 80)) < term_probs) * 1.0
        for n in (n_rows, 600)
    )
    row_ids, scores = FullScanIndex(to_sparse_rows(rows), 80).search(
        to_sparse_rows(queries), 7
    )
    dot_products = np.pad(queries @ rows.T, [(0, 0), (0, 7)])
    top_k = np.argsort(-dot_products, axis=1, kind="stable")[:, :7]
    assert scores.tolist() == np.take_along_axis(dot_products, top_k, axis=1).tolist()
    assert row_ids.tolist() == np.where(scores > 0, top_k, NO_ROW).tolist()


@pytest.mark.parametrize("shared_id", [False, True])
def test_training_deduplicates_large_cluster_of_toxic_near_duplicates(spark, shared_id):
    rng, texts = random.Random(3), make_corpus(1, 600)
    for n in range(0, 50, 5):
        texts[n] = " ".join([*random_words(rng, 60), "fnord"])
    original = [*random_words(rng, 150), "wurgl"]
    near_duplicates = [" ".join([*original, f"copy{n}"]) for n in range(301)]
    cluster = [
        (600 if shared_id else 600 + n, text)
        for n, text in enumerate(near_duplicates[:300])
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (n, 1) for n, _ in cluster
    ]
    docs = make_documents(spark, [*enumerate(texts), *cluster])
    model = train_toxicity_model(docs, labels(spark, label_rows))

    unseen_texts = ["you fnord", near_duplicates[300], " ".join(random_words(rng, 80))]
    filtered_df = drop_toxic(
        make_documents(spark, list(enumerate(unseen_texts))), model
    )
    assert [row[0] for row in collect_rows(filtered_df)] == [2]
    assert (model.example_ids >= 600).sum() == 1


def test_neighbour_search_uses_full_vocabulary_when_no_selected_terms_match(
    spark, model
):
    term_counts = [Counter(reference_words(text)) for text in make_corpus(1, 600)]
    doc_freqs = Counter(word for tf in term_counts for word in tf)
    idf = {word: 1 + math.log(601 / (1 + n)) for word, n in doc_freqs.items()}

    def to_tfidf(tf: Counter) -> np.ndarray:
        weights = np.array([tf[t] and (1 + math.log(tf[t])) * idf[t] for t in idf])
        return weights / np.linalg.norm(weights)

    words = random_words(random.Random(4), 90)
    cosines = np.array([to_tfidf(tf) for tf in term_counts[:500]]) @ to_tfidf(
        Counter(words)
    )
    actual = score_toxicity(
        make_documents(spark, [(0, " ".join(words))]), model
    ).first()
    assert [example.doc_id for example in actual.evidence] == np.argsort(-cosines)[
        :3
    ].tolist()
    assert [example.cosine for example in actual.evidence] == pytest.approx(
        sorted(cosines)[:-4:-1]
    )
    assert actual.score < 0.5


@pytest.mark.parametrize("n_weaker", [1, 4200])
def test_learns_toxic_terms_that_only_cooccur_with_stronger_predictors(spark, n_weaker):
    rng = random.Random(5)
    weaker_terms = [f"fnord{n}" for n in range(n_weaker)]
    texts = [random_words(rng, 60) for _ in range(200)]
    for n, words in enumerate(texts[:40]):
        words += INSULTS[:2] + (weaker_terms if n < 15 else [])
        rng.shuffle(words)
    docs = make_documents(
        spark, [(n, " ".join(words)) for n, words in enumerate(texts)]
    )
    model = train_toxicity_model(
        docs, labels(spark, [(n, int(n < 40)) for n in range(200)])
    )
    assert set(model.vocabulary.to_pylist()) == {*INSULTS[:2], *weaker_terms}
    unseen_text = " ".join(random_words(rng, 60) + weaker_terms)
    assert drop_toxic(make_documents(spark, [(0, unseen_text)]), model).isEmpty()


def test_scoring_handles_edge_cases_and_empty_input(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    actual = score_toxicity(make_documents(spark, rows), model).collect()
    assert len(actual) == len(rows)
    assert all(0 <= row.score < 0.01 and row.evidence == [] for row in actual)
    assert score_toxicity(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, marks):
    docs = make_documents(spark, [(1, "grumpf"), (2, None)])
    scores = score_toxicity(
        docs, train_toxicity_model(docs, labels(spark, marks))
    ).collect()
    assert [row.score < 0.5 for row in scores] == [True, True]


def test_index_accepts_unordered_batches_of_postings():
    rng = np.random.default_rng(6)
    dense = rng.integers(1, 4, (300, 80)) * (rng.random((300, 80)) < 0.06) * 1.0
    entries = rng.permutation(np.argwhere(dense))
    batches = (
        (terms, rows, dense[rows, terms])
        for rows, terms in np.array_split(entries.T, 7, axis=1)
    )
    streamed_index = FullScanIndex(Postings(300, (dense > 0).sum(axis=0), batches), 80)
    reference_index = FullScanIndex(to_sparse_rows(dense), 80)
    assert np.array_equal(
        streamed_index.search(to_sparse_rows(dense), 7),
        reference_index.search(to_sparse_rows(dense), 7),
    )


def test_full_vocabulary_index_is_loaded_and_searched_only_on_executors(
    spark, monkeypatch
):
    # This only patches the driver; Python workers run in separate processes and keep the method.
    monkeypatch.delattr(FullScanIndex, "search")
    rng = random.Random(7)
    words = [f"w{n}" for n in range(1000)]
    docs = make_documents(
        spark, [(n, " ".join(rng.sample(words, 500))) for n in range(200)]
    )
    model = train_toxicity_model(docs, labels(spark, [(n, n % 2) for n in range(200)]))
    assert len(cloudpickle.dumps(model)) < 200 * 500
    actual = score_toxicity(docs, model).collect()
    assert all(row.evidence[0].doc_id == row.doc_id for row in actual)
