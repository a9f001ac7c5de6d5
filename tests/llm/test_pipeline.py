"""Corpus pipeline tests using injected cases. The toxic term and the credential are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from skysift.llm.corpus import materialize
from skysift.llm.queries import read_corpus_table
from tests.builders import write_tables
from tests.llm.corpora import random_words, vocabulary_path
from tests.llm.test_token_files import reference_token_ids

CLEAN_DOCS = {n: " ".join(random_words(random.Random(n), 120)) for n in range(100)}
BENCHMARK_QUESTION = (
    "which of the seven bridges crosses the river twice before the old mill"
)
INJECTED_DOCS = {
    **{
        n: " ".join([*random_words(random.Random(n), 50), "grumpf"])
        for n in range(100, 130)
    },
    200: CLEAN_DOCS[0],
    201: f"{CLEAN_DOCS[1]} and a little more",
    300: f"some words first. {BENCHMARK_QUESTION.upper()}?",
    400: "log in with password=made-up-for-a-test today",
    500: None,
    501: "",
    502: "long " * 30_000,
}
EXPECTED_DOCS = (
    CLEAN_DOCS
    | {n: INJECTED_DOCS[n] for n in (500, 501, 502)}
    | {400: "log in with password=[REDACTED] today"}
)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    doc_ids, texts = zip(
        *(CLEAN_DOCS | INJECTED_DOCS).items(), (2, CLEAN_DOCS[2]), (None, "no id")
    )
    tables = {
        "documents": pa.table(
            {
                "doc_id": doc_ids,
                "text": texts,
                "lang": pa.nulls(len(texts), pa.string()),
                "n_chars": [text and len(text) or None for text in texts],
                "findings": ["a clashing name"] * len(texts),
            }
        ),
        "labels": pa.table({"doc_id": range(125), "toxic": [0] * 100 + [1] * 25}),
        "benchmark": pa.table({"item_id": [1], "text": [BENCHMARK_QUESTION]}),
    }
    return write_tables(tables, tmp_path_factory.mktemp("corpus"))


def test_each_stage_affects_only_its_target_documents(spark, corpus_dir):
    docs = input_df = read_corpus_table(spark, corpus_dir, "documents")
    expected_removals = [set(range(100, 130)), {200, 201, None}, {300}, set()]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, expected_removals):
        ids_before = {row.doc_id for row in docs.collect()}
        docs = materialize(stage(spark, docs, corpus_dir), "test")
        assert docs.schema == input_df.schema
        assert {row.doc_id for row in docs.collect()} == ids_before - removed_ids
    assert sorted(row[:2] for row in docs.collect()) == sorted(EXPECTED_DOCS.items())
    assert docs.filter("doc_id = 400").first().n_chars == len(EXPECTED_DOCS[400])


def test_pipeline_packs_exactly_the_retained_documents(spark, corpus_dir):
    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, corpus_dir).sort("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    assert tokens_by_doc == dict(
        zip(
            EXPECTED_DOCS,
            reference_token_ids(vocabulary_path(), list(EXPECTED_DOCS.values()), 2),
        )
    )


def test_stages_return_empty_output_for_empty_input(spark, corpus_dir):
    empty_df = read_corpus_table(spark, corpus_dir, "documents").filter("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, corpus_dir).collect() == []
