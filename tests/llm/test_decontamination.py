"""Test benchmark overlap detection against a brute-force comparison of all start offsets."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skysift.llm import decontamination
from skysift.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    longest_matches,
)
from skysift.llm.suffix_array import SuffixArray
from tests.builders import make_df
from tests.comparison import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_words,
    random_words,
)


def make_benchmark(spark, rows):
    return make_df(spark, rows, "item_id long, text string")


def brute_force_overlap(text, items, window) -> tuple:
    doc_words, matches = reference_words(text), set()
    for item_id, item_text in items:
        item_words = reference_words(item_text)
        for doc_start in range(len(doc_words)):
            for item_start in range(len(item_words)):
                length = 0
                while (
                    item_words[item_start + length :][:1]
                    == doc_words[doc_start + length : doc_start + length + 1]
                    != []
                ):
                    length += 1
                extends_left = (
                    doc_start
                    and item_start
                    and doc_words[doc_start - 1] == item_words[item_start - 1]
                )
                if length >= min(window, len(item_words)) and not extends_left:
                    matches.add(
                        (
                            doc_start,
                            length,
                            "" if item_id is None else str(item_id),
                            item_start,
                        )
                    )
    matched_positions = {
        pos
        for doc_start, length, *_ in matches
        for pos in range(doc_start, doc_start + length)
    }
    return len(doc_words), len(matched_positions), sorted(matches)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=3, max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    order = SuffixArray(np.array(symbols), depth=len(symbols)).order
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("part_bytes", [2**20, 200])
def test_finds_all_maximal_matches(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    monkeypatch.setattr("skysift.llm.arrays.CHUNK_BYTES", 900)
    rng = random.Random(3)
    items = [
        (n, " ".join(random_words(rng, length, 3)))
        for n, length in enumerate((3, 5, 6, 8, 16, 30))
    ]
    items += [
        items[1],
        (7, items[2][1]),
        (8, None),
        (9, "?!"),
        (None, "One"),
        (10, "again " * 7),
    ]
    texts = [
        ", ".join(random_words(rng, rng.randrange(50), 3)).upper() for _ in range(120)
    ]
    item_words = items[5][1].split()
    texts += [
        f"x {items[5][1]} y",
        " ".join(item_words[:4]),
        " ".join(item_words[4:9]),
        "again " * 300,
    ]
    texts += EDGE_CASE_TEXTS[:-1]
    overlap_df = benchmark_overlap(
        make_documents(spark, list(enumerate(texts))), make_benchmark(spark, items), 6
    )
    assert sorted(overlap_df.collect()) == [
        (n, *brute_force_overlap(t, items, 6)) for n, t in enumerate(texts)
    ]


def test_drops_contaminated_documents_and_reports_longest_match_per_item(spark):
    benchmark_df = make_benchmark(spark, [(1, "a b c d e"), (2, "never seen at all")])
    long_text = "filler " * 200_000 + "b c d e"
    rows = [
        (1, "a b c"),
        (2, long_text),
        (2, long_text),
        (3, "a b"),
        (3, "a b"),
        (4, None),
        (None, "z"),
    ]
    docs_df = make_documents(spark, rows)
    assert collect_rows(
        longest_matches(benchmark_overlap(docs_df, benchmark_df, 3))
    ) == [("1", 4, 2, 200_000, 1, 2)]
    clean_df = drop_contaminated(docs_df, benchmark_df, 3)
    assert clean_df.columns == docs_df.columns
    assert sorted(row[:2] for row in collect_rows(clean_df)) == [
        (3, "a b"),
        (3, "a b"),
        (4, None),
    ]


def test_empty_tables(spark):
    docs_df = make_documents(spark, [(1, "a b")])
    benchmark_df = make_benchmark(spark, [(1, "a")])
    assert collect_rows(benchmark_overlap(docs_df, make_benchmark(spark, []))) == [
        (1, 2, 0, [])
    ]
    assert (
        collect_rows(benchmark_overlap(make_documents(spark, []), benchmark_df)) == []
    )
