"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import hashlib
import random
from fractions import Fraction
from itertools import combinations

import pytest

from skysift.llm import jaccard
from skysift.llm.shingles import Similarity
from tests.builders import make_df
from tests.comparison import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, random_words


def shingles(text, width) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def all_links(texts: dict, similarity: Similarity) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, similarity.width) for doc_id, text in texts.items()
    }
    pair_overlaps = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return [
        pair
        for pair in pair_overlaps
        if pair[2] and Fraction(*pair[2:]) >= similarity.threshold
    ]


def brute_force_components(texts: dict, similarity: Similarity) -> list[tuple]:
    component_by_doc = {doc_id: doc_id for doc_id in texts}
    for a, b, *_ in all_links(texts, similarity):
        low, high = sorted((component_by_doc[a], component_by_doc[b]))
        if low != high:
            component_by_doc = {
                n: low if c == high else c for n, c in component_by_doc.items()
            }
    return sorted(
        (n, len(shingles(texts[n], similarity.width)), c)
        for n, c in component_by_doc.items()
    )


@pytest.fixture(scope="module")
def texts() -> dict:
    """Generate duplicates, variants with no original, edit chains, shared passages and threshold ties."""
    rng = random.Random(4)

    def apply_random_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(1, 3))
        return words

    word_lists = []
    for length in (12, 40, 90, 150):
        original = random_words(rng, length)
        word_lists += [
            apply_random_edits(original, rng.randrange(length % 3, 5))
            for _ in range(50)
        ]
    word_lists.append(random_words(rng, 80))
    for _ in range(25):
        word_lists.append(apply_random_edits(word_lists[-1], 1))
    passage = random_words(rng, 40)
    tie_words = random_words(rng, 20)
    word_lists += [passage + random_words(rng, rng.randrange(16)) for _ in range(60)]
    word_lists += [tie_words[:length] for length in (7, 8, 12, 16, 20)]
    word_lists += [
        random_words(rng, rng.randrange(14), vocabulary=2) for _ in range(80)
    ]
    doc_texts = [
        rng.choice([" ", " ", "\n"]).join(words) for words in word_lists
    ] + EDGE_CASE_TEXTS * 2
    return dict(zip(rng.sample(range(-1000, 1000), len(doc_texts)), doc_texts))


@pytest.mark.parametrize(
    ("similarity", "tile_bytes"),
    [(Similarity(), 2**20), (Similarity(), 6000), (Similarity(2, 0.6), 9000)],
)
def test_components_match_brute_force(
    spark, texts, monkeypatch, similarity, tile_bytes
):
    monkeypatch.setattr(jaccard, "TILE_SIDE_BYTES", tile_bytes)
    components_df = jaccard.similarity_components(
        make_documents(spark, list(texts.items())), similarity
    )
    assert sorted(collect_rows(components_df)) == brute_force_components(
        texts, similarity
    )


def test_returns_each_similar_pair_of_distinct_texts_once(spark, texts, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SIDE_BYTES", 6000)
    pairs = jaccard.similar_pairs(make_documents(spark, list(texts.items())))
    min_id_by_text = {
        texts[doc_id] or "": doc_id for doc_id in sorted(texts, reverse=True)
    }
    assert dict(collect_rows(pairs.members)) == {
        n: min_id_by_text[text or ""] for n, text in texts.items()
    }
    representatives = {doc_id: text for text, doc_id in min_id_by_text.items()}
    assert sorted(collect_rows(pairs.links)) == all_links(representatives, Similarity())


@pytest.fixture
def sent_to_tiles(monkeypatch) -> list[int]:
    """Record, per run, how often a text needed comparisons beyond the one with its anchor."""
    original_encounters = jaccard._encounters
    counts = []

    def spy_encounters(*args):
        df = original_encounters(*args)
        counts.append(df.count())
        return df

    monkeypatch.setattr(jaccard, "_encounters", spy_encounters)
    return counts


def test_large_duplicate_groups_need_one_comparison_per_document(spark, sent_to_tiles):
    """Edits repeat across the near-duplicates, so none of them has a unique shingle."""
    rng = random.Random(5)
    original = random_words(rng, 100)
    edits = [rng.sample(range(100), 2) for _ in range(2000)]
    near_duplicates = [
        ["x" if pos in positions else word for pos, word in enumerate(original)]
        for positions in edits
    ]
    word_lists = [
        *near_duplicates,
        *[original] * 2000,
        *(random_words(rng, 100) for _ in range(2000)),
    ]
    components_df = jaccard.similarity_components(
        make_documents(spark, list(enumerate(map(" ".join, word_lists))))
    )
    assert sorted(collect_rows(components_df)) == [
        (n, 96, 0 if n < 4000 else n) for n in range(6000)
    ]
    assert sent_to_tiles == [0]


def test_long_shared_passage_does_not_trigger_cross_pair_comparisons(
    spark, sent_to_tiles
):
    rng = random.Random(6)
    passage = random_words(rng, 84)
    suffixes = [random_words(rng, 20) for _ in range(500)]
    word_lists = [
        [*passage, f"x{n}", *suffix, last_word]
        for n, suffix in enumerate(suffixes)
        for last_word in "ab"
    ]
    components_df = jaccard.similarity_components(
        make_documents(spark, list(enumerate(map(" ".join, word_lists))))
    )
    assert sorted(collect_rows(components_df)) == [
        (n, 102, n - n % 2) for n in range(1000)
    ]
    assert sent_to_tiles == [0]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A  B"),
        (2, "A  B"),
        (None, "a b"),
        (5, None),
        (6, None),
        (7, "c"),
    ]
    docs_df = make_documents(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:2] for row in collect_rows(deduplicated_df)) == [
        (2, "A  B"),
        (5, None),
        (6, None),
        (7, "c"),
    ]


def test_deduplication_keeps_compared_row_for_duplicate_ids(spark):
    compared_text, other_text = sorted(
        ["a b", "c d"], key=lambda t: hashlib.sha256(t.encode()).digest()
    )
    rows = [
        ("x", 1, other_text),
        ("z", 1, compared_text),
        ("y", 1, compared_text),
        ("x", 2, other_text),
    ]
    docs_df = make_df(spark, rows, "turn string, doc_id long, text string").coalesce(1)
    assert sorted(collect_rows(jaccard.drop_near_duplicates(docs_df))) == [
        rows[3],
        rows[2],
    ]


def test_heavily_duplicated_row_does_not_skew_a_block(spark, monkeypatch):
    original_prefix_profiles = jaccard.prefix_profiles
    counts = []

    def spy_prefix_profiles(texts_df, *args):
        counts.append(texts_df.count())
        return original_prefix_profiles(texts_df, *args)

    monkeypatch.setattr(jaccard, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(jaccard, "prefix_profiles", spy_prefix_profiles)
    docs_df = make_documents(spark, [(1, "a b"), (3, "c"), *[(2, "A b")] * 1000])
    assert sorted(collect_rows(jaccard.similarity_components(docs_df))) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 3),
    ]
    assert counts == [3]


def test_empty_input_returns_no_components(spark):
    assert jaccard.similarity_components(make_documents(spark, [])).count() == 0
