"""Tests that sequence packing preserves all tokens and matches a reference greedy packer."""

import heapq
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skysift.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_patterns,
)
from skysift.llm.tokenizing import Encoder
from tests.builders import make_df
from tests.comparison import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    vocabulary_path,
)

CHUNK_SCHEMA = "doc_id long, start long, length long, rank string, offset string"


def get_sequence_lengths(pieces) -> list[int]:
    """Return each sequence's length, asserting that offsets and sequence IDs are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 40)))
def test_plan_matches_worst_fit_decreasing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        fits = pack_lengths and pack_lengths[0] + length <= 24
        heapq.heappush(
            pack_lengths, length + (heapq.heappop(pack_lengths) if fits else 0)
        )
    packs = [
        Counter(dict(p.runs))
        for p in plan_patterns(histogram, 24)
        for _ in range(p.count)
    ]
    assert sum(packs, Counter()) == histogram
    assert sorted(sum(pack.elements()) for pack in packs) == sorted(pack_lengths)


def test_packs_each_token_once_with_low_padding(spark):
    rng = random.Random(1)
    texts = [
        " ".join(random_words(rng, int(rng.expovariate(1 / 15)))) for _ in range(400)
    ]
    rows = list(enumerate(texts + ["a common text"] * 200 + EDGE_CASE_TEXTS)) + [
        (None, "no id")
    ]
    encoder = Encoder.load(spark, vocabulary_path(), end_id=2)
    packed_df = pack_pieces(
        tokenize_and_split(make_documents(spark, rows), encoder, 128), 128
    )
    pieces = packed_df.collect()
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) == 128 and sum(lengths) >= 0.98 * 128 * len(lengths)

    assembled = assemble_sequences(packed_df, 128, pad_id=300).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in assembled
    }
    assert all(
        sequences[n][length:] == [300] * (128 - length)
        for n, length in enumerate(lengths)
    )
    restored = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(restored[piece.doc_id])
        restored[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    encode = Tokenizer.from_file(vocabulary_path()).encode
    assert restored == {
        n: [*encode(text or "", add_special_tokens=False).ids, 2] for n, text in rows
    }
    assert all(piece.doc_tokens == len(restored[piece.doc_id]) for piece in pieces)


def test_packing_is_deterministic_and_preserves_extra_columns(spark):
    rows = [(n // 2, 0, 1 + n // 2 % 7, "kept", "replaced") for n in range(1000)]
    first = pack_pieces(make_df(spark, rows, CHUNK_SCHEMA), 16).collect()
    second = pack_pieces(
        make_df(spark, rows[::-1], CHUNK_SCHEMA).repartition(5), 16
    ).collect()
    assert sorted(first) == sorted(second)
    assert sorted(row[:4] for row in first) == [row[:4] for row in rows]
    assert max(get_sequence_lengths(first)) <= 16


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert collect_rows(pack_pieces(make_df(spark, [], CHUNK_SCHEMA), 16)) == []
    with pytest.raises(ValueError, match="length of 1 to 16"):
        pack_pieces(make_df(spark, [(1, 0, 17, "", "")], CHUNK_SCHEMA), 16)
