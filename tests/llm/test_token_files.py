"""Tests that token files round-trip the exact IDs produced by the tokenizer."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skysift.llm import packed_ids, tokenizing
from skysift.llm.arrays import Ragged
from skysift.llm.packed_ids import (
    PackedIds,
    serialize_token_file,
    pack_bits,
    unpack_bits,
)
from skysift.llm.token_files import (
    read_token_files,
    read_token_index,
    write_token_files,
)
from skysift.llm.tokenizing import Encoder
from tests.comparison import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    vocabulary_path,
)


def reference_token_ids(path: str, texts: list, end_id: int) -> list[list[int]]:
    encoded = Tokenizer.from_file(path).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encoded]


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_round_trips_at_exact_bit_width(bits):
    ids = np.random.default_rng(bits).integers(2**bits, size=101, dtype=np.uint32)
    expected = sum(int(value) << i * bits for i, value in enumerate(ids))
    packed = pack_bits(ids, bits)
    assert packed.tobytes() == expected.to_bytes(13 * bits, "little")
    assert unpack_bits(packed, bits)[:101].tolist() == ids.tolist()


def test_reads_token_ranges_and_rejects_invalid_input():
    vocab_sizes = (1, 2, 3, 32_000, 65_536, 65_537)
    assert list(map(packed_ids.bits_for, vocab_sizes)) == [1, 1, 2, 15, 16, 17]
    ids = np.random.default_rng(1).integers(2**13, size=3 * 4096, dtype=np.uint32)
    content = serialize_token_file(
        np.array([5, 9]), Ragged(ids, np.array([0, 5000, len(ids)])), 13, 0, 0
    )
    reader = PackedIds(content)
    for start, stop in [
        (0, 0),
        (0, 1),
        (4095, 4097),
        (4096, 8192),
        (12_287, 12_288),
        (12_288, 12_288),
    ]:
        assert reader.tokens(start, stop).tolist() == ids[start:stop].tolist()
    assert reader.document(9).tolist() == ids[5000:].tolist()
    with pytest.raises(KeyError):
        reader.document(6)
    with pytest.raises(ValueError, match="cut short"):
        PackedIds(content[:-1])
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(ids, 12)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(spark, monkeypatch, name, by_word):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 9000)
    rng = random.Random(1)
    fragments = [*" \t\n\x0b\x1c\x00 ̸́'sS1.~<Σİé😀", "<|endoftext|>", "the", "'ll"]
    encoder = Encoder.load(spark, vocabulary_path(name), end_id=7)
    assert encoder.by_word == by_word
    for texts in (
        [""],
        *(
            ["".join(rng.choices(fragments, k=12)) for _ in range(300)]
            for _ in range(4)
        ),
    ):
        encoded = encoder.encode(pa.array(texts))
        assert encoded.to_arrow().to_pylist() == reference_token_ids(
            vocabulary_path(name), texts, 7
        )


def test_writes_all_documents_in_doc_id_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("skysift.llm.arrays.CHUNK_BYTES", 300)
    rng = random.Random(2)
    texts = [
        " ".join(random_words(rng, rng.randrange(80))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    rows += rows[:3]
    encoder = Encoder.load(spark, vocabulary_path(), end_id=1)
    write_token_files(
        make_documents(spark, [*rows, (None, "no id")]), encoder, str(tmp_path)
    )

    doc_ids, texts = zip(*sorted(rows))
    token_ids = reference_token_ids(vocabulary_path(), texts, 1)
    token_bytes = [np.array(ids, "<u4").tobytes() for ids in token_ids]
    expected = list(
        zip(
            doc_ids,
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            token_bytes,
        )
    )
    assert sorted(collect_rows(read_token_files(spark, str(tmp_path)))) == expected

    index_df = read_token_index(spark, str(tmp_path))
    assert index_df.count() > 10
    index_entry = index_df.filter(
        f"{doc_ids[200]} BETWEEN first_doc_id AND last_doc_id"
    ).first()
    reader = PackedIds(np.memmap(tmp_path / "ids" / index_entry.file, mode="r"))
    assert reader.document(doc_ids[200]).tolist() == token_ids[200]


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_files(
        make_documents(spark, []),
        Encoder.load(spark, vocabulary_path(), 1),
        str(tmp_path),
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
