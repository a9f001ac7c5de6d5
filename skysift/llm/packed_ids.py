"""A binary file format for token ids, bit-packed to the minimum width for the vocabulary.

All numbers are little-endian. File layout:

1. The header, as defined by ``HEADER``.
2. ``n_docs`` 64-bit document ids in ascending order.
3. ``n_docs + 1`` token offsets: the start of each document and the end of the last.
4. Byte offsets: the start of each block of ``block_tokens`` ids and the end of the last.
5. The blocks. Id ``i`` of a block starts at bit ``i * bits``, least significant bit first.
   The last block is zero-padded to a multiple of eight ids.

Trailing bytes after the last block are ignored.
"""

from collections.abc import Iterator

import numpy as np

from skysift.llm.arrays import Ragged

MAGIC = b"SKYTOK01"
BLOCK_TOKENS = 4096
HEADER = np.dtype(
    [
        ("magic", "S8"),
        ("bits", "<i4"),
        ("block_tokens", "<i4"),
        ("part", "<i4"),
        ("number", "<i4"),
        ("n_docs", "<i8"),
        ("n_tokens", "<i8"),
        ("first_doc_id", "<i8"),
        ("last_doc_id", "<i8"),
    ]
)


def bits_for(vocabulary_size: int) -> int:
    """Return the minimum bit width for ids below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> np.ndarray:
    """Pack each group of eight ids into ``bits`` bytes."""
    if int(ids.max(initial=0)) >> bits:
        raise ValueError(f"an id does not fit into {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane, byte, shift in _iter_byte_overlaps(bits):
        part = groups[:, lane] >> shift if shift >= 0 else groups[:, lane] << -shift
        packed[:, byte] |= part.astype(np.uint8)
    return packed.ravel()


def unpack_bits(packed: np.ndarray, bits: int) -> np.ndarray:
    """Unpack each group of ``bits`` bytes into eight 32-bit ids. Inverse of ``pack_bits``."""
    groups = packed.reshape(-1, bits)
    ids = np.zeros((len(groups), 8), np.uint32)
    for lane, byte, shift in _iter_byte_overlaps(bits):
        part = groups[:, byte].astype(np.uint32)
        ids[:, lane] |= part << shift if shift >= 0 else part >> -shift
    return ids.ravel() & np.uint32(2**bits - 1)


def _iter_byte_overlaps(bits: int) -> Iterator[tuple[int, int, int]]:
    """Yield (id index, byte index, bit offset in the id) for every byte each of eight ids spans."""
    for lane in range(8):
        for byte in range(lane * bits // 8, (lane * bits + bits + 7) // 8):
            yield lane, byte, byte * 8 - lane * bits


def serialize_token_file(
    doc_ids: np.ndarray, tokens: Ragged, bits: int, part: int, number: int
) -> bytes:
    """Serialize one or more documents. ``part`` and ``number`` order the file in the dataset."""
    packed = pack_bits(tokens.values, bits)
    block_offsets = np.append(
        np.arange(0, len(packed), BLOCK_TOKENS * bits // 8), len(packed)
    )
    stats = len(doc_ids), len(tokens.values), doc_ids[0], doc_ids[-1]
    header = np.array((MAGIC, bits, BLOCK_TOKENS, part, number, *stats), HEADER)
    tables = np.concatenate([doc_ids, tokens.offsets, block_offsets]).astype("<i8")
    return b"".join([header.tobytes(), tables.tobytes(), packed.tobytes()])


class PackedIds:
    """Random-access reader for a token file, given as bytes or ``numpy.memmap(path, mode="r")``."""

    def __init__(self, content) -> None:
        data = np.frombuffer(content, np.uint8)
        if data[: len(MAGIC)].tobytes() != MAGIC:
            raise ValueError("not a file of packed token ids")
        header = data[: HEADER.itemsize].view(HEADER)[0]
        self.bits = int(header["bits"])
        self.block_tokens = int(header["block_tokens"])
        self.n_tokens = int(header["n_tokens"])
        n_docs = int(header["n_docs"])
        n_blocks = -(-self.n_tokens // self.block_tokens)
        tables = np.frombuffer(data, "<i8", 2 * n_docs + n_blocks + 2, HEADER.itemsize)
        self.doc_ids, self.doc_offsets, self.block_offsets = np.split(
            tables, [n_docs, 2 * n_docs + 1]
        )
        self.blocks = data[HEADER.itemsize + tables.nbytes :]
        if len(self.blocks) < self.block_offsets[-1]:
            raise ValueError("the file of packed token ids is cut short")

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks needed."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"tokens {start} to {stop} of {self.n_tokens}")
        first_block, offset = divmod(start, self.block_tokens)
        begin, end = self.block_offsets[[first_block, -(-stop // self.block_tokens)]]
        return unpack_bits(self.blocks[begin:end], self.bits)[
            offset : offset + stop - start
        ]

    def document(self, doc_id: int) -> np.ndarray:
        """Return a document's token ids, using the first match if ``doc_id`` is duplicated."""
        row = np.searchsorted(self.doc_ids, doc_id)
        if row == len(self.doc_ids) or self.doc_ids[row] != doc_id:
            raise KeyError(doc_id)
        return self.tokens(self.doc_offsets[row], self.doc_offsets[row + 1])
