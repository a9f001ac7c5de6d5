"""Vectorized word splitting for Arrow string arrays."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skysift.llm.arrays import Ragged, lengths_to_offsets

_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_SYMBOLS = bytes(code for code in range(128) if not chr(code).isalnum())
_FOLD_CASE = bytes.maketrans(_UPPER, _LOWER)
_FOLD_CASE_AND_SYMBOLS = bytes.maketrans(
    _UPPER + _SYMBOLS, _LOWER + b" " * len(_SYMBOLS)
)


def split_on_whitespace(texts: pa.Array) -> Ragged:
    """Split each text on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    words = Ragged(
        parts.flatten(), lengths_to_offsets(parts.value_lengths().to_numpy())
    )
    non_empty = pc.binary_length(words.values).to_numpy() > 0
    return words if non_empty.all() else words.keep(non_empty)


def split_lowercase_words(texts: pa.Array) -> Ragged:
    """Lowercase A-Z and split each text on ASCII whitespace."""
    return split_on_whitespace(_translate_bytes(texts, _FOLD_CASE))


def split_normalized_words(texts: pa.Array) -> Ragged:
    """Lowercase A-Z and split on non-alphanumeric ASCII, preserving non-ASCII characters."""
    return split_on_whitespace(_translate_bytes(texts, _FOLD_CASE_AND_SYMBOLS))


def dictionary_encode(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct words and each input word's index in it."""
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def lookup_word_ids(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's index in the vocabulary, or -1 if it is missing."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def as_bytes(words: pa.Array) -> np.ndarray:
    """Convert the words to a NumPy array of Python ``bytes``."""
    return words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def _translate_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    # A slice shares its batch's buffer; concatenating drops the bytes of the other rows.
    _, offsets, data = pa.concat_arrays([texts]).buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(table))
    return pa.Array.from_buffers(texts.type, len(texts), [None, offsets, translated])
