"""Document tokenization using a Hugging Face ``tokenizers`` JSON file."""

import json
import os
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skysift.llm.arrays import Ragged, to_binary_array, lengths_to_offsets
from skysift.llm.words import dictionary_encode, lookup_word_ids, split_on_whitespace

# Per-worker memory budget for cached words and their token ids.
MEMORY_BYTES = 32 * 2**20

_WORDS_PER_CALL = 256
_SEPARATOR = "~"
_SPACING_PROBE = " It's\tone, \x0b two\x0c\r\n\n3 4 e \u0301!  ? "


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as token ids on the executors and appends ``end_id`` to each.

    If the tokenizer drops whitespace and uses an end-of-word suffix, a text's ids are the
    concatenation of its words' ids. Each worker then encodes only the words missing from its cache.
    """

    worker_state: Broadcast
    vocabulary_size: int
    end_id: int
    by_word: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Encoder":
        """Load a tokenizer from a JSON file, which only needs to exist on the driver."""
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        has_suffix = bool(json.loads(definition)["model"].get("end_of_word_suffix"))
        per_text = _encode_each(tokenizer, [_SPACING_PROBE])
        per_word = _encode_each(tokenizer, _SPACING_PROBE.split())
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        spans_words = any(token.split() != [token] for token in added_tokens)
        return cls(
            spark.sparkContext.broadcast({"definition": definition}),
            max(end_id, *tokenizer.get_vocab().values()) + 1,
            end_id,
            has_suffix
            and not spans_words
            and np.array_equal(per_text.values, per_word.values),
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids followed by ``end_id``, as uint32."""
        # Workers cache broadcast values across tasks, so state added here is reused too.
        state = self.worker_state.value
        if "words" not in state:
            # Each task has one core, so disable the library's own multithreading.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["words"] = _WordCache(Tokenizer.from_str(state["definition"]))
        if self.by_word:
            ids = state["words"].encode(split_on_whitespace(texts.cast(pa.string())))
        else:
            ids = _encode_each(state["words"].tokenizer, texts.to_pylist())
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self.end_id)
        return Ragged(terminated_ids, lengths_to_offsets(ids.lengths + 1))


class _WordCache:
    """LFU cache of token ids per word, capped at ``MEMORY_BYTES``. Uses count once per chunk."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        separator_ids = _encode_each(tokenizer, [_SEPARATOR]).values.tolist()
        self.separator_id = separator_ids[0] if len(separator_ids) == 1 else -1
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())
        self.uses = np.zeros(0, np.int32)

    def encode(self, words: Ragged) -> Ragged:
        vocabulary, word_ids = dictionary_encode(words.values)
        # Look up cached words in the chunk's much smaller vocabulary to keep the hash table small.
        matches = lookup_word_ids(vocabulary, self.words)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        self._learn(vocabulary.take(misses))
        self.uses[cache_indices] += 1

        encoded = self.ids.take(cache_indices).take(word_ids)
        lengths = words.totals(pc.binary_length(encoded).to_numpy()) // 4
        ids = np.frombuffer(encoded.buffers()[2], np.uint32, lengths.sum())
        self._forget()
        return Ragged(ids, lengths_to_offsets(lengths))

    def _learn(self, words: pa.Array) -> None:
        batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        ids = (
            to_binary_array(batch.values, batch.offsets)
            for batch in map(self._encode_together, batches)
        )
        self.words = pa.concat_arrays([self.words, words])
        self.ids = pa.concat_arrays([self.ids, *ids])
        self.uses = np.pad(self.uses, (0, len(words)))

    def _encode_together(self, words: tuple[str, ...]) -> Ragged:
        """Encode separator-delimited words in one call, or individually if that is ambiguous."""
        ids = _encode_each(
            self.tokenizer, [f" {_SEPARATOR} ".join([*words, ""])]
        ).values
        word_ends = np.flatnonzero(ids == self.separator_id)
        if len(word_ends) != len(words):
            return _encode_each(self.tokenizer, words)
        return Ragged(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def _forget(self) -> None:
        while self.words.nbytes + self.ids.nbytes > MEMORY_BYTES:
            retained = np.sort(
                np.argsort(self.uses, kind="stable")[len(self.uses) // 4 + 1 :]
            )
            self.words, self.ids = self.words.take(retained), self.ids.take(retained)
            # Decay the usage counts so the cache adapts as the corpus changes.
            self.uses = self.uses[retained] - (self.uses[retained] >> 2)


def _encode_each(tokenizer: Tokenizer, texts: Iterable[str]) -> Ragged:
    ids, offsets = array("I"), [0]
    for text in texts:
        ids.fromlist(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )
        offsets.append(len(ids))
    return Ragged(np.array(ids, np.uint32), np.array(offsets))
