"""Language identification using averaged hashed subword embeddings and a linear softmax classifier."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from skysift.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
    apply_text_udf,
)
from skysift.llm.calibration import Calibration
from skysift.llm.corpus import scratch_tables
from skysift.llm.examples import SampleLimits, sample_examples
from skysift.llm.words import dictionary_encode, split_normalized_words

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, accepted boolean"
_MAX_SUBWORD_LENGTH = 4
_MAX_PASSAGE_WORDS = 64
_CALIBRATION_PASSAGES = 4096
_WORDS_PER_STEP = 8192


@dataclass(frozen=True)
class LanguageSettings:
    """Training sample limits, model size and gradient descent hyperparameters."""

    sample: SampleLimits = SampleLimits(max_examples=4000, max_bytes=12 * 2**20)
    bucket_bits: int = 17
    dimension: int = 16
    steps: int = 300
    batch_size: int = 64
    learning_rate: float = 4.0
    min_confidence: float = 0.8
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``embeddings`` has one column per hash bucket, and ``softmax`` has one row per language.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    softmax: np.ndarray
    calibration: Calibration
    min_confidence: float

    def predict(self, text: Column | str = "text") -> Column:
        """Predict the language of the full text as a ``lang_pred, score, accepted`` struct.

        ``score`` is the calibrated probability that the prediction is correct, and ``accepted`` is
        true if it is at least ``min_confidence``. Ties are broken by language name. Returns ``und``
        with a score of 0 if the text is null or has no letters, or if the model has no languages.
        """
        return apply_text_udf(self._predict, _PREDICTION_SCHEMA, text)

    def _predict(self, texts: pa.Array) -> pa.Array:
        predictions, margins = _classify(
            split_normalized_words(texts), self.embeddings, self.softmax
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        is_classifiable = has_letter & bool(self.languages)
        names = pa.array([*self.languages, UNDETERMINED])
        scores = np.where(is_classifiable, self.calibration(margins), 0.0)
        return to_struct_array(
            lang_pred=names.take(
                np.where(is_classifiable, predictions, len(self.languages))
            ),
            score=scores,
            accepted=is_classifiable & (scores >= self.min_confidence),
        )


def train_language_model(
    docs: DataFrame, labels: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train on a size-limited sample of the documents listed in ``labels`` (``doc_id, label``).

    Training uses random passages from the examples so that the model also handles short texts.
    Every fifth example of each language is held out for score calibration. Examples without words
    are skipped, and a language with no remaining examples is excluded from the model.
    """
    with scratch_tables(docs.sparkSession, "language") as store:
        examples = sample_examples(docs, labels, settings.sample, store).toArrow()
    examples = examples.sort_by([("label", "ascending"), ("draw", "ascending")])
    words = split_normalized_words(examples["text"].combine_chunks())
    valid_rows = np.flatnonzero(words.lengths > 0)
    languages, valid_classes = np.unique(
        examples["label"].take(valid_rows), return_inverse=True
    )
    classes = np.zeros(len(words), int)
    classes[valid_rows] = valid_classes

    rng = np.random.default_rng(settings.seed)
    # Initialize embeddings to zero so subwords unseen in training do not favour any language.
    embeddings = np.zeros((settings.dimension, 2**settings.bucket_bits), np.float32)
    softmax = rng.normal(size=(max(2, len(languages)), settings.dimension)).astype(
        np.float32
    )
    calibration = Calibration.constant(1.0)
    if len(languages) > 1:
        rank_in_class = np.arange(len(valid_rows)) - np.searchsorted(
            valid_classes, valid_classes
        )
        train_rows = valid_rows[rank_in_class % 5 != 4]
        holdout_rows = valid_rows[rank_in_class % 5 == 4]
        for step in range(settings.steps):
            rows = rng.choice(train_rows, settings.batch_size)
            lr = settings.learning_rate * (1 - step / settings.steps)
            _gradient_step(
                _sample_passages(words, rows, rng),
                classes[rows],
                embeddings,
                softmax,
                lr,
            )
        rows = rng.choice(
            holdout_rows if len(holdout_rows) else train_rows, _CALIBRATION_PASSAGES
        )
        predictions, margins = _classify(
            _sample_passages(words, rows, rng), embeddings, softmax
        )
        # Add a synthetic point to pin the low end of the curve: zero margin means chance accuracy.
        calibration = Calibration.fit(
            np.append(margins, 0),
            np.append(predictions == classes[rows], 1 / len(languages)),
            np.append(examples["weight"].to_numpy()[rows], 1),
        )
    names = tuple(map(str, languages))
    return LanguageModel(
        names, embeddings, softmax, calibration, settings.min_confidence
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the prediction for every row, including duplicate and null ids."""
    return docs.select("doc_id", model.predict().alias("found")).select(
        "doc_id", "found.*"
    )


def _hash_subwords(words: pa.Array, n_buckets: int) -> Ragged:
    """Hash each word's character n-grams into buckets, using spaces as word boundary markers."""
    joined = " ".join(["", *words.to_numpy(zero_copy_only=False), ""]).lower()
    characters = np.frombuffer(
        (joined + " " * _MAX_SUBWORD_LENGTH).encode("utf-32-le"), np.uint32
    )
    is_space = characters == ord(" ")
    size = len(joined) - 1
    hashes = np.zeros(size, np.uint32)
    within_word = np.ones(size, bool)
    buckets = np.empty((size, _MAX_SUBWORD_LENGTH), np.int32)
    valid = np.empty((size, _MAX_SUBWORD_LENGTH), bool)
    for offset in range(_MAX_SUBWORD_LENGTH):
        hashes = (hashes ^ characters[offset : offset + size]) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        buckets[:, offset] = hashes % n_buckets
        valid[:, offset] = within_word if offset else ~is_space[:size]
        if offset:
            within_word &= ~is_space[offset : offset + size]
    word_starts = np.flatnonzero(is_space[: size + 1])
    return Ragged(buckets.ravel(), word_starts * _MAX_SUBWORD_LENGTH).keep(
        valid.ravel()
    )


def _sample_passages(
    words: Ragged, rows: np.ndarray, rng: np.random.Generator
) -> Ragged:
    """Sample a contiguous span of words from each row, with log-uniformly distributed lengths."""
    target_lengths = np.exp(rng.random(len(rows)) * np.log(_MAX_PASSAGE_WORDS)).astype(
        int
    )
    lengths = np.minimum(target_lengths, words.lengths[rows])
    starts = words.offsets[rows] + rng.integers(words.lengths[rows] - lengths + 1)
    return Ragged(
        words.values.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
    )


def _gradient_step(
    passages: Ragged,
    classes: np.ndarray,
    embeddings: np.ndarray,
    softmax: np.ndarray,
    lr: float,
) -> None:
    """Apply one in-place gradient descent step on the batch's cross-entropy loss."""
    subwords_by_word = _hash_subwords(passages.values, embeddings.shape[1])
    subwords = Ragged(
        subwords_by_word.values, subwords_by_word.offsets[passages.offsets]
    )
    hidden = (
        subwords.totals(embeddings.take(subwords.values, axis=1)) / subwords.lengths
    )
    logits = softmax @ hidden
    errors = np.exp(logits - logits.max(axis=0))
    errors /= errors.sum(axis=0)
    errors[classes, np.arange(len(classes))] -= 1
    updates = (-lr * softmax.T @ errors / subwords.lengths).astype(np.float32)
    softmax -= lr * errors @ hidden.T / len(classes)
    for embedding_row, update in zip(embeddings, updates):
        np.add.at(embedding_row, subwords.values, np.repeat(update, subwords.lengths))


def _classify(
    words: Ragged, embeddings: np.ndarray, softmax: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's predicted class and top-two logit margin, scaled up for longer texts."""
    vocabulary, word_ids = dictionary_encode(words.values)
    # One column per distinct word: its summed subword embeddings, with the subword count last.
    word_totals = np.empty((len(embeddings) + 1, len(vocabulary)), np.float32)
    for start in range(0, len(vocabulary), _WORDS_PER_STEP):
        batch = slice(start, start + _WORDS_PER_STEP)
        subwords = _hash_subwords(vocabulary[batch], embeddings.shape[1])
        word_totals[:-1, batch] = subwords.totals(
            embeddings.take(subwords.values, axis=1)
        )
        word_totals[-1, batch] = subwords.lengths
    *sums, n_subwords = (words.totals(row.take(word_ids)) for row in word_totals)
    logits = softmax.astype(float) @ (np.array(sums) / np.maximum(n_subwords, 1))
    second_logit, top_logit = np.sort(logits, axis=0)[-2:]
    return logits.argmax(axis=0), (top_logit - second_logit) * np.sqrt(n_subwords)
