"""Score text quality by comparing compression with dictionaries trained on good and bad text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from skysift.llm.arrays import apply_text_udf
from skysift.llm.calibration import Calibration
from skysift.llm.corpus import scratch_tables
from skysift.llm.examples import SampleLimits, sample_examples
from skysift.llm.words import as_bytes


@dataclass(frozen=True)
class QualitySettings:
    """Training sample limits and compression settings.

    In long texts, back-references quickly outweigh the dictionary. Each text is therefore
    compressed in independent chunks of ``piece_bytes`` to keep scores comparable across lengths.
    """

    sample: SampleLimits = SampleLimits(max_examples=8000, max_bytes=24 * 2**20)
    dictionary_bytes: int = 16 * 2**10
    piece_bytes: int = 1024
    level: int = 3
    folds: int = 3


@dataclass(frozen=True)
class Dictionaries:
    """A pair of zstandard dictionaries, one trained on good text and one on bad text."""

    good: bytes
    bad: bytes
    settings: QualitySettings

    @classmethod
    def train(
        cls, good: Sequence[bytes], bad: Sequence[bytes], settings: QualitySettings
    ) -> "Dictionaries":
        """Train both dictionaries, excluding lines common to both classes as uninformative."""
        lines = [
            [text.splitlines(keepends=True) for text in texts] for texts in (good, bad)
        ]
        good_set, bad_set = (
            {line.strip() for text in texts for line in text} for texts in lines
        )
        shared_lines = good_set & bad_set
        filtered_texts = (
            [
                b"".join(line for line in text if line.strip() not in shared_lines)
                for text in texts
            ]
            for texts in lines
        )
        return cls(
            *(_train_dictionary(texts, settings) for texts in filtered_texts), settings
        )

    def advantage(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the bytes the good dictionary saves over the bad one, per byte of each text."""
        compress_good, compress_bad = (
            zstandard.ZstdCompressor(
                self.settings.level,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            ).compress
            for content in (self.good, self.bad)
        )

        def count_saved_bytes(text: bytes) -> int:
            chunks = _split_text(text, self.settings)
            return sum(
                len(compress_bad(chunk)) - len(compress_good(chunk)) for chunk in chunks
            )

        return np.array([count_saved_bytes(text) / max(len(text), 1) for text in texts])


@dataclass(frozen=True)
class QualityModel:
    """An ensemble of dictionary pairs, each calibrated on its held-out fold."""

    members: tuple[tuple[Dictionaries, Calibration], ...]
    prior: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the ensemble's mean probability that the full text is good.

        Null or empty text is scored like any other text with zero compression advantage. An empty
        ensemble returns ``prior`` for every text.
        """
        return apply_text_udf(self._score, "double", text)

    def _score(self, texts: pa.Array) -> pa.Array:
        encoded = as_bytes(texts)
        scores = [
            calibration(pair.advantage(encoded)) for pair, calibration in self.members
        ]
        return pa.array(
            np.mean(scores, axis=0) if scores else np.full(len(texts), self.prior)
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train a model on a bounded sample of the documents in ``labels`` (``doc_id, label``).

    Label 1 is good and 0 is bad; other labels are ignored. If either class has fewer examples than
    folds, the model falls back to the prior: the smoothed fraction of good texts, or 0.5 if there
    are no examples.
    """
    valid_labels = labels.filter(col("label").isin(0, 1)).select(
        "doc_id", col("label").cast("int")
    )
    with scratch_tables(docs.sparkSession, "quality") as store:
        examples = sample_examples(docs, valid_labels, settings.sample, store).toArrow()
    examples = examples.sort_by([("label", "ascending"), ("draw", "ascending")])
    texts = as_bytes(examples["text"].combine_chunks())
    is_good = examples["label"].to_numpy() == 1
    weights = examples["weight"].to_numpy()

    members = []
    if min(is_good.sum(), (~is_good).sum()) >= settings.folds:
        for fold in range(settings.folds):
            holdout = np.arange(len(texts)) % settings.folds == fold
            pair = Dictionaries.train(
                texts[~holdout & is_good], texts[~holdout & ~is_good], settings
            )
            advantage = pair.advantage(texts[holdout])
            members.append(
                (pair, Calibration.fit(advantage, is_good[holdout], weights[holdout]))
            )
    return QualityModel(
        tuple(members), (weights[is_good].sum() + 1) / (weights.sum() + 2)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, score`` for every row, including rows with duplicate or null ids."""
    return docs.select("doc_id", model.score().alias("score"))


def _split_text(text: bytes, settings: QualitySettings) -> list[bytes]:
    size = settings.piece_bytes
    return [text[start : start + size] for start in range(0, len(text), size)]


def _train_dictionary(texts: Sequence[bytes], settings: QualitySettings) -> bytes:
    chunks = [chunk for text in texts for chunk in _split_text(text, settings)]
    if sum(map(len, chunks)) <= 2 * settings.dictionary_bytes:
        # Too little data to train on, so use the raw text as the dictionary.
        return b"".join(chunks)
    dictionary = zstandard.train_dictionary(
        settings.dictionary_bytes, chunks, k=200, d=6, level=settings.level
    )
    return dictionary.as_bytes()
