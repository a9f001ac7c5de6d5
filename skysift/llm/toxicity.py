"""Toxicity from the nearest labelled examples, by exact TF-IDF cosine.

A few words make a text toxic, and among all its words they hardly move a cosine. So the vectors
span only the terms that the examples show to depend on the label. A text without any such term is
compared over all its words instead. A group of near copies counts as one example.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, when

from skysift.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    to_struct_array,
    iter_text_chunks,
    apply_text_udf,
)
from skysift.llm.block_max import NO_ROW, BlockMaxIndex, SparseRows
from skysift.llm.calibration import Calibration
from skysift.llm.corpus import scratch_tables, select_texts
from skysift.llm.examples import SampleLimits, sample_examples
from skysift.llm.full_scan import FullScanIndex, Postings
from skysift.llm.shingles import Similarity
from skysift.llm.words import dictionary_encode, lookup_word_ids, split_normalized_words

_COUNTS_SCHEMA = "terms array<int>, counts array<int>"
_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id long, label int, cosine double>>"
)
_EXAMPLE_SORT_KEYS = [("draw", "ascending"), ("label", "ascending")]
_POSTING_TYPES = {"terms": np.int32, "rows": np.int32, "weights": np.float32}
# A neighbour votes with its cosine over its distance plus this, against one vote for harmlessness.
_MIN_DISTANCE = 0.1


@dataclass(frozen=True)
class ToxicitySettings:
    """The bound on the examples, the choice of terms, and the number of neighbours.

    A term is chosen if its G statistic against the label reaches ``min_significance`` and
    toxic examples have it ``min_ratio`` times as often as others. Texts that ``near_copies`` links
    count once, so that their ordinary words do not pass for toxic ones.
    """

    sample: SampleLimits = SampleLimits(max_examples=20_000, max_bytes=96 * 2**20)
    min_significance: float = 20.0
    min_ratio: float = 5.0
    neighbours: int = 15
    evidence: int = 3
    near_copies: Similarity = Similarity()


@dataclass(frozen=True)
class BroadcastIndex:
    """An index that was broadcast once, and that only the tasks which search it load."""

    broadcast: Broadcast

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Per query, the ``k`` best rows and their scores."""
        return self.broadcast.value.search(queries, k)


@dataclass(frozen=True)
class ToxicityModel:
    """The chosen terms, their inverse document frequencies, and the indexed examples.

    ``fallback`` judges the texts that have none of the terms. It holds the same examples in the
    same order, over all their words. ``label_weights`` scales the harmless and the toxic votes.
    The fallback's index is a broadcast, so a model serves the application that trained it.
    """

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex | BroadcastIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    calibration: Calibration
    settings: ToxicitySettings
    label_weights: tuple[float, float] = (1.0, 1.0)
    fallback: "ToxicityModel | None" = None

    def assess(self, text: Column | str = "text") -> Column:
        """A struct of the calibrated ``score`` and the nearest examples as ``evidence``.

        It depends on the whole text alone; null is empty. Equally near examples count in the
        order of the index, which their texts decide.
        """
        return apply_text_udf(self._assess, _PREDICTION_SCHEMA, text)

    def vectors(self, texts: pa.Array) -> SparseRows:
        """The texts' TF-IDF vectors, of unit length."""
        return _tf_idf(_term_counts(texts, self.vocabulary), self.idf)

    def toxic_share(self, rows: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """The share of the distance-weighted votes of these neighbours that say toxic."""
        labels = np.append(self.example_labels, 0)[rows]
        votes = (
            np.take(self.label_weights, labels)
            * cosines
            / (1 - cosines + _MIN_DISTANCE)
        )
        return (votes * labels).sum(axis=1) / (votes.sum(axis=1) + 1)

    def _judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text its score, its nearest examples and their cosines."""
        vectors = self.vectors(texts)
        rows, cosines = self.index.search(vectors, self.settings.neighbours)
        scores = self.calibration(self.toxic_share(rows, cosines))
        bare = vectors.terms.lengths == 0
        if self.fallback is not None and bare.any():
            scores[bare], rows[bare], cosines[bare] = self.fallback._judge(
                texts.filter(bare)
            )
        return scores, rows, cosines

    def _assess(self, texts: pa.Array) -> pa.Array:
        scores, rows, cosines = self._judge(texts)
        shown = (rows != NO_ROW) & (np.arange(rows.shape[1]) < self.settings.evidence)
        evidence = to_struct_array(
            doc_id=self.example_ids[rows[shown]],
            label=self.example_labels[rows[shown]],
            cosine=cosines[shown],
        )
        return to_struct_array(
            score=scores,
            evidence=Ragged(evidence, lengths_to_offsets(shown.sum(axis=1))).to_arrow(),
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Index a bounded sample of the documents that ``labels`` (``doc_id, label``) marks 0 or 1.

    Document frequencies are counted over all of ``docs``. Scores are calibrated on each example's
    votes from the others, at the classes' true shares. Without examples, every score is 0.
    """
    marked = labels.filter(col("label").isin(0, 1)).select(
        "doc_id", col("label").cast("int")
    )
    with scratch_tables(docs.sparkSession, "toxicity") as store:
        sample = store(
            sample_examples(docs, marked, settings.sample, store, settings.near_copies)
        )
        by_label = store(_frequencies_by_label(sample))
        words, frequencies = _build_full_vocabulary(by_label)
        vocabulary = _select_significant_terms(sample, by_label, settings)
        examples = sample.drop("text").toArrow().sort_by(_EXAMPLE_SORT_KEYS)
        counts = _example_counts(sample, vocabulary)
        word_idf = _inverse_document_frequencies(docs, words)
        idf = word_idf[lookup_word_ids(words, vocabulary)]
        pa.default_memory_pool().release_unused()

        order = _order_by_similarity(counts.terms)
        examples, vectors = examples.take(order), _tf_idf(counts.take(order), idf)
        model = ToxicityModel(
            vocabulary,
            idf,
            BlockMaxIndex(vectors, len(vocabulary)),
            examples["doc_id"].to_numpy(),
            examples["label"].to_numpy(),
            Calibration.constant(0.0),
            settings,
        )
        if not len(examples):
            return model
        weights = examples["weight"].to_numpy()
        bare = vectors.terms.lengths == 0
        over_all_words = replace(model, vocabulary=words, idf=word_idf)
        texts = _texts_with_row_index(sample, examples)
        fallback = _build_fallback_model(
            over_all_words, texts, frequencies, weights, bare
        )
    return replace(_calibrate(model, vectors, weights), fallback=fallback)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, evidence`` for every row, repeated or without id alike."""
    return docs.select("doc_id", model.assess().alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """The rows, with all their columns, whose score is below the threshold. Nothing is shuffled."""
    return docs.filter(model.assess()["score"] < threshold)


def _order_by_similarity(terms: Ragged) -> np.ndarray:
    """An order by number of terms and leading term, which tightens the bounds of the blocks."""
    leading = np.where(
        terms.lengths > 0, np.append(terms.values, 0)[terms.offsets[:-1]], -1
    )
    return np.lexsort((leading, terms.lengths))


def _mask_self_matches(
    rows: np.ndarray, cosines: np.ndarray, own: np.ndarray
) -> np.ndarray:
    """The cosines with 0 for each asking example itself, or else for its farthest neighbour."""
    left_out = rows == own[:, None]
    left_out[:, -1] |= ~left_out.any(axis=1)
    return np.where(left_out, 0, cosines)


def _calibrate(
    model: ToxicityModel, vectors: SparseRows, weights: np.ndarray
) -> ToxicityModel:
    rows, cosines = model.index.search(vectors, model.settings.neighbours + 1)
    shares = model.toxic_share(
        rows, _mask_self_matches(rows, cosines, np.arange(len(rows)))
    )
    return replace(
        model, calibration=Calibration.fit(shares, model.example_labels, weights)
    )


def _build_fallback_model(
    model: ToxicityModel,
    texts: DataFrame,
    frequencies: np.ndarray,
    weights: np.ndarray,
    bare: np.ndarray,
) -> ToxicityModel:
    """Index all the examples' words, with the same total vote for each label.

    Scores are calibrated on the ``bare`` examples, which lack the chosen terms like the texts to be
    judged; failing those, on all. Each stands once for a new text, without its own vote, and once
    for a copy, with it. No example has its copies beside it, so their high shares would go unseen.
    """
    labels = model.example_labels
    model = replace(
        model,
        index=_build_broadcast_index(model, texts, frequencies),
        label_weights=tuple(
            len(labels) / 2 / np.maximum(np.bincount(labels, minlength=2), 1)
        ),
    )
    vote = partial(_compute_example_vote_shares, model, bare if bare.any() else ~bare)
    shares = texts.mapInArrow(vote, "row long, as_new double, as_copy double").toArrow()
    cases, as_new, as_copy = (
        column.to_numpy() for column in shares.sort_by("row").columns
    )
    twice = np.tile(cases, 2)
    calibration = Calibration.fit(
        np.append(as_new, as_copy), labels[twice], weights[twice]
    )
    return replace(model, calibration=calibration)


def _texts_with_row_index(sample: DataFrame, examples: pa.Table) -> DataFrame:
    """Each example's ``text`` with its ``row`` in the index."""
    rows = pa.array(np.arange(len(examples), dtype=np.int64))
    keys = examples.select(["draw", "label"]).append_column("row", rows)
    numbers = F.broadcast(sample.sparkSession.createDataFrame(keys))
    return sample.join(numbers, ["draw", "label"]).select("row", "text")


def _build_broadcast_index(
    model: ToxicityModel, texts: DataFrame, frequencies: np.ndarray
) -> BroadcastIndex:
    """Tasks make the examples' vectors, which are filed a chunk at a time."""
    layout = ", ".join(f"{name} binary" for name in _POSTING_TYPES)
    parts = (
        tuple(np.frombuffer(part[name], kind) for name, kind in _POSTING_TYPES.items())
        for part in texts.mapInArrow(
            partial(_pack_postings, model), layout
        ).toLocalIterator()
    )
    postings = Postings(len(model.example_labels), frequencies, parts)
    index = FullScanIndex(postings, len(model.vocabulary))
    return BroadcastIndex(texts.sparkSession.sparkContext.broadcast(index))


def _pack_postings(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        vectors = model.vectors(chunk["text"])
        rows = chunk["row"].to_numpy()[vectors.terms.owners()]
        entries = {
            "terms": vectors.terms.values,
            "rows": rows,
            "weights": vectors.weights,
        }
        yield pa.record_batch(
            {
                name: [entries[name].astype(kind).tobytes()]
                for name, kind in _POSTING_TYPES.items()
            }
        )


def _compute_example_vote_shares(
    model: ToxicityModel, wanted: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """The toxic share of each wanted example, without its own vote and with it."""
    for chunk in iter_text_chunks(batches):
        cases = chunk.filter(wanted[chunk["row"].to_numpy()])
        if not len(cases):
            continue
        own = cases["row"].to_numpy()
        vectors = model.vectors(cases["text"])
        as_indexed = replace(vectors, weights=vectors.weights.astype(np.float32))
        rows, cosines = model.index.search(as_indexed, model.settings.neighbours + 1)
        as_new = model.toxic_share(rows, _mask_self_matches(rows, cosines, own))
        as_copy = model.toxic_share(rows[:, :-1], cosines[:, :-1])
        yield pa.record_batch({"row": own, "as_new": as_new, "as_copy": as_copy})


def _counts_per_row(words: Ragged, n_terms: int) -> SparseRows:
    """Each row's distinct term numbers, weighted by how often the row has them."""
    pairs, counts = np.unique(
        words.owners() * n_terms + words.values, return_counts=True
    )
    offsets = np.searchsorted(pairs, np.arange(len(words) + 1) * n_terms)
    return SparseRows(Ragged(pairs % max(n_terms, 1), offsets), counts)


def _term_counts(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    words = split_normalized_words(texts)
    numbers = lookup_word_ids(vocabulary, words.values)
    return _counts_per_row(
        Ragged(numbers, words.offsets).keep(numbers >= 0), len(vocabulary)
    )


def _term_counts_to_arrow(vocabulary: pa.Array, texts: pa.Array) -> pa.Array:
    found = _term_counts(texts, vocabulary)
    terms = Ragged(found.terms.values.astype(np.int32), found.terms.offsets)
    counts = Ragged(found.weights.astype(np.int32), found.terms.offsets)
    return to_struct_array(terms=terms.to_arrow(), counts=counts.to_arrow())


def _example_counts(sample: DataFrame, vocabulary: pa.Array) -> SparseRows:
    """The examples' term counts, in the order of their draws."""
    counted = apply_text_udf(
        partial(_term_counts_to_arrow, vocabulary), _COUNTS_SCHEMA, "text"
    ).alias("found")
    found = sample.select("draw", "label", counted).select("draw", "label", "found.*")
    table = found.toArrow().sort_by(_EXAMPLE_SORT_KEYS)
    return SparseRows(Ragged.of(table["terms"]), Ragged.of(table["counts"]).values)


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    terms = counts.terms
    weights = (1 + np.log(counts.weights)) * idf[terms.values]
    return SparseRows(
        terms, weights / np.repeat(np.sqrt(terms.totals(weights**2)), terms.lengths)
    )


def _count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = split_normalized_words(chunk["text"])
        vocabulary, numbers = dictionary_encode(words.values)
        terms = _counts_per_row(Ragged(numbers, words.offsets), len(vocabulary)).terms
        is_toxic = chunk["label"].to_numpy()[terms.owners()] == 1
        yield pa.record_batch(
            {
                "term": vocabulary,
                "toxic": np.bincount(terms.values[is_toxic], minlength=len(vocabulary)),
                "harmless": np.bincount(
                    terms.values[~is_toxic], minlength=len(vocabulary)
                ),
            }
        )


def _frequencies_by_label(sample: DataFrame) -> DataFrame:
    """Every ``term`` of the examples, with how many ``toxic`` and ``harmless`` ones have it."""
    return (
        sample.select("text", "label")
        .mapInArrow(_count_by_label, "term string, toxic long, harmless long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"))
    )


def _build_full_vocabulary(by_label: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """The examples' words in order, and how many examples have each."""
    n_examples = (col("toxic") + col("harmless")).cast("int").alias("n_examples")
    table = by_label.select("term", n_examples).toArrow().sort_by("term")
    return table["term"].combine_chunks(), table["n_examples"].to_numpy()


def _select_significant_terms(
    sample: DataFrame, by_label: DataFrame, settings: ToxicitySettings
) -> pa.Array:
    """Every term that depends on the label, the most significant first."""
    sizes = dict(sample.groupBy("label").count().collect())
    n_toxic = lit(sizes.get(1, 0))
    n_harmless = lit(sizes.get(0, 0))
    toxic = col("toxic")
    harmless = col("harmless")

    def log_likelihood(first: Column, second: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / (first + second))).otherwise(0)
            for n in (first, second)
        )

    significance = 2 * (
        log_likelihood(toxic, harmless)
        + log_likelihood(n_toxic - toxic, n_harmless - harmless)
        - log_likelihood(n_toxic, n_harmless)
    )
    terms = (
        by_label.filter(toxic * n_harmless >= settings.min_ratio * harmless * n_toxic)
        .filter(significance >= settings.min_significance)
        .orderBy(significance.desc(), "term")
    )
    return pa.array([row.term for row in terms.collect()], pa.string())


def _inverse_document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """From one pass over all documents; each task reports a count per term it met, and its rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 1, np.int64)
        for chunk in iter_text_chunks(batches):
            terms = _term_counts(chunk["text"], vocabulary).terms.values
            totals += np.append(
                np.bincount(terms, minlength=len(vocabulary)), len(chunk)
            )
        met = np.flatnonzero(totals)
        yield pa.record_batch({"term": met, "n_docs": totals[met]})

    counted = (
        select_texts(docs).select("text").mapInArrow(count, "term long, n_docs long")
    )
    summed = counted.groupBy("term").agg(F.sum("n_docs").alias("n_docs")).toArrow()
    frequencies = np.zeros(len(vocabulary) + 1, np.int64)
    frequencies[summed["term"].to_numpy()] = summed["n_docs"].to_numpy()
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))
