"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from skysift.llm.corpus import Store, select_texts
from skysift.llm.jaccard import similarity_components
from skysift.llm.selection import bloom_semi_join
from skysift.llm.shingles import Similarity


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the number of examples and total bytes of text in a training sample.

    Texts are never truncated. Any text larger than a tenth of ``max_bytes`` is skipped.
    """

    max_examples: int
    max_bytes: int


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    store: Store,
    dedup_similarity: Similarity | None = None,
) -> DataFrame:
    """Draw a class-balanced sample of the documents listed in ``labels`` (``doc_id, label``).

    Returns ``doc_id, text, label``, plus ``draw`` (the text's hash) and ``weight`` (the number of
    texts in its class that the example represents). Texts are deduplicated per label, so a large
    group of duplicates cannot dominate the sample. Rows with a null id or label are ignored.

    Sampling shuffles only hashes and sizes; a second scan fetches the sampled texts. If
    ``dedup_similarity`` is set, a similarity self-join first groups near-duplicates, and each group
    counts as one text per label. Unlabelled texts are filtered out before that join's shuffles.
    """
    texts = select_texts(docs).withColumn("draw", xxhash64("text"))
    candidates = store(
        texts.select("doc_id", "draw", octet_length("text").alias("size"))
        .join(labels.select("doc_id", "label").dropna().distinct(), "doc_id")
        .filter(col("size") <= limits.max_bytes // 10)
        .groupBy("label", "draw")
        .agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"))
    )
    if dedup_similarity is not None:
        candidates = store(
            _deduplicate_candidates(candidates, texts, dedup_similarity, store)
        )
    class_counts = store(
        candidates.groupBy("label").agg(count("*").alias("population"))
    )

    # A uniform value in [0, 1) times the class size approximates the text's rank in its class.
    approx_rank = pmod("draw", lit(2**40)) / 2**40 * col("population")
    sort_cols = ("turn", "draw", "label")
    sampled = (
        candidates.join(class_counts, "label")
        .withColumn("turn", approx_rank)
        .filter(col("turn") <= 2 * limits.max_examples)
        .orderBy(*sort_cols)
        .limit(limits.max_examples)
        .withColumn("bytes_so_far", F.sum("size").over(Window.orderBy(*sort_cols)))
        .filter(col("bytes_so_far") <= limits.max_bytes)
        .withColumn(
            "weight", col("population") / count("*").over(Window.partitionBy("label"))
        )
        .select("doc_id", "draw", "label", "weight")
    )
    return texts.join(broadcast(store(sampled)), ["doc_id", "draw"]).distinct()


def _deduplicate_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Keep the candidate with the smallest hash for each label and near-duplicate group."""
    labelled = bloom_semi_join(texts, candidates.select("doc_id", "draw"), store)
    # Key texts by hash, because different texts can share an id.
    labelled = labelled.select(col("draw").alias("doc_id"), "text")
    components = similarity_components(labelled, similarity).withColumnRenamed(
        "doc_id", "draw"
    )
    return (
        candidates.join(components, "draw")
        .groupBy("label", "component_id")
        .agg(F.min(struct("draw", "doc_id", "size")).alias("first"))
        .select("label", "first.*")
    )
