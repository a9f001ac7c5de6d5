"""Five-stage pipeline that converts a raw corpus into packed training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the corpus tables, and
processes the full output of the previous stage. Every stage except the last preserves its input
columns, regardless of their names. Null text is treated as empty, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from skysift.llm import queries
from skysift.llm.corpus import scratch_tables, materialize
from skysift.llm.decontamination import drop_contaminated
from skysift.llm.jaccard import drop_near_duplicates
from skysift.llm.packing import pack_pieces
from skysift.llm.secret_ledger import REDACTION_MARKER, SecretLedger
from skysift.llm.toxicity import drop_toxic
from skysift.sources import storage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity score below 0.5.

    Each row is scored independently by a model trained on the labels in ``sf_dir``.
    """
    return drop_toxic(docs, queries.corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group.

    Texts with no words are never treated as duplicates. Rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a passage from the benchmark in ``sf_dir`` or have a null ID."""
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for redacted rows. No rows are dropped."""
    redacted = SecretLedger(storage.new_shared_path(spark, "ledger")).redact(docs)
    redacted_length = when(col("text").contains(REDACTION_MARKER), length("text"))
    return redacted.withColumn("n_chars", coalesce(redacted_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token IDs into pieces and assign them positions in 4096-token sequences."""
    return pack_pieces(queries.pieces_with_checksums(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging intermediate results as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with scratch_tables(spark, "pipeline") as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), "packed")
