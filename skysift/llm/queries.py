"""Named ``(spark, data_dir)`` queries that run each operator over a full table and return a report.

The data directory contains ``documents``, ``embeddings``, ``benchmark`` and ``labels`` as
``<name>.parquet``. Vocabulary files are loaded from ``TOKENIZER_DIR``. The SQL constant next to a
query is the DuckDB reference implementation of its fixed columns.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from skysift.llm.arrays import configure_arrow_batch_size
from skysift.llm.decontamination import benchmark_overlap
from skysift.llm.jaccard import similarity_components
from skysift.llm.language import identify_languages, train_language_model
from skysift.llm.licenses import WORD, scan_licenses
from skysift.llm.neighbours import nearest_neighbours
from skysift.llm.packing import tokenize_and_split, pack_pieces
from skysift.llm.quality import score_quality, train_quality_model
from skysift.llm.secret_ledger import SecretLedger
from skysift.llm.secret_rules import BASE_RULES, REPORT_RULES
from skysift.llm.token_files import read_token_files, write_token_files
from skysift.llm.tokenizing import Encoder
from skysift.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from skysift.operators.frames import ensure_min_partitions
from skysift.sources import storage

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096

_LOWERCASE_SQL = """translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    'abcdefghijklmnopqrstuvwxyz')"""
_WORDS_SQL = f"regexp_extract_all({_LOWERCASE_SQL}, '{WORD}')"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, setting an Arrow batch size suited to text if none is configured."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


LICENSE_PHRASES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
phrases(phrase, label) AS (VALUES (['cc', 'by'], 'cc-by'),
    (['general', 'public', 'license'], 'gpl'), (['all', 'rights', 'reserved'], 'reserved')),
places AS (
    SELECT doc_id, label, unnest(list_filter(range(len(words)),
        lambda i: words[i + 1:i + len(phrase)] = phrase)) AS start
    FROM texts, phrases
)
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base,
    min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license phrases and notices, with comma-separated labels."""
    licenses = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    label_columns = {name: array_join(name, ",") for name in ("base_labels", "labels")}
    return licenses.withColumns(label_columns).drop("notices")


NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(greatest(len(words) - 4, 1)),
        lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS x, b.doc_id AS y, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT x, y FROM shared JOIN sizes a ON a.doc_id = x JOIN sizes b ON b.doc_id = y
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, y FROM reached JOIN links ON other = x
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by 5-word shingle Jaccard similarity >= 0.75."""
    return similarity_components(read_corpus_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id::VARCHAR AS item, unnest(list_transform(range(len(words) - n + 1),
        lambda i: array_to_string(words[i + 1:i + n], ' '))) AS passage
    FROM items WHERE n > 0
),
passages AS (
    SELECT doc_id, n, unnest(range(len(words) - n + 1)) AS start,
        unnest(list_transform(range(len(words) - n + 1),
            lambda i: array_to_string(words[i + 1:i + n], ' '))) AS passage
    FROM texts, (SELECT DISTINCT n FROM items WHERE n > 0)
),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + n)) AS word
    FROM passages JOIN windows USING (passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word 10-gram overlap with the benchmark and its matched items."""
    docs = ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))
    overlap = benchmark_overlap(docs, read_corpus_table(spark, data_dir, "benchmark"))
    item_ids = sort_array(array_distinct("matches.item_id"))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        zeroifnull(array_max("matches.length")).alias("longest_match"),
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as packed token files, then read them back and checksum each document."""
    output_dir = output or storage.new_shared_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, _load_encoder(spark, end_id=1), output_dir)
    return read_token_files(
        spark, output_dir, lambda ids: crc32(ids).alias("ids_crc32")
    )


def pieces_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit in a sequence and checksum each piece's token ids."""
    pieces = tokenize_and_split(
        docs, _load_encoder(docs.sparkSession, end_id=2), SEQUENCE_TOKENS
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "token_ids"
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4096-token sequences and return each piece's position."""
    docs = ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces_with_checksums(docs).drop("token_ids"), SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4, fold=2)
    labels = docs.filter(~held_out).select("doc_id", col("lang").alias("label"))
    languages = identify_languages(
        ensure_min_partitions(docs), train_language_model(docs, labels)
    )
    return languages.select("doc_id", held_out, "lang_pred", "score", "accepted")


def secret_spans(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report the secret spans in each document. Reuse a ``ledger`` path to scan only new texts."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned = SecretLedger(
        ledger or storage.new_shared_path(spark, "ledger"), REPORT_RULES
    ).scan(docs)
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out 20% of them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return train_toxicity_model(docs, _training_labels(spark, data_dir, "toxic"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with the ids of the nearest labelled examples as evidence."""
    docs = ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))
    scored = score_toxicity(docs, corpus_toxicity_model(spark, data_dir))
    evidence = array_join(col("evidence.doc_id").cast("array<string>"), ",")
    return scored.select(
        *_prediction_columns(threshold=0.5), evidence.alias("evidence")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(docs, _training_labels(spark, data_dir, "quality"))
    return score_quality(ensure_min_partitions(docs), model).select(
        *_prediction_columns(threshold=0.3)
    )


def _load_encoder(spark: SparkSession, end_id: int) -> Encoder:
    return Encoder.load(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), end_id
    )


def _is_held_out(folds: int = 5, fold: int = 0) -> Column:
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % folds
    return (assigned_fold == fold).alias("held_out")


def _training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~_is_held_out()).select(
        "doc_id", col(label_column).alias("label")
    )


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [col("doc_id"), _is_held_out(), col("score"), predicted]
