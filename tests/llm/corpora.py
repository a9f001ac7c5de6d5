"""Builders for small test corpora. All texts are synthetic."""

import os
import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "12 34 !?",
    "İstanbul K ſ É é nbsp \x1c \x00 😀😀 é",
    "x" * 70_000,
    "again " * 20_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "words",
    "row",
    "findings",
    "blob_id",
    "digest",
    "length",
    "a.b",
)


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only. Return an empty string for null."""
    return (text or "").encode().lower().decode()


def reference_words(text: str | None) -> list[str]:
    """Tokenize text into runs of lowercased ASCII letters, digits and non-ASCII characters."""
    return WORD_PATTERN.findall(ascii_lower(text))


def random_words(rng: random.Random, n_words: int, vocabulary: int = 2000) -> list[str]:
    """Generate random words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition ``(doc_id, text)`` DataFrame with ``CONFLICTING_COLUMNS`` added."""
    docs_df = make_df(spark, rows, "doc_id long, text string")
    return docs_df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def labels(
    spark: SparkSession, rows: list[tuple], label_type: str = "int"
) -> DataFrame:
    """Build a ``(doc_id, label)`` DataFrame."""
    return make_df(spark, rows, f"doc_id long, label {label_type}")


def vocabulary_path(file_name: str = "word_bpe_49k.json") -> str:
    """Return the path of a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)
