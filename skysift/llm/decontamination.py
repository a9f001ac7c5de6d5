"""Detect benchmark contamination in a corpus using suffix arrays over the training text.

Documents are grouped into shards of a few megabytes. Each shard's suffix array is built in the task
that reads it, then searched for every suffix of every benchmark item. Document text is not shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match must
span at least ``window`` words, or the entire item if it is shorter. Null texts have no words, and
an item without words matches nothing. Item ids are cast to strings, with null treated as empty.
Documents with a null id are ignored. Rows that share an id are treated as one document, and their
matches are merged.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    greatest,
    inline,
    lit,
    min_by,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from skysift.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
    iter_text_chunks,
)
from skysift.llm.corpus import drop_null_ids, materialize, select_texts, sanitize_text
from skysift.llm.suffix_array import NO_SYMBOL, SuffixArray
from skysift.llm.words import dictionary_encode, lookup_word_ids, split_normalized_words
from skysift.operators.frames import union_all

# The benchmark is broadcast in parts of about this size. Each part requires one corpus scan.
PART_BYTES = 16 * 2**20

_MATCHES_SCHEMA = """doc_id long, n_words long,
    matches array<struct<doc_word long, length long, item_id string, item_word long>>"""


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Compute each document's overlap with a benchmark of ``item_id, text`` rows.

    Returns ``doc_id, n_words, n_hit, matches``. ``matches`` lists the maximal exact matches in
    document order, each with its word offset in the document (``doc_word``) and in the item
    (``item_word``), its ``length`` and the ``item_id``. ``n_hit`` is the number of words covered
    by at least one match.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = select_texts(drop_null_ids(docs))
    part_results = (
        texts.mapInArrow(partial(_search_shards, part, window), _MATCHES_SCHEMA)
        for part in _broadcast_parts(benchmark)
    )
    matches = sort_array(array_distinct(flatten(collect_set("matches"))))
    return (
        union_all(part_results)
        .groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), matches.alias("matches"))
        .select(
            "doc_id",
            "n_words",
            _count_covered_words(col("matches")).alias("n_hit"),
            "matches",
        )
    )


def longest_matches(overlap: DataFrame) -> DataFrame:
    """Return each item's longest match from ``benchmark_overlap``, taking the earliest on ties."""
    position_cols = ("doc_id", "doc_word", "item_word")
    longest = min_by(
        struct("length", *position_cols), struct(-col("length"), *position_cols)
    )
    return (
        overlap.select("doc_id", inline("matches"))
        .groupBy("item_id")
        .agg(longest.alias("longest"), count("*").alias("n_matches"))
        .select("item_id", "longest.*", "n_matches")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents that contain a benchmark passage, preserving all columns."""
    contaminated = benchmark_overlap(docs, benchmark, window).filter(
        size("matches") > 0
    )
    contaminated_ids = materialize(contaminated.select("doc_id"), "contaminated")
    return drop_null_ids(docs).join(contaminated_ids, "doc_id", "anti")


def _broadcast_parts(benchmark: DataFrame) -> Iterator[Broadcast]:
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(octet_length("item_id") + octet_length("text"))
    ).first()[0]
    n_parts = math.ceil((total_bytes or 1) / PART_BYTES)
    for part in range(n_parts):
        part_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_parts)) == part
        )
        yield benchmark.sparkSession.sparkContext.broadcast(part_items.toArrow())


def _search_shards(
    part: Broadcast, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids = part.value["item_id"].combine_chunks()
    items = split_normalized_words(part.value["text"].combine_chunks())
    item_starts = lengths_to_offsets(items.lengths + 1)
    min_lengths = np.clip(items.lengths, 1, window)
    n_suffixes = items.lengths - min_lengths + 1
    suffixes = concat_ranges(item_starts[:-1], n_suffixes), np.repeat(
        min_lengths, n_suffixes
    )

    for shard in iter_text_chunks(batches):
        words = split_normalized_words(shard["text"])
        vocabulary, word_ids = dictionary_encode(words.values)
        # End each document with a unique sentinel so matches cannot cross document boundaries.
        symbols = np.insert(
            word_ids, words.offsets[1:], len(vocabulary) + np.arange(len(words))
        )
        pattern = np.insert(
            lookup_word_ids(vocabulary, items.values), items.offsets[1:], NO_SYMBOL
        )
        index = SuffixArray(symbols, depth=items.lengths.max(initial=0))
        raw_matches = index.maximal_matches(pattern, *suffixes)

        pattern_offsets, shard_offsets, lengths = raw_matches[
            np.argsort(raw_matches[:, 1])
        ].T
        doc_starts = lengths_to_offsets(words.lengths + 1)
        doc_indices = np.searchsorted(doc_starts, shard_offsets, "right") - 1
        item_indices = np.searchsorted(item_starts, pattern_offsets, "right") - 1
        matches = to_struct_array(
            doc_word=shard_offsets - doc_starts[doc_indices],
            length=lengths,
            item_id=item_ids.take(item_indices),
            item_word=pattern_offsets - item_starts[item_indices],
        )
        matches_by_doc = Ragged(
            matches, np.searchsorted(shard_offsets, doc_starts)
        ).to_arrow()
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"],
                "n_words": words.lengths,
                "matches": matches_by_doc,
            }
        )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. Matches must be sorted by ``doc_word``."""

    def merge_interval(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["doc_word"] + match["length"])
        total = acc["total"] + end - greatest(acc["end"], match["doc_word"])
        return struct(total.alias("total"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("total"), zero.alias("end")), merge_interval
    )["total"]
