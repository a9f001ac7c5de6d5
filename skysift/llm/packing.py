"""Pack documents into training sequences using shortest-pack-first histogram packing.

The packing plan uses only the length histogram, so its size depends on the sequence length rather
than the corpus size. Pieces are then assigned to slots by their rank among pieces of equal length.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skysift.llm.arrays import to_binary_array, concat_ranges, iter_text_chunks
from skysift.llm.corpus import materialize, select_texts
from skysift.llm.tokenizing import Encoder
from skysift.operators.frames import constant

# Pieces are ranked in about this many equal-sized groups, even when their lengths are skewed.
RANKING_GROUPS = 50_000
_MIN_GROUP_SIZE = 64


@dataclass(frozen=True)
class PackingPattern:
    """A layout shared by ``count`` sequences, as ``(length, repeats)`` runs of pieces."""

    runs: tuple[tuple[int, int], ...]
    count: int


def tokenize_and_split(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize each text in full and split it into pieces every ``capacity`` tokens.

    Returns ``doc_id, start, length, doc_tokens, token_ids``, with ``token_ids`` encoded as
    little-endian uint32. Each row is a separate document, even with a duplicate or null id. Null
    or empty text produces one piece containing only the end token.
    """
    schema = "doc_id long, start long, length long, doc_tokens long, token_ids binary"
    return select_texts(docs).mapInArrow(
        partial(_tokenize_and_split_batches, encoder, capacity), schema
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece (``doc_id, start, length``) a ``sequence_id`` and an ``offset`` within it.

    Sequences are numbered from 0 and filled contiguously up to ``capacity``. Pieces of equal length
    are assigned in an order that depends only on ``doc_id`` and ``start``. Existing ``sequence_id``
    and ``offset`` columns are replaced, and other columns are preserved. Empty input produces no
    sequences.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece needs a length of 1 to {capacity}")

    group_size = max(
        _MIN_GROUP_SIZE, math.ceil(sum(histogram.values()) / RANKING_GROUPS)
    )
    slots = _build_slots(
        pieces.sparkSession, plan_patterns(histogram, capacity), group_size
    )
    position = col("rank") - col("first_rank")
    return (
        _rank_within_length(pieces, histogram, capacity, group_size)
        .withColumn("stretch", expr(f"rank div {group_size}"))
        .join(broadcast(slots), ["length", "stretch"])
        .filter(col("rank").between(col("first_rank"), col("last_rank")))
        .select(
            "piece.*",
            expr("first_sequence + (rank - first_rank) div repeats").alias(
                "sequence_id"
            ),
            (col("first_offset") + position % col("repeats") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, n_tokens, doc_ids, offsets, token_ids``.

    ``token_ids`` is padded to ``capacity``; ``offsets`` marks the attention mask boundaries.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    tokens = aggregate("pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            rpad(tokens, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias(
                "token_ids"
            ),
        )
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign lengths in descending order to the packs with the most remaining capacity.

    Identical packs are tracked as one pattern. When no pack has room, new packs are opened and
    filled with as many pieces of the current length as fit. Each length adds at most two
    patterns.
    """
    packs: list[tuple[int, tuple[tuple[int, int], ...], int]] = []

    def push_pattern(used: int, runs: tuple[tuple[int, int], ...], count: int) -> None:
        if used and count:
            heapq.heappush(packs, (used, runs, count))

    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and packs and packs[0][0] + length <= capacity:
            used, runs, count = heapq.heappop(packs)
            n_assigned = min(n_remaining, count)
            longer_runs, repeats = (
                (runs[:-1], runs[-1][1]) if runs[-1][0] == length else (runs, 0)
            )
            push_pattern(
                used + length, (*longer_runs, (length, repeats + 1)), n_assigned
            )
            push_pattern(used, runs, count - n_assigned)
            n_remaining -= n_assigned
        pieces_per_pack = capacity // length
        n_full_packs, remainder = divmod(n_remaining, pieces_per_pack)
        push_pattern(
            pieces_per_pack * length, ((length, pieces_per_pack),), n_full_packs
        )
        push_pattern(remainder * length, ((length, remainder),), 1)
    return [
        PackingPattern(runs, count) for _, runs, count in sorted(packs, reverse=True)
    ]


def _tokenize_and_split_batches(
    encoder: Encoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        tokens = encoder.encode(chunk["text"])
        n_pieces = -(-tokens.lengths // capacity)
        doc_indices = np.repeat(np.arange(len(tokens)), n_pieces)
        starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
        piece_offsets = np.append(
            tokens.offsets[doc_indices] + starts, len(tokens.values)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": starts,
                "length": np.diff(piece_offsets),
                "doc_tokens": tokens.lengths[doc_indices],
                "token_ids": to_binary_array(tokens.values, piece_offsets),
            }
        )


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int, group_size: int
) -> DataFrame:
    """Return ``piece, length, rank``, with a zero-based rank within each length.

    Each length is salted into groups by hash, and each group's ranks are offset by the total size
    of the preceding groups. There are at most ``RANKING_GROUPS + capacity`` groups, so their sizes
    can be broadcast.
    """
    n_groups = [
        math.ceil(histogram.get(length, 1) / group_size)
        for length in range(capacity + 1)
    ]
    n_groups_for_length = constant(n_groups, "array<long>")[col("length")]
    group = pmod(xxhash64("doc_id", "start"), n_groups_for_length)
    salted = pieces.select(struct("*").alias("piece"), "length", group.alias("group"))
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("group")) - col(
        "count"
    )
    group_offsets = (
        salted.groupBy("length", "group").count().withColumn("earlier", offset)
    )
    group_window = Window.partitionBy("length", "group").orderBy(
        "piece.doc_id", "piece.start"
    )
    return salted.join(broadcast(group_offsets), ["length", "group"]).select(
        "piece",
        "length",
        (col("earlier") + row_number().over(group_window) - 1).alias("rank"),
    )


def _build_slots(
    spark: SparkSession, patterns: list[PackingPattern], group_size: int
) -> DataFrame:
    """Build the rank range for each pattern run, with one row per rank bucket it overlaps."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first = next_rank[length]
            last = next_rank[length] + repeats * pattern.count - 1
            for bucket in range(first // group_size, last // group_size + 1):
                rows.append(
                    (length, bucket, first, last, repeats, first_sequence, offset)
                )
            next_rank[length] = last + 1
            offset += repeats * length
        first_sequence += pattern.count
    names = "length stretch first_rank last_rank repeats first_sequence first_offset".split()
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names=names))
