"""Word shingling, corpus-wide frequency counts, and prefix filtering under three global orderings.

Two sets with a Jaccard similarity of ``t`` share one of their first ``n - ceil(t * n) + 1``
elements under any common ordering. All three orderings put shingles unique to one text first.
These cannot match, so only their count is stored, and a text whose prefix contains only unique
shingles needs no comparisons. Shared shingles follow, sorted by ascending frequency
(``rare_prefix``), descending frequency (``common_prefix``), or hash (``hashed_prefix``).
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from skysift.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, run_start_mask
from skysift.llm.words import as_bytes, dictionary_encode, split_lowercase_words

BLOCK_BYTES = 6 * 2**20
CHECKED_PREFIXES = ("common_prefix", "hashed_prefix")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COUNTS_SCHEMA = "block int, shard int, fingerprints array<int>, counts array<int>"
_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "n_unique": pa.int64(),
        "typicality": pa.float64(),
        "rare_prefix": pa.list_(pa.int64()),
        "common_prefix": pa.list_(pa.int32()),
        "hashed_prefix": pa.list_(pa.int32()),
        "text": pa.string(),
    }
)


@dataclass(frozen=True)
class Similarity:
    """Match criterion: the Jaccard similarity of ``width``-word shingles is >= ``threshold``."""

    width: int = 5
    threshold: Fraction = Fraction(3, 4)

    def __post_init__(self) -> None:
        object.__setattr__(self, "threshold", Fraction(str(self.threshold)))
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    def is_reached(self, overlap, size, other_size):
        """Check exactly whether an overlap meets the threshold, for scalars, arrays or columns."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * denominator >= (size + other_size - overlap) * numerator

    def prefix_length(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix lengths that guarantee a shared element with any matching set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return np.minimum(sizes, sizes * (denominator - numerator) // denominator + 1)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the unhashed shingles, so that hash collisions cannot cause false matches."""
        words = text.lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.width, len(words)))))
        )


def prefix_profiles(
    texts: DataFrame, wanted: DataFrame, similarity: Similarity
) -> DataFrame:
    """Profile the ``texts`` (``doc_id, digest, text``) in ``wanted`` (``doc_id, digest, size``).

    Returns ``doc_id, n_shingles, n_unique``, plus the three prefixes and the text, which are null
    if the text cannot have a match. ``typicality``, the mean log frequency of a text's rarest
    shingles, is highest for the original in a group of near-duplicates.

    The texts are shuffled once, into blocks of bounded size. Each block sends a 4-byte fingerprint
    and a count per distinct shingle to the owning shard, and receives the totals of shingles that
    occur more than once. No task therefore sees a shingle more than once per block. Fingerprint
    collisions only inflate frequencies, which is safe because any frequencies give a valid order.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_bytes = wanted.agg(F.sum("size")).first()[0] or 0
    n_blocks = max(n_partitions, math.ceil(total_bytes / BLOCK_BYTES))

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_block(block, similarity.width, n_blocks)

    def build_profiles(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _profile_block(block, totals, similarity, n_blocks)

    block_id = pmod(xxhash64("doc_id", "digest"), lit(n_blocks)).cast("int")
    # Marker rows with null text identify each block's requested texts, avoiding a join's shuffle.
    blocks = (
        texts.unionByName(wanted.drop("size"), allowMissingColumns=True)
        .withColumn("block", block_id)
        .groupBy("block")
    )
    shards = blocks.applyInArrow(count_shingles, _COUNTS_SCHEMA).groupBy("shard")
    totals = shards.applyInArrow(_sum_shard_counts, _COUNTS_SCHEMA).groupBy("block")
    return blocks.cogroup(totals).applyInArrow(
        build_profiles, from_arrow_schema(_PROFILE_SCHEMA)
    )


def shingle_hashes(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    words = split_lowercase_words(texts)
    vocabulary, word_ids = dictionary_encode(words.values)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, as_bytes(vocabulary)), np.uint64)

    # Zero-pad each text so that one shorter than the shingle width still yields a single shingle.
    starts = lengths_to_offsets(words.lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.lengths)] = word_hashes[word_ids]
    rolling = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling += padded[shift : shift + len(rolling)]
        rolling *= _HASH_MULTIPLIER
        rolling ^= rolling >> np.uint64(29)

    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    hashes = Ragged(
        rolling[concat_ranges(starts[:-1], counts)].view(np.int64),
        lengths_to_offsets(counts),
    )
    for row in range(len(hashes)):
        hashes[row].sort()
    is_distinct = run_start_mask(hashes.values)
    is_distinct[hashes.offsets[:-1][counts > 0]] = True
    return hashes.keep(is_distinct)


def _select_requested_texts(block: pa.Table) -> tuple[pa.Array, pa.Array]:
    keys = list(zip(block["doc_id"].to_pylist(), block["digest"].to_pylist()))
    has_text = block["text"].is_valid().to_numpy(zero_copy_only=False)
    row_by_key = {keys[row]: row for row in np.flatnonzero(has_text)}
    rows = pa.array(
        [row_by_key[keys[marker]] for marker in np.flatnonzero(~has_text)], pa.int64()
    )
    return (
        block["doc_id"].take(rows).combine_chunks(),
        block["text"].take(rows).combine_chunks(),
    )


def _build_count_keys(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Pack each hash's shard id (upper 32 bits) and fingerprint (lower 32 bits) into one key."""
    shards = ((hashes >> 32) & 0xFFFFFFFF) * n_shards >> 32
    return shards << 32 | hashes & 0xFFFFFFFF


def _build_count_table(
    blocks, shards, fingerprints: Ragged, counts: np.ndarray
) -> pa.Table:
    """Build the table of counts to shuffle, with one row per non-empty (block, shard) pair."""
    offsets = fingerprints.offsets
    columns = {
        "block": pa.array(blocks, pa.int32()),
        "shard": pa.array(shards, pa.int32()),
        "fingerprints": Ragged(
            fingerprints.values.astype(np.int32), offsets
        ).to_arrow(),
        "counts": Ragged(
            np.minimum(counts, 2**31 - 1).astype(np.int32), offsets
        ).to_arrow(),
    }
    return pa.table(columns).filter(fingerprints.lengths > 0)


def _count_block(block: pa.Table, width: int, n_shards: int) -> pa.Table:
    hashes = shingle_hashes(_select_requested_texts(block)[1], width).values
    keys, counts = np.unique(_build_count_keys(hashes, n_shards), return_counts=True)
    shards, lengths = np.unique(keys >> 32, return_counts=True)
    blocks = np.full(len(shards), block["block"][0].as_py())
    return _build_count_table(
        blocks, shards, Ragged(keys, lengths_to_offsets(lengths)), counts
    )


def _sum_shard_counts(cells: pa.Table) -> pa.Table:
    fingerprints = Ragged.of(cells["fingerprints"])
    counts = Ragged.of(cells["counts"]).values
    # Sorting fingerprints packed with their indices is several times faster than argsort.
    packed = np.sort(
        fingerprints.values.astype(np.int64) << 32 | np.arange(len(counts))
    )
    indices = packed & 0xFFFFFFFF
    group_ids = np.cumsum(run_start_mask(packed >> 32)) - 1
    totals = np.empty(len(counts), np.int64)
    totals[indices] = np.bincount(group_ids, counts[indices])[group_ids]
    is_shared = totals > 1
    shuffle_keys = cells["block"].to_numpy(), cells["shard"].to_numpy()
    return _build_count_table(
        *shuffle_keys, fingerprints.keep(is_shared), totals[is_shared]
    )


def _lookup_frequencies(keys: np.ndarray, totals: pa.Table) -> np.ndarray:
    """Return each key's corpus-wide frequency, defaulting to 1 if no shard reported it."""
    totals = totals.sort_by("shard")
    fingerprints = Ragged.of(totals["fingerprints"])
    shards = np.repeat(
        totals["shard"].to_numpy().astype(np.int64), fingerprints.lengths
    )
    known = np.append(
        shards << 32 | fingerprints.values.view(np.uint32), np.iinfo(np.int64).max
    )
    counts = np.append(Ragged.of(totals["counts"]).values, 1)
    indices = np.searchsorted(known, keys)
    return np.where(known[indices] == keys, counts[indices], 1)


def _profile_block(
    block: pa.Table, totals: pa.Table, similarity: Similarity, n_shards: int
) -> pa.Table:
    doc_ids, texts = _select_requested_texts(block)
    hashes = shingle_hashes(texts, similarity.width)
    frequencies = _lookup_frequencies(
        _build_count_keys(hashes.values, n_shards), totals
    )
    shared = hashes.keep(frequencies > 1)
    shared_frequencies = Ragged(frequencies[frequencies > 1], shared.offsets)
    n_unique = hashes.lengths - shared.lengths
    lengths = similarity.prefix_length(hashes.lengths) - n_unique

    rare, common, hashed = ([None] * len(hashes) for _ in range(3))
    typicality = np.zeros(len(hashes))
    for row in np.flatnonzero(lengths > 0):
        order = np.argsort(shared_frequencies[row], kind="stable")
        rarest_first = shared[row][order]
        sorted_frequencies = shared_frequencies[row][order]
        prefix_length = lengths[row] + n_unique[row]
        typicality[row] = (
            np.log(sorted_frequencies[: lengths[row]]).sum() / prefix_length
        )
        rare[row] = rarest_first[: lengths[row]]
        # These two prefixes only prune candidates, so 32 bits of each hash are enough.
        common[row] = rarest_first[-lengths[row] :].astype(np.int32)
        hashed[row] = shared[row][: lengths[row]].astype(np.int32)
    candidate_texts = texts.take(pa.array(np.arange(len(texts)), mask=lengths <= 0))
    columns = [
        doc_ids,
        hashes.lengths,
        n_unique,
        typicality,
        rare,
        common,
        hashed,
        candidate_texts,
    ]
    return pa.table(columns, schema=_PROFILE_SCHEMA)
