"""Nearest neighbour search by inner product: multiprobe LSH with exact reranking, or brute force.

Vectors are hash-partitioned by id into shards of bounded size, so a hot bucket is spread across all
shards and needs no size cap. Each shard is indexed once and processes the queries in blocks.

Both inputs have ``vec_id, embedding``. A row is dropped if its id is null, if its vector is null,
zero or has a null or non-finite component, or if its dimension is not the most common one. Rows
are deduplicated by id, keeping the minimum vector. A query never matches the row with its own id.
Results are ``query_id, rank, vec_id, score``: ranks start at 1, ties are broken by the smaller id,
and the score is the inner product in double precision.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    hypot,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from skysift.llm.arrays import Ragged, run_start_mask
from skysift.llm.corpus import Store, scratch_tables, materialize
from skysift.llm.multiprobe import HashFamily, HashTables

SHARD_BYTES = 64 * 2**20
_INDEX_BYTES_PER_ROW = 1024
_QUERY_BLOCK_SIZE = 1024
_SCORES_SCHEMA = "query_id long, vec_id long, score double"
_CANDIDATE_BUCKET_WIDTHS = 0.01 * 1.04 ** np.arange(240)


@dataclass(frozen=True)
class IndexSettings:
    """Settings for the LSH tables and for tuning their bucket width.

    Tuning picks the smallest width that reaches ``target_recall`` on a sample of at most
    ``tuning_queries`` queries, measured against an exact search over all rows.
    """

    tables: int = 40
    hashes: int = 14
    probes: int = 96
    target_recall: float = 0.97
    tuning_queries: int = 128
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours, or all rows if fewer exist.

    Queries with fewer than ``k`` candidates in their probed buckets fall back to brute force.
    """
    with scratch_tables(vectors.sparkSession, "neighbours") as store:
        shards = _Shards.of(vectors, store)
        valid_queries = store(shards.comparable(queries))
        results = store(
            shards.search(
                valid_queries,
                k,
                _fit_hash_family(shards, valid_queries, k, settings, store),
            )
        )
        complete_ids = results.filter(col("rank") == k).select("query_id")
        fallback_queries = store(
            valid_queries.join(complete_ids.toDF("vec_id"), "vec_id", "anti")
        )
        if not fallback_queries.isEmpty():
            complete_results = results.join(complete_ids, "query_id", "semi")
            results = complete_results.unionByName(shards.search(fallback_queries, k))
        return materialize(results, "neighbours")


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's exact ``k`` nearest neighbours by brute force."""
    with scratch_tables(vectors.sparkSession, "neighbours") as store:
        shards = _Shards.of(vectors, store)
        return materialize(shards.search(shards.comparable(queries), k), "neighbours")


def recall(results: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours present in ``results``, or 1 if there are none."""
    n_exact = exact.count()
    return (
        exact.join(results, ["query_id", "vec_id"], "semi").count() / n_exact
        if n_exact
        else 1.0
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return (
        vectors.select(col("vec_id").cast("long"), "embedding")
        .filter(
            col("vec_id").isNotNull()
            & is_finite
            & exists("embedding", lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


@dataclass(frozen=True)
class _Shards:
    """The vectors to search, with their shard count, dimension and maximum norm."""

    rows: DataFrame
    n_shards: int
    dimension: int
    largest_norm: float

    @classmethod
    def of(cls, vectors: DataFrame, store: Store) -> "_Shards":
        rows = store(_clean_vectors(vectors))
        norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
        dimension, n_rows, largest_norm = (
            rows.groupBy(size("embedding").alias("dimension"))
            .agg(count("*").alias("n_rows"), F.max(norm))
            .orderBy(desc("n_rows"), "dimension")
            .first()
        ) or (1, 0, 1.0)
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        min_shards = math.ceil(
            n_rows * (8 * dimension + _INDEX_BYTES_PER_ROW) / SHARD_BYTES
        )
        n_shards = max(1, min_shards, min(parallelism, n_rows // 1024))
        return cls(
            rows.filter(size("embedding") == dimension),
            n_shards,
            dimension,
            largest_norm,
        )

    def comparable(self, queries: DataFrame) -> DataFrame:
        return _clean_vectors(queries).filter(size("embedding") == self.dimension)

    def search(
        self, queries: DataFrame, k: int, family: HashFamily | None = None
    ) -> DataFrame:
        """Merge the top ``k`` results of each shard. Uses brute force if ``family`` is None."""
        shard_id = pmod(xxhash64("vec_id"), lit(self.n_shards))
        all_shards = explode(sequence(lit(0), lit(self.n_shards - 1)))
        index_rows = self.rows.select(
            "*", lit(False).alias("is_query"), shard_id.alias("shard")
        )
        query_rows = queries.select(
            "*", lit(True).alias("is_query"), all_shards.alias("shard")
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            index_rows.unionByName(query_rows)
            .repartitionById(self.n_shards, col("shard").cast("int"))
            .sortWithinPartitions("is_query")
            .mapInArrow(partial(_search_shard, k, family), _SCORES_SCHEMA)
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )


def _fit_hash_family(
    shards: _Shards, queries: DataFrame, k: int, settings: IndexSettings, store: Store
) -> HashFamily:
    """Tune the bucket width by binary search on sampled queries and their exact top ``k``."""
    sample = store(queries.orderBy(xxhash64("vec_id")).limit(settings.tuning_queries))
    exact = (
        shards.rows.join(broadcast(store(shards.search(sample, k))), "vec_id")
        .groupBy(col("query_id").alias("vec_id"))
        .agg(collect_list("embedding").alias("neighbours"))
        .join(broadcast(sample), "vec_id")
        .collect()
    )
    cases = [
        (np.array(row.embedding, float), np.array(row.neighbours, float))
        for row in exact
    ]
    min_hits = settings.target_recall * sum(len(neighbours) for _, neighbours in cases)
    hash_params = settings.tables, settings.hashes, settings.probes, settings.seed
    family = HashFamily.draw(shards.dimension, shards.largest_norm, *hash_params)

    low, high = 0, len(_CANDIDATE_BUCKET_WIDTHS) - 1
    while low < high:
        middle = (low + high) // 2
        candidate = replace(family, width=_CANDIDATE_BUCKET_WIDTHS[middle])
        n_hits = sum(
            np.isin(candidate.keys(neighbours), candidate.probe_keys(query))
            .any(axis=1)
            .sum()
            for query, neighbours in cases
        )
        low, high = (low, middle) if n_hits >= min_hits else (middle + 1, high)
    return replace(family, width=_CANDIDATE_BUCKET_WIDTHS[low])


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """Yield ``(is_query, ids, vectors)`` for bounded blocks of rows with the same ``is_query``."""
    for batch in batches:
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        is_block_start = run_start_mask(is_query)
        is_block_start[::_QUERY_BLOCK_SIZE] = True
        for start, stop in pairwise([*np.flatnonzero(is_block_start), len(batch)]):
            rows = batch[start:stop]
            vectors = (
                Ragged.of(rows["embedding"]).values.astype(float).reshape(len(rows), -1)
            )
            yield is_query[start], rows["vec_id"].to_numpy(), vectors


def _search_shard(
    k: int, family: HashFamily | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = None
    for is_query, blocks in groupby(_iter_blocks(batches), key=lambda block: block[0]):
        if not is_query:
            _, ids, vectors = zip(*blocks)
            shard = _Shard(np.concatenate(ids), np.concatenate(vectors), family)
        elif shard is not None:
            for _, query_ids, queries in blocks:
                ids, scores = zip(*map(partial(shard.nearest, k), query_ids, queries))
                yield pa.record_batch(
                    {
                        "query_id": np.repeat(query_ids, list(map(len, ids))),
                        "vec_id": np.concatenate(ids),
                        "score": np.concatenate(scores),
                    }
                )


class _Shard:
    """One partition's vectors, with an LSH index if a hash family is given."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, family: HashFamily | None
    ) -> None:
        self.ids, self.vectors = ids, vectors
        self.tables = None if family is None else HashTables(vectors, family)

    def nearest(
        self, k: int, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = slice(None) if self.tables is None else self.tables.candidates(query)
        # Unlike a matrix product, einsum scores equal vectors identically at any row position.
        ids = self.ids[rows]
        scores = np.einsum("ij,j->i", self.vectors[rows], query)
        is_candidate = ids != query_id
        if len(ids) > k + 1:
            is_candidate &= scores >= np.partition(scores, -k - 1)[-k - 1]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]
