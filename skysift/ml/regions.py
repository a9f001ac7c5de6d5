"""Co-locate similar rows to speed up random forest training.

At each tree level, every task shuffles a histogram for every node that its rows reach. A random
partition reaches nearly all nodes. A partition covering one region of the feature space reaches
only a few, and its consecutive rows take the same branches, which is also faster.
"""

import numpy as np
from pyspark.ml import Model
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, sequence, shiftleft

from skysift.functions.draws import DEFAULT_SEED, uniform
from skysift.functions.parsing import quoted
from skysift.ml import memory
from skysift.ml.encoder import RAW_VECTOR, Encoder
from skysift.ml.learners import Forest
from skysift.operators.frames import chunk_duplicates
from skysift.sources import storage

# Rows are considered similar if this forest assigns them to the same leaves.
_PILOT_FOREST = Forest(max_depth=5, num_trees=32)
# Approximate sample size for the pilot forest and partition boundaries. These only affect layout.
_PILOT_ROWS = 20_000
# Number of pilot trees whose leaves determine a row's partition. All trees are used to sort it.
_BOUNDARY_TREES = 6


def repartition_by_region(
    df: DataFrame, encoder: Encoder, n_partitions: int, path: str
) -> DataFrame:
    """Co-locate similar rows in roughly equal partitions, based only on row content.

    The input must have the category index columns. The result reads from a new table at ``path``.
    """
    columns = [quoted(name) for name in df.columns]
    chunks_df = materialize_row_groups(df, path)
    # Salt the key so that a boundary can split a skewed cell or the chunks of a duplicated row.
    key = (_cell_id() + uniform("place", DEFAULT_SEED, [*columns, "_first"])).alias(
        "_place"
    )
    with storage.cached(_sample(chunks_df, _PILOT_ROWS / encoder.n_rows)) as sample_df:
        train_df = encoder.pipeline.transform(sample_df).select(
            encoder.label(), RAW_VECTOR
        )
        estimator = _PILOT_FOREST.estimator(encoder, DEFAULT_SEED).setFeaturesCol(
            RAW_VECTOR
        )
        pilot = estimator.setLeafCol("_leaves").fit(train_df)
        bucketizer = _fit_region_bucketizer(
            _with_leaves(sample_df, encoder, pilot).select("*", key), n_partitions
        )
    partitioned_df = (
        bucketizer.transform(_with_leaves(chunks_df, encoder, pilot).select("*", key))
        .select(*columns, "_first", "_last", col("_region").cast("int"))
        .repartitionById(n_partitions, "_region")
    )
    return (
        _with_leaves(partitioned_df, encoder, pilot)
        .sortWithinPartitions(_cell_id(), "_leaves", *columns, "_first")
        .withColumn("_copy", explode(sequence("_first", "_last")))
        .select(*columns)
    )


def materialize_row_groups(df: DataFrame, path: str) -> DataFrame:
    """Collapse duplicate rows into chunks, write a new table at ``path`` and read it back."""
    columns = [quoted(name) for name in df.columns]
    # Sorting improves compression here and in the next shuffle. Writing lets this shuffle be freed.
    chunk_duplicates(df).sortWithinPartitions(*columns).write.parquet(
        path, compression="zstd"
    )
    memory.release_shuffles(df.sparkSession)
    return df.sparkSession.read.parquet(path)


def _sample(chunks_df: DataFrame, fraction: float) -> DataFrame:
    """Sample chunks in proportion to their size and sort them deterministically.

    ``_stands_for`` is the sample weight: the number of rows that each sampled chunk represents.
    """
    columns = [quoted(name) for name in chunks_df.columns]
    chunk_size = col("_last") - col("_first") + 1
    return (
        chunks_df.filter(
            uniform("pilot", DEFAULT_SEED, columns) < chunk_size * fraction
        )
        .withColumn("_stands_for", greatest(chunk_size, lit(1 / fraction)))
        .repartition(1)
        .sortWithinPartitions(*columns)
    )


def _with_leaves(chunks_df: DataFrame, encoder: Encoder, pilot: Model) -> DataFrame:
    leaf_ids = vector_to_array(col("_leaves")).cast("array<tinyint>").alias("_leaves")
    scored_df = pilot.transform(encoder.pipeline.transform(chunks_df))
    return scored_df.select(*map(quoted, chunks_df.columns), leaf_ids)


def _cell_id() -> Column:
    """Bit-pack the leaf IDs of the first ``_BOUNDARY_TREES`` trees into a single cell ID."""
    leaf_ids = (
        col("_leaves")[tree].cast("long") for tree in reversed(range(_BOUNDARY_TREES))
    )
    return sum(
        shiftleft(leaf_id, _PILOT_FOREST.max_depth * i)
        for i, leaf_id in enumerate(leaf_ids)
    )


def _fit_region_bucketizer(sample_df: DataFrame, n_partitions: int) -> Bucketizer:
    """Build a bucketizer that splits ``_place`` into ranges with roughly equal row counts.

    ``repartitionByRange`` samples by row position, so its boundaries would vary with file layout.
    """
    keys, weights = np.array(
        sorted(sample_df.select("_place", "_stands_for").collect())
    ).T
    split_indices = np.searchsorted(
        weights.cumsum(), weights.sum() * np.arange(1, n_partitions) / n_partitions
    )
    splits = [-np.inf, *np.unique(keys[split_indices]).tolist(), np.inf]
    return Bucketizer(splits=splits, inputCol="_place", outputCol="_region")
