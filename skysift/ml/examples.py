"""Encode, partition and cache training examples for reproducible model fitting."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from skysift.ml import memory
from skysift.ml.encoder import Encoder
from skysift.ml.learners import Learner, has_many_rows
from skysift.ml.regions import repartition_by_region
from skysift.operators.frames import ensure_min_partitions, with_duplicate_index
from skysift.sources import storage

MAX_ROWS_PER_PARTITION = 1_000_000

# For a forest, processing this many rows costs about as much as merging one task's histograms.
_ROWS_PER_MERGE = 4000

# Partitions evicted during a fit are reread from the checkpoint, so they need not spill to disk.
_IN_MEMORY = StorageLevel(
    useDisk=False, useMemory=True, useOffHeap=False, deserialized=True
)


@contextmanager
def cached_examples(
    rows: DataFrame,
    encoder: Encoder,
    learner: Learner,
    keep: Sequence[str] = (),
    many_fits: bool = False,
) -> Iterator[DataFrame]:
    """Yield the label, feature vector and ``keep`` columns of the valid rows, cached until exit.

    Learners that do not sample by row position keep the scan's partitions, at least one per core.
    For those that do, ``many_fits`` co-locates similar rows of a large table, which pays off over
    repeated fits. While the context is active, unused shuffle files and spilled forest caches are
    cleaned up.
    """
    with (
        memory.sweeping(rows.sparkSession),
        storage.cached(
            _checkpoint_examples(rows, encoder, learner, keep, many_fits), _IN_MEMORY
        ) as examples_df,
    ):
        yield examples_df


def _checkpoint_examples(
    rows: DataFrame,
    encoder: Encoder,
    learner: Learner,
    keep: Sequence[str],
    many_fits: bool,
) -> DataFrame:
    """Partition, encode and checkpoint the training examples.

    Intermediate DataFrames go out of scope on return, so their shuffle files can be cleaned up.
    """
    valid_df = encoder.spec.usable(rows).select(*encoder.spec.columns, *keep)
    indexed_df = encoder.with_numbers(valid_df)
    n_partitions = partition_count(encoder.n_rows)
    with storage.scratch_dir(rows.sparkSession, "bundles") as scratch_path:
        if not learner.draws_by_position:
            partitioned_df = ensure_min_partitions(indexed_df)
        elif many_fits and has_many_rows(encoder):
            partitioned_df = repartition_by_region(
                indexed_df, encoder, n_partitions, scratch_path
            )
        else:
            partitioned_df = repartition_by_content(indexed_df, n_partitions)
        examples_df = encoder.pipeline.transform(partitioned_df).select(
            encoder.label(), encoder.model_input, *keep
        )
        # Training runs many short jobs. Checkpoint so that each avoids serializing the full lineage.
        return storage.checkpoint(examples_df)


def partition_count(n_rows: int) -> int:
    """Compute the number of training partitions from the row count, regardless of cluster size.

    The square root balances per-task scan cost against the cost of merging all task results.
    """
    balanced_count = math.sqrt(n_rows / _ROWS_PER_MERGE)
    return max(1, math.ceil(balanced_count), math.ceil(n_rows / MAX_ROWS_PER_PARTITION))


def repartition_by_content(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition and sort rows deterministically, based only on their content.

    Spark ML bootstraps by row position. Without this, a different file layout, or a partition
    recomputed after executor loss, would change the fitted forest.
    """
    return with_duplicate_index(rows, n_partitions).drop("_copy")
