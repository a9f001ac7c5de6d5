"""Counting, balancing and splitting observations. The observations are never shuffled."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from skysift.functions.conditions import CLASSES
from skysift.functions.draws import DEFAULT_SEED, uniform, weighted_choice
from skysift.operators.frames import fill_missing_counts, union_tagged, create_string_df
from skysift.operators.joins import Lookup
from skysift.schema import CONDITION

# Default train/test split weights and number of cross-validation folds.
SPLIT_WEIGHTS = {"training": 0.8, "testing": 0.2}
NUM_FOLDS = 5


def count_classes(
    observations_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count rows as ``n`` per group and observed class."""
    return observations_df.groupBy(*group_by, CONDITION).agg(count("*").alias("n"))


def fill_missing_classes(
    counts_df: DataFrame, groups_df: DataFrame | None = None
) -> DataFrame:
    """Zero-fill counts to cover all six classes, either overall or per row of ``groups_df``."""
    if groups_df is None:
        keys_df = create_string_df(counts_df.sparkSession, CONDITION, CLASSES)
    else:
        keys_df = groups_df.withColumn(CONDITION, explode(lit(list(CLASSES))))
    return fill_missing_counts(counts_df, keys_df)


def with_sampling_fractions(
    counts_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``fraction`` that downsamples each class to the size of its group's minority class.

    An empty class is never treated as the minority class, and its fraction is null.
    """
    groups_df = counts_df.groupBy(*group_by).agg(
        F.min(when(col("n") > 0, col("n"))).alias("rarest"),
        collect_list(struct(CONDITION, "n")).alias("six_classes"),
    )
    return groups_df.select("*", inline("six_classes")).select(
        *group_by, CONDITION, "n", try_divide("rarest", "n").alias("fraction")
    )


def mark_balanced_sample(
    observations_df: DataFrame, seed: int = DEFAULT_SEED, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``sampled`` flag, true with probability equal to the class's sampling fraction."""
    fractions_df = with_sampling_fractions(
        count_classes(observations_df, group_by), group_by
    ).drop("n")
    is_sampled = uniform("balance", seed) < col("fraction")
    return (
        Lookup.of(fractions_df, [*group_by, CONDITION])
        .attach_to(observations_df)
        .select(*observations_df.columns, is_sampled.alias("sampled"))
    )


def balance_classes(
    observations_df: DataFrame, seed: int = DEFAULT_SEED, group_by: Sequence[str] = ()
) -> DataFrame:
    """Downsample each class so that its expected size matches its group's minority class.

    All rows of the minority class are kept.
    """
    return (
        mark_balanced_sample(observations_df, seed, group_by)
        .filter("sampled")
        .drop("sampled")
    )


def assign_splits(
    observations_df: DataFrame,
    weights: Mapping[str, float] = SPLIT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``set_name`` by weighted random choice, neither stratified nor chronological."""
    return observations_df.withColumn(
        "set_name", weighted_choice(uniform("split", seed), weights)
    )


def split(
    observations_df: DataFrame,
    weights: Mapping[str, float] = SPLIT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """Return disjoint splits that together cover every row, keyed by split name."""
    assigned_df = assign_splits(observations_df, weights, seed)
    return {
        name: assigned_df.filter(col("set_name") == name).drop("set_name")
        for name in weights
    }


def assign_folds(
    observations_df: DataFrame, n_folds: int = NUM_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each row a 0-based ``fold`` uniformly at random."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {n_folds}")
    return observations_df.withColumn(
        "fold", floor(uniform("fold", seed) * n_folds).cast("int")
    )


def compute_split_distribution(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, split size, class share and split share per split and class."""
    labels_df = union_tagged(
        {name: df.select(CONDITION) for name, df in splits.items()}, "set_name"
    )
    split_size = F.sum("n").over(Window.partitionBy("set_name"))
    total_size = F.sum("n").over(Window.partitionBy())
    return count_classes(labels_df, ["set_name"]).withColumns(
        {
            "n_set": split_size,
            "class_share": col("n") / split_size,
            "set_share": split_size / total_size,
        }
    )


def count_splits(splits: Mapping[str, DataFrame], group_by: Sequence[str]) -> DataFrame:
    """Count rows per group, with one ``n_<split>`` column for each split."""
    keys_df = union_tagged(
        {name: df.select(*group_by) for name, df in splits.items()}, "set_name"
    )
    return keys_df.groupBy(*group_by).agg(
        *(count_if(col("set_name") == name).alias(f"n_{name}") for name in splits)
    )
