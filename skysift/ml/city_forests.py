"""Per-city random forests, all trained together.

Spark ML fits one model per call, so a loop would launch thousands of jobs, while fitting each city
in a single task would fail on the largest. Instead, each tree level is one aggregation over all
cities: it builds class histograms by node, feature and bin, and a window over those bounded
histograms selects the splits. The number of passes depends only on the depth.

A city's nodes are numbered per level. Tree ``t`` has root ``t``, and the children of node ``i``
are ``2i`` and ``2i + 1``. Each row tracks its current node in every tree across levels.
"""

import math
import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    max_by,
    mode,
    monotonically_increasing_id,
    percentile_approx,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from skysift.functions.conditions import CLASSES
from skysift.functions.draws import DEFAULT_SEED, uniform, weighted_choice
from skysift.ml.features import RAW
from skysift.ml.learners import FOREST_BINS, Forest
from skysift.operators.frames import (
    constant,
    with_columns_no_pushdown,
    with_duplicate_index,
)
from skysift.operators.joins import Lookup
from skysift.operators.profiles import QUANTILE_ACCURACY
from skysift.schema import CONDITION, FEATURES, PREDICTED
from skysift.sources import storage

# Unnormalized Poisson(1) weights for the number of times a row appears in a bootstrap sample.
_BOOTSTRAP_WEIGHTS = {copies: 1 / math.factorial(copies) for copies in range(10)}

# Generated ids store the partition id in their high bits; this leaves 22 bits for a city's nodes.
_ID_PARTITIONS = 256

_SPLIT_TYPE = "struct<split_feature int, last_left_bin int>"


@dataclass(frozen=True)
class CityForests:
    """Fitted random forests, stored as one row per city.

    Each row holds ``n_train``, the majority class (``commonest``), the bin edges (``borders``),
    the ``splits`` by level and node, and the class distribution of each leaf (``leaves``).
    """

    cities: Lookup
    num_trees: int

    @classmethod
    def fit(
        cls, df: DataFrame, forest: Forest, seed: int = DEFAULT_SEED
    ) -> "CityForests":
        """Fit each city's forest on only that city's usable rows."""
        usable_df = RAW.usable(df).select("city", CONDITION, *FEATURES)
        cities = Lookup.of(_describe_cities(usable_df), ["city"])
        bootstrap_df = with_bootstrap(usable_df, forest.num_trees, seed)
        train_df = _with_bins(cities.attach_to(bootstrap_df)).select(
            "city_id",
            (array_position(lit(list(CLASSES)), col(CONDITION)) - 1).alias("label"),
            "bins",
            "drawn",
            _root_nodes(forest.num_trees).alias("nodes"),
        )
        # Rebalance by city so each task builds few histograms; large cities are still split.
        train_df = storage.checkpoint(train_df.hint("rebalance", "city_id"))

        forests = cities.rows.withColumn(
            "splits", constant([], f"array<array<{_SPLIT_TYPE}>>")
        )
        for depth in range(forest.max_depth):
            n_nodes = forest.num_trees << depth
            candidates = _candidate_features(n_nodes, f"{seed}:{depth}")
            splits = best_splits(
                _build_histograms(_explode_by_tree(train_df, n_nodes), candidates)
            )
            split = struct("split_feature", "last_left_bin")
            level = Lookup.of(
                _collect_nodes_by_city(splits, n_nodes, split, "level"), ["city_id"]
            )
            child_nodes = _next_level_nodes(col("nodes"), col("level"))
            routed_df = level.attach_to(train_df).withColumn("nodes", child_nodes)
            train_df = storage.checkpoint(routed_df.drop("level"))
            joined_df = forests.join(level.rows, "city_id", "left")
            forests = joined_df.withColumn(
                "splits", concat("splits", array("level"))
            ).drop("level")

        n_leaves = forest.num_trees << forest.max_depth
        counts = (
            _explode_by_tree(train_df, n_leaves).groupBy("node").agg(*_class_counts())
        )
        probs = array(*(col(name) / sum(map(col, CLASSES)) for name in CLASSES))
        forests = forests.join(
            _collect_nodes_by_city(counts, n_leaves, probs, "leaves"), "city_id", "left"
        )
        return cls(Lookup.of(forests.drop("city_id"), ["city"]), forest.num_trees)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``n_train`` and the predicted class, which is null for a city without a forest.

        A single join attaches each row's forest; tree traversal needs no further shuffle.
        """

        def add_leaf_votes(votes: Column, node: Column) -> Column:
            total = zip_with(votes, get("leaves", node), lambda acc, prob: acc + prob)
            return coalesce(total, votes)

        leaves = aggregate("splits", _root_nodes(self.num_trees), _next_level_nodes)
        votes = aggregate(leaves, lit([0.0] * len(CLASSES)), add_leaf_votes)
        binned_df = _with_bins(self.cities.attach_to(df, "left"))
        votes_df = binned_df.select(
            *df.columns, "n_train", "commonest", votes.alias("votes")
        )
        max_votes = array_max("votes")
        class_index = when(
            max_votes > 0, array_position("votes", max_votes).cast("int") - 1
        )
        return votes_df.select(
            *df.columns,
            zeroifnull("n_train").alias("n_train"),
            coalesce(get(lit(list(CLASSES)), class_index), "commonest").alias(
                PREDICTED
            ),
        )


def with_bootstrap(df: DataFrame, num_trees: int, seed: int) -> DataFrame:
    """Add ``drawn``, the row's bootstrap count per tree. Duplicates are sampled independently."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    indexed_df = with_duplicate_index(df, num_partitions)
    hashed_df = with_columns_no_pushdown(
        indexed_df, {"_identity": xxhash64(*indexed_df.columns)}
    )
    draws = transform(
        _root_nodes(num_trees), lambda t: uniform("bootstrap", seed, ["_identity", t])
    )
    sample_counts = transform(
        draws, lambda draw: weighted_choice(draw, _BOOTSTRAP_WEIGHTS)
    )
    return hashed_df.select(*df.columns, sample_counts.alias("drawn"))


def _describe_cities(usable_df: DataFrame) -> DataFrame:
    quantiles = constant(
        [i / FOREST_BINS for i in range(1, FOREST_BINS)], "array<double>"
    )
    bin_edges = (
        percentile_approx(name, quantiles, QUANTILE_ACCURACY) for name in FEATURES
    )
    return (
        usable_df.groupBy("city")
        .agg(
            F.count("*").alias("n_train"),
            mode(CONDITION, deterministic=True).alias("commonest"),
            array(*bin_edges).alias("borders"),
        )
        .coalesce(_ID_PARTITIONS)
        .withColumn("city_id", monotonically_increasing_id())
    )


def _with_bins(df: DataFrame) -> DataFrame:
    """Add ``bins``, the number of the city's bin edges below each feature, using binary search."""
    steps = lit([2**power for power in reversed(range((FOREST_BINS - 1).bit_length()))])

    def find_bin(value: Column, bin_edges: Column) -> Column:
        def advance(low: Column, step: Column) -> Column:
            return when(get(bin_edges, low + step - 1) < value, low + step).otherwise(
                low
            )

        return aggregate(steps, lit(0), advance)

    bins = zip_with(array(*FEATURES), "borders", find_bin)
    return with_columns_no_pushdown(df, {"bins": bins}).drop("borders")


def _root_nodes(num_trees: int) -> Column:
    return sequence(lit(0), lit(num_trees - 1))


def _explode_by_tree(train_df: DataFrame, n_nodes: int) -> DataFrame:
    """Emit each row once per tree sampling it, with ``copies`` and a globally unique ``node``."""
    return (
        train_df.select(
            "city_id", "label", "bins", inline(arrays_zip("nodes", "drawn"))
        )
        .filter(col("drawn") > 0)
        .withColumns(
            {"node": col("city_id") * n_nodes + col("nodes"), "copies": col("drawn")}
        )
    )


def _candidate_features(n_nodes: int, seed: str) -> Column:
    """Return the random feature subset for a row's node, on a level with ``n_nodes`` per city."""
    rng = random.Random(seed)
    subset_size = math.ceil(math.sqrt(len(FEATURES)))
    subsets = [rng.sample(range(len(FEATURES)), subset_size) for _ in range(n_nodes)]
    return constant(subsets, "array<array<int>>")[(col("node") % n_nodes).cast("int")]


def _class_counts() -> list[Column]:
    return [
        F.sum(when(col("label") == label, col("copies")).otherwise(0.0)).alias(name)
        for label, name in enumerate(CLASSES)
    ]


def _build_histograms(exploded_df: DataFrame, candidates: Column) -> DataFrame:
    return (
        exploded_df.withColumn("feature", explode(candidates))
        .groupBy("node", "feature", col("bins")[col("feature")].alias("bin"))
        .agg(*_class_counts())
    )


def best_splits(histograms: DataFrame) -> DataFrame:
    """Find each node's split with the lowest Gini impurity. Unsplittable nodes route rows left."""

    def purity(counts: list[Column]) -> Column:
        return sum(n * n for n in counts) / greatest(sum(counts), lit(1.0))

    bin_window = Window.partitionBy("node", "feature").orderBy("bin")
    cumulative_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    left_counts = [col(f"left_{name}") for name in CLASSES]
    right_counts = [
        col(f"all_{name}") - count for name, count in zip(CLASSES, left_counts)
    ]
    return (
        histograms.repartition("node")
        .withColumns(
            {f"left_{name}": F.sum(name).over(cumulative_window) for name in CLASSES}
        )
        .withColumns({f"all_{name}": F.sum(name).over(full_window) for name in CLASSES})
        .withColumn("purity", purity(left_counts) + purity(right_counts))
        .withColumn(
            "bin", when(sum(right_counts) > 0, col("bin")).otherwise(FOREST_BINS)
        )
        .groupBy("node")
        .agg(
            max_by("feature", "purity").alias("split_feature"),
            max_by("bin", "purity").alias("last_left_bin"),
        )
    )


def _collect_nodes_by_city(
    nodes: DataFrame, n_nodes: int, value: Column, name: str
) -> DataFrame:
    """Collect each city's node values into an array indexed by node, with null for empty nodes."""
    entries = col("entries")

    def pad_with_nulls(entry: Column, index: Column) -> Column:
        gap = entry["number"] - coalesce(get(entries, index - 1)["number"], lit(-1)) - 1
        return concat(array_repeat(lit(None), gap.cast("int")), array(entry["value"]))

    entry = struct((col("node") % n_nodes).alias("number"), value.alias("value"))
    return (
        nodes.groupBy(expr(f"node div {n_nodes}").alias("city_id"))
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select("city_id", flatten(transform(entries, pad_with_nulls)).alias(name))
    )


def _next_level_nodes(nodes: Column, level: Column) -> Column:
    """Apply one level's splits and return the row's child node in each tree."""

    def select_child(node: Column) -> Column:
        split = get(level, node)
        return node * 2 + (
            get("bins", split["split_feature"]) > split["last_left_bin"]
        ).cast("int")

    return transform(nodes, select_child)
