"""Classifier types, their hyperparameters and their tuning grids."""

from abc import ABC, abstractmethod
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import ClassVar, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from skysift.ml import memory
from skysift.ml.encoder import LABEL, Encoder
from skysift.ml.features import RAW, STANDARDISED, FeatureSpec

FOREST_BINS = 32

# Beyond this depth, caching node IDs is faster than traversing from the root on every pass.
_SHALLOW_DEPTH = 5

# Row count at which it becomes worthwhile to limit the size of a forest's shuffled histograms.
MANY_ROWS = 250_000
# Per-task histogram limit for such datasets. Spark ML splits larger tree levels into several passes.
_HISTOGRAM_MB = 8

# A forest caches every row as four objects, which hold an integer per feature and per tree.
_ROW_OBJECT_BYTES = 100
# Spark ML caches node IDs for the last three tree levels while computing the next.
_CACHED_NODE_LEVELS = 4


@dataclass(frozen=True)
class Learner(ABC):
    """A classifier type and its hyperparameters.

    Attributes:
        model_class: The class of the fitted Spark ML model.
        default_spec: The default feature spec for this classifier type.
        tuned_settings: Names of the hyperparameters shown in reports.
        draws_by_position: Whether the model depends on row order and partitioning.
    """

    model_class: ClassVar[type[Model]]
    default_spec: ClassVar[FeatureSpec]
    tuned_settings: ClassVar[tuple[str, ...]]
    draws_by_position: ClassVar[bool] = False

    @abstractmethod
    def estimator(self, encoder: Encoder, seed: int) -> Estimator:
        """Build the Spark ML estimator for these hyperparameters."""

    @property
    def settings(self) -> dict[str, int | float]:
        """The hyperparameter values that identify this grid point in reports."""
        return {name: getattr(self, name) for name in self.tuned_settings}

    @property
    def family(self) -> Hashable:
        """The grouping key for learners that can share work in ``fit_family``."""
        return self

    def sized_estimator(
        self, encoder: Encoder, seed: int, budget: int
    ) -> tuple[Estimator, int]:
        """Return an estimator for ``budget`` bytes of cache and its estimated usage in bytes."""
        return self.estimator(encoder, seed), encoder.n_rows * 8 * (encoder.width + 2)

    def fit(self, train_df: DataFrame, encoder: Encoder, seed: int) -> Model:
        """Fit a model on encoded rows, blocking until concurrent fits free enough memory."""
        spark = train_df.sparkSession
        budget = memory.fit_budget(spark)
        estimator, cache_bytes = self.sized_estimator(encoder, seed, budget)
        with memory.MEMORY_SEMAPHORE.reserved(spark, cache_bytes, budget):
            return (
                estimator.setFeaturesCol(encoder.model_input)
                .setLabelCol(LABEL)
                .fit(train_df)
            )

    @classmethod
    def fit_family(
        cls, learners: Sequence[Self], train_df: DataFrame, encoder: Encoder, seed: int
    ) -> dict[Self, Model]:
        """Fit each learner in a family. Learners with identical fits may share a model."""
        return {learner: learner.fit(train_df, encoder, seed) for learner in learners}


@dataclass(frozen=True)
class Forest(Learner):
    """A random forest using bootstrapping, Gini impurity and sqrt feature subsampling per split."""

    max_depth: int = 5
    num_trees: int = 20

    model_class = RandomForestClassificationModel
    default_spec = RAW
    tuned_settings = ("max_depth", "num_trees")
    draws_by_position = True

    def estimator(self, encoder: Encoder, seed: int) -> Estimator:
        memory_params = (
            {"maxMemoryInMB": _HISTOGRAM_MB} if has_many_rows(encoder) else {}
        )
        return RandomForestClassifier(
            maxDepth=self.max_depth,
            numTrees=self.num_trees,
            impurity="gini",
            maxBins=FOREST_BINS,
            bootstrap=True,
            featureSubsetStrategy="sqrt",
            seed=seed,
            **memory_params,
        )

    def sized_estimator(
        self, encoder: Encoder, seed: int, budget: int
    ) -> tuple[Estimator, int]:
        """Enable node ID caching for deep trees if the budget allows. The model is unaffected."""
        estimator = self.estimator(encoder, seed)
        row_bytes = encoder.n_rows * (
            _ROW_OBJECT_BYTES + 4 * (encoder.width + self.num_trees)
        )
        node_id_bytes = encoder.n_rows * _CACHED_NODE_LEVELS * 4 * self.num_trees
        if self.max_depth > _SHALLOW_DEPTH and row_bytes + node_id_bytes <= budget:
            return estimator.setCacheNodeIds(True), row_bytes + node_id_bytes
        return estimator, row_bytes


@dataclass(frozen=True)
class Softmax(Learner):
    """Multinomial logistic regression with intercepts. ``elastic_net`` is the L1 ratio."""

    max_iter: int = 1000
    reg_param: float = 0.0
    elastic_net: float = 0.0
    tolerance: float = 1e-6

    model_class = LogisticRegressionModel
    default_spec = STANDARDISED
    tuned_settings = ("max_iter", "reg_param", "elastic_net")

    def estimator(self, encoder: Encoder, seed: int) -> Estimator:
        return LogisticRegression(
            family="multinomial",
            maxIter=self.max_iter,
            regParam=self.reg_param,
            elasticNetParam=self.elastic_net,
            tol=self.tolerance,
        )

    @property
    def family(self) -> Hashable:
        return replace(
            self, max_iter=0, elastic_net=self.elastic_net if self.reg_param else 0.0
        )

    @classmethod
    def fit_family(
        cls, learners: Sequence[Self], train_df: DataFrame, encoder: Encoder, seed: int
    ) -> dict[Self, Model]:
        """Fit learners sharing an objective, reusing a model that converged within ``max_iter``."""
        models, model = {}, None
        for learner in sorted(learners, key=lambda x: x.max_iter, reverse=True):
            if model is None or model.summary.totalIterations > learner.max_iter:
                model = learner.fit(train_df, encoder, seed)
            models[learner] = model
        return models


@dataclass(frozen=True)
class Perceptron(Learner):
    """A multilayer perceptron with sigmoid hidden layers of equal width."""

    hidden_layers: int = 1
    hidden_units: int = 12
    max_iter: int = 60

    model_class = MultilayerPerceptronClassificationModel
    default_spec = STANDARDISED
    tuned_settings = ("hidden_layers", "hidden_units", "max_iter")

    def estimator(self, encoder: Encoder, seed: int) -> Estimator:
        hidden_sizes = [self.hidden_units] * self.hidden_layers
        return MultilayerPerceptronClassifier(
            layers=[encoder.width, *hidden_sizes, len(encoder.spec.classes)],
            maxIter=self.max_iter,
            seed=seed,
        )


def has_many_rows(encoder: Encoder) -> bool:
    """Return whether the dataset is large enough for forests to limit histogram size.

    Depends only on the row count, so reruns are reproducible.
    """
    return encoder.n_rows >= MANY_ROWS


def build_param_grid(kind: type[Learner], **choices: Sequence) -> tuple[Learner, ...]:
    """Build a learner for each hyperparameter combination. The first parameter varies slowest."""
    return tuple(
        kind(**dict(zip(choices, values))) for values in product(*choices.values())
    )


LEARNER_KINDS = {kind.__name__: kind for kind in (Forest, Softmax, Perceptron)}

# Default tuning grids. Ties are broken in favour of the earlier (smaller) value.
FOREST_GRID = build_param_grid(Forest, max_depth=(3, 5, 8), num_trees=(10, 50, 100))
SOFTMAX_GRID = build_param_grid(
    Softmax,
    max_iter=(10, 100, 1000),
    reg_param=(0.0, 0.05, 0.1),
    elastic_net=(0.0, 0.5, 1.0),
)

# Default forest for scoring without hyperparameter tuning.
SCORING_FOREST = Forest(max_depth=8, num_trees=50)
