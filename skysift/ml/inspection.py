"""Model inspection: odds ratios, feature importances and regularisation paths."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skysift.functions.draws import DEFAULT_SEED
from skysift.ml.classifier import Classifier
from skysift.ml.encoder import Encoder
from skysift.ml.examples import cached_examples
from skysift.ml.features import STANDARDISED, FeatureSpec
from skysift.ml.learners import Softmax
from skysift.operators.frames import create_literal_df
from skysift.session import map_concurrently


def odds_ratios(spark: SparkSession, softmax: Classifier) -> DataFrame:
    """Return the exponentiated softmax coefficient for each class and numeric feature."""
    spec = softmax.encoder.spec
    weights = softmax.model.coefficientMatrix.toArray()[:, -len(spec.numeric) :]
    records = [
        {spec.target: name, "feature": feature, "odds_factor": math.exp(weight)}
        for name, class_weights in zip(spec.classes, weights)
        for feature, weight in zip(spec.numeric, class_weights)
    ]
    schema = f"`{spec.target}` string, feature string, odds_factor double"
    return create_literal_df(spark, records, schema)


def feature_importances(spark: SparkSession, forest: Classifier) -> DataFrame:
    """Return each numeric feature's impurity-based importance and its rank (``place``)."""
    names = forest.encoder.spec.numeric
    scores = dict(
        zip(names, forest.model.featureImportances.toArray()[-len(names) :].tolist())
    )
    ranked = [
        {
            "feature": name,
            "n_rows": forest.encoder.n_rows,
            "importance": scores[name],
            "place": rank,
        }
        for rank, name in enumerate(
            sorted(names, key=lambda name: (-scores[name], name)), 1
        )
    ]
    return create_literal_df(
        spark, ranked, "feature string, n_rows bigint, importance double, place int"
    )


def regularisation_path(
    df: DataFrame, learners: Sequence[Softmax], spec: FeatureSpec = STANDARDISED
) -> DataFrame:
    """Return the final objective value and number of non-zero coefficients for each penalty."""
    spark = df.sparkSession
    encoder = Encoder.fit(df, spec)
    distinct = {(learner.family, learner.max_iter): learner for learner in learners}
    with cached_examples(df, encoder, learners[0]) as train_df:

        def fit_and_summarise(learner: Softmax) -> dict:
            model = learner.fit(train_df, encoder, DEFAULT_SEED)
            return {
                "n_rows": encoder.n_rows,
                "objective": model.summary.objectiveHistory[-1],
                "n_weights": int((model.coefficientMatrix.toArray() != 0).sum()),
            }

        results = dict(
            zip(distinct, map_concurrently(spark, fit_and_summarise, distinct.values()))
        )
    records = [
        learner.settings | results[learner.family, learner.max_iter]
        for learner in learners
    ]
    schema = "reg_param double, elastic_net double, n_rows bigint, objective double, n_weights int"
    return create_literal_df(spark, records, schema)
