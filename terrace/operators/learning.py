"""Train a small Spark ML binary classifier and evaluate it on a holdout set.

Examples have feature columns, a boolean label (null if unknown) and an ``is_holdout`` flag.
String features are treated as categorical and hashed, so the model has a fixed size and no
category vocabulary needs to be collected.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, isnotnull

from terrace.functions.literals import create_literal_df
from terrace.sources.filesystem import ScratchDirectory

IS_HOLDOUT = "is_holdout"

_HOLDOUT_MODULUS = 5
_NUM_HASH_FEATURES = 2**14
_MAX_ITERATIONS = 30
_SCORE_BINS = 10_000

# Precision of the Gaussian prior on each weight. Its effect shrinks as the training set grows.
_PRIOR_PRECISION = 2.0


def held_out(identifier: Column) -> Column:
    """Flag every fifth id as holdout, so the split is deterministic across runs."""
    return identifier % _HOLDOUT_MODULUS == 0


def train(
    examples: DataFrame, features: Sequence[str], label: str, scratch: ScratchDirectory
) -> PipelineModel:
    """Fit a regularised logistic regression to the labelled examples outside the holdout.

    Identical examples are aggregated into weighted rows, so each is read only once per iteration.
    """
    training_set = examples.where(~col(IS_HOLDOUT) & isnotnull(label))
    # Add one featureless example per class so the fit is well defined when a class is missing.
    pseudo_examples = create_literal_df(
        scratch.spark, [{"label": 0}, {"label": 1}], {"label": "double"}
    )
    observation = Observation()
    weighted = scratch.store(
        training_set.select(*features, col(label).cast("double").alias("label"))
        .unionByName(pseudo_examples, allowMissingColumns=True)
        .groupBy(*features, "label")
        .count()
        .observe(observation, F.sum("count").alias("examples"))
    )
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / observation.get["examples"],
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted)


def score(model: PipelineModel, examples: DataFrame, score_column: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``score_column``."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(examples).select(
        *examples.columns, probability.alias(score_column)
    )


def evaluate_holdout(
    scored: DataFrame, label: str, score_column: str
) -> dict[str, float | None]:
    """Return ``positives``, ``negatives`` and ``area_under_roc`` for the holdout set.

    The AUC is None unless both classes are present. Scores are grouped into a fixed number of
    bins to avoid sorting the examples.
    """
    bins = (
        scored.where(col(IS_HOLDOUT) & col(label).isNotNull())
        .groupBy(floor(col(score_column) * _SCORE_BINS))
        .agg(count_if(label), count_if(~col(label)))
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(bins.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return {"positives": positives, "negatives": negatives, "area_under_roc": auc}
