"""Jobs that train a model, save it with its holdout metrics, and score every example.

``models`` is a registry table with one row per training run, pointing to the saved model's folder.
"""

import uuid
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from terrace.customers import CUSTOMERS
from terrace.functions.literals import create_literal_df
from terrace.operators import learning
from terrace.operators.cleanse import clean
from terrace.operators.examples import (
    LabelledDataset,
    build_deactivation_examples,
    build_match_examples,
)
from terrace.plans.master_data import REVIEW_COLUMNS
from terrace.plans.outcome import Outcome, finish
from terrace.sources.filesystem import ScratchDirectory
from terrace.sources.inputs import BatchInputs, Source
from terrace.sources.versioned import Location, open_table

_TRAINING_COLUMNS = {
    "model_folder": "string",
    "positives": "bigint",
    "negatives": "bigint",
    "area_under_roc": "double",
}


def _train_and_score(
    job: str,
    examples: LabelledDataset,
    score_col: str,
    models: Location,
    scores: Location,
    **parse_error_counts: int,
) -> Outcome:
    spark = examples.rows.sparkSession
    registry = open_table(spark, models)
    scores_table = open_table(spark, scores)
    model_metadata = {"model_folder": f"model-{uuid.uuid4().hex}"}
    model_path = registry.path_of(model_metadata["model_folder"])
    with ScratchDirectory(spark) as scratch:
        examples_df = scratch.store(examples.rows)
        learning.train(examples_df, examples.features, examples.label, scratch).save(
            model_path
        )
        # Reload the saved model for scoring. A freshly trained model references its SparkSession,
        # which cannot be serialized to executors.
        scored_df = learning.score(
            PipelineModel.load(model_path), examples_df, score_col
        )
        staged = scores_table.stage(scored_df.drop(*examples.features))
    metrics = learning.evaluate_holdout(staged.rows, examples.label, score_col)
    registry.append(
        create_literal_df(spark, [model_metadata | metrics], _TRAINING_COLUMNS),
        details=model_metadata,
    )
    return finish(
        job,
        scores_table.read(scores_table.publish(staged, details=model_metadata).version),
        **metrics,
        **parse_error_counts,
    )


def load_model(
    spark: SparkSession, models: Location, version: int | None = None
) -> PipelineModel:
    """Load a saved model, the latest by default, for use with ``learning.score``."""
    registry = open_table(spark, models)
    return PipelineModel.load(
        registry.path_of(registry.commit_of(version).details["model_folder"])
    )


def train_match_model(
    spark: SparkSession,
    silver: Source,
    reviews: Source,
    models: Location,
    scores: Location,
) -> Outcome:
    """Train an account-matching model on labelled reviews and score all reviews, including open ones."""
    job = "train_match_model"
    with BatchInputs(spark) as inputs, ScratchDirectory(spark) as scratch:
        customers_df = inputs.rows(silver, CUSTOMERS.columns)
        examples = build_match_examples(
            customers_df, inputs.rows(reviews, REVIEW_COLUMNS), scratch
        )
        return _train_and_score(
            job, examples, "match_score", models, scores, **inputs.lost
        )


def train_deactivation_model(
    spark: SparkSession,
    silver: Source,
    later_extract: Source,
    models: Location,
    scores: Location,
    as_of: date,
) -> Outcome:
    """Train a deactivation model on labels from a later extract and score all active customers."""
    job = "train_deactivation_model"
    with BatchInputs(spark) as inputs:
        later_df = clean(inputs.rows(later_extract, CUSTOMERS.columns), CUSTOMERS)
        examples = build_deactivation_examples(
            inputs.rows(silver, CUSTOMERS.columns), later_df, as_of
        )
        return _train_and_score(
            job, examples, "risk_score", models, scores, **inputs.lost
        )
