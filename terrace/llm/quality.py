"""A document quality classifier: gradient-boosted trees with text statistics as the only features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from terrace.llm.boosting import GradientBoostedTrees, fit_boosted_trees
from terrace.llm.documents import doc_id
from terrace.llm.ragged import RaggedArray
from terrace.llm.tasks import apply_text_udf
from terrace.llm.text_statistics import text_statistics

QUALITY_THRESHOLD = 0.3


def _statistics_as_lists(texts: pa.Array) -> pa.Array:
    return RaggedArray.of_rows(text_statistics(texts)).as_lists()


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    n_trees: int = 80,
    max_depth: int = 4,
    learning_rate: float = 0.1,
) -> GradientBoostedTrees:
    """Train a ``quality`` classifier (1 good, 0 bad) on documents joined to labels by ``doc_id``.

    Null, invalid and conflicting labels are dropped. Documents that share an id are deduplicated
    to one example. With no training examples, the model always scores 0.5.

    Args:
        max_examples: Maximum number of labels to use, sampled by a hash of their ids. This bounds
            the broadcast and the training set regardless of corpus size.
    """
    sampled_labels = (
        labels.select(doc_id(), col("quality").cast("int"))
        .where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .where("label IN (0, 1)")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    statistics = apply_text_udf(
        docs.sparkSession, _statistics_as_lists, "array<double>"
    )
    examples = (
        docs.select(doc_id(), "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", statistics.alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    values = examples["statistics"].combine_chunks().flatten().to_numpy()
    features = values.reshape(len(examples), -1) if len(examples) else np.empty((0, 0))
    return fit_boosted_trees(
        features, examples["label"].to_numpy(), n_trees, max_depth, learning_rate
    )


def _score(docs: DataFrame, model: GradientBoostedTrees) -> Column:
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_statistics(texts)))

    return apply_text_udf(docs.sparkSession, predict_probabilities, "double")


def score_quality(docs: DataFrame, model: GradientBoostedTrees) -> DataFrame:
    """Return a ``score`` from 0 to 1 for every document, including empty ones. Does not shuffle."""
    return docs.select(doc_id(), _score(docs, model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: GradientBoostedTrees, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, preserving all columns."""
    return docs.where(_score(docs, model) >= threshold)
