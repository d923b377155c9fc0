"""Tests for boosted trees, text features and quality classification on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from terrace.llm import queries
from terrace.llm.boosting import fit_boosted_trees
from terrace.llm.quality import drop_low_quality, score_quality, train_quality_model
from terrace.llm.text_statistics import text_statistics
from terrace.queries.common import load
from tests.comparing import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_edge_case_rows,
)


def test_boosted_trees_learn_interaction_and_match_recursive_traversal():
    rows = np.random.default_rng(0).normal(size=(4000, 3))
    labels = (rows[:, 0] > 0.5) ^ (rows[:, 1] > -0.3)
    model = fit_boosted_trees(
        rows[:3000], labels[:3000], trees=40, depth=3, learning_rate=0.3
    )
    assert np.mean((model.probabilities(rows[3000:]) > 0.5) == labels[3000:]) > 0.97

    def traverse(row, tree, node=0):
        if node >= 7:
            return model.leaves[tree, node - 7]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return traverse(row, tree, 2 * node + (2 if goes_right else 1))

    log_odds = np.array(
        [sum(traverse(row, tree) for tree in range(40)) for row in rows[:20]]
    )
    expected = 1 / (1 + np.exp(-model.prior - log_odds))
    assert model.probabilities(rows[:20]) == pytest.approx(expected)


def test_text_statistics_are_finite_and_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["a a\na a", "a", "", "\n", ""]
    batch_stats = text_statistics(pa.array(texts))
    assert np.isfinite(batch_stats).all()
    assert (
        batch_stats == np.vstack([text_statistics(pa.array([text])) for text in texts])
    ).all()


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.quality_scores(spark, data_dir).join(
        load(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.where("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.98 and positive_rates[0] < 0.3


def test_handles_edge_case_rows_and_labels(spark):
    texts = [
        ("!! " if n % 4 == 0 else " ").join(generate_words(n, 80)) for n in range(200)
    ]
    rows = with_edge_case_rows([*texts, " ".join(generate_words(0, 300_000))])
    docs_df = documents(spark, rows)
    label_rows = [(n, int(n % 4 > 0)) for n in range(100)] + [
        (None, 1),
        (2, None),
        (3, 0),
        (5, 7),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, quality int")
    model = train_quality_model(docs_df, labels_df, max_examples=80)
    scores = score_quality(docs_df, model).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    unlabelled_df = docs_df.where("doc_id BETWEEN 100 AND 199")
    assert to_multiset(drop_low_quality(unlabelled_df, model)) == to_multiset(
        unlabelled_df.where("doc_id % 4 > 0")
    )
    model_without_labels = train_quality_model(docs_df, labels_df.limit(0))
    assert {
        row.score for row in score_quality(docs_df, model_without_labels).collect()
    } == {0.5}
