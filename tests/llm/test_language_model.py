"""Tests for the language model's probabilities, gradients, token counts and held-out scores."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from terrace.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from terrace.llm.log_bilinear import LogBilinear, ModelConfig
from terrace.llm.ragged import RaggedArray
from tests.llm.corpus import documents, generate_words, with_edge_case_rows

MODEL = LogBilinear(
    1000 / np.arange(1, 41), ModelConfig(context=2, dimensions=4, noise_samples=3)
)


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def generate_markov_text(seed):
    """Generate words from a Markov chain in which each word has two possible successors."""
    rng, word_ids = random.Random(seed), [seed % 60]
    for _ in range(300):
        word_ids.append((7 * word_ids[-1] + rng.choice((1, 2))) % 60)
    return [f"w{word_id}" for word_id in word_ids]


def test_next_token_probabilities_sum_to_one():
    weights = np.random.default_rng(0).normal(size=MODEL.initial_weights().shape)
    sequences = RaggedArray.of_rows(
        np.array([[3, 17, next_token] for next_token in range(MODEL.tokens)])
    )
    assert np.exp(
        MODEL.log_probabilities(weights, sequences)[2::3]
    ).sum() == pytest.approx(1)


def test_noise_contrastive_gradient_matches_finite_difference():
    rng = np.random.default_rng(1)
    weights, direction = rng.normal(size=(2, len(MODEL.initial_weights())))
    contexts, targets, noise = (
        rng.integers(0, 40, size) for size in ((5, 6, 2), (5, 6), (5, 3))
    )

    def nce_objective(weights):
        input_embeddings, context_matrices, output_embeddings = np.split(
            weights.reshape(-1, 4), [41, 49]
        )
        predicted = input_embeddings[contexts].reshape(5, 6, 8) @ context_matrices
        predicted[..., 0] = 1
        target_logits = (output_embeddings[targets] * predicted).sum(axis=2) - math.log(
            3
        )
        noise_logits = predicted @ output_embeddings[noise].mT - math.log(3)
        return (
            -np.logaddexp(0, -target_logits).sum() - np.logaddexp(0, noise_logits).sum()
        )

    gradient = MODEL.gradient(weights, contexts, [(targets, noise)], np.ones((5, 6)))
    finite_difference = (
        nce_objective(weights + 1e-6 * direction)
        - nce_objective(weights - 1e-6 * direction)
    ) / 2e-6
    assert gradient @ direction == pytest.approx(finite_difference, rel=1e-4)


def test_counts_are_exact_for_tokens_outside_task_vocabulary(spark, as_if_large):
    texts = [" ".join(generate_words(n, 200, 400)).title() for n in range(30)]
    edge_cases = [
        f"{'y' * 100} É é",
        " unseen\x0bunseen " * 500,
        " ".join(generate_words(0, 300_000)),
    ]
    rows = with_edge_case_rows([*texts, *edge_cases])
    train_rows = rows[::2]
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    config = TrainingConfig(vector_tokens=20, listed_tokens=50, mixings=1)
    model = train_language_model(documents(spark, train_rows), config)
    assert (model.vocabulary.total, model.vocabulary.distinct) == (
        counts.total(),
        len(counts),
    )

    def build_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            np.count_nonzero(token_counts),
            pytest.approx(base_score, rel=1e-9),
        )

    def sort_records(records):
        return sorted(records, key=lambda record: (record[0] is None, *record[:3]))

    scored_rows = score_documents(documents(spark, rows), model).collect()
    assert sort_records(row[:4] for row in scored_rows) == sort_records(
        build_expected_row(*row) for row in rows
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_untrained_model_matches_unigram_baseline(spark):
    docs_df = documents(
        spark, [(n, " ".join(generate_words(n, 50, 100))) for n in range(9)]
    )
    model = train_language_model(
        docs_df.where("doc_id < 3"), TrainingConfig(vector_tokens=9, epochs=0)
    )
    for row in score_documents(docs_df, model).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-5)


def test_model_learns_word_order(spark):
    train_df = documents(
        spark,
        [(n, " ".join(generate_markov_text(n))) for n in range(3000)],
        partitions=2,
    )
    words = generate_markov_text(5000)
    held_out_df = documents(spark, [(0, " ".join(words)), (1, " ".join(sorted(words)))])
    original, reordered = sorted(
        score_documents(held_out_df, train_language_model(train_df)).collect()
    )
    assert original.perplexity < 4 and reordered.perplexity > 60
    assert original.base_score == pytest.approx(reordered.base_score)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(documents(spark, []))
    scored = score_documents(documents(spark, [(1, "a b")]), model).first()
    assert (scored.n_tokens, scored.n_known, scored.score) == (3, 0, pytest.approx(0))
