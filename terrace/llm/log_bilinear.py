"""A class-factored log-bilinear language model, trained with noise-contrastive estimation (NCE).

Based on Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language
models" (ICML 2012). Context token embeddings are projected through position-specific matrices to
predict a vector, whose dot product with an output embedding is added to that output's unigram
log-probability. As in Botha and Blunsom (ICML 2014), the model predicts a token class and then a
token within it, so the cost of exact normalisation is about the square root of the vocabulary size.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from terrace.llm.ragged import RaggedArray, concat_ranges, local_indices

_GROUP_TOKENS = 32
_STEP_GROUPS = 256
_SCORING_BATCH_ROWS = 2048


@dataclass(frozen=True)
class ModelConfig:
    """Model and training hyperparameters.

    Attributes:
        context: Number of preceding tokens used to predict the next one.
        dimensions: Embedding size. The first dimension is constant in predictions and acts as a bias.
        noise_samples: Number of noise samples from the unigram distribution per target.
    """

    context: int = 3
    dimensions: int = 16
    noise_samples: int = 8
    learning_rate: float = 0.2


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    width = table.shape[1]
    flat_indices = rows.reshape(-1, 1) * width + np.arange(width)
    np.add.at(table.reshape(-1), flat_indices.ravel(), updates.ravel())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class LogBilinear:
    """Scoring and training over token ids 0, 1, ... Weights are passed in as one flat vector."""

    def __init__(self, counts: np.ndarray, config: ModelConfig):
        """``counts`` must be positive, and tokens of similar frequency should have adjacent ids."""
        self.shape, self.tokens = config, len(counts)
        mass = np.sqrt(counts)
        bins = (np.cumsum(mass) - mass) * np.sqrt(len(counts) / 2) // mass.sum()
        _, class_starts, self._class_of = np.unique(
            bins, return_index=True, return_inverse=True
        )
        self._class_offsets = np.append(class_starts, len(counts))
        self._cumulative = np.concatenate(([0], np.cumsum(counts) / counts.sum()))
        # Outputs are indexed with tokens first, followed by classes.
        frequencies = (
            np.concatenate((counts, np.add.reduceat(counts, class_starts)))
            / counts.sum()
        )
        self._log_unigram = np.log(frequencies).astype(np.float32)
        self._heights = (
            len(counts) + 1,
            config.context * config.dimensions,
            len(frequencies),
        )

    def _tables(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return views of input embeddings (padding last), context matrices and output embeddings."""
        return np.split(
            weights.reshape(-1, self.shape.dimensions), np.cumsum(self._heights[:2])
        )

    def initial_weights(self) -> np.ndarray:
        """Return weights that make the model equivalent to the unigram model."""
        weights = np.zeros(sum(self._heights) * self.shape.dimensions, np.float32)
        input_emb, matrices, _ = self._tables(weights)
        input_emb[:] = np.random.default_rng(0).normal(0, 0.1, input_emb.shape)
        matrices[:] = np.tile(np.eye(self.shape.dimensions), (self.shape.context, 1))
        return weights

    def _contexts(self, texts: RaggedArray) -> np.ndarray:
        padded, starts = texts.spaced(self.shape.context, self.tokens)
        windows = np.lib.stride_tricks.sliding_window_view(padded, self.shape.context)
        return windows[concat_ranges(starts - self.shape.context, texts.lengths)]

    def _predict(
        self, weights: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        input_emb, matrices, _ = self._tables(weights)
        context_emb = input_emb.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = context_emb @ matrices
        predicted[:, 0] = 1
        return context_emb, predicted

    def _by_class(self, tokens: np.ndarray) -> RaggedArray:
        """Group token positions by class."""
        classes = self._class_of.astype(np.uint16)[tokens]
        sizes = np.bincount(classes, minlength=len(self._class_offsets) - 1)
        return RaggedArray.of_lengths(np.argsort(classes, kind="stable"), sizes)

    def log_probabilities(self, weights: np.ndarray, texts: RaggedArray) -> np.ndarray:
        """Return each token's exactly normalised natural log-probability given its context."""
        contexts = self._contexts(texts)
        output_emb = self._tables(weights)[2]

        def log_prob(
            first: int, end: int, predicted: np.ndarray, targets: np.ndarray
        ) -> np.ndarray:
            logits = output_emb[first:end] @ predicted.T
            logits += self._log_unigram[first:end, None]
            logits -= logits.max(axis=0)
            target_logits = logits[targets - first, np.arange(len(predicted))]
            return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

        result = np.empty(len(contexts))
        classes = zip(
            self._by_class(texts.values), pairwise(self._class_offsets), strict=True
        )
        for output_id, (positions, (first, end)) in enumerate(classes, self.tokens):
            for start in range(0, len(positions), _SCORING_BATCH_ROWS):
                rows = positions[start : start + _SCORING_BATCH_ROWS]
                _, predicted = self._predict(weights, contexts.take(rows, axis=0))
                class_logp = log_prob(
                    self.tokens, len(output_emb), predicted, np.int64(output_id)
                )
                result[rows] = class_logp + log_prob(
                    first, end, predicted, texts.values[rows]
                )
        return result

    def _groups(self, tokens: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Split positions into shuffled single-class groups that share noise, padded with -1."""
        by_class = self._by_class(tokens)
        n_groups = -(-by_class.lengths // _GROUP_TOKENS)
        class_ids = by_class.owners
        columns, rows = np.divmod(local_indices(by_class.lengths), n_groups[class_ids])
        groups = np.full((n_groups.sum(), _GROUP_TOKENS), -1)
        groups[(np.cumsum(n_groups) - n_groups)[class_ids] + rows, columns] = (
            by_class.values
        )
        return rng.permutation(groups)

    def _noise(
        self, first: np.ndarray, end: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Draw noise samples from the unigram distribution restricted to each token range."""
        low = self._cumulative[first, None]
        high = self._cumulative[end, None]
        samples = rng.uniform(low, high, (len(first), self.shape.noise_samples))
        return (
            np.minimum(
                np.searchsorted(self._cumulative, samples, "right"), end[:, None]
            )
            - 1
        )

    def gradient(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        nce_samples: list[tuple[np.ndarray, np.ndarray]],
        mask: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood with respect to the weights.

        Args:
            contexts: Context tokens for each group and position.
            nce_samples: Pairs of targets (per group and position) and noise samples (per group).
            mask: 1 for each group and position that holds a token, 0 for padding.
        """
        grad = np.zeros_like(weights)
        (_, matrices, output_emb), table_grads = self._tables(weights), self._tables(
            grad
        )
        context_emb, predicted = self._predict(weights, contexts.reshape(mask.size, -1))
        predicted = predicted.reshape(*mask.shape, -1)
        pred_grad = np.zeros_like(predicted)
        log_k = np.float32(np.log(self.shape.noise_samples))
        for targets, noise in nce_samples:
            target_emb = output_emb.take(targets, axis=0)
            noise_emb = output_emb.take(noise, axis=0)
            target_error = (
                _sigmoid(log_k - np.einsum("gpd,gpd->gp", target_emb, predicted)) * mask
            )
            noise_error = _sigmoid(predicted @ noise_emb.mT - log_k) * mask[..., None]
            pred_grad += target_error[..., None] * target_emb - noise_error @ noise_emb
            _scatter_add_rows(
                table_grads[2], targets, target_error[..., None] * predicted
            )
            _scatter_add_rows(table_grads[2], noise, -noise_error.mT @ predicted)
        pred_grad = pred_grad.reshape(len(context_emb), -1)
        pred_grad[:, 0] = 0
        table_grads[1][:] = context_emb.T @ pred_grad
        _scatter_add_rows(table_grads[0], contexts, pred_grad @ matrices.T)
        return grad

    def learn(
        self,
        weights: np.ndarray,
        grad_sq_sum: np.ndarray,
        texts: RaggedArray,
        rng: np.random.Generator,
    ) -> None:
        """Run one epoch of AdaGrad over the texts.

        Args:
            grad_sq_sum: Accumulated squared gradients for each row of the weight tables. Updated
                in place, like the weights.
        """
        contexts = self._contexts(texts)
        groups = self._groups(texts.values, rng)
        for start in range(0, len(groups), _STEP_GROUPS):
            positions = groups[start : start + _STEP_GROUPS]
            tokens = texts.values[positions]
            classes, ends = self._class_of[tokens], np.full(len(tokens), self.tokens)
            first, end = (
                self._class_offsets[classes[:, 0] + offset] for offset in (0, 1)
            )
            noise_classes = self._class_of[self._noise(0 * ends, ends, rng)]
            nce_samples = [
                (self.tokens + classes, self.tokens + noise_classes),
                (tokens, self._noise(first, end, rng)),
            ]
            mask = (positions >= 0).astype(np.float32)
            grad = self.gradient(
                weights, contexts.take(positions, axis=0), nce_samples, mask
            )
            grad = grad.reshape(len(grad_sq_sum), -1)
            grad_sq_sum += np.einsum("rd,rd->r", grad, grad)
            weights += (
                grad * (self.shape.learning_rate / np.sqrt(grad_sq_sum + 1))[:, None]
            ).ravel()
