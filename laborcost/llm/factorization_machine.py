"""A second-order factorisation machine for binary classification (Rendle 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from laborcost.llm.arrays import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class SparseRows:
    """Sparse feature rows in a CSR-like layout. Rows must be non-empty and have no duplicate features."""

    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        entries = concat_ranges(
            lengths_to_offsets(self.sizes)[indices], self.sizes[indices]
        )
        return SparseRows(
            self.sizes[indices], self.features[entries], self.values[entries]
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum the entries of each row along the last axis."""
        return np.add.reduceat(
            entry_values, lengths_to_offsets(self.sizes)[:-1], axis=-1
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """Predicts sigmoid(bias + sum of w[i] x[i] + sum over i < j of <v[i], v[j]> x[i] x[j]).

    Attributes:
        weights: Linear weights w, one per feature.
        factors: Latent factors v, one column per feature.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, computing pairwise interactions in linear time as (squared sum - sum of squares) / 2."""
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = rows.sums(terms)
        interactions = (
            np.square(sums).sum(axis=0) - rows.sums(np.einsum("fe,fe->e", terms, terms))
        ) / 2
        logits = self.bias + (
            rows.sums(self.weights[rows.features] * rows.values) + interactions
        ).astype(np.float64)
        return (1 + np.tanh(logits / 2)) / 2, terms, sums

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        num_features: int,
        *,
        rank: int = 8,
        epochs: int = 2,
        min_steps: int = 200,
        batch_size: int = 64,
        learning_rate: float = 0.1,
        penalty: float = 0.01,
        seed: int = 0,
    ) -> FactorizationMachine:
        """Minimise L2-regularised logistic loss with AdaGrad. With no training examples, every probability is 0.5."""
        rng = np.random.default_rng(seed)
        parameters = np.zeros((1 + rank, num_features), np.float32)
        bias = float(np.log((1 + labels.sum()) / (1 + (~labels).sum())))
        if not len(labels):
            return cls(bias, parameters[0], parameters[1:])
        seen_features = np.flatnonzero(np.bincount(rows.features))
        parameters[1:, seen_features] = rng.normal(0, 0.01, (rank, len(seen_features)))
        # Initialise the AdaGrad accumulator above zero so that rare features do not take full-size steps.
        squared_grad_sums = np.full(parameters.shape, 0.01, np.float32)
        num_epochs = max(epochs, -(-min_steps * batch_size // len(labels)))
        order = np.concatenate(
            [rng.permutation(len(labels)) for _ in range(num_epochs)]
        )
        for batch_indices in np.array_split(order, max(len(order) // batch_size, 1)):
            batch = rows.take(batch_indices)
            probabilities, terms, sums = cls(
                bias, parameters[0], parameters[1:]
            )._forward(batch)
            errors = (probabilities - labels[batch_indices]) / len(batch_indices)
            linear_grads = np.repeat(errors, batch.sizes) * batch.values
            feature_ids, inverse = np.unique(batch.features, return_inverse=True)
            entry_grads = [
                linear_grads,
                *(linear_grads * (np.repeat(sums, batch.sizes, axis=1) - terms)),
            ]
            gradient = (
                np.stack([np.bincount(inverse, grad) for grad in entry_grads])
                + penalty * parameters[:, feature_ids]
            )
            squared_grad_sums[:, feature_ids] += np.square(gradient)
            parameters[:, feature_ids] -= (
                learning_rate * gradient / np.sqrt(squared_grad_sums[:, feature_ids])
            )
            bias -= learning_rate * float(errors.sum())
        return cls(bias, parameters[0], parameters[1:])
