"""A factorization machine for binary classification (Rendle, 2010): linear weights plus pairwise interactions.

Rows stay sparse and each training step updates only the features in its batch, so it scales to millions of features.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickloom.llm.runs import lengths_to_offsets, concat_ranges

_BATCH_ROWS = 256
_LEARNING_RATE = 0.03
_LINEAR_PENALTY = 1.0
_FACTOR_PENALTY = 5.0
# For a feature in n rows, the factor gradient scales with sqrt(n) for spurious interactions and with n for real ones.
# A penalty on the factor norm that scales with sqrt(n) (a group lasso, smoothed near zero) separates the two.
_LENGTH_PENALTY = 0.5
_LENGTH_ROUNDING = 0.05
# A feature in this many rows gets half the factor prior scale of a frequent one, to avoid overfitting single rows.
_HALF_SUPPORT_ROWS = 10


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format: feature indices, non-zero values and row offsets."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at ``row_indices``."""
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entries = concat_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            self.features[entries].astype(np.intp),
            self.values[entries],
            lengths_to_offsets(lengths),
        )

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``entries``, which must be aligned with ``values``."""
        non_empty = np.flatnonzero(np.diff(self.bounds))
        sums = np.zeros(len(self.bounds) - 1, entries.dtype)
        sums[non_empty] = np.add.reduceat(entries, self.bounds[non_empty])
        return sums

    def renumbered(self, num_features: int) -> tuple[np.ndarray, "SparseRows"]:
        """Return the distinct features present, and the rows with each feature remapped to its index among them."""
        is_active = np.zeros(num_features, bool)
        local_indices = np.empty(num_features, np.intp)
        is_active[self.features] = True
        active = np.flatnonzero(is_active)
        local_indices[active] = np.arange(len(active))
        return active, self._replace(features=local_indices[self.features])


class FactorizationMachine(NamedTuple):
    """A model in which the interaction weight of two features is the dot product of their rows in ``factors``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        prior_scales: np.ndarray,
        feature_counts: np.ndarray,
        rank: int,
        steps: int,
    ) -> "FactorizationMachine":
        """Minimize the logistic loss, weighted by ``sample_weights``, with sparse Adam. Training is deterministic.

        The linear weights have Gaussian priors with standard deviations ``prior_scales``. ``feature_counts`` is the
        number of rows containing each feature; the weight and factors of an unseen feature stay zero.
        """
        rng = np.random.default_rng(0)
        num_features = len(prior_scales)
        row_weights = sample_weights / sample_weights.sum()
        class_prior = (len(labels) * (row_weights @ labels) + 0.5) / (len(labels) + 1)
        prior_scales = prior_scales.astype(np.float32)
        feature_counts = feature_counts.astype(np.float32)
        supports = feature_counts / (feature_counts + _HALF_SUPPORT_ROWS)
        # Store each feature's weight and factors contiguously so that a step fetches them together.
        params = rng.standard_normal((num_features, 1 + rank), np.float32)
        params *= 0.01 * supports[:, None]
        params[:, 0] = 0
        bias = np.full((1, 1), np.log(class_prior / (1 - class_prior)), np.float32)
        bias_adam = _SparseAdam(bias)
        params_adam = _SparseAdam(params)
        last_steps = np.zeros(num_features, np.float32)
        for step, (batch_indices, batch_weights) in enumerate(
            _iter_minibatches(row_weights, steps, rng), 1
        ):
            active, batch = rows.take(batch_indices).renumbered(num_features)
            batch_params = params.take(active, axis=0)
            prior_scale = prior_scales[active]
            support = supports[active]
            submodel = cls(bias[0], batch_params[:, 0], batch_params[:, 1:])
            bias_grad, params_grad = submodel._gradients(
                batch, labels[batch_indices], batch_weights
            )
            # Lazy regularization: also apply the penalty for the steps in which a feature was not updated.
            penalty_scale, last_steps[active] = (step - last_steps[active]) / len(
                labels
            ), step
            norms = np.sqrt(submodel._squared_lengths()) + _LENGTH_ROUNDING
            factor_penalty = (
                _FACTOR_PENALTY / support**2
                + _LENGTH_PENALTY * np.sqrt(feature_counts[active]) / norms
            )
            params_grad += (
                _stack_weights_and_factors(
                    penalty_scale * _LINEAR_PENALTY / prior_scale**2,
                    penalty_scale * factor_penalty,
                    rank,
                )
                * batch_params
            )
            lr = (
                _LEARNING_RATE
                * (1 - step / (steps + 1))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            bias_adam.move(np.arange(1), bias_grad, lr)
            params_adam.move(
                active,
                params_grad,
                _stack_weights_and_factors(lr * prior_scale, lr * 0.3 * support, rank),
            )
        return cls(bias[0], params[:, 0].copy(), params[:, 1:].copy())

    def predict(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        active, rows = rows.renumbered(len(self.weights))
        submodel = FactorizationMachine(
            self.bias, self.weights[active], self.factors.take(active, axis=0)
        )
        return submodel._forward(rows)[0]

    def _squared_lengths(self) -> np.ndarray:
        return np.einsum("ij,ij->i", self.factors, self.factors)

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the predicted probabilities and the dot products of the rows with each factor column."""
        features, x, _ = rows
        products = [rows.sums(column.take(features) * x) for column in self.factors.T]
        interactions = sum(product**2 for product in products) - rows.sums(
            self._squared_lengths().take(features) * x**2
        )
        logits = (
            self.bias + rows.sums(self.weights.take(features) * x) + interactions / 2
        )
        return np.exp(-np.logaddexp(0, -logits.astype(np.float64))), products

    def _gradients(
        self, rows: SparseRows, labels: np.ndarray, row_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bias gradient and a matrix of each feature's weight gradient followed by its factor gradients."""
        (features, x, offsets), num_features = rows, len(self.weights)
        probabilities, products = self._forward(rows)
        errors = (probabilities - labels) * row_weights
        lengths = np.diff(offsets)
        x = x.astype(np.float64)
        params_grad = np.empty((num_features, 1 + len(products)), np.float32)
        for column, product in enumerate([1, *products]):
            params_grad[:, column] = np.bincount(
                features, (errors * product).repeat(lengths) * x, num_features
            )
        self_interactions = np.bincount(
            features, errors.repeat(lengths) * x**2, num_features
        ).astype(np.float32)
        params_grad[:, 1:] -= self_interactions[:, None] * self.factors
        return errors.sum(keepdims=True), params_grad


class _SparseAdam:
    """An Adam optimizer that updates selected parameter rows in place. Other rows and their moments are unchanged."""

    def __init__(self, params: np.ndarray):
        self._tables = (params, np.zeros_like(params), np.zeros_like(params))

    def move(
        self,
        row_indices: np.ndarray,
        gradient: np.ndarray,
        learning_rates: np.ndarray | float,
    ) -> None:
        params, first_moment, second_moment = subsets = [
            table.take(row_indices, axis=0) for table in self._tables
        ]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        params -= learning_rates * first_moment / (np.sqrt(second_moment) + 1e-8)
        for table, subset in zip(self._tables, subsets):
            table[row_indices] = subset


def _iter_minibatches(
    row_weights: np.ndarray, steps: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each step's row indices and weights. Every row is sampled in proportion to its weight, at least once."""
    repeats = np.ceil(row_weights * steps * _BATCH_ROWS).astype(np.int64)
    shuffled_indices = rng.permutation(np.repeat(np.arange(len(row_weights)), repeats))
    for step in range(steps):
        row_indices, counts = np.unique(
            shuffled_indices[step::steps], return_counts=True
        )
        yield row_indices, counts * steps * row_weights[row_indices] / repeats[
            row_indices
        ]


def _stack_weights_and_factors(
    weight_values: np.ndarray, factor_values: np.ndarray, rank: int
) -> np.ndarray:
    """Build a matrix with one column of ``weight_values`` followed by ``rank`` columns of ``factor_values``."""
    stacked = factor_values[:, None].repeat(1 + rank, axis=1)
    stacked[:, 0] = weight_values
    return stacked
