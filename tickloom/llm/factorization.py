"""A second-order factorization machine on binary features (Rendle, "Factorization Machines", 2010)."""

from dataclasses import dataclass

import numpy as np

from tickloom.llm.arrays import expand_ranges


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a factorization machine.

    Penalties are in units of one example's log loss. ``dropout`` is the initial feature dropout rate, which teaches
    the model to predict a label from partial evidence. It decays to zero, so the last third of the steps train on
    complete examples, matching inference.
    """

    rank: int = 8
    steps: int = 300
    batch_size: int = 512
    learning_rate: float = 1.0
    factor_learning_rate: float = 0.2
    weight_penalty: float = 0.03
    factor_penalty: float = 0.5
    dropout: float = 0.7
    seed: int = 0


@dataclass
class FactorizationMachine:
    """The margin of a row is ``bias + sum(w[i]) + sum(v[i] . v[j])`` over its features i and their pairs i < j.

    Input is in sparse coordinate (COO) format: two parallel arrays that list each (row, feature) pair once.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def forward(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probability and factor sum. Squaring the sum gives pairwise interactions in linear time."""
        factor_sums = np.stack(
            [np.bincount(rows, factor[features], n_rows) for factor in self.factors]
        )
        unary_terms = self.weights - 0.5 * np.square(self.factors).sum(axis=0)
        margins = (
            self.bias
            + np.bincount(rows, unary_terms[features], n_rows)
            + 0.5 * np.square(factor_sums).sum(axis=0)
        )
        return np.exp(-np.logaddexp(0, -margins)), factor_sums


def fit_factorization_machine(
    offsets: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    config: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Minimise log loss with proximal AdaGrad. The features of example i are ``features[offsets[i]:offsets[i + 1]]``.

    A lasso penalty on weights and a group lasso on factors leave most features at exactly zero. Without them,
    the small weights of thousands of benign terms would accumulate in a long text.
    """
    rng = np.random.default_rng(config.seed)
    n_examples = len(labels)
    n_positives = labels.sum()
    initial_factors = rng.normal(0, 0.03, (config.rank, n_features))
    model = FactorizationMachine(
        bias=float(np.log((n_positives + 1) / (n_examples - n_positives + 2))),
        weights=np.zeros(n_features),
        factors=np.zeros_like(initial_factors),
    )
    if not n_features:
        return model

    batch_size = min(n_examples, config.batch_size)
    batch_fraction = batch_size / n_examples
    bias_sq_grad_sum = 1.0
    weight_sq_grad_sum = np.ones(n_features)
    factor_sq_grad_sum = np.ones(n_features)
    for dropout in np.linspace(config.dropout, -config.dropout / 2, config.steps):
        if dropout > 0:
            # All-zero factors have no gradient, so reinitialize them during the dropout phase to let them learn.
            is_zero = ~model.factors.any(axis=0)
            model.factors[:, is_zero] = initial_factors[:, is_zero]
        batch = rng.choice(n_examples, batch_size, replace=False)
        rows, positions = expand_ranges(offsets[batch], offsets[batch + 1])
        keep_mask = rng.random(len(positions), np.float32) >= dropout
        rows, batch_features = rows[keep_mask], features[positions[keep_mask]].astype(
            np.intp
        )
        probabilities, factor_sums = model.forward(rows, batch_features, batch_size)
        errors = probabilities - labels[batch]
        weight_grad = np.bincount(batch_features, errors[rows], n_features)
        factor_grad = np.stack(
            [
                np.bincount(batch_features, row_grads[rows], n_features)
                for row_grads in errors * factor_sums
            ]
        )
        factor_grad = factor_grad - model.factors * weight_grad

        bias_sq_grad_sum += errors.sum() ** 2
        model.bias -= config.learning_rate * errors.sum() / np.sqrt(bias_sq_grad_sum)

        weight_sq_grad_sum += np.square(weight_grad)
        step_size = config.learning_rate / np.sqrt(weight_sq_grad_sum)
        updated = model.weights - step_size * weight_grad
        model.weights = _soft_threshold(
            updated, np.abs(updated), step_size * batch_fraction * config.weight_penalty
        )

        factor_sq_grad_sum += np.square(factor_grad).mean(axis=0)
        step_size = config.factor_learning_rate / np.sqrt(factor_sq_grad_sum)
        updated = model.factors - step_size * factor_grad
        model.factors = _soft_threshold(
            updated,
            np.linalg.norm(updated, axis=0),
            step_size * batch_fraction * config.factor_penalty,
        )
    return model


def _soft_threshold(
    values: np.ndarray, norms: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    return values * np.maximum(0, 1 - threshold / np.maximum(norms, 1e-12))
