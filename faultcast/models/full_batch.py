"""Full-batch training on the exact gradient over the training set, so results are independent of row order."""

from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np

from faultcast.models.network import Adam, Architecture, sigmoid
from faultcast.models.shards import Chunks
from faultcast.models.store import Model
from faultcast.models.training import TrainingData

_CONVERGENCE_TOLERANCE = 1e-13
_MAX_PASSES = 200


class TrainingStep(NamedTuple):
    model: Model
    train_loss: float
    validation_loss: float | None


def _loss_and_gradient(data: TrainingData, model: Model) -> tuple[float, np.ndarray]:
    architecture = model.architecture
    parameters = model.parameters
    loss = data.cross_entropy

    def sum_loss_terms(chunks: Chunks) -> np.ndarray:
        terms = (
            np.append(*architecture.loss_and_gradient(parameters, x, y, loss))
            for x, y in chunks
        )
        return sum(terms, np.zeros(1 + len(parameters)))

    mean = data.train.mean(sum_loss_terms)
    return float(mean[0]), mean[1:]


def fine_tune_classifier(
    model: Model, data: TrainingData, n_updates: int, lr: float
) -> Iterator[TrainingStep]:
    """Yield the initial classifier, then the result of each Adam update on the class-weighted training loss."""
    optimiser = Adam.starting_at(model.parameters)
    for _ in range(n_updates + 1):
        model = replace(model, parameters=optimiser.parameters)
        train_loss, gradient = _loss_and_gradient(data, model)
        validation_loss = data.validation.mean_loss(
            model.architecture, model.parameters, data.cross_entropy
        )
        yield TrainingStep(model, train_loss, validation_loss)
        optimiser.update(gradient, lr)


def fit_linear_classifier(data: TrainingData, penalty: float) -> tuple[Model, float]:
    """Fit class-weighted logistic regression and return it with its final objective. Both classes must be present.

    The objective is the mean loss plus an L2 term: ``penalty`` times the squared weights, excluding the intercept.
    With a few dozen features Newton's method is cheap and needs about ten scans where L-BFGS needs a
    hundred.
    """
    loss = data.cross_entropy
    n_params = len(data.train.scaler.features) + 1
    penalties = np.append(np.full(n_params - 1, penalty), 0.0)

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the objective value, gradient and Hessian at ``weights``."""

        def sum_loss_terms(chunks: Chunks) -> np.ndarray:
            total = np.zeros(1 + n_params + n_params * n_params)
            for x, y in chunks:
                design = np.column_stack([x, np.ones(len(x))])
                logits = design @ weights
                value, logit_grad = loss(logits[:, None], x, y)
                curvature = loss.row_weights(y) * sigmoid(logits) * sigmoid(-logits)
                total += np.concatenate(
                    [
                        [value],
                        logit_grad[:, 0] @ design,
                        ((design.T * curvature) @ design).ravel(),
                    ]
                )
            return total

        value, gradient, hessian = np.split(
            data.train.mean(sum_loss_terms), [1, 1 + n_params]
        )
        return (
            float(value[0] + penalties @ weights**2),
            gradient + 2 * penalties * weights,
            hessian.reshape(n_params, n_params) + np.diag(2 * penalties),
        )

    best_weights = np.zeros(n_params)
    objective = np.inf
    step = np.zeros(n_params)
    for _ in range(_MAX_PASSES):
        value, gradient, hessian = evaluate_objective(best_weights - step)
        if value > objective:
            step /= 2
            continue
        best_weights = best_weights - step
        objective = value
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < _CONVERGENCE_TOLERANCE:
            architecture = Architecture.classifier(n_params - 1, hidden=())
            return (
                Model(
                    "linear",
                    data.train.scaler,
                    architecture,
                    best_weights,
                    {"penalty": penalty},
                ),
                objective,
            )
    raise FloatingPointError(
        f"the linear classifier did not converge in {_MAX_PASSES} passes"
    )
