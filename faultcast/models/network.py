"""The arithmetic of a fully connected network on one batch of rows, as it runs inside a task.

All weights and biases live in one flat vector, so that they can be averaged across tasks and updated
without regard to the layers.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


class Loss(Protocol):
    def __call__(
        self, output: np.ndarray, x: np.ndarray, y: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """The loss summed over the rows, and its derivative by each output."""


@dataclass(frozen=True)
class CrossEntropy:
    """The loss of one logit per row, with positive rows weighing ``pos_weight`` times as much."""

    pos_weight: float = 1.0

    def row_weights(self, y: np.ndarray) -> np.ndarray:
        return 1 + (self.pos_weight - 1) * y

    def __call__(
        self, output: np.ndarray, x: np.ndarray, y: np.ndarray
    ) -> tuple[float, np.ndarray]:
        logits = output[:, 0]
        weights = self.row_weights(y)
        losses = weights * np.logaddexp(0, (1 - 2 * y) * logits)
        return losses.sum(dtype=np.float64), (weights * (sigmoid(logits) - y))[:, None]


def class_cross_entropy(
    output: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[float, np.ndarray]:
    """The loss of one logit per class, where ``y`` is the number of the true class."""
    is_true = y[:, None] == np.arange(output.shape[1])
    losses = np.logaddexp.reduce(output, axis=1) - output[is_true]
    return losses.sum(dtype=np.float64), softmax(output) - is_true


def reconstruction_loss(
    output: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[float, np.ndarray]:
    """Each row's mean squared difference from its own input."""
    error = output - x
    return np.square(error).sum(dtype=np.float64) / x.shape[1], error * (2 / x.shape[1])


@dataclass(frozen=True)
class Architecture:
    """Layer widths from input to output, and for each layer whether a ReLU follows it."""

    widths: tuple[int, ...]
    relu: tuple[bool, ...]

    @classmethod
    def classifier(
        cls, n_inputs: int, hidden: tuple[int, ...], n_outputs: int = 1
    ) -> "Architecture":
        return cls((n_inputs, *hidden, n_outputs), (True,) * len(hidden) + (False,))

    @classmethod
    def autoencoder(
        cls, n_inputs: int, hidden: tuple[int, ...], latent: int
    ) -> "Architecture":
        half = (True,) * len(hidden) + (False,)
        return cls(
            (n_inputs, *hidden, latent, *reversed(hidden), n_inputs), half + half
        )

    @property
    def n_parameters(self) -> int:
        return sum((n_in + 1) * n_out for n_in, n_out in pairwise(self.widths))

    def layers(self, parameters: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each layer's weights (one row per unit) and biases, as views into the flat vector."""
        views, start = [], 0
        for n_in, n_out in pairwise(self.widths):
            middle = start + n_in * n_out
            views.append(
                (
                    parameters[start:middle].reshape(n_out, n_in),
                    parameters[middle : middle + n_out],
                )
            )
            start = middle + n_out
        return views

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Uniform within one over the root of the layer's number of inputs."""
        random = np.random.default_rng(seed)
        return np.concatenate(
            [
                random.uniform(-1, 1, (n_in + 1) * n_out) / np.sqrt(n_in)
                for n_in, n_out in pairwise(self.widths)
            ]
        )

    def _activations(
        self,
        parameters: np.ndarray,
        x: np.ndarray,
        dropout: float,
        random: np.random.Generator | None,
    ) -> list[np.ndarray]:
        activations = [x]
        for (weight, bias), relu in zip(
            self.layers(parameters), self.relu, strict=True
        ):
            units = activations[-1] @ weight.T
            units += bias
            if relu:
                np.maximum(units, 0, out=units)
            if relu and dropout:
                units *= random.random(units.shape, np.float32) >= dropout
                units /= 1 - dropout
            activations.append(units)
        return activations

    def forward(self, parameters: np.ndarray, x: np.ndarray) -> np.ndarray:
        return self._activations(parameters, x, 0.0, None)[-1]

    def forward_from_sums(self, parameters: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """The output for rows whose first layer has these sums, bias included, before any ReLU."""
        rest = Architecture(self.widths[1:], self.relu[1:])
        own = parameters[self.n_parameters - rest.n_parameters :]
        return rest.forward(own, np.maximum(sums, 0) if self.relu[0] else sums)

    def loss_and_gradient(
        self,
        parameters: np.ndarray,
        x: np.ndarray,
        y: np.ndarray,
        loss: Loss,
        dropout: float = 0.0,
        random: np.random.Generator | None = None,
    ) -> tuple[float, np.ndarray]:
        """The loss summed over the rows, and its gradient by backpropagation."""
        activations = self._activations(parameters, x, dropout, random)
        total, slope = loss(activations[-1], x, y)
        gradient = np.empty_like(parameters)
        weights = self.layers(parameters)
        gradients = self.layers(gradient)
        for depth in reversed(range(len(weights))):
            if self.relu[depth]:
                slope = slope * (activations[depth + 1] > 0) / (1 - dropout)
            gradients[depth][0][:] = slope.T @ activations[depth]
            gradients[depth][1][:] = slope.sum(axis=0)
            if depth:
                slope = slope @ weights[depth][0]
        return total, gradient


@dataclass
class Adam:
    """Parameters under the Adam optimiser (Kingma and Ba, 2015), with its two running moments."""

    parameters: np.ndarray
    momentum: np.ndarray
    variance: np.ndarray
    steps: float

    @classmethod
    def starting_at(cls, parameters: np.ndarray) -> "Adam":
        return cls(
            parameters, np.zeros_like(parameters), np.zeros_like(parameters), 0.0
        )

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> "Adam":
        return cls(*np.split(vector[:-1], 3), float(vector[-1]))

    def to_vector(self) -> np.ndarray:
        return np.concatenate(
            [self.parameters, self.momentum, self.variance, [self.steps]]
        )

    def update(self, gradient: np.ndarray, rate: float) -> None:
        self.steps += 1
        self.momentum = 0.9 * self.momentum + (1 - 0.9) * gradient
        self.variance = 0.999 * self.variance + (1 - 0.999) * np.square(gradient)
        direction = self.momentum / (1 - 0.9**self.steps)
        size = np.sqrt(self.variance / (1 - 0.999**self.steps))
        self.parameters = self.parameters - rate * direction / (size + 1e-8)
