"""Autoencoder reconstruction errors and gradients, without materializing an output per row and region.

The output layer is linear, and each row sets at most one region indicator. Let ``h`` be a row's last hidden
activations followed by a 1, and let ``A`` hold each indicator's weights followed by its bias minus its unset value.
The sum of squared errors over the indicators is then

    h (A'A) h' - 2 rise (h . A[slot]) + rise^2

where the Gram matrix ``A'A`` is only as wide as the hidden layer and is shared by all rows (Vincent, de Brebisson
and Bouthillier, 2015). This avoids allocating a rows-by-regions matrix for each batch.
"""

from typing import NamedTuple

import numpy as np

from faultcast.models.inputs import Matrix, SlotMatrix
from faultcast.models.network import Architecture, reconstruction_loss


class _OutputLayer(NamedTuple):
    """Output weights and biases: one row per dense column (``own``), ``A`` (``by_slot``) and ``A'A`` (``gram``)."""

    own: np.ndarray
    by_slot: np.ndarray
    gram: np.ndarray

    @classmethod
    def of(
        cls, weight: np.ndarray, bias: np.ndarray, unset: np.ndarray
    ) -> "_OutputLayer":
        # Use double precision because the three terms nearly cancel for a well-reconstructed region.
        dense_weights, slot_weights = np.split(
            np.hstack([weight, bias[:, None]], dtype=float), [len(bias) - len(unset)]
        )
        slot_weights[:, -1] -= unset
        return cls(dense_weights, slot_weights, slot_weights.T @ slot_weights)

    def squared_errors(self, hidden: np.ndarray, x: SlotMatrix) -> np.ndarray:
        target_projection = x.rises()[:, None] * self.by_slot[x.slots]
        slot_errors = ((hidden @ self.gram - 2 * target_projection) * hidden).sum(
            axis=1
        ) + np.square(x.rises(), dtype=float)
        return np.square(hidden @ self.own.T - x.dense).sum(axis=1) + np.maximum(
            slot_errors, 0
        )

    def slopes(
        self, hidden: np.ndarray, x: SlotMatrix
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the total squared error with respect to ``hidden`` and this layer's parameters."""
        error = hidden @ self.own.T - x.dense
        slot_offsets = x.rises()[:, None]
        hidden_grad = (
            error @ self.own + hidden @ self.gram - slot_offsets * self.by_slot[x.slots]
        )
        slot_grad = self.by_slot @ (hidden.T @ hidden)
        np.subtract.at(slot_grad, x.slots, slot_offsets * hidden)
        return 2 * hidden_grad, 2 * np.vstack([error.T @ hidden, slot_grad])


def _with_bias_column(hidden: np.ndarray) -> np.ndarray:
    return np.column_stack([hidden, np.ones(len(hidden))])


class Reconstruction:
    """An autoencoder with fixed parameters. All batches must use the same scaling."""

    def __init__(self, architecture: Architecture, parameters: np.ndarray):
        self._whole = architecture
        self._parameters = parameters
        self._body = Architecture(architecture.widths[:-1], architecture.relu[:-1])
        self._last: _OutputLayer | None = None

    def _saves_work(self, x: Matrix) -> bool:
        return (
            isinstance(x, SlotMatrix)
            and not self._whole.relu[-1]
            and len(x.unset) > self._body.widths[-1]
        )

    def _output_layer(self, x: SlotMatrix) -> _OutputLayer:
        if self._last is None:
            self._last = _OutputLayer.of(
                *self._whole.layers(self._parameters)[-1], x.unset
            )
        return self._last

    def errors(self, x: Matrix) -> np.ndarray:
        """Return the mean squared reconstruction error of each row."""
        if not self._saves_work(x):
            return np.square(self._whole.forward(self._parameters, x) - x).mean(
                axis=1, dtype=float
            )
        hidden = _with_bias_column(self._body.forward(self._parameters, x))
        return self._output_layer(x).squared_errors(hidden, x) / x.shape[1]

    def loss_and_gradient(self, x: Matrix) -> tuple[float, np.ndarray]:
        """Return the sum of :meth:`errors` over the batch and its gradient.

        A batch with no more rows than hidden units uses the dense path, as its outputs are no larger than the weights.
        """
        if not self._saves_work(x) or len(x) <= self._body.widths[-1]:
            return self._whole.loss_and_gradient(
                self._parameters, x, x, reconstruction_loss
            )
        layer = self._output_layer(x)
        gradient = np.empty_like(self._parameters)
        n_body = self._body.n_parameters
        weight_grad, bias_grad = self._whole.layers(gradient)[-1]

        def backprop_output_layer(
            activations: np.ndarray, x: SlotMatrix, y: SlotMatrix
        ) -> tuple[float, np.ndarray]:
            hidden = _with_bias_column(activations)
            hidden_grad, layer_grad = (
                grad / x.shape[1] for grad in layer.slopes(hidden, x)
            )
            weight_grad[:], bias_grad[:] = layer_grad[:, :-1], layer_grad[:, -1]
            return layer.squared_errors(hidden, x).sum() / x.shape[1], hidden_grad[
                :, :-1
            ].astype(activations.dtype)

        total_loss, gradient[:n_body] = self._body.loss_and_gradient(
            self._parameters[:n_body], x, x, backprop_output_layer
        )
        return total_loss, gradient
