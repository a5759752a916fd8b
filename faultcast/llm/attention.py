"""Gated attention pooling for multiple instance learning (Ilse, Tomczak and Welling, 2018).

Each instance is encoded and weighted by a learned softmax over its bag, and the weighted mean is classified.
Only bags have labels; instance importance is learned during training.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from faultcast.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from faultcast.models.network import Adam, sigmoid

_ENCODED, _GATES = 32, 16
_BAGS_PER_STEP = 48


@dataclass(frozen=True)
class Bags:
    """Rows of ``instances`` grouped into consecutive, non-empty bags with the given ``sizes``."""

    instances: np.ndarray
    sizes: np.ndarray

    def totals(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        return reducer.reduceat(values, lengths_to_offsets(self.sizes)[:-1])

    def softmax(self, values: np.ndarray) -> np.ndarray:
        bag_ids = lengths_to_segment_ids(self.sizes)
        weights = np.exp(values - self.totals(values, np.maximum)[bag_ids])
        return weights / self.totals(weights)[bag_ids]

    def chosen(self, bag_ids: np.ndarray) -> "Bags":
        return Bags(
            self.instances[
                concat_ranges(
                    lengths_to_offsets(self.sizes)[bag_ids], self.sizes[bag_ids]
                )
            ],
            self.sizes[bag_ids],
        )


@dataclass(frozen=True)
class PoolingActivations:
    """Intermediate activations and per-bag logits from one forward pass."""

    inputs: np.ndarray
    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Gated attention model: a flat parameter vector, plus the centre and scale used to standardise inputs."""

    parameters: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    @staticmethod
    def _shapes(n_inputs: int) -> list[tuple[int, ...]]:
        return [
            (n_inputs, _ENCODED),
            (_ENCODED,),
            (_ENCODED, _GATES),
            (_ENCODED, _GATES),
            (_GATES,),
            (_ENCODED,),
            (1,),
        ]

    def _weights(self) -> list[np.ndarray]:
        shapes = self._shapes(len(self.centre))
        spans = pairwise(lengths_to_offsets([np.prod(shape) for shape in shapes]))
        return [
            self.parameters[start:end].reshape(shape)
            for (start, end), shape in zip(spans, shapes, strict=True)
        ]

    def _encode(self, instances: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each instance's standardised input, encoding, signal, gate and pre-softmax attention score."""
        w_encoder, b_encoder, w_signal, w_gate, w_attention, _, _ = self._weights()
        inputs = (instances - self.centre) / self.scale
        encoded = np.tanh(inputs @ w_encoder + b_encoder)
        signal = np.tanh(encoded @ w_signal)
        gate = (1 + np.tanh(encoded @ w_gate / 2)) / 2
        return inputs, encoded, signal, gate, (signal * gate) @ w_attention

    def pool(self, bags: Bags) -> PoolingActivations:
        *_, w_logit, b_logit = self._weights()
        inputs, encoded, signal, gate, scores = self._encode(bags.instances)
        attention = bags.softmax(scores)
        pooled = bags.totals(attention[:, None] * encoded)
        return PoolingActivations(
            inputs, encoded, signal, gate, attention, pooled, pooled @ w_logit + b_logit
        )

    def judge(
        self, chunks: Iterable[np.ndarray], sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the same logits and attention as :meth:`pool` from instance chunks that may split bags.

        The logit is linear in the weighted mean, so only two values per instance are retained from each chunk.
        """
        *_, w_logit, b_logit = self._weights()
        chunk_outputs = [
            (encoded @ w_logit, scores)
            for _, encoded, _, _, scores in map(self._encode, chunks)
        ]
        instance_logits, scores = map(np.concatenate, zip(*chunk_outputs, strict=True))
        bags = Bags(instance_logits, sizes)
        attention = bags.softmax(scores)
        return bags.totals(attention * instance_logits) + b_logit, attention

    def gradient(self, bags: Bags, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        _, _, w_signal, w_gate, w_attention, w_logit, _ = self._weights()
        activations = self.pool(bags)
        bag_ids = lengths_to_segment_ids(bags.sizes)
        grad_logits = (sigmoid(activations.logits) - labels) / len(labels)
        grad_instance_logits = grad_logits[bag_ids] * activations.attention
        grad_scores = grad_instance_logits * (
            (activations.encoded - activations.pooled[bag_ids]) @ w_logit
        )
        grad_product = grad_scores[:, None] * w_attention
        grad_signal = grad_product * activations.gate * (1 - activations.signal**2)
        grad_gate = (
            grad_product
            * activations.signal
            * activations.gate
            * (1 - activations.gate)
        )
        grad_encoded = (
            grad_instance_logits[:, None] * w_logit
            + grad_signal @ w_signal.T
            + grad_gate @ w_gate.T
        )
        grad_encoder = grad_encoded * (1 - activations.encoded**2)
        param_grads = [
            activations.inputs.T @ grad_encoder,
            grad_encoder.sum(axis=0),
            activations.encoded.T @ grad_signal,
            activations.encoded.T @ grad_gate,
            grad_scores @ (activations.signal * activations.gate),
            grad_logits @ activations.pooled,
            grad_logits.sum(),
        ]
        return np.concatenate([np.ravel(grad) for grad in param_grads])

    @classmethod
    def fit(
        cls,
        bags: Bags,
        labels: np.ndarray,
        least_scale: float,
        steps: int,
        decay: float = 1e-3,
        seed: int = 0,
    ) -> "GatedAttention":
        """Train with Adam on random mini-batches. ``least_scale`` avoids amplifying near-constant inputs."""
        rng = np.random.default_rng(seed)
        sample = bags.instances[rng.integers(len(bags.instances), size=4096)].astype(
            np.float32
        )
        centre = sample.mean(axis=0)
        scale = sample.std(axis=0) + np.float32(least_scale)
        initial_params = [
            rng.normal(0, 0.3 / np.sqrt(shape[0]), shape).ravel()
            for shape in cls._shapes(len(centre))
        ]
        optimiser = Adam.starting_at(np.concatenate(initial_params).astype(np.float32))
        for step in range(steps):
            batch = rng.integers(len(labels), size=_BAGS_PER_STEP)
            network = cls(optimiser.parameters, centre, scale)
            gradient = network.gradient(
                bags.chosen(batch), labels[batch].astype(np.float32)
            )
            optimiser.update(
                gradient + decay * optimiser.parameters, rate=0.01 * (1 - step / steps)
            )
        return cls(
            optimiser.parameters.astype(np.float64),
            centre.astype(np.float64),
            scale.astype(np.float64),
        )
