"""Compare autoencoder reconstruction errors computed from the hidden layer with those from the dense outputs."""

import tracemalloc

import numpy as np
import pytest

from faultcast.models.inputs import SlotMatrix
from faultcast.models.network import Architecture, reconstruction_loss
from faultcast.models.reconstruction import Reconstruction


def make_scaled_rows(n_rows: int, n_regions: int) -> SlotMatrix:
    """Build standardized rows with two numeric features and a region, including repeated and missing regions."""
    rng = np.random.default_rng(n_rows)
    region_indices = np.where(
        np.arange(n_rows) % 5 == 4, -1, rng.integers(0, n_regions, n_rows)
    )
    matrix = SlotMatrix.of(rng.normal(size=(n_rows, 2)), region_indices, n_regions)
    return matrix.standardized(
        rng.uniform(0, 0.2, 2 + n_regions), rng.uniform(0.1, 2, 2 + n_regions)
    )


@pytest.mark.parametrize("hidden", [(), (5,), (6, 4)])
@pytest.mark.parametrize(("n_rows", "n_regions"), [(1, 30), (40, 30), (40, 2)])
def test_errors_and_gradient_match_dense_computation(hidden, n_rows, n_regions):
    x = make_scaled_rows(n_rows, n_regions)
    network = Architecture.autoencoder(2 + n_regions, hidden, 3)
    parameters = network.initial_parameters(1)
    dense = np.asarray(x)
    reconstruction = Reconstruction(network, parameters)
    expected_errors = np.square(network.forward(parameters, dense) - dense).mean(axis=1)
    np.testing.assert_allclose(reconstruction.errors(x), expected_errors, rtol=1e-12)
    expected = network.loss_and_gradient(parameters, dense, dense, reconstruction_loss)
    np.testing.assert_allclose(
        np.append(*reconstruction.loss_and_gradient(x)),
        np.append(*expected),
        atol=1e-10,
    )


def test_relu_output_layer_falls_back_to_dense_computation():
    x = make_scaled_rows(40, 30)
    network = Architecture((32, 4, 32), (True, True))
    parameters = network.initial_parameters(1)
    expected_errors = np.square(network.forward(parameters, x) - x).mean(axis=1)
    np.testing.assert_allclose(
        Reconstruction(network, parameters).errors(x), expected_errors
    )


def test_training_step_does_not_allocate_dense_region_matrix():
    x = make_scaled_rows(1024, 100_000).astype(np.float32)
    network = Architecture.autoencoder(100_002, (4,), 2)
    parameters = network.initial_parameters(1).astype(np.float32)
    tracemalloc.start()
    loss, gradient = Reconstruction(network, parameters).loss_and_gradient(x)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert loss > 0 and gradient.dtype == np.float32 and np.isfinite(gradient).all()
    assert peak_bytes < 4 * 1024 * 100_000 / 10
