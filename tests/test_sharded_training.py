"""Check that sharded training matches sequential training quality and that region indices match one-hot encoding."""

from dataclasses import replace

import numpy as np
import pytest

from faultcast.features import regions
from faultcast.models.inputs import SlotMatrix
from faultcast.models.network import Architecture, reconstruction_loss
from faultcast.queries.training import classifier_shard_agreement
from tests.compare import roc_auc


def test_holdout_roc_auc_is_consistent_across_shard_counts(spark, data_dir):
    runs = classifier_shard_agreement(spark, f"{data_dir}/sf0.1").toPandas()
    assert runs.n_shards.tolist() == [1, 4, 16]
    assert (
        np.ptp(runs.test_roc_auc) <= 0.005
        and runs.val_loss.max() <= 1.05 * runs.val_loss[0]
    )


def test_sparse_input_gradient_matches_dense_one_hot():
    rng = np.random.default_rng(0)
    region_indices = np.array([2, -1, 0, 2, 3])
    numeric_features = rng.normal(size=(5, 2))
    mean = rng.normal(size=6)
    scale = rng.uniform(1, 2, 6)
    sparse = SlotMatrix.of(numeric_features, region_indices, 4).standardized(
        mean, scale
    )
    dense = (
        np.hstack([numeric_features, region_indices[:, None] == np.arange(4)]) - mean
    ) / scale
    network = Architecture.autoencoder(6, (3,), 2)
    parameters = network.initial_parameters(1)
    results = [
        network.loss_and_gradient(parameters, x, x, reconstruction_loss)
        for x in (sparse, dense)
    ]
    np.testing.assert_allclose(
        np.append(*results[0]), np.append(*results[1]), atol=1e-12
    )
