import numpy as np
import pytest

from faultcast.models.network import (
    Adam,
    Architecture,
    CrossEntropy,
    reconstruction_loss,
    sigmoid,
)

RNG = np.random.default_rng(0)
X = RNG.normal(size=(16, 20))
Y = RNG.integers(0, 2, 16).astype(float)
CLASSIFIER = Architecture.classifier(20, (8, 4))
AUTOENCODER = Architecture.autoencoder(20, (8, 5), 3)


def test_shapes():
    assert CLASSIFIER.forward(CLASSIFIER.initial_parameters(1), X).shape == (16, 1)
    assert AUTOENCODER.forward(AUTOENCODER.initial_parameters(1), X).shape == X.shape
    assert AUTOENCODER == Architecture(
        (20, 8, 5, 3, 5, 8, 20), (True, True, False, True, True, False)
    )
    assert Architecture.classifier(45, (256, 128)).n_parameters == 44_801


@pytest.mark.parametrize(
    ("architecture", "loss", "dropout"),
    [
        (CLASSIFIER, CrossEntropy(3.0), 0.0),
        (CLASSIFIER, CrossEntropy(), 0.4),
        (AUTOENCODER, reconstruction_loss, 0.0),
    ],
)
def test_gradient_matches_finite_differences(architecture, loss, dropout):
    def evaluate(parameters):
        return architecture.loss_and_gradient(
            parameters, X, Y, loss, dropout, np.random.default_rng(3)
        )

    initial = architecture.initial_parameters(2)
    numerical_grad = [
        (evaluate(initial + step)[0] - evaluate(initial - step)[0]) / 2e-6
        for step in np.eye(len(initial)) * 1e-6
    ]
    np.testing.assert_allclose(evaluate(initial)[1], numerical_grad, atol=1e-6)


def test_sigmoid_and_loss_are_stable_for_extreme_logits():
    logits = np.array([-1e4, 0.0, 1e4])
    assert sigmoid(logits).tolist() == [0.0, 0.5, 1.0]
    total_loss, _ = CrossEntropy(2.0)(logits[:, None], X, np.array([1.0, 1.0, 0.0]))
    assert total_loss == pytest.approx(2e4 + 2 * np.log(2) + 1e4)


def test_first_adam_step_size_equals_learning_rate():
    adam = Adam.starting_at(np.zeros(3))
    adam.update(np.array([5.0, -0.01, 0.0]), rate=0.1)
    np.testing.assert_allclose(
        Adam.from_vector(adam.to_vector()).parameters, [-0.1, 0.1, 0.0], rtol=1e-5
    )
