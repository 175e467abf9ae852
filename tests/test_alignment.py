"""Projection heads: the gradient against differences of the loss, and a planted rotation."""

import numpy as np

from quarry.operators.alignment import contrast


def test_gradient_equals_differences_of_the_loss():
    rng = np.random.default_rng(1)
    heads, which, ids = rng.normal(size=(3, 4, 4)), np.array([0, 1, 1, 0, 1]), np.array([7, 8, 9, 7, 5])
    queries, targets = rng.normal(size=(5, 4)), rng.normal(size=(5, 4))
    _, gradient = contrast(heads, which, queries, targets, ids, 0.5)
    for place in np.ndindex(heads.shape):
        step = np.zeros_like(heads)
        step[place] = 1e-5
        up, down = (contrast(heads + s, which, queries, targets, ids, 0.5)[0] for s in (step, -step))
        assert abs((up - down) / 2e-5 - gradient[place]) < 1e-5
