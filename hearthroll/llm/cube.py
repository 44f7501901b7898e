"""The cube method of balanced sampling (Deville and Tillé, 2004), balancing on total size and unit count.

The flight phase is a random walk of the inclusion probabilities. Each step lies in the null space of both
constraints, has zero mean and fixes at least one probability at 0 or 1. This preserves both totals and each
unit's expected value. Once few enough units are undecided, the landing phase enumerates all their roundings.
"""

from __future__ import annotations

import numpy as np

LANDING_UNITS = 10
# A unit above this multiple of the mean size needs many others to offset it, so decide it while they are undecided.
_OUTLIER_FACTOR = 3
# In the landing phase, a count error of one unit costs as much as a size error of this fraction of the mean size.
_COUNT_WEIGHT = 0.25
_EPSILON = 1e-9


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, max_undecided: int, rng: np.random.Generator
) -> np.ndarray:
    """Run the flight phase until at most ``max(max_undecided, 2)`` units are undecided, and return the probabilities.

    For three units, the cross product of the two constraint vectors lies in the null space, so all disjoint
    triples are updated at once. Triples group units of similar size, so the undecided units span all sizes.
    """
    probs = probs.copy()
    size_order = np.argsort(-sizes, kind="stable")
    while len(undecided := _open(probs, size_order)) > max(max_undecided, 2):
        if sizes[undecided[0]] > _OUTLIER_FACTOR * sizes.mean():
            probs[undecided] = _step_largest_unit(
                probs[undecided], sizes[undecided], rng
            )
            continue
        triples = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
        directions = np.cross(sizes[triples], np.ones(3))
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _step_to_cube_face(probs[triples], directions, rng)
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve the remaining undecided units, on the order of a hundred, to 0 or 1.

    Continue the flight phase, largest unit first, then round the last units to minimize the balancing error.
    """
    probs = probs.copy()
    size_order = np.argsort(-sizes, kind="stable")
    while len(undecided := _open(probs, size_order)) > LANDING_UNITS:
        probs[undecided] = _step_largest_unit(probs[undecided], sizes[undecided], rng)

    roundings = (
        rng.permutation(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    )
    errors = roundings - probs[undecided]
    costs = (errors @ sizes[undecided]) ** 2 + (
        _COUNT_WEIGHT * max(sizes.mean(), 1) * errors.sum(axis=1)
    ) ** 2
    probs[undecided] = roundings[costs.round(6).argmin()]
    return probs


def _open(probs: np.ndarray, order: np.ndarray) -> np.ndarray:
    return order[(probs[order] > 0) & (probs[order] < 1)]


def _step_largest_unit(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move the first unit's probability as far as possible, adjusting the others slightly to preserve the totals."""
    centred = sizes - sizes.mean()
    # Project the first two units' basis vectors onto the null space. At most one projection is zero.
    projections = (
        np.eye(2, len(sizes))
        - 1 / len(sizes)
        - np.outer(centred[:2], centred) / (centred @ centred or 1)
    )
    return _step_to_cube_face(
        probs[None],
        projections[:1] if projections[0, 0] > _EPSILON else projections[1:],
        rng,
    )[0]


def _step_to_cube_face(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row randomly forward or backward along its direction until it reaches a face of the unit cube."""
    with np.errstate(divide="ignore"):
        max_forward = (
            np.where(directions > 0, 1 - probs, probs) / np.abs(directions)
        ).min(axis=1)
        max_backward = (
            np.where(directions > 0, probs, 1 - probs) / np.abs(directions)
        ).min(axis=1)
    steps = np.where(
        rng.random(len(probs)) * (max_forward + max_backward) < max_backward,
        max_forward,
        -max_backward,
    )
    new_probs = probs + steps[:, None] * directions
    return np.where(
        np.abs(new_probs - new_probs.round()) < _EPSILON,
        np.abs(new_probs.round()),
        new_probs,
    )
