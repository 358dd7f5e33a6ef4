"""The cube method of balanced sampling (Deville and Tillé, Biometrika 2004), balancing unit count and total size.

In the *flight phase*, the inclusion probabilities follow a zero-mean random walk that preserves both totals.
Each step ends when another probability reaches 0 or 1. Once only two units are undecided no such step exists, and
the *landing phase* rounds them.
"""

from __future__ import annotations

import itertools

import numpy as np

NUM_CONSTRAINTS = 2

_GROUP_SIZE = 256
_TOLERANCE = 1e-9


def is_undecided(probs: np.ndarray) -> np.ndarray:
    """Return a mask of the units whose inclusion probability is strictly between 0 and 1."""
    return (probs > 0) & (probs < 1)


def run_flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    num_deferred: int = 0,
) -> np.ndarray:
    """Round all but at most two of ``probs`` to 0 or 1, preserving their sum, size-weighted sum and expectations.

    Units are processed in vectorized groups and the undecided ones are regrouped, so the cost is linear. Very large
    units need other large units to offset them, and an accurate landing needs small ones, so both go in the last
    group. The ``num_deferred`` largest units are skipped, to be decided in a later flight phase with other units.
    """
    probs, largest_first = (
        _snap_to_bounds(probs),
        np.argsort(-sizes, kind="stable")[num_deferred:],
    )
    while (
        len(active_units := largest_first[is_undecided(probs[largest_first])])
        > NUM_CONSTRAINTS
    ):
        if len(active_units) > _GROUP_SIZE:
            active_units = active_units[_GROUP_SIZE // 2 : -_GROUP_SIZE // 4]
        num_groups = -(-len(active_units) // _GROUP_SIZE)
        padding = (0, -len(active_units) % num_groups)
        group_probs, group_sizes = (
            np.pad(values[active_units].astype(float), padding).reshape(num_groups, -1)
            for values in (probs, sizes)
        )
        while (
            active_groups := is_undecided(group_probs).sum(1) > NUM_CONSTRAINTS
        ).any():
            group_probs[active_groups] = _flight_step(
                group_probs[active_groups], group_sizes[active_groups], rng
            )
        probs[active_units] = group_probs.ravel()[: len(active_units)]
    return probs


def land(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the units left undecided by ``run_flight_phase``, minimizing the error in total size, then in count."""
    undecided = np.flatnonzero(is_undecided(probs))

    def balance_error(outcome: tuple) -> tuple[float, float]:
        delta = np.array(outcome) - probs[undecided]
        return abs(delta @ sizes[undecided]), abs(delta.sum())

    rounded = probs.copy()
    rounded[undecided] = min(
        itertools.product((0, 1), repeat=len(undecided)), key=balance_error
    )
    return rounded


def _flight_step(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row forward or backward along its direction to the cube boundary, with zero expected change."""
    direction = _null_space_direction(probs, sizes, rng)
    magnitude = np.abs(direction)
    forward_slack = np.where(direction > 0, 1 - probs, probs)
    forward_step, backward_step = (
        np.divide(
            slack, magnitude, out=np.full_like(slack, np.inf), where=magnitude > 0
        ).min(1, keepdims=True)
        for slack in (forward_slack, 1 - forward_slack)
    )
    is_forward = (
        rng.random(forward_step.shape) * (forward_step + backward_step) < backward_step
    )
    return _snap_to_bounds(
        probs + np.where(is_forward, forward_step, -backward_step) * direction
    )


def _null_space_direction(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return a direction per row, in the null space of both constraints, that mostly moves the largest undecided unit.

    This decides large units while many others can still offset them, and leaves small ones for the landing phase.
    """
    weights = probs * (1 - probs)
    weights /= weights.sum(1, keepdims=True)
    largest_idx = np.where(weights > 0, sizes, -1).argmax(1, keepdims=True)
    target = 1e-3 * rng.random(probs.shape)
    np.put_along_axis(target, largest_idx, 1, axis=1)

    def weighted_mean(values: np.ndarray) -> np.ndarray:
        return (weights * values).sum(1, keepdims=True)

    centered = sizes - np.take_along_axis(sizes, largest_idx, axis=1)
    centered -= weighted_mean(centered)
    target -= weighted_mean(target)
    variance = weighted_mean(centered * centered)
    return weights * (
        target
        - centered
        * weighted_mean(target * centered)
        / np.where(variance > 0, variance, 1)
    )


def _snap_to_bounds(probs: np.ndarray) -> np.ndarray:
    return np.where(
        probs < _TOLERANCE, 0.0, np.where(probs > 1 - _TOLERANCE, 1.0, probs)
    )
