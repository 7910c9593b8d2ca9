"""Exact Shapley values of a tree ensemble, for a batch of rows inside a task.

A feature that is not known follows both branches of a split, weighted as the training rows were
(Lundberg, Erion and Lee, 2018).
"""

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# This module travels with the tasks that use it, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Condition(NamedTuple):
    """What the path to a leaf asks of one feature, and the share of training weight that met it."""

    above: float = -math.inf
    at_most: float = math.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's log-odds, and the conditions on its path by feature index."""

    value: float
    conditions: dict[int, Condition]


def expected_margin(leaves: Sequence[Leaf]) -> float:
    """The ensemble's log-odds when no feature is known."""
    return sum(
        leaf.value * math.prod(met.share for met in leaf.conditions.values())
        for leaf in leaves
    )


def shapley_values(leaves: Sequence[Leaf], inputs: np.ndarray) -> np.ndarray:
    """Each feature's contribution to each row's log-odds, in the shape of ``inputs``.

    A leaf's expected value is a product with one factor per feature on its path: met or not if the
    feature is known, else its share of weight. The Shapley value of such a product is a polynomial
    integral (Owen, 1972), which Gauss-Legendre quadrature gives exactly. It is tabulated for every
    combination of met conditions and then looked up per row.
    """
    values = np.zeros_like(inputs)
    longest = max((len(leaf.conditions) for leaf in leaves), default=0)
    points, weights = np.polynomial.legendre.leggauss(longest // 2 + 1)
    known = (points[:, None, None] + 1) / 2
    for leaf in leaves:
        if not leaf.conditions:
            continue
        features = list(leaf.conditions)
        above, at_most, share = np.array(list(leaf.conditions.values())).T
        bits = 1 << np.arange(len(features))
        met = (np.arange(2 ** len(features))[:, None] & bits) > 0
        factors = known * met + (1 - known) * share
        others = np.tensordot(
            weights / 2, factors.prod(axis=2, keepdims=True) / factors, 1
        )
        combination = (
            (inputs[:, features] > above) & (inputs[:, features] <= at_most)
        ) @ bits
        values[:, features] += (leaf.value * (met - share) * others)[combination]
    return values
