"""Prunes dead units and unused inputs to find the subnetwork that training can still update.

L2 regularisation drives the weights of dead ReLU units, and of inputs that are never active, to exactly 0. Once their
momentum is also 0, they contribute nothing to any output and receive no gradient, so they never change again.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tabwright.learning.network import Architecture

# Matrix multiplication rounds differently on partial blocks, so a pruned layer keeps a multiple of this many units.
_UNIT_MULTIPLE = 16


def select_units_to_keep(is_active: np.ndarray) -> np.ndarray:
    """Return the indices of a layer's active units, padded with inactive ones to a multiple of ``_UNIT_MULTIPLE``."""
    width = max(is_active.sum() + -is_active.sum() % _UNIT_MULTIPLE, _UNIT_MULTIPLE)
    return np.sort(np.argsort(~is_active, kind="stable")[:width])


class ActiveSubnetwork(NamedTuple):
    """The pruned subnetwork of a network without batch normalisation.

    ``inputs`` and the per-layer ``units`` are indices into the full network. ``parameters`` maps each subnetwork
    parameter to its index in the full network, both in :meth:`Architecture.learned` order.
    """

    architecture: Architecture
    inputs: np.ndarray
    units: list[np.ndarray]
    parameters: np.ndarray

    @classmethod
    def find(
        cls, architecture: Architecture, state: np.ndarray, used_mask: np.ndarray
    ) -> ActiveSubnetwork:
        """Find the subnetwork of ``state`` that can change when only the inputs in ``used_mask`` are active."""
        nonzero = architecture.layers(state[:2].any(axis=0))
        inputs = np.flatnonzero(used_mask | nonzero[0].weights.any(axis=1))
        units = []
        for layer, next_layer in pairwise(nonzero):
            units.append(
                select_units_to_keep(
                    layer.weights.any(axis=0)
                    | layer.bias
                    | next_layer.weights.any(axis=1)
                )
            )
        units.append(np.arange(architecture.widths[-1]))
        index_layers = architecture.layers(
            np.arange(state[0].size).reshape(state[0].shape)
        )
        param_indices = []
        for layer, (rows, columns) in zip(index_layers, pairwise([inputs, *units])):
            param_indices += [
                layer.weights[rows].take(columns, axis=1).ravel(),
                layer.bias[columns],
            ]
        pruned_architecture = Architecture(
            tuple(map(len, units)), architecture.normalized
        )
        return cls(pruned_architecture, inputs, units, np.concatenate(param_indices))

    def renumbered(self, indices: np.ndarray) -> np.ndarray:
        """Remap the indices of used one-hot features to the subnetwork's inputs. Index -1 is preserved."""
        index_map = np.full(self.inputs.max(initial=0) + 2, -1, indices.dtype)
        index_map[self.inputs] = np.arange(len(self.inputs))
        return index_map[indices]
