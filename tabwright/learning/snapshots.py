"""Score the same rows with several per-epoch snapshots of one network."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np

from tabwright.learning.network import (
    MAX_DENSE_INPUTS,
    Layer,
    Network,
    to_dense,
    forward,
    forward_hidden,
    tiles,
)
from tabwright.learning.pruning import select_units_to_keep

# Number of snapshots whose outputs are held in memory at once. Does not affect results.
_SNAPSHOT_BATCH_SIZE = 16


def _make_scorer(layers: Sequence[Layer]) -> Callable[[np.ndarray], np.ndarray]:
    """Build a scoring function for dense rows that skips units whose outgoing weights are all zero."""
    active_units = [
        select_units_to_keep(layer.weights.any(axis=1)) for layer in layers[1:]
    ]
    output_layer = layers[-1]
    if all(len(units) == len(layer.bias) for units, layer in zip(active_units, layers)):
        return lambda x: forward(layers, x)[0]
    pruned_layers = [
        Layer(
            layer.weights[inputs].take(units, axis=1),
            *(values[units] for values in layer[1:] if values is not None),
        )
        for layer, (inputs, units) in zip(
            layers, pairwise([slice(None), *active_units])
        )
    ]

    def score(x: np.ndarray) -> np.ndarray:
        hidden, _ = forward_hidden([*pruned_layers, output_layer], x)
        # Rounding in a single output's sum depends on term positions, so scatter them back to their original indices.
        padded_hidden = np.zeros((len(x), len(output_layer.weights)), hidden.dtype)
        padded_hidden[:, active_units[-1]] = hidden
        return padded_hidden @ output_layer.weights + output_layer.bias

    return score


def iter_snapshot_outputs(
    snapshots: Sequence[Network],
    numeric_values: np.ndarray,
    category_indices: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield :meth:`Network.outputs` for each snapshot. Snapshots with few inputs share the densified rows."""
    for start in range(0, len(snapshots), _SNAPSHOT_BATCH_SIZE):
        batch, num_inputs = (
            snapshots[start : start + _SNAPSHOT_BATCH_SIZE],
            snapshots[0].inputs,
        )
        if num_inputs > MAX_DENSE_INPUTS:
            yield from (
                snapshot.outputs(numeric_values, category_indices) for snapshot in batch
            )
            continue
        scorers = [_make_scorer(snapshot.layers) for snapshot in batch]
        outputs = np.empty(
            (len(batch), len(numeric_values), batch[0].architecture.widths[-1])
        )
        for tile in tiles(len(numeric_values)):
            x = to_dense(numeric_values[tile], category_indices[tile], num_inputs)
            outputs[:, tile] = [scorer(x) for scorer in scorers]
        yield from outputs
