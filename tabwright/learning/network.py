"""Forward and backward passes of a ReLU network, run by each task on batches of rows.

All network parameters are packed into one matrix. The leading rows are the first layer's weights, one row
per input, and the trailing rows hold everything else. A task that sees only some of the one-hot inputs
can therefore update and return only their rows.

Sparse rows are given as ``numbers``, the numeric features, and ``places``, the input index of the active
one-hot feature in each categorical field (-1 if there is none).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import repeat
from typing import NamedTuple

import numpy as np

NORM_EPSILON = 1e-5
NORM_MOMENTUM = 0.1

# Above this many inputs, a network accesses only the weights of the active one-hot features.
MAX_DENSE_INPUTS = 256
TILE_ROWS = 512


class Layer(NamedTuple):
    """A linear layer, ``x @ weights + bias``, with optional batch normalisation after its ReLU."""

    weights: np.ndarray
    bias: np.ndarray
    norm_gain: np.ndarray | None = None
    norm_shift: np.ndarray | None = None
    norm_mean: np.ndarray | None = None
    norm_var: np.ndarray | None = None


@dataclass(frozen=True)
class Architecture:
    """The width of each layer, including the output layer, and which layers use batch normalisation."""

    widths: tuple[int, ...]
    normalized: tuple[bool, ...]

    @cached_property
    def _slots(self) -> list[tuple[int, str, tuple[int, ...]]]:
        trainable, running_stats = [], []
        for i, (width, normalized) in enumerate(zip(self.widths, self.normalized)):
            if i:
                trainable.append((i, "weights", (self.widths[i - 1], width)))
            trainable.append((i, "bias", (width,)))
            if normalized:
                trainable += [(i, "norm_gain", (width,)), (i, "norm_shift", (width,))]
                running_stats += [(i, "norm_mean", (width,)), (i, "norm_var", (width,))]
        return trainable + running_stats

    @cached_property
    def tail_rows(self) -> int:
        """The number of matrix rows after the first layer's weights."""
        return math.ceil(
            sum(math.prod(shape) for _, _, shape in self._slots) / self.widths[0]
        )

    @cached_property
    def _unlearned(self) -> int:
        trainable_sizes = (
            math.prod(shape)
            for _, name, shape in self._slots
            if name not in ("norm_mean", "norm_var")
        )
        return self.tail_rows * self.widths[0] - sum(trainable_sizes)

    def learned(self, matrix: np.ndarray) -> np.ndarray:
        """Return a flat view of the trainable parameters, excluding the running statistics."""
        return matrix.reshape(-1)[: matrix.size - self._unlearned]

    def layers(self, matrix: np.ndarray) -> list[Layer]:
        """Return the layers as views into a parameter matrix."""
        layer_params: list[dict[str, np.ndarray]] = [{} for _ in self.widths]
        layer_params[0]["weights"], remaining = matrix[: -self.tail_rows], matrix[
            -self.tail_rows :
        ].reshape(-1)
        for i, name, shape in self._slots:
            size = math.prod(shape)
            layer_params[i][name], remaining = (
                remaining[:size].reshape(shape),
                remaining[size:],
            )
        return [Layer(**params) for params in layer_params]


@dataclass(frozen=True, eq=False)
class Network:
    """An architecture and its parameter matrix."""

    architecture: Architecture
    matrix: np.ndarray

    @classmethod
    def of_layers(cls, layers: Sequence[Layer]) -> Network:
        """Build a double-precision network from the given layers' parameters."""
        normalized = (*(layer.norm_gain is not None for layer in layers[:-1]), False)
        architecture = Architecture(
            tuple(len(layer.bias) for layer in layers), normalized
        )
        matrix = np.zeros(
            (len(layers[0].weights) + architecture.tail_rows, architecture.widths[0])
        )
        for views, layer in zip(architecture.layers(matrix), layers):
            for view, values in zip(views, layer):
                if view is not None:
                    view[...] = values
        return cls(architecture, matrix)

    @classmethod
    def initial(
        cls, architecture: Architecture, num_inputs: int, rng: np.random.Generator
    ) -> Network:
        """Initialise weights and biases uniformly within +/- 1 / sqrt(fan-in), and batch norm to the identity."""
        network = cls(
            architecture,
            np.zeros(
                (num_inputs + architecture.tail_rows, architecture.widths[0]),
                np.float32,
            ),
        )
        for layer in network.layers:
            for values in (layer.weights, layer.bias):
                rng.random(dtype=np.float32, out=values)
                values -= 0.5
                values *= 2 / math.sqrt(max(len(layer.weights), 1))
            if layer.norm_gain is not None:
                layer.norm_gain[:] = layer.norm_var[:] = 1
        return network

    @property
    def inputs(self) -> int:
        return len(self.matrix) - self.architecture.tail_rows

    @cached_property
    def layers(self) -> list[Layer]:
        return self.architecture.layers(self.matrix)

    def forward_sparse(
        self, numbers: np.ndarray, places: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        """Run :func:`forward` on sparse rows in inference mode, with running statistics and no dropout.

        A wide network multiplies only the numeric features. Each row's one-hot weights are looked up and added
        to its bias.
        """
        first, *rest = self.layers
        if self.inputs <= MAX_DENSE_INPUTS:
            return forward(self.layers, to_dense(numbers, places, self.inputs))
        bias = first.bias
        for field_indices in places.T:
            embeddings = _look_up(first.weights, field_indices)
            bias = np.add(embeddings, bias, out=embeddings)
        return forward(
            [
                first._replace(weights=first.weights[: numbers.shape[1]], bias=bias),
                *rest,
            ],
            numbers,
        )

    def outputs(self, numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Compute the outputs for any number of sparse rows, in fixed-size :func:`tiles`."""
        outputs = np.empty((len(numbers), self.architecture.widths[-1]))
        for tile in tiles(len(numbers)):
            outputs[tile] = self.forward_sparse(numbers[tile], places[tile])[0]
        return outputs


def tiles(num_rows: int) -> Iterator[np.ndarray]:
    """Yield row indices in fixed-size tiles that fit in the CPU cache.

    Matrix multiplication rounds differently on partial blocks, so a short tile is padded by repeating the last
    row. This gives identical rows identical outputs regardless of their position.
    """
    return (
        np.minimum(np.arange(start, start + TILE_ROWS), num_rows - 1)
        for start in range(0, num_rows, TILE_ROWS)
    )


def compact_inputs(places: np.ndarray, numbers: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the used inputs (all numeric, then active one-hot) and ``places`` remapped to them."""
    active_indices = np.unique(places[places >= 0])
    local_indices = np.where(
        places < 0, -1, numbers + np.searchsorted(active_indices, places)
    )
    return np.concatenate([np.arange(numbers), active_indices]), local_indices


def to_dense(numbers: np.ndarray, places: np.ndarray, num_inputs: int) -> np.ndarray:
    """Convert sparse rows, or batches of them, to dense form. Index -1 maps to a padding column that is dropped."""
    x = np.zeros((*numbers.shape[:-1], num_inputs + 1), numbers.dtype)
    x[..., : numbers.shape[-1]] = numbers
    np.put_along_axis(x, places, 1, axis=-1)
    return x[..., :num_inputs]


def _look_up(weights: np.ndarray, field_indices: np.ndarray) -> np.ndarray:
    """Gather the weights of each row's active one-hot feature in one field, with zeros for index -1."""
    embeddings = weights.take(field_indices, axis=0)
    embeddings[field_indices < 0] = 0
    return embeddings


class SparseBatch:
    """A sparse batch that :func:`forward` and :func:`backward` accept in place of its :func:`to_dense` form.

    With high-cardinality fields, where nearly every row has its own category, dense products would mostly
    multiply zeros.
    """

    def __init__(self, numbers: np.ndarray, places: np.ndarray):
        # Sort the indices so that terms are summed in the same order as in the dense product and round the same way.
        self._numbers = numbers
        self._places = np.sort(places, axis=1)
        self.dtype = numbers.dtype

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        total = self._numbers @ weights[: self._numbers.shape[1]]
        for field_indices in self._places.T:
            total += _look_up(weights, field_indices)
        return total

    def fill_gradient(self, grad_output: np.ndarray, grad_weights: np.ndarray) -> None:
        """Write ``x.T @ grad_output`` to ``grad_weights``. A feature active in only one row gets that row's gradient."""
        is_active = self._places >= 0
        counts = np.bincount(self._places[is_active], minlength=len(grad_weights))
        is_singleton = is_active & (counts[self._places] == 1)
        shared_inputs, local_indices = compact_inputs(
            np.where(is_singleton, -1, self._places), self._numbers.shape[1]
        )
        grad_weights[counts == 0] = 0
        grad_weights[self._places[is_singleton]] = grad_output[
            is_singleton.nonzero()[0]
        ]
        grad_weights[shared_inputs] = (
            to_dense(self._numbers, local_indices, len(shared_inputs)).T @ grad_output
        )


def generate_dropout_masks(
    num_batches: int,
    batch_size: int,
    hidden_layers: Sequence[tuple[int, float]],
    dtype: np.dtype,
    rng: np.random.Generator,
    selected_units: Sequence[np.ndarray] = (),
) -> Iterator[tuple[np.ndarray | None, ...]]:
    """Yield, per batch, an inverted dropout mask for each ``(units, rate)`` pair in ``hidden_layers``.

    A mask is 0 for dropped units and 1 / (1 - rate) for the rest. Each 64-bit random word covers four units, and
    a batch gets the same words no matter how many batches are generated at once. ``selected_units`` optionally
    restricts each layer's mask to the given units; the others still consume their random words.
    """
    word_counts = [
        math.ceil(batch_size * units / 4) if rate else 0
        for units, rate in hidden_layers
    ]
    draws = rng.bit_generator.random_raw((num_batches, sum(word_counts))).view(
        np.uint16
    )
    masks = [repeat(None, num_batches) for _ in hidden_layers]
    for i, (units, rate) in enumerate(hidden_layers):
        if rate:
            keep_mask = draws[:, 4 * sum(word_counts[:i]) :][
                :, : batch_size * units
            ] >= round(rate * 2**16)
            keep_mask = keep_mask.reshape(num_batches, batch_size, units)
            if selected_units and len(selected_units[i]) < units:
                keep_mask = keep_mask.take(selected_units[i], axis=2, mode="clip")
            masks[i] = keep_mask.astype(dtype)
            masks[i] *= 1 / (1 - rate)
    return zip(*masks) if hidden_layers else repeat((), num_batches)


@lru_cache(maxsize=32)
def _cached_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Return a shared read-only zero array. ``np.maximum`` is about 3x faster against an array than a scalar."""
    zeros = np.zeros(shape, dtype)
    zeros.flags.writeable = False
    return zeros


def forward(
    layers: Sequence[Layer],
    x: np.ndarray | SparseBatch,
    dropout_masks: Sequence[np.ndarray | None] | None = None,
) -> tuple[np.ndarray, list[tuple]]:
    """Run the forward pass and return the outputs and the activation cache that :func:`backward` needs.

    Passing a batch's masks from :func:`generate_dropout_masks` enables training mode, in which batch normalisation
    uses the batch statistics and updates the running statistics.
    """
    hidden, cache = forward_hidden(layers, x, dropout_masks)
    return hidden @ layers[-1].weights + layers[-1].bias, cache


def forward_hidden(
    layers: Sequence[Layer],
    x: np.ndarray | SparseBatch,
    dropout_masks: Sequence[np.ndarray | None] | None = None,
) -> tuple[np.ndarray, list[tuple]]:
    """Run :func:`forward` through the hidden layers only, returning the last layer's inputs and the cache."""
    cache = []
    for layer, mask in zip(layers[:-1], dropout_masks or repeat(None)):
        activations = x @ layer.weights
        activations += layer.bias
        out = np.maximum(
            activations,
            _cached_zeros(activations.shape, activations.dtype),
            out=activations,
        )
        x_hat = inv_std = None
        if layer.norm_gain is not None:
            x_hat, inv_std = _standardize(
                layer, activations, training=dropout_masks is not None
            )
            out = x_hat * layer.norm_gain
            out += layer.norm_shift
        if mask is not None:
            out *= mask
        cache.append((x, activations, x_hat, inv_std, mask))
        x = out
    cache.append((x, None, None, None, None))
    return x, cache


def _standardize(
    layer: Layer, activations: np.ndarray, training: bool
) -> tuple[np.ndarray, np.ndarray]:
    mean = activations.mean(axis=0) if training else layer.norm_mean
    centered = activations - mean
    variance = layer.norm_var
    count = len(activations)
    if training:
        variance = np.einsum("ij,ij->j", centered, centered) / count
        layer.norm_mean[:] += NORM_MOMENTUM * (mean - layer.norm_mean)
        layer.norm_var[:] += NORM_MOMENTUM * (
            variance * (count / max(count - 1, 1)) - layer.norm_var
        )
    inv_std = 1 / np.sqrt(variance + NORM_EPSILON)
    centered *= inv_std
    return centered, inv_std


def backward(
    layers: Sequence[Layer],
    cache: Sequence[tuple],
    grad: np.ndarray,
    layer_grads: Sequence[Layer],
    training: bool,
) -> np.ndarray:
    """Backpropagate ``grad``, the loss gradient with respect to the outputs, and fill ``layer_grads`` in place.

    Returns the gradient with respect to the first layer's pre-activations. The derivative of ReLU at 0 is 0.
    """
    for i in reversed(range(len(layers))):
        layer, layer_grad, (x, activations, x_hat, inv_std, mask) = (
            layers[i],
            layer_grads[i],
            cache[i],
        )
        if mask is not None:
            grad *= mask
        if x_hat is not None:
            np.einsum("ij,ij->j", grad, x_hat, out=layer_grad.norm_gain)
            np.add.reduce(grad, out=layer_grad.norm_shift)
            if training:
                grad -= layer_grad.norm_shift / len(grad)
                grad -= x_hat * (layer_grad.norm_gain / len(grad))
            grad *= layer.norm_gain * inv_std
        if activations is not None:
            grad *= activations > 0
        if isinstance(x, SparseBatch):
            x.fill_gradient(grad, layer_grad.weights)
        else:
            np.matmul(x.T, grad, out=layer_grad.weights)
        np.add.reduce(grad, out=layer_grad.bias)
        if i:
            # The batch is smaller than the weight matrix, so it is cheaper to transpose.
            grad = layer.weights.dot(grad.T).T.copy()
    return grad
