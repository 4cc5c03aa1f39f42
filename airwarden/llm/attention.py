"""A small causal self-attention network in numpy, with manual backpropagation.

A single layer processes a batch of fixed-length windows. Each position attends to itself and
earlier positions, adds the result to its embedding (a residual connection), and predicts the class
of the next subword. With a single head, the query and key projections can be fused into one matrix,
so the embeddings serve as the keys. Both softmaxes use base 2, so the loss is in bits.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from numpy.lib.introspect import opt_func_info

# Clip attention scores to this bound to avoid overflow when exponentiating.
_SCORE_LIMIT = 50.0
_INITIAL_SQUARED_GRAD_SUM = 1.0

# A batch is fastest if its number of windows is a multiple of this.
WINDOWS_PER_PANEL = 8

# With AVX-512, numpy's exp2 and tanh are faster than its exp. Without it, they are far slower.
_HAS_AVX512 = any(
    "AVX512" in loop["current"]
    for loop in opt_func_info("^exp2$").get("exp2", {}).values()
)


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. The cost per token grows with each of these values.

    During scoring, the first `overlap` tokens of a window repeat the previous one, as context only.
    """

    width: int = 16
    window: int = 32
    n_classes: int = 64
    overlap: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.window:
            raise ValueError("the overlap must be shorter than the window")

    @property
    def dense_rows(self) -> tuple[int, ...]:
        """Row counts of the position, query, value and output matrices."""
        return self.window, self.width, self.width, self.n_classes


class _ForwardCache(NamedTuple):
    """Forward-pass activations. `odds` and `totals` are the softmax numerators and denominators."""

    embedded: np.ndarray
    queries: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    totals: np.ndarray


class Network:
    """A view over `state`, which stacks one matrix of all weights with its Adagrad accumulators.

    The dense matrices occupy the first rows, followed by the subword embeddings. The last hidden
    unit is always 1, which makes the last column of the output matrix a bias.
    """

    def __init__(self, config: NetworkConfig, state: np.ndarray):
        self.shape, self.state = config, state
        matrices = np.split(state[0], np.cumsum(config.dense_rows))
        self.position, self.query, self.value, self.output, self.embedding = matrices

    @classmethod
    def untrained(
        cls, config: NetworkConfig, n_subwords: int, class_priors: np.ndarray, seed: int
    ) -> "Network":
        """Initialize a network with small random weights that roughly predicts `class_priors`."""
        size = (sum(config.dense_rows) + n_subwords, config.width)
        weights = np.random.default_rng(seed).normal(0, 0.1, size)
        network = cls(
            config,
            np.stack([weights, np.full(size, _INITIAL_SQUARED_GRAD_SUM)]).astype("f4"),
        )
        network.output[:, -1] = np.log2(class_priors)
        return network

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each next-subword class in `targets`.

        Targets align with the last positions of each input window; earlier ones are context only.
        """
        cache = self._forward(inputs, first=inputs.shape[1] - targets.shape[1])
        return np.log(cache.odds.take(self._cells(targets)) / cache.totals)

    def learn(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray,
        rate: float,
    ) -> None:
        """Take one Adagrad step on the positions selected by `loss_mask`."""
        rows, gradient = self.gradient(inputs, targets, loss_mask)
        weights, squared_grad_sums = batch_state = self.state.take(rows, axis=1)
        squared_grad_sums += gradient * gradient
        weights -= rate * gradient / np.sqrt(squared_grad_sums)
        self.state[:, rows] = batch_state

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the batch's total loss as weight row indices and values."""
        cache = self._forward(inputs)
        # The logit gradient is `errors` times `scale`; apply `scale` to narrower arrays instead.
        errors = cache.odds
        scale = np.repeat(loss_mask / cache.totals, self.shape.width).reshape(
            cache.hidden.shape
        )
        errors.reshape(-1)[self._cells(targets)] -= cache.totals
        d_preactivation = _panel_matmul(errors, self.output)
        scaled_hidden = cache.hidden * scale
        scale -= scaled_hidden * cache.hidden
        d_preactivation *= scale

        d_attended = _panel_matmul(d_preactivation, _transpose_copy(self.value))
        d_attended_ln2 = d_attended * math.log(2)
        d_scores = d_attended_ln2 @ cache.keys
        d_scores -= _row_sums(d_attended_ln2 * cache.attended)[..., None]
        d_scores *= cache.attention
        d_queries = d_scores @ cache.embedded
        d_embedded = _panel_matmul(d_queries, _transpose_copy(self.query))
        d_embedded += d_scores.mT @ cache.queries
        d_embedded += cache.attention.mT @ d_attended
        d_embedded += d_preactivation

        subwords, d_embedding = _sum_by_key(
            inputs.ravel(), _flatten_to_2d(d_embedded), len(self.embedding)
        )
        gradients = [
            d_embedded.sum(axis=0),
            _sum_outer_products(cache.embedded, d_queries),
            _sum_outer_products(cache.attended, d_preactivation),
            _sum_outer_products(scaled_hidden, errors).T,
            d_embedding,
        ]
        n_dense = sum(self.shape.dense_rows)
        return np.append(np.arange(n_dense), n_dense + subwords), np.vstack(gradients)

    def _forward(self, inputs: np.ndarray, first: int = 0) -> _ForwardCache:
        """Run the forward pass for the positions from `first` onwards."""
        embedded = self.embedding.take(inputs, axis=0)
        embedded += self.position
        queries = embedded[:, first:] @ self.query
        keys = _transpose_copy(embedded)
        attention = queries @ keys
        _exp2_in_place(attention.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=attention))
        attention *= self._causal_mask[first:]
        attention *= (1 / _row_sums(attention))[..., None]
        attended = attention @ embedded
        hidden = _panel_matmul(attended, self.value)
        hidden += embedded[:, first:]
        _tanh_in_place(hidden)
        hidden[..., -1] = 1
        exp_logits = _panel_matmul(hidden, _transpose_copy(self.output))
        _exp2_in_place(exp_logits)
        return _ForwardCache(
            embedded,
            queries,
            keys,
            attention,
            attended,
            hidden,
            exp_logits,
            _row_sums(exp_logits),
        )

    @cached_property
    def _causal_mask(self) -> np.ndarray:
        return np.tri(self.shape.window, dtype=self.state.dtype)

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of each position's target class in the flattened `odds` array."""
        n_classes = self.shape.n_classes
        return (
            np.arange(0, targets.size * n_classes, n_classes).reshape(targets.shape)
            + targets
        )


def _exp2_in_place(values: np.ndarray) -> np.ndarray:
    if _HAS_AVX512:
        return np.exp2(values, out=values)
    values *= math.log(2)
    return np.exp(values, out=values)


def _tanh_in_place(values: np.ndarray) -> np.ndarray:
    if _HAS_AVX512:
        return np.tanh(values, out=values)
    values *= 2
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    return np.subtract(1, np.divide(2, values, out=values), out=values)


def _flatten_to_2d(tensor: np.ndarray) -> np.ndarray:
    return tensor.reshape(-1, tensor.shape[-1])


def _reshape_to_panels(tensor: np.ndarray) -> np.ndarray:
    """Group windows into matrices of roughly the size that BLAS multiplies fastest."""
    return tensor.reshape(
        len(tensor) // math.gcd(len(tensor), WINDOWS_PER_PANEL), -1, tensor.shape[-1]
    )


def _panel_matmul(tensor: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_reshape_to_panels(tensor) @ matrix).reshape(*tensor.shape[:-1], -1)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of the `left` and `right` vectors over all positions."""
    return (_reshape_to_panels(left).mT @ _reshape_to_panels(right)).sum(axis=0)


def _transpose_copy(matrices: np.ndarray) -> np.ndarray:
    """Return a contiguous transpose, which multiplies faster than a view for small matrices."""
    return np.ascontiguousarray(matrices.mT)


def _row_sums(tensor: np.ndarray) -> np.ndarray:
    """Sum along the last axis using matmul, as numpy's own reduction is slow on short rows."""
    return (_flatten_to_2d(tensor) @ np.ones(tensor.shape[-1], tensor.dtype)).reshape(
        tensor.shape[:-1]
    )


def _sum_by_key(
    keys: np.ndarray, rows: np.ndarray, n_keys: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `keys` and the sum of `rows` per key. Keys must be less than `n_keys`."""
    is_present = np.zeros(n_keys, bool)
    key_to_index = np.empty(n_keys, np.int32)
    keys = keys.astype(np.intp)
    is_present[keys] = True
    unique_keys = np.flatnonzero(is_present)
    width = rows.shape[1]
    key_to_index[unique_keys] = np.arange(len(unique_keys))
    flat_indices = (
        np.arange(len(unique_keys) * width)
        .reshape(-1, width)
        .take(key_to_index.take(keys), axis=0)
    )
    sums = np.zeros(len(unique_keys) * width, rows.dtype)
    np.add.at(sums, flat_indices.reshape(-1), rows.reshape(-1))
    return unique_keys, sums.reshape(-1, width)
